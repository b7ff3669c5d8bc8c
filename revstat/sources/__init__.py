"""Sources and sinks: tables, raw JSON Lines, stopword lists, reports."""

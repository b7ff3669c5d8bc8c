"""revstat: review and business analytics on Spark DataFrames.

The package turns review and business listings (typed tables or raw JSON
Lines) into counts, rankings, text statistics, layout reports and models.
Every operator is a function from DataFrames to a DataFrame built from
Spark SQL expressions, so Catalyst prunes columns, pushes filters to the
scan, pre-aggregates before shuffles and picks join strategies itself.

Sub-packages:

* ``functions`` -- Column expressions (text cleaning, category splitting,
  rounding rules, partition buckets).
* ``sources``   -- table loading, JSON Lines parsing with a quarantine,
  report and table sinks.
* ``operators`` -- DataFrame -> DataFrame building blocks (counts, rankings,
  joins, layout, sketches, graph and model fitting).
* ``plans``     -- end-to-end queries over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

"""Structured Streaming jobs over arriving reviews and raw lines.

Every job reads a streaming DataFrame, keeps its progress and state in a
checkpoint folder (so a stopped job resumes where it left off), and writes
through one of two exactly-once sinks:

* the Parquet file sink, for append-only tables (ingested reviews);
* ``EpochLog``, a ``foreachBatch`` sink that writes one folder per
  micro-batch id, so a replayed batch rewrites the same folder instead of
  adding rows twice.  Running aggregates in update mode write the changed
  keys each batch; readers take the latest value per key.
"""

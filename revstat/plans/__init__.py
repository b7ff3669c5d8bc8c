"""End-to-end queries over a data folder.

Every query is a function ``(spark, folder, **params) -> DataFrame`` that
reads the tables of ``folder`` and returns its result lazily; jobs that must
also write tables or reports write them under the session's shared folder
(``revstat.sources.storage``) and return what they wrote.  Where DuckDB SQL
can state the result exactly, a ``*_SQL`` constant beside the query gives
it, over views named after the tables.
"""

"""Sinks: tables and one-document JSON reports that replace earlier ones.

Every write goes to a new numbered folder (``version=<n>``) under the given
path, and readers take the newest finished one.  A new result thus replaces
the last one in a single step, a failed job leaves it in place, and nothing
that lay at the path before is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.sources.storage import completed, next_numbered


def current(spark: SparkSession, path: str) -> str:
    """The folder of the newest finished version under ``path``."""
    done = completed(spark, f"{path}/version=*")
    if not done:
        raise FileNotFoundError(f"no finished table or report under {path}")
    return done[-1]


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` as the newest version of the table at ``path``."""
    df.write.format(fmt).save(next_numbered(df.sparkSession, path))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(current(spark, path))


def pair(a: Column, b: Column) -> Column:
    """A two-element JSON array of mixed types, such as ["u1", 3]."""
    return F.array(a.cast("variant"), b.cast("variant"))


def pairs(arr: Column, first: str, second: str) -> Column:
    """array<struct> -> array of mixed-type pairs, keeping order."""
    return F.transform(arr, lambda s: pair(s[first], s[second]))


def write_report(doc: DataFrame, path: str) -> None:
    """Write a one-row, one-column JSON text DataFrame as the newest report at ``path``.

    The report is one row, so coalescing to one task costs nothing.
    """
    doc.coalesce(1).write.text(next_numbered(doc.sparkSession, path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(current(spark, path))

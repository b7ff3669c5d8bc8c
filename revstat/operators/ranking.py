"""Top-k, globally and per group.

``top_k`` sorts with ``orderBy(...).limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: each task keeps its own k best rows, so only
k rows per task reach the final merge.  ``rank`` is numbered after the
limit, over at most k rows.

``top_k_per_group`` filters a ``row_number`` window at k; Spark inserts a
``WindowGroupLimit`` below the shuffle, so a group that holds a third of all
rows still sends only k rows per task to its final window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of ``df`` in ``order`` with a 1-based ``rank``."""
    best = df.orderBy(*order).limit(max(int(k), 0))
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("bigint"))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of every group in ``order``, with a 1-based ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
        .where(F.col(rank_col) <= int(k))
    )

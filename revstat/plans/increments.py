"""Monthly merge of category totals over the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstat.sources import tables
from revstat.sources.storage import run_folder
from revstat.streaming import incremental


def incremental_category_totals(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Merge the reviews month by month of arrival into stored category totals."""
    state = state or run_folder(spark, "incremental_category_totals")
    return incremental.merge_months(spark, tables.reviews(spark, folder), tables.business(spark, folder), state)

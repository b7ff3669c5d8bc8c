"""Queries over raw JSON Lines: typed rows, quarantines and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.sources import lines, tables
from revstat.sources.storage import run_folder


def parse_review_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed rows of the usable review lines; the others are quarantined beside them."""
    target = target or run_folder(spark, "parse_review_lines")
    return lines.store_lines(tables.review_lines(spark, folder), lines.REVIEW_RULES, lines.review_fields(), f"{target}/reviews")[0]


def parse_business_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed rows of the usable business lines; the others are quarantined beside them."""
    target = target or run_folder(spark, "parse_business_lines")
    return lines.store_lines(tables.business_lines(spark, folder), lines.BUSINESS_ID_RULES, lines.business_fields(), f"{target}/business")[0]


def review_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    checked = lines.with_checks(tables.review_lines(spark, folder), lines.REVIEW_RULES)
    return lines.rejects(checked)


def review_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    checked = lines.with_checks(tables.review_lines(spark, folder), lines.REVIEW_RULES)
    blank = F.col("blank")
    bad = F.col("reason").isNotNull()
    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(~blank & ~bad).alias("n_usable"),
        F.count_if(bad).alias("n_rejected"),
    )

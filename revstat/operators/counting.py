"""Counts over review records: totals, per key, per year, duplicates.

Counts "as delivered" include re-delivered copies; queries "over unique
reviews" first keep one row per ``review_id`` with ``unique_reviews``,
projecting only the columns they need so the deduplicating shuffle moves
as little as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstat.functions.text import year_prefix
from revstat.operators.ranking import top_k


def unique_reviews(reviews: DataFrame, *cols: str) -> DataFrame:
    """One row per review_id with the given columns (copies are identical)."""
    keep = ["review_id"] + [c for c in cols if c != "review_id"]
    return reviews.select(*keep).dropDuplicates(["review_id"])


def review_count(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.count(F.lit(1)).alias("n_reviews"))


def in_year(date_col: str, year: str):
    """True when the date text begins with the four characters of ``year``.

    ``startswith`` reaches the Parquet scan as a pushed filter.
    """
    return F.col(date_col).startswith(str(year))


def review_count_in_year(reviews: DataFrame, year: str) -> DataFrame:
    return reviews.where(in_year("date", year)).agg(F.count(F.lit(1)).alias("n_reviews"))


def distinct_count(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Exact number of distinct values of ``key``; null counts as a value."""
    return df.select(key).distinct().agg(F.count(F.lit(1)).alias(alias))


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    return distinct_count(reviews, "user_id", "n_reviewers")


def count_by(df: DataFrame, key: str, alias: str = "n_reviews") -> DataFrame:
    """Rows per key (partial count per task, final count after the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def top_reviewers(reviews: DataFrame, m: int) -> DataFrame:
    counts = count_by(reviews, "user_id")
    ranked = top_k(counts, [F.col("n_reviews").desc(), F.col("user_id").asc()], m)
    return ranked.select("rank", "user_id", "n_reviews")


def reviews_per_business(reviews: DataFrame) -> DataFrame:
    return count_by(reviews, "business_id")


def popular_businesses(reviews: DataFrame, threshold: int) -> DataFrame:
    """Businesses with strictly more than ``threshold`` rows."""
    return reviews_per_business(reviews).where(F.col("n_reviews") > int(threshold))


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    return (
        reviews.groupBy(year_prefix("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )


def star_histogram(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("stars").agg(F.count(F.lit(1)).alias("n_reviews"))


def duplicate_deliveries(reviews: DataFrame) -> DataFrame:
    return (
        reviews.groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """All columns of one row per review_id."""
    return reviews.dropDuplicates(["review_id"])


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    u = unique_reviews(reviews, "user_id", "business_id", "stars", "ingested_at")
    return u.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("mean_stars"),
        F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"),
    )


def valid_ratings(reviews: DataFrame, *cols: str) -> DataFrame:
    """One row per review_id with 1, 2, 3, 4 or 5 stars: its business, stars and the given columns."""
    return unique_reviews(reviews, "business_id", "stars", *cols).where(F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0))

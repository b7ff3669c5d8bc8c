"""Loading the typed tables of a data folder.

A data folder holds one Parquet dataset per table (``reviews.parquet``,
``business.parquet``, ``review_lines.parquet``, ``business_lines.parquet``,
``stopwords.parquet``).  Reading is lazy; Catalyst prunes the columns each
query uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("date", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "reviews")


def business(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "business")


def stopword_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "stopwords")


def review_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "review_lines")


def business_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "business_lines")

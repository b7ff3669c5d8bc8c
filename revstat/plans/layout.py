"""Partition layout queries over the typed review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.operators import layout as lops
from revstat.operators import reports
from revstat.operators.counting import popular_businesses
from revstat.sources import tables
from revstat.sources.sinks import read_table, write_report, write_table
from revstat.sources.storage import next_numbered, run_folder, stored

N_PARTITIONS = 30
THRESHOLD = 1000

_BUCKET = "(unicode(substr(business_id, length(business_id) // 2 + 1, 1)) * 22 // 7)"


def middle_char_buckets(spark: SparkSession, folder: str, n_partitions: int = N_PARTITIONS) -> DataFrame:
    return lops.middle_char_buckets(tables.reviews(spark, folder), n_partitions)


MIDDLE_CHAR_BUCKETS_SQL = (
    "SELECT business_id, (CASE WHEN length(business_id) = 0 THEN 0 ELSE " + _BUCKET + " END)::BIGINT AS bucket, "
    "((CASE WHEN length(business_id) = 0 THEN 0 ELSE " + _BUCKET + " END) % 30)::BIGINT AS partition_id "
    "FROM (SELECT DISTINCT business_id FROM reviews)"
)


def partition_sizes_custom(spark: SparkSession, folder: str, n_partitions: int = N_PARTITIONS) -> DataFrame:
    """Rows per middle-character partition, computed as a count per bucket."""
    return lops.bucket_sizes(tables.reviews(spark, folder), n_partitions)


PARTITION_SIZES_CUSTOM_SQL = (
    "SELECT p.range::BIGINT AS partition_id, coalesce(c.n, 0)::BIGINT AS n_items FROM range(30) p "
    "LEFT JOIN (SELECT ((CASE WHEN length(business_id) = 0 THEN 0 ELSE " + _BUCKET + " END) % 30) AS pid, "
    "count(*) AS n FROM reviews GROUP BY 1) c ON p.range = c.pid"
)


def partition_total_default(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions the engine chose for the review rows as read, and their total."""
    return lops.default_layout_total(tables.reviews(spark, folder).select("business_id"))


def partition_report(spark: SparkSession, folder: str, threshold: int = THRESHOLD,
                     n_partitions: int = N_PARTITIONS, target: str | None = None) -> DataFrame:
    """Popular businesses and partition sizes under the middle-character layout.

    The sizes are counted per bucket, which gives what placing the rows would,
    without moving them; the report is written as one JSON document and as a
    one-row table, which is returned.
    """
    target = target or run_folder(spark, "partition_report")
    ids = tables.reviews(spark, folder).select("business_id")
    sizes = lops.bucket_sizes(ids, n_partitions)
    popular = popular_businesses(ids, threshold)
    report = reports.layout_report(F.lit(n_partitions), sizes, popular)
    write_table(report, f"{target}/table")
    saved = read_table(spark, f"{target}/table")
    write_report(reports.layout_json(saved), f"{target}/report")
    return saved


def balanced_layout_job(spark: SparkSession, folder: str, n_partitions: int = 30, threshold: int = 1000, target: str | None = None) -> DataFrame:
    """Write the reviews in nearly even partitions that keep businesses together, with a report on the layout.

    The rows go to ``<target>/reviews`` in folders named by ``partition_id``,
    and the report to ``<target>/report``.  Returned are the rows of each
    business in each partition.
    """
    target = target or run_folder(spark, "balanced_layout")
    placed = lops.place_evenly(tables.reviews(spark, folder), n_partitions)
    # Rebalancing gives a large partition several tasks and files.
    placed.hint("rebalance", "partition_id").write.partitionBy("partition_id").parquet(next_numbered(spark, f"{target}/reviews"))
    written = read_table(spark, f"{target}/reviews").withColumn("partition_id", F.col("partition_id").cast("bigint"))
    shares = stored(written.groupBy("partition_id", "business_id").agg(F.count(F.lit(1)).alias("n_reviews")), "shares")
    popular = shares.groupBy("business_id").agg(F.sum("n_reviews").alias("n_reviews")).where(F.col("n_reviews") > threshold)
    sizes = lops.with_zeros(spark, shares.groupBy("partition_id").agg(F.sum("n_reviews").alias("n_items")), n_partitions)
    write_report(reports.layout_json(reports.layout_report(F.lit(n_partitions), sizes, popular)), f"{target}/report")
    return shares

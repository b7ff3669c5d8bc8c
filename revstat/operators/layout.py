"""Data layout as a user-level feature: partition buckets and sizes.

The middle-character layout sends a review to partition
``floor(cp * 22 / 7) mod n`` where ``cp`` is the code point in the middle of
its business id.  ``place_by_bucket`` performs that placement with
``repartitionById`` (one shuffle, the partition id is taken as is);
``bucket_sizes`` computes the same sizes without moving any row, as a
partial count per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revstat.functions.numeric import bucket_partition, middle_char_bucket
from revstat.sources.storage import stored


def middle_char_buckets(reviews: DataFrame, n_partitions: int = 30) -> DataFrame:
    ids = reviews.select("business_id").distinct()
    b = middle_char_bucket("business_id")
    return ids.select(
        "business_id", b.alias("bucket"), bucket_partition(b, n_partitions).alias("partition_id")
    )


def with_zeros(spark: SparkSession, counts: DataFrame, n_partitions: int) -> DataFrame:
    """Left-join counts from 0..n-1 so empty partitions appear with 0."""
    ids = spark.range(n_partitions).withColumnRenamed("id", "partition_id")
    return (
        F.broadcast(ids)
        .join(counts, "partition_id", "left")
        .select(
            F.col("partition_id").cast("bigint").alias("partition_id"),
            F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
        )
    )


def bucket_sizes(reviews: DataFrame, n_partitions: int = 30) -> DataFrame:
    """Rows per middle-character partition 0..n-1, zeros included."""
    pid = bucket_partition(middle_char_bucket("business_id"), n_partitions)
    counts = reviews.groupBy(pid.alias("partition_id")).agg(F.count(F.lit(1)).alias("n_items"))
    return with_zeros(reviews.sparkSession, counts, n_partitions)


def place_by_bucket(df: DataFrame, n_partitions: int = 30, key: str = "business_id") -> DataFrame:
    """Lay rows out so that each lands in partition bucket(key) mod n."""
    pid = bucket_partition(middle_char_bucket(key), n_partitions).cast("int")
    return df.repartitionById(n_partitions, pid)


def partition_sizes(df: DataFrame, n_partitions: int) -> DataFrame:
    """Rows held by each actual partition of ``df`` (0..n-1), zeros included."""
    counts = df.groupBy(F.spark_partition_id().cast("bigint").alias("partition_id")).agg(
        F.count(F.lit(1)).alias("n_items")
    )
    return with_zeros(df.sparkSession, counts, n_partitions)


def partition_count(df: DataFrame) -> int:
    """Number of partitions the engine plans for ``df``, empty ones included."""
    return df.rdd.getNumPartitions()


def default_layout_total(df: DataFrame) -> DataFrame:
    """(n_partitions, n_items) of ``df`` as read, with no layout requested."""
    n = partition_count(df)
    return df.agg(F.count(F.lit(1)).alias("n_items")).select(
        F.lit(n).cast("int").alias("n_partitions"), "n_items"
    )


def place_evenly(rows: DataFrame, n_partitions: int = 30, key: str = "business_id", within: str = "review_id") -> DataFrame:
    """``rows`` with a ``partition_id`` that fills all partitions nearly evenly and keeps keys together.

    Keys are laid end to end and the line is cut into ``n_partitions`` equal
    stretches, so a key lies in neighbouring partitions only.  A key is moved
    as a whole, but one with more than a 200th of a partition is laid in up to
    1000 pieces, by a hash of ``within``.  Positions on the line come from one
    total for each of 10,000 buckets of keys, and then from sums within a bucket.
    """
    sizes = stored(rows.groupBy(key).agg(F.count(F.lit(1)).alias("key_rows")), "key_sizes")
    total = sizes.agg(F.sum("key_rows")).first()[0] or 1
    # At most 200 keys for each partition can be that large.
    large = F.broadcast(sizes.where(F.col("key_rows") * n_partitions * 200 > total).select(F.col(key).alias("large_key")))
    piece = F.when(F.col("large_key").isNotNull(), F.pmod(F.xxhash64(within), F.lit(1000))).otherwise(-1)
    cut = rows.join(large, F.col(key) == F.col("large_key"), "left").withColumn("piece", piece).drop("large_key")
    units = cut.groupBy(key, "piece").agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(10_000)))
    units = stored(units, "layout_units")
    before = lambda w, n: F.coalesce(F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = units.groupBy("bucket").agg(F.sum("n").alias("n"))
    starts = buckets.select("bucket", before(Window.orderBy("bucket"), "n").alias("start"))
    offsets = units.select(key, "piece", "bucket", before(Window.partitionBy("bucket").orderBy(key, "piece"), "n").alias("offset"))
    places = offsets.join(starts, "bucket").select(key, "piece", F.floor((F.col("start") + F.col("offset")) * n_partitions / total).alias("partition_id"))
    return cut.join(places, [key, "piece"]).select(*rows.columns, "partition_id")

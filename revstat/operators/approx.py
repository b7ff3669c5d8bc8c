"""Sketch-based estimates with small, fixed memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstat.operators.counting import unique_reviews
from revstat.operators.words import word_occurrences


def approx_distinct(df: DataFrame, col: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values; copies never inflate it."""
    return df.agg(F.approx_count_distinct(col, rsd).alias(alias))


def approx_distinct_by(df: DataFrame, key: str, col: str, alias: str, lg_k: int = 14) -> DataFrame:
    """Estimates per key from sketches that stay small for keys with few values."""
    return df.groupBy(key).agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).alias(alias))


def frequent_words(reviews: DataFrame, stopwords: DataFrame, share: float = 0.001,
                   tracked: int = 45000) -> DataFrame:
    """Words holding at least ``share`` of all word occurrences.

    One pass feeds a frequent-items sketch of ``tracked`` words per task and
    counts all occurrences.  An estimate is never below the true count and
    at most 3.5 / 65,536 of all occurrences above it (the sketch rounds its
    size up to a power of two), so every word of ``share`` is found.  At most
    1 / share words can have it, which bounds the list that is unfolded.
    """
    occ = word_occurrences(reviews.select("text"), stopwords)
    k = int(1.2 / share) + 1
    top = occ.agg(F.expr(f"approx_top_k(word, {k}, {int(tracked)})").alias("top"), F.count(F.lit(1)).alias("total"))
    return top.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("total") * share).select(
        F.col("t.item").alias("word"), F.col("t.count").alias("n_est")
    )


def text_length_quantiles(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of text length (code points) per star rating.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose
    rank error is at most 1/accuracy of the group size.
    """
    lengths = reviews.select("review_id", "stars", F.length("text").alias("length"))  # copies are then dropped without their texts
    u = unique_reviews(lengths, "stars", "length").where(
        F.col("stars").isNotNull() & F.col("length").isNotNull()
    )
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return u.groupBy("stars").agg(q.alias("q")).select(
        "stars",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )

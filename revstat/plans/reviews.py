"""Queries over review records: counts, per-key counts, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.operators import business as bops
from revstat.operators import counting as ops
from revstat.operators.ranking import top_k_per_group
from revstat.sources import tables
from revstat.sources.sinks import read_table, write_table
from revstat.sources.storage import run_folder

YEAR = "2018"
TOP_M = 10
THRESHOLD = 1000


def review_count(spark: SparkSession, folder: str) -> DataFrame:
    """All review records as delivered."""
    return ops.review_count(tables.reviews(spark, folder))


REVIEW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_reviews FROM reviews"


def review_count_in_year(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    """Records whose date text begins with ``year``."""
    return ops.review_count_in_year(tables.reviews(spark, folder), year)


REVIEW_COUNT_IN_YEAR_SQL = (
    "SELECT count(*) FILTER (WHERE starts_with(date, '2018'))::BIGINT AS n_reviews FROM reviews"
)


def distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_reviewers(tables.reviews(spark, folder))


DISTINCT_REVIEWERS_SQL = "SELECT count(DISTINCT user_id)::BIGINT AS n_reviewers FROM reviews"


def top_reviewers(spark: SparkSession, folder: str, m: int = TOP_M) -> DataFrame:
    return ops.top_reviewers(tables.reviews(spark, folder), m)


TOP_REVIEWERS_SQL = """
SELECT row_number() OVER (ORDER BY n_reviews DESC, user_id)::BIGINT AS rank, user_id, n_reviews
FROM (SELECT user_id, count(*)::BIGINT AS n_reviews FROM reviews GROUP BY user_id)
ORDER BY n_reviews DESC, user_id LIMIT 10
"""


def reviews_per_business(spark: SparkSession, folder: str) -> DataFrame:
    return ops.reviews_per_business(tables.reviews(spark, folder))


REVIEWS_PER_BUSINESS_SQL = (
    "SELECT business_id, count(*)::BIGINT AS n_reviews FROM reviews GROUP BY business_id"
)


def popular_businesses(spark: SparkSession, folder: str, threshold: int = THRESHOLD) -> DataFrame:
    return ops.popular_businesses(tables.reviews(spark, folder), threshold)


POPULAR_BUSINESSES_SQL = (
    "SELECT business_id, count(*)::BIGINT AS n_reviews FROM reviews "
    "GROUP BY business_id HAVING count(*) > 1000"
)


def reviews_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.reviews_per_year(tables.reviews(spark, folder))


REVIEWS_PER_YEAR_SQL = (
    "SELECT substr(date, 1, 4) AS year, count(*)::BIGINT AS n_reviews FROM reviews GROUP BY 1"
)


def star_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ops.star_histogram(tables.reviews(spark, folder))


STAR_HISTOGRAM_SQL = "SELECT stars, count(*)::BIGINT AS n_reviews FROM reviews GROUP BY stars"


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.reviewer_activity(tables.reviews(spark, folder))


REVIEWER_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT ON (review_id) * FROM reviews)
SELECT user_id, count(*)::BIGINT AS n_reviews, count(DISTINCT business_id)::BIGINT AS n_businesses,
       avg(stars) AS mean_stars, min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival
FROM u GROUP BY user_id
"""


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicate_deliveries(tables.reviews(spark, folder))


DUPLICATE_DELIVERIES_SQL = (
    "SELECT review_id, count(*)::BIGINT AS n_rows FROM reviews GROUP BY review_id HAVING count(*) > 1"
)


def dedup_reviews(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write one row per review_id as a table (replacing it) and return it."""
    target = target or run_folder(spark, "dedup_reviews")
    write_table(ops.dedup_reviews(tables.reviews(spark, folder)), target)
    return read_table(spark, target)


DEDUP_REVIEWS_SQL = "SELECT DISTINCT ON (review_id) * FROM reviews"


def late_reviews(spark: SparkSession, folder: str, allowed_days: int = 7) -> DataFrame:
    return bops.late_reviews(tables.reviews(spark, folder), allowed_days)


LATE_REVIEWS_SQL = """
WITH u AS (SELECT DISTINCT ON (review_id) review_id, date, ingested_at FROM reviews),
d AS (SELECT review_id, ingested_at,
             CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS day
      FROM u)
SELECT review_id, day, ingested_at,
       floor((epoch(ingested_at) - epoch(day::TIMESTAMP)) / 86400)::BIGINT AS delay_days
FROM d WHERE day IS NOT NULL AND epoch(ingested_at) > epoch(day::TIMESTAMP) + 8 * 86400
"""


def review_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each distinct review taken with probability ``fraction``.

    The draw is a hash of review_id and seed mapped to [0, 1), so all copies
    of a review get the same draw; the filter runs before deduplication and
    only the sampled rows are shuffled.
    """
    r = tables.reviews(spark, folder)
    u = F.pmod(F.xxhash64(F.col("review_id"), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return r.where(u < float(fraction)).dropDuplicates(["review_id"])


def top_users_per_business(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    u = ops.unique_reviews(tables.reviews(spark, folder), "user_id", "business_id")
    counts = u.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    ranked = top_k_per_group(counts, ["business_id"], [F.col("n_reviews").desc(), F.col("user_id").asc()], k)
    return ranked.select("business_id", "rank", "user_id", "n_reviews")


TOP_USERS_PER_BUSINESS_SQL = """
WITH u AS (SELECT DISTINCT ON (review_id) review_id, user_id, business_id FROM reviews),
c AS (SELECT business_id, user_id, count(*)::BIGINT AS n_reviews FROM u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY n_reviews DESC, user_id)::BIGINT AS rank FROM c)
SELECT business_id, rank, user_id, n_reviews FROM r WHERE rank <= 3
"""


def top_businesses_per_user(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    u = ops.unique_reviews(tables.reviews(spark, folder), "user_id", "business_id")
    counts = u.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    ranked = top_k_per_group(counts, ["user_id"], [F.col("n_reviews").desc(), F.col("business_id").asc()], k)
    return ranked.select("user_id", "rank", "business_id", "n_reviews")


TOP_BUSINESSES_PER_USER_SQL = """
WITH u AS (SELECT DISTINCT ON (review_id) review_id, user_id, business_id FROM reviews),
c AS (SELECT user_id, business_id, count(*)::BIGINT AS n_reviews FROM u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_reviews DESC, business_id)::BIGINT AS rank FROM c)
SELECT user_id, rank, business_id, n_reviews FROM r WHERE rank <= 3
"""

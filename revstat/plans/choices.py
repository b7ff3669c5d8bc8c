"""Queries that help to choose: shortlists, category sets, returning authors and rankings in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.operators import choices, returning
from revstat.sources import tables
from revstat.sources.sql import register_rankings
from revstat.sources.storage import run_folder


def unbeaten_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return choices.unbeaten_businesses(tables.reviews(spark, folder), tables.business(spark, folder))


UNBEATEN_BUSINESSES_SQL = """
WITH u AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM reviews),
rated AS (SELECT business_id, count(*) AS n, sum(stars)::HUGEINT AS total FROM u WHERE stars IN (1, 2, 3, 4, 5) GROUP BY ALL),
places AS (SELECT DISTINCT state, city, business_id FROM business WHERE is_open = 1),
listed AS (SELECT * FROM rated JOIN places USING (business_id))
SELECT state, city, business_id, n, total / n FROM listed a
WHERE NOT EXISTS (SELECT 1 FROM listed b WHERE b.state = a.state AND b.city = a.city AND b.n >= a.n AND b.total * a.n >= a.total * b.n
  AND (b.n > a.n OR b.total * a.n > a.total * b.n))
"""


def category_sets(spark: SparkSession, folder: str, least_share: float = 0.005) -> DataFrame:
    return choices.category_sets(tables.business(spark, folder), least_share)


def returning_authors_est(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """New, returning and lost authors per city and year; summaries at ``target`` are extended by what arrived since."""
    target = target or run_folder(spark, "author_summaries")
    reviews = tables.reviews(spark, folder)
    latest = returning.summaries(spark, target).agg(F.max("month")).first()[0]
    if latest:
        # A plain comparison of times reaches the scan, so earlier months aren't read; the latest may have been incomplete.
        reviews = reviews.where(F.col("ingested_at") >= F.lit(f"{latest} 00:00:00+00:00").cast("timestamp"))
    returning.add_reviews(reviews, tables.business(spark, folder), target)
    return returning.returning_authors(returning.summaries(spark, target))


RANKINGS_SQL = """
SELECT 'top_categories' AS ranking, category AS name, rank, avg_stars AS value FROM top_categories(10)
UNION ALL SELECT 'top_reviewers', user_id, rank, n_reviews FROM top_reviewers(10)
UNION ALL SELECT 'top_words', word, rank, n FROM top_words(10)
UNION ALL SELECT 'popular_businesses', business_id, NULL, n_reviews FROM popular_businesses(1000)
"""


def rankings_in_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The leaders of four rankings, asked for in SQL."""
    register_rankings(tables.reviews(spark, folder), tables.business(spark, folder), tables.stopword_lines(spark, folder))
    return spark.sql(RANKINGS_SQL)

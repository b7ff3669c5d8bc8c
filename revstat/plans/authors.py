"""Queries on authors, votes and opening hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstat.operators import authors
from revstat.sources import tables


def reviewer_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return authors.reviewer_tenure(tables.reviews(spark, folder))


def reviewer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return authors.reviewer_cohorts(tables.reviews(spark, folder))


def review_votes_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return authors.votes_by_rating(tables.reviews(spark, folder))


def business_hours_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return authors.hours_coverage(tables.business(spark, folder))


REVIEW_VOTES_BY_RATING_SQL = "WITH u AS (SELECT DISTINCT ON (review_id) * FROM reviews) SELECT stars, count(*)::BIGINT AS n_reviews, " + ", ".join(
    f"coalesce(sum({c}) FILTER ({c} >= 0), 0)::BIGINT AS {c}_total, avg({c}) FILTER ({c} >= 0) AS {c}_mean, count(*) FILTER ({c} < 0) AS {c}_negative"
    for c in authors.VOTES
) + " FROM u GROUP BY stars"

_DAYS = " UNION ALL ".join(f"SELECT state, business_id, '{d}' AS weekday, coalesce(hours.{d}, '') <> '' AS listed FROM business WHERE is_open = 1" for d in authors.WEEKDAYS)
BUSINESS_HOURS_COVERAGE_SQL = (
    "SELECT state, weekday, count(DISTINCT business_id) AS n_open, count(DISTINCT business_id) FILTER (listed) AS n_listed, "
    f"count(DISTINCT business_id) FILTER (listed) / count(DISTINCT business_id) AS share FROM ({_DAYS}) GROUP BY state, weekday"
)

"""Queries that describe single businesses and rank them within their city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstat.operators import guides, timelines
from revstat.operators.business import business_refresh
from revstat.operators.words import load_stopwords
from revstat.sources import lines, tables
from revstat.sources.sinks import read_table, write_table
from revstat.sources.storage import run_folder


def business_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return guides.rating_trend(tables.reviews(spark, folder))


BUSINESS_RATING_TREND_SQL = """
WITH u AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars, date FROM reviews),
d AS (SELECT business_id, stars, CASE
        WHEN regexp_matches(left(date, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(left(date, 10), '%Y-%m-%d')
        WHEN regexp_matches(left(date, 10), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(left(date, 10), '%m/%d/%Y')
      END AS day FROM u WHERE stars BETWEEN 1 AND 5),
r AS (SELECT business_id, stars, date_trunc('month', day)::DATE AS month FROM d WHERE day IS NOT NULL),
m AS (SELECT business_id, month, count(*) AS n, avg(stars) AS mean FROM r GROUP BY ALL)
SELECT m.business_id, m.month, m.n, m.mean,
    count(*) FILTER (r.month > m.month - INTERVAL 12 MONTH), avg(r.stars) FILTER (r.month > m.month - INTERVAL 12 MONTH),
    count(*) FILTER (r.month <= m.month - INTERVAL 12 MONTH), avg(r.stars) FILTER (r.month <= m.month - INTERVAL 12 MONTH)
FROM m JOIN r ON r.business_id IS NOT DISTINCT FROM m.business_id AND r.month <= m.month AND r.month > m.month - INTERVAL 24 MONTH
GROUP BY ALL
"""


def distinctive_business_words(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return guides.distinctive_words(tables.reviews(spark, folder), load_stopwords(tables.stopword_lines(spark, folder)), k)


def city_guide_job(spark: SparkSession, folder: str, k: int = 10, weight: float = 20.0, target: str | None = None) -> DataFrame:
    """Fold new review lines and the later export into the stored tables, then rank each city.

    The merged ``reviews`` and ``business`` tables, the quarantines of both
    inputs and the ``guide`` are written under the run folder.
    """
    target = target or run_folder(spark, "city_guide")
    parsed, _ = lines.store_lines(tables.review_lines(spark, folder), lines.REVIEW_RULES, lines.review_fields(), f"{target}/review_lines")
    export, _ = lines.store_lines(tables.business_lines(spark, folder), lines.BUSINESS_ID_RULES, lines.business_fields(), f"{target}/business_lines")
    write_table(guides.merge_reviews(tables.reviews(spark, folder), parsed), f"{target}/reviews")
    write_table(business_refresh(tables.business(spark, folder), export), f"{target}/business")
    guide = guides.city_guide(read_table(spark, f"{target}/reviews"), read_table(spark, f"{target}/business"), k, weight)
    write_table(guide, f"{target}/guide")
    return read_table(spark, f"{target}/guide")


def rating_seen_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.ratings_seen(tables.reviews(spark, folder))


RATING_SEEN_SQL = r"""
WITH u AS (SELECT DISTINCT ON (review_id) * FROM reviews),
r AS (SELECT review_id, business_id, stars, ingested_at::TIMESTAMP AS arrived, CASE
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')
    WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(date, '%Y-%m-%dT%H:%M:%SZ')
  END::TIMESTAMP AS written FROM u WHERE stars IN (1, 2, 3, 4, 5))
SELECT a.review_id, a.business_id, a.written, a.stars, count(b.review_id), avg(b.stars)
FROM r a LEFT JOIN r b ON a.business_id = b.business_id AND a.review_id <> b.review_id AND b.arrived < a.written
WHERE a.written IS NOT NULL GROUP BY ALL
"""

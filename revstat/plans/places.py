"""Queries about where businesses are and who goes there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstat.operators import nearby, timelines
from revstat.sources import tables


def nearby_alternatives(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return nearby.nearby_alternatives(tables.business(spark, folder), k)


NEARBY_ALTERNATIVES_SQL = r"""
WITH open AS (SELECT * FROM business WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
places AS (SELECT business_id, min(latitude) AS lat, min(longitude) AS lon FROM open GROUP BY business_id
    HAVING min(latitude) = max(latitude) AND min(longitude) = max(longitude)),
entries AS (SELECT business_id, unnest(string_split(regexp_replace(categories, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g'), ',')) AS entry FROM open),
kinds AS (SELECT DISTINCT business_id, regexp_replace(entry, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g') AS kind FROM entries),
pairs AS (SELECT DISTINCT a.business_id, b.business_id AS other_id FROM kinds a JOIN kinds b ON a.kind = b.kind AND a.kind <> '' AND a.business_id <> b.business_id),
far AS (SELECT p.business_id, other_id,
    pow(sin(radians(a.lat - b.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2) AS h
  FROM pairs p JOIN places a ON a.business_id = p.business_id JOIN places b ON b.business_id = other_id),
metres AS (SELECT business_id, other_id, round(2 * 6371000 * asin(sqrt(least(h, 1))))::BIGINT AS distance_m FROM far),
ranked AS (SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY distance_m, other_id) AS rank, other_id, distance_m FROM metres)
SELECT * FROM ranked WHERE rank <= 5
"""


def active_authors_by_city(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    return timelines.active_authors(tables.reviews(spark, folder), tables.business(spark, folder), days)


ACTIVE_AUTHORS_SQL = """
WITH u AS (SELECT DISTINCT review_id, business_id, user_id, date FROM reviews),
dated AS (SELECT DISTINCT business_id, user_id, CASE
    WHEN regexp_matches(left(date, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(left(date, 10), '%Y-%m-%d')
    WHEN regexp_matches(left(date, 10), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(left(date, 10), '%m/%d/%Y')
  END::DATE AS day FROM u),
visits AS (SELECT DISTINCT state, city, user_id, day FROM dated JOIN business USING (business_id) WHERE day IS NOT NULL),
days AS (SELECT DISTINCT state, city, user_id, unnest(generate_series(day, day + 29, INTERVAL 1 DAY))::DATE AS day FROM visits)
SELECT state, city, day, count(*) AS n_active FROM days WHERE day <= (SELECT max(day) FROM visits) GROUP BY ALL
"""

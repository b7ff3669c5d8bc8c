"""Queries that compare languages, kinds of businesses, cities and releases of the listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstat.operators import audits, comparisons
from revstat.sources import lines, tables
from revstat.sources.sinks import read_table, write_table
from revstat.sources.storage import run_folder


def words_per_language(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.words_per_language(tables.table(spark, folder, "edition_reviews"))


def rating_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.rating_by_attribute(tables.reviews(spark, folder), tables.business(spark, folder))


RATING_BY_ATTRIBUTE_SQL = """
WITH u AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM reviews),
r AS (SELECT business_id, count(*) AS n, sum(stars) AS total FROM u WHERE stars IN (1, 2, 3, 4, 5) GROUP BY ALL),
has AS (
  SELECT business_id, 'price_range' AS attribute, attributes.price_range::VARCHAR AS value FROM business
  UNION SELECT business_id, 'takes_reservations', attributes.takes_reservations::VARCHAR FROM business
  UNION SELECT business_id, 'wifi', attributes.wifi FROM business
  UNION SELECT business_id, 'noise_level', attributes.noise_level FROM business)
SELECT attribute, value, count(*), coalesce(sum(n), 0)::BIGINT, sum(total) / sum(n), avg(total / n)
FROM has LEFT JOIN r USING (business_id) WHERE value IS NOT NULL GROUP BY ALL
"""


def city_visitor_flows(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.city_visitor_flows(tables.reviews(spark, folder), tables.business(spark, folder))


CITY_VISITOR_FLOWS_SQL = """
WITH u AS (SELECT DISTINCT ON (review_id) review_id, user_id, business_id FROM reviews),
v AS (SELECT user_id, state, city, count(*) AS n FROM u JOIN (SELECT DISTINCT business_id, state, city FROM business) USING (business_id) GROUP BY ALL),
h AS (SELECT DISTINCT ON (user_id) user_id, state AS home_state, city AS home_city FROM v ORDER BY user_id, n DESC, state, city),
homes AS (SELECT home_state, home_city, count(*) AS residents FROM h GROUP BY ALL)
SELECT home_state, home_city, state, city, count(*), sum(n)::BIGINT, count(*) / any_value(residents)
FROM v JOIN h USING (user_id) JOIN homes USING (home_state, home_city) GROUP BY home_state, home_city, state, city
"""


def suspicious_reviews_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the reviews that look planted as the newest table at ``target``."""
    target = target or run_folder(spark, "suspicious_reviews")
    write_table(audits.suspicious_reviews(tables.reviews(spark, folder)), target)
    return read_table(spark, target)


def listing_changes_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write what the later export changes in the stored listing; unusable lines go to a quarantine beside it."""
    target = target or run_folder(spark, "listing_changes")
    export, _ = lines.store_lines(tables.business_lines(spark, folder), lines.BUSINESS_ID_RULES, lines.business_fields(), f"{target}/export")
    write_table(audits.listing_changes(tables.business(spark, folder), export), f"{target}/changes")
    return read_table(spark, f"{target}/changes")

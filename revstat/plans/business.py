"""Queries joining reviews with the business listing, and listing upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstat.operators import business as bops
from revstat.sources import lines, tables
from revstat.sources.sinks import read_table, write_table
from revstat.sources.storage import run_folder


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return bops.orphan_reviews(tables.reviews(spark, folder), tables.business(spark, folder))


ORPHAN_REVIEWS_SQL = (
    "SELECT DISTINCT review_id, business_id FROM reviews "
    "WHERE business_id NOT IN (SELECT business_id FROM business)"
)


def unreviewed_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return bops.unreviewed_businesses(tables.reviews(spark, folder), tables.business(spark, folder))


UNREVIEWED_BUSINESSES_SQL = (
    "SELECT DISTINCT business_id FROM business "
    "WHERE business_id NOT IN (SELECT business_id FROM reviews)"
)


def business_listing_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return bops.business_listing_conflicts(tables.business(spark, folder))


BUSINESS_LISTING_CONFLICTS_SQL = (
    "SELECT business_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions FROM "
    "(SELECT business_id, count(*) AS c FROM business GROUP BY ALL_COLUMNS) "
    "GROUP BY business_id HAVING sum(c) > 1"
).replace(
    "GROUP BY ALL_COLUMNS",
    "GROUP BY business_id, name, address, city, state, postal_code, latitude, longitude, "
    "stars, is_open, categories, attributes, hours",
)


def business_rating_gap(spark: SparkSession, folder: str, min_reviews: int = 20) -> DataFrame:
    return bops.business_rating_gap(
        tables.reviews(spark, folder), tables.business(spark, folder), min_reviews
    )


BUSINESS_RATING_GAP_SQL = """
WITH u AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM reviews WHERE stars IS NOT NULL),
p AS (SELECT business_id, count(*)::BIGINT AS n_reviews, avg(stars) AS review_mean FROM u GROUP BY 1 HAVING count(*) >= 20),
b AS (SELECT business_id, min(stars) AS site_stars FROM business GROUP BY 1 HAVING min(stars) = max(stars))
SELECT business_id, site_stars, n_reviews, review_mean, review_mean - site_stars AS gap FROM p JOIN b USING (business_id)
"""


def business_refresh_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the later export into the stored listing and write the result.

    The export is parsed once; its unusable lines stay in a quarantine beside the result.
    """
    target = target or run_folder(spark, "business_refresh_upsert")
    export, _ = lines.store_lines(tables.business_lines(spark, folder), lines.BUSINESS_ID_RULES, lines.business_fields(), f"{target}/export")
    merged = bops.business_refresh(tables.business(spark, folder), export)
    write_table(merged, f"{target}/business")
    return read_table(spark, f"{target}/business")

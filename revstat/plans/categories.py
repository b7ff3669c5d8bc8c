"""Queries over business categories and their review ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstat.operators import business as bops
from revstat.operators import categories as cops
from revstat.sources import tables

TOP_N = 1000

# DuckDB form of Unicode white-space stripping (Python's str.strip set).
_WS = r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_STRIP = "regexp_replace({x}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
_ENTRIES = (
    "SELECT business_id, " + _STRIP.replace("{x}", "piece") + " AS category FROM ("
    "SELECT business_id, unnest(string_split(" + _STRIP.replace("{x}", "categories") + ", ',')) AS piece "
    "FROM business WHERE categories IS NOT NULL)"
)
_MEANS = (
    "SELECT category, count(*)::BIGINT AS n_ratings, avg(stars) AS mean_stars FROM "
    "(SELECT r.stars, e.category FROM reviews r JOIN (" + _ENTRIES + ") e USING (business_id) "
    "WHERE r.stars IS NOT NULL) GROUP BY category"
)
_EVEN = (
    "(CASE WHEN ({m}*8 + {m}*2) - floor({m}*8 + {m}*2) = 0.5 THEN "
    "CASE WHEN {m}*2 - (({m}*8 + {m}*2) - {m}*8) > 0 THEN floor({m}*8 + {m}*2) + 1 "
    "WHEN {m}*2 - (({m}*8 + {m}*2) - {m}*8) < 0 THEN floor({m}*8 + {m}*2) "
    "ELSE floor({m}*8 + {m}*2) + (floor({m}*8 + {m}*2)::BIGINT % 2) END "
    "ELSE round({m}*8 + {m}*2) END) / 10.0"
)


def business_categories(spark: SparkSession, folder: str) -> DataFrame:
    return cops.business_categories(tables.business(spark, folder))


BUSINESS_CATEGORIES_SQL = _ENTRIES


def business_categories_drop_trailing(spark: SparkSession, folder: str) -> DataFrame:
    return cops.business_categories(tables.business(spark, folder), drop_trailing=True)


def category_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return cops.category_ratings(tables.reviews(spark, folder), tables.business(spark, folder))


CATEGORY_RATINGS_SQL = (
    "SELECT r.business_id, e.category, r.stars FROM reviews r JOIN (" + _ENTRIES + ") e "
    "USING (business_id) WHERE r.stars IS NOT NULL"
)


def category_means(spark: SparkSession, folder: str) -> DataFrame:
    return cops.category_means(tables.reviews(spark, folder), tables.business(spark, folder))


CATEGORY_MEANS_SQL = _MEANS


def top_categories(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Ranked on the unrounded mean, then rounded half-even from the binary value."""
    return cops.top_categories(tables.reviews(spark, folder), tables.business(spark, folder), n, "exact")


TOP_CATEGORIES_SQL = (
    "SELECT row_number() OVER (ORDER BY mean_stars DESC, category)::BIGINT AS rank, category, "
    + _EVEN.format(m="mean_stars")
    + " AS avg_stars FROM (" + _MEANS + ") ORDER BY mean_stars DESC, category LIMIT 1000"
)


def top_categories_rounded(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """Rounded half up first, ranked on the rounded mean."""
    return cops.top_categories(tables.reviews(spark, folder), tables.business(spark, folder), n, "rounded")


def category_means_rounded(spark: SparkSession, folder: str) -> DataFrame:
    return cops.category_means_rounded(tables.reviews(spark, folder), tables.business(spark, folder))


def category_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return cops.category_pairs(tables.business(spark, folder))


CATEGORY_PAIRS_SQL = (
    "WITH c AS (SELECT DISTINCT business_id, category FROM (" + _ENTRIES + ") WHERE category <> '') "
    "SELECT a.category AS category_a, b.category AS category_b, count(*)::BIGINT AS n_businesses "
    "FROM c a JOIN c b ON a.business_id = b.business_id AND a.category < b.category GROUP BY 1, 2"
)


def category_year_means(spark: SparkSession, folder: str) -> DataFrame:
    return cops.category_year_means(tables.reviews(spark, folder), tables.business(spark, folder))


CATEGORY_YEAR_MEANS_SQL = (
    "WITH u AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars, date FROM reviews), "
    "c AS (SELECT DISTINCT business_id, category FROM (" + _ENTRIES + ")) "
    "SELECT category, substr(date, 1, 4) AS year, count(*)::BIGINT AS n_reviews, avg(stars) AS mean_stars "
    "FROM u JOIN c USING (business_id) "
    "WHERE stars IS NOT NULL AND regexp_matches(date, '^[0-9]{4}') GROUP BY 1, 2"
)


def category_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cops.category_catalog(tables.reviews(spark, folder), tables.business(spark, folder))


CATEGORY_CATALOG_SQL = (
    "WITH c AS (SELECT DISTINCT business_id, category FROM (" + _ENTRIES + ") WHERE category <> ''), "
    "u AS (SELECT DISTINCT review_id, business_id FROM reviews) "
    "SELECT category, count(DISTINCT c.business_id)::BIGINT AS n_businesses, "
    "count(DISTINCT u.review_id)::BIGINT AS n_reviews "
    "FROM c LEFT JOIN u USING (business_id) GROUP BY category"
)


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return bops.category_rollup(tables.reviews(spark, folder), tables.business(spark, folder))


CATEGORY_ROLLUP_SQL = (
    "WITH m AS (SELECT DISTINCT * FROM (" + _ENTRIES.replace("SELECT business_id,", "SELECT business_id, state, city,") + ")), "
    "u AS (SELECT DISTINCT review_id, business_id FROM reviews), "
    "j AS (SELECT u.review_id, m.state, m.city, m.category FROM u JOIN m USING (business_id)) "
    "SELECT (CASE grouping(state, city, category) WHEN 0 THEN 3 WHEN 2 THEN 2 WHEN 6 THEN 1 ELSE 0 END)::INT AS level, "
    "state, city, category, count(DISTINCT review_id)::BIGINT AS n_reviews FROM j "
    "GROUP BY GROUPING SETS ((state, city, category), (state, category), (category), ())"
)


def city_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return bops.city_ratings(tables.reviews(spark, folder), tables.business(spark, folder))


CITY_RATINGS_SQL = (
    "WITH u AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM reviews), "
    "p AS (SELECT DISTINCT business_id, state, city FROM business) "
    "SELECT state, city, count(DISTINCT review_id)::BIGINT AS n_reviews, "
    "count(DISTINCT business_id)::BIGINT AS n_businesses, avg(stars) AS mean_stars "
    "FROM u JOIN p USING (business_id) GROUP BY state, city"
)


def top_words_per_category(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    from revstat.operators.words import load_stopwords

    return cops.top_words_per_category(
        tables.reviews(spark, folder),
        tables.business(spark, folder),
        load_stopwords(tables.stopword_lines(spark, folder)),
        k,
    )

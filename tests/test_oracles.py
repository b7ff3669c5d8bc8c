"""Queries against DuckDB SQL stating their results, on the scale and odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from revstat.plans import authors, business, categories, choices, comparisons, guides, layout, places, reviews, text

from row_compare import norm_value, rows_of

TABLES = ["reviews", "business", "stopwords", "review_lines", "business_lines"]

CASES = {
    "rating_by_attribute": (comparisons.rating_by_attribute, comparisons.RATING_BY_ATTRIBUTE_SQL),
    "city_visitor_flows": (comparisons.city_visitor_flows, comparisons.CITY_VISITOR_FLOWS_SQL),
    "unbeaten_businesses": (choices.unbeaten_businesses, choices.UNBEATEN_BUSINESSES_SQL),
    "nearby_alternatives": (places.nearby_alternatives, places.NEARBY_ALTERNATIVES_SQL),
    "active_authors_by_city": (places.active_authors_by_city, places.ACTIVE_AUTHORS_SQL),
    "rating_seen_by_author": (guides.rating_seen_by_author, guides.RATING_SEEN_SQL),
    "business_rating_trend": (guides.business_rating_trend, guides.BUSINESS_RATING_TREND_SQL),
    "review_votes_by_rating": (authors.review_votes_by_rating, authors.REVIEW_VOTES_BY_RATING_SQL),
    "business_hours_coverage": (authors.business_hours_coverage, authors.BUSINESS_HOURS_COVERAGE_SQL),
    "review_count": (reviews.review_count, reviews.REVIEW_COUNT_SQL),
    "review_count_in_year": (reviews.review_count_in_year, reviews.REVIEW_COUNT_IN_YEAR_SQL),
    "distinct_reviewers": (reviews.distinct_reviewers, reviews.DISTINCT_REVIEWERS_SQL),
    "top_reviewers": (reviews.top_reviewers, reviews.TOP_REVIEWERS_SQL),
    "reviews_per_business": (reviews.reviews_per_business, reviews.REVIEWS_PER_BUSINESS_SQL),
    "popular_businesses": (lambda s, f: reviews.popular_businesses(s, f, 1000), reviews.POPULAR_BUSINESSES_SQL),
    "reviews_per_year": (reviews.reviews_per_year, reviews.REVIEWS_PER_YEAR_SQL),
    "star_histogram": (reviews.star_histogram, reviews.STAR_HISTOGRAM_SQL),
    "reviewer_activity": (reviews.reviewer_activity, reviews.REVIEWER_ACTIVITY_SQL),
    "duplicate_deliveries": (reviews.duplicate_deliveries, reviews.DUPLICATE_DELIVERIES_SQL),
    "dedup_reviews": (reviews.dedup_reviews, reviews.DEDUP_REVIEWS_SQL),
    "late_reviews": (reviews.late_reviews, reviews.LATE_REVIEWS_SQL),
    "top_users_per_business": (reviews.top_users_per_business, reviews.TOP_USERS_PER_BUSINESS_SQL),
    "top_businesses_per_user": (reviews.top_businesses_per_user, reviews.TOP_BUSINESSES_PER_USER_SQL),
    "load_stopwords": (text.load_stopwords, text.LOAD_STOPWORDS_SQL),
    "business_categories": (categories.business_categories, categories.BUSINESS_CATEGORIES_SQL),
    "category_ratings": (categories.category_ratings, categories.CATEGORY_RATINGS_SQL),
    "category_means": (categories.category_means, categories.CATEGORY_MEANS_SQL),
    "top_categories": (categories.top_categories, categories.TOP_CATEGORIES_SQL),
    "category_pairs": (categories.category_pairs, categories.CATEGORY_PAIRS_SQL),
    "category_year_means": (categories.category_year_means, categories.CATEGORY_YEAR_MEANS_SQL),
    "category_catalog": (categories.category_catalog, categories.CATEGORY_CATALOG_SQL),
    "category_rollup": (categories.category_rollup, categories.CATEGORY_ROLLUP_SQL),
    "city_ratings": (categories.city_ratings, categories.CITY_RATINGS_SQL),
    "orphan_reviews": (business.orphan_reviews, business.ORPHAN_REVIEWS_SQL),
    "unreviewed_businesses": (business.unreviewed_businesses, business.UNREVIEWED_BUSINESSES_SQL),
    "business_listing_conflicts": (business.business_listing_conflicts, business.BUSINESS_LISTING_CONFLICTS_SQL),
    "business_rating_gap": (business.business_rating_gap, business.BUSINESS_RATING_GAP_SQL),
    "middle_char_buckets": (layout.middle_char_buckets, layout.MIDDLE_CHAR_BUCKETS_SQL),
    "partition_sizes_custom": (layout.partition_sizes_custom, layout.PARTITION_SIZES_CUSTOM_SQL),
}


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(norm_value(x) for x in r) for r in out), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, which):
    folder = request.getfixturevalue(which)
    fn, sql = CASES[name]
    got = rows_of(fn(spark, folder))
    want = duck_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want

"""Shortlists, category sets, author summaries and SQL rankings against plain counting."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from revstat.operators import returning
from revstat.operators.categories import distinct_business_categories
from revstat.operators.choices import category_sets, unbeaten_businesses
from revstat.plans import categories, choices, reviews, text
from revstat.sources import tables

from row_compare import rows_of


def test_unbeaten_businesses_keep_equals(spark):
    """b and c are equal in both; d has the best mean; e is beaten only by a longer decimal."""
    counts = {"a": (4, 9), "b": (3, 10), "c": (3, 10), "d": (5, 1), "e": (4, 3), "f": (5, 99)}
    rows = [(f"{b}{i}", b, float(s)) for b, (s, n) in counts.items() for i in range(n)] + [("e9", "e", 3.0), ("x", "g", 0.0)]
    listing = [(None if b == "f" else "S", "C", b, int(b != "f" or i)) for b in "abcdefg" for i in (0, 1)]
    got = unbeaten_businesses(spark.createDataFrame(rows * 2, "review_id string, business_id string, stars double"), spark.createDataFrame(listing, "state string, city string, business_id string, is_open bigint"))
    assert sorted((r.business_id, r.n_ratings, r.mean_stars) for r in got.collect()) == [("a", 9, 4.0), ("b", 10, 3.0), ("c", 10, 3.0), ("d", 1, 5.0), ("f", 99, 5.0)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_category_sets_equal_counting_all_subsets(spark, request, which):
    business = tables.business(spark, request.getfixturevalue(which))
    sets = defaultdict(set)
    for r in distinct_business_categories(business, keep_empty=False).collect():
        sets[r.business_id].add(r.category)
    counts = Counter(c for s in sets.values() for k in range(2, len(s) + 1) for c in combinations(sorted(s), k))
    want = {(",".join(c), len(c), n, n / len(sets)) for c, n in counts.items() if n >= 2 and 200 * n >= len(sets)}
    assert {tuple(r) for r in category_sets(business).collect()} == want and want
    assert category_sets(business.limit(0)).count() == 0


def exact_authors(reviews_, business):
    years = defaultdict(set)
    places = business.select("business_id", "state", "city").distinct()
    for r in reviews_.join(places, "business_id").select("state", "city", F.year("ingested_at").alias("y"), "user_id").distinct().collect():
        years[r.state, r.city, r.y].add(r.user_id)
        years[None, None, r.y].add(r.user_id)
    return years


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_returning_authors_stay_within_their_error(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    years = exact_authors(tables.reviews(spark, folder), tables.business(spark, folder))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in choices.returning_authors_est(spark, folder, str(tmp_path / "s")).collect()}
    assert got.keys() == years.keys()
    for (state, city, year), est in got.items():
        now, before = years[state, city, year], years.get((state, city, year - 1), set())
        exact = [len(now), len(now & before), len(now - before), len(before - now)]
        allowed = [max(2, 0.05 * len(now))] + 3 * [max(2, 0.05 * len(now | before))]
        assert all(abs(a - b) <= e and a >= 0 for a, b, e in zip(est, exact, allowed))


def test_summaries_grow_by_new_months_only(spark, tmp_path):
    """The second run reads no earlier month, and large sets stay within 5%."""
    rows = spark.range(300_000).selectExpr("'a' business_id", "cast(id % 100000 + if(id < 200000, 0, 50000) as string) user_id", "timestamp_seconds(1577836800 + 15552000 * (id div 100000)) ingested_at")
    listing = spark.createDataFrame([("a", "S", "C")], "business_id string, state string, city string")
    path = str(tmp_path / "s")
    for part in (rows.where("ingested_at < '2020-12-01'"), rows.where("ingested_at >= '2020-12-01'")):
        returning.add_reviews(part, listing, path)
    stored = returning.summaries(spark, path)
    sizes = stored.agg(F.max(F.length("authors")), F.sum(F.theta_sketch_estimate("authors"))).first()
    assert sizes[0] < 140_000 and abs(sizes[1] - 300_000) < 15_000
    est = {r.year: r for r in returning.returning_authors(stored).where("city is not null").collect()}
    exact = {y: n for y, n in ((r[0], r[1]) for r in rows.groupBy(F.year("ingested_at")).agg(F.count_distinct("user_id")).collect())}
    assert all(abs(est[y].n_authors_est - n) <= 0.05 * n for y, n in exact.items())


def test_rankings_in_sql_equal_the_queries(spark, sf001):
    """Any argument works, and a ranking can be filtered and joined."""
    everything = choices.rankings_in_sql(spark, sf001).collect()
    want = [categories.top_categories(spark, sf001, 10), reviews.top_reviewers(spark, sf001, 10), text.top_words(spark, sf001, 10), reviews.popular_businesses(spark, sf001, 1000)]
    assert len(everything) == sum(x.count() for x in want) and {r.ranking for r in everything if r.rank is None} <= {"popular_businesses"}
    assert rows_of(spark.sql("SELECT * FROM top_categories(7)")) == rows_of(categories.top_categories(spark, sf001, 7))
    assert rows_of(spark.sql("SELECT * FROM top_words(30)")) == rows_of(text.top_words(spark, sf001, 30))
    assert rows_of(spark.sql("SELECT * FROM top_reviewers(0)")) == []
    assert rows_of(spark.sql("SELECT * FROM popular_businesses(20)")) == rows_of(reviews.popular_businesses(spark, sf001, 20))
    assert "TakeOrderedAndProject(limit=7" in spark.sql("SELECT * FROM top_categories(7)")._jdf.queryExecution().toString()
    tables.business(spark, sf001).createOrReplaceTempView("listing")
    joined = spark.sql("SELECT DISTINCT p.business_id FROM popular_businesses(20) p JOIN listing USING (business_id) WHERE p.n_reviews < 100")
    assert 0 < joined.count() < spark.sql("SELECT * FROM popular_businesses(20)").count()

"""Hand-checked results on a nine-review fixture built in the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from revstat.operators import categories as cops
from revstat.operators import layout as lops
from revstat.operators import reports
from revstat.operators.counting import popular_businesses
from revstat.operators.words import load_stopwords, word_counts

REVIEWS = [
    ("r1", "u1", "b1a", 4.0, "2018-01-05", "Great food, great staff!"),
    ("r2", "u1", "b1a", 4.0, "2018-06-30", "Don't miss the café."),
    ("r3", "u2", "b1a", 4.0, "2017-12-31", "5 stars: the food"),
    ("r4", "u2", "b1a", 5.0, "2018-12-31", "FOOD\nwas good"),
    ("r5", "u3", "b2a", 4.0, "2019-01-01", "good-ish"),
    ("r6", "u3", "b2a", 4.0, "2016-03-02", ""),
    ("r7", "u1", "b2a", 5.0, "2018-07-04", "123"),
    ("r8", "u4", "b3a", 1.0, "2018-02-11", "(slow) staff"),
    ("r9", "u5", "b9a", 2.0, "2015-08-09", "the end"),
]
BUSINESS = [("b1a", "Cafes, Bakery"), ("b2a", " Pizza "), ("b3a", None), ("b4a", "Gym")]
STOP_LINES = ["the", "was", "t ", "Good"]


def frames(spark):
    r = spark.createDataFrame(
        REVIEWS, "review_id string, user_id string, business_id string, stars double, date string, text string"
    )
    b = spark.createDataFrame(BUSINESS, "business_id string, categories string")
    s = load_stopwords(spark.createDataFrame([(w,) for w in STOP_LINES], "word string"))
    return r, b, s


def test_profile_report(spark, tmp_path):
    r, _, s = frames(spark)
    prof = reports.review_profile(r, s, "2018", 2, 4)
    doc = json.loads(reports.profile_json(prof).collect()[0][0])
    assert doc == {"A": 9, "B": 5, "C": 5, "D": [["u1", 3], ["u2", 2]], "E": ["food", "good", "great", "staff"]}


def test_word_counts(spark):
    r, _, s = frames(spark)
    got = dict(word_counts(r, s).collect())
    assert got == {"food": 3, "good": 2, "great": 2, "staff": 2, "café": 1, "don": 1, "end": 1,
                   "ish": 1, "miss": 1, "slow": 1, "stars": 1}
    got_empty = dict(word_counts(r, s, keep_empty=True).collect())
    assert got_empty == dict(got, **{"": 3})


def test_category_rankings(spark):
    r, b, _ = frames(spark)
    exact = cops.top_categories(r, b, 3, "exact")
    assert json.loads(reports.ranking_json(exact).collect()[0][0]) == {
        "result": [["Pizza", 4.3], ["Bakery", 4.2], ["Cafes", 4.2]]
    }
    rounded = cops.top_categories(r, b, 3, "rounded")
    assert json.loads(reports.ranking_json(rounded).collect()[0][0]) == {
        "result": [["Bakery", 4.3], ["Cafes", 4.3], ["Pizza", 4.3]]
    }
    assert cops.top_categories(r, b, 0).count() == 0
    assert cops.top_categories(r, b, 99).count() == 3


def test_category_means_match_row_level_join(spark):
    r, b, _ = frames(spark)
    b2 = b.unionByName(spark.createDataFrame([("b1a", "Cafes, Cafes,")], "business_id string, categories string"))
    fast = {row.category: (row.n_ratings, row.mean_stars) for row in cops.category_means(r, b2).collect()}
    slow = (
        cops.category_ratings(r, b2).groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("m")).collect()
    )
    assert fast == {row.category: (row.n, row.m) for row in slow}


def test_layout_report(spark):
    r, _, _ = frames(spark)
    placed = lops.place_by_bucket(r.select("business_id"), 5)
    sizes = lops.partition_sizes(placed, 5)
    report = reports.layout_report(F.lit(5), sizes, popular_businesses(placed, 3))
    doc = json.loads(reports.layout_json(report).collect()[0][0])
    assert doc == {"n_partitions": 5, "n_items": [1, 0, 3, 0, 5], "result": [["b1a", 4]]}
    computed = [row.n_items for row in lops.bucket_sizes(r, 5).orderBy("partition_id").collect()]
    assert computed == [1, 0, 3, 0, 5]


def test_empty_reviews_profile(spark):
    r, _, s = frames(spark)
    empty = r.limit(0)
    doc = json.loads(reports.profile_json(reports.review_profile(empty, s, "2018", 10, 10)).collect()[0][0])
    assert doc == {"A": 0, "B": 0, "C": 0, "D": [], "E": []}

"""Business guides and fitted models on small rows with results worked out by hand."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from revstat.operators import guides
from revstat.plans import guides as plans


def test_distinctive_words(spark):
    rows = [("1", "a", "pizza pizza good"), ("1", "a", "pizza pizza good"), ("2", "b", "Good tea, the"), ("3", None, None)]
    stop = spark.createDataFrame([("the",)], "word string")
    got = guides.distinctive_words(spark.createDataFrame(rows, "review_id string, business_id string, text string"), stop, 5)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, "pizza", 2, 1, round(2 * math.log(2), 6)), ("b", 1, "tea", 1, 1, round(math.log(2), 6))]


def test_merged_reviews_and_city_guide(spark):
    stored = spark.createDataFrame([("1", "a", 5.0, 1), ("1", "a", 5.0, 1), ("2", "b", 4.0, 1)], "review_id string, business_id string, stars double, seen int")
    parsed = spark.createDataFrame([(7, "2", "b", 1.0), (9, "2", "b", 2.0), (8, "3", "a", 9.0)], "line_id bigint, review_id string, business_id string, stars double")
    merged = guides.merge_reviews(stored, parsed)
    assert sorted((r.review_id, r.stars) for r in merged.collect()) == [("1", 5.0), ("2", 2.0), ("3", 9.0)]
    listing = spark.createDataFrame([("a", None, "X", 1), ("b", None, "X", 1), ("b", "S", "Y", 0), ("c", "S", "Y", 1)], "business_id string, state string, city string, is_open bigint")
    # The mean of both valid ratings is 3.5: (5 + 70) / 21 and (2 + 70) / 21.
    got = [tuple(r) for r in guides.city_guide(merged, listing).orderBy("rank").collect()]
    assert got == [(None, "X", 1, "a", 1, 5.0, 3.571429), (None, "X", 2, "b", 1, 2.0, 3.428571)]


def test_city_guide_job_is_the_same_twice(spark, odd, tmp_path):
    runs = [sorted(map(repr, plans.city_guide_job(spark, odd, target=str(tmp_path / "guide")).collect())) for _ in range(2)]
    assert runs[0] and runs[0] == runs[1]

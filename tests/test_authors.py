"""Author queries on hand-written rows, with copies, undated rows and both date forms."""

from __future__ import annotations

import datetime as dt

import pytest

from revstat.operators import authors


@pytest.fixture
def written(spark):
    rows = [
        ("a", "x", "2018-05-01 10:00:00"), ("a", "x", "2018-05-01 10:00:00"), ("b", "x", "05/03/2018"), ("c", "x", "2020-01-01"),
        ("d", "y", "2018-12-31T00:00:00Z"), ("e", "z", "201"), ("f", "z", None), ("g", "y", "13/45/2018"),
    ]
    return spark.createDataFrame(rows, "review_id string, user_id string, date string")


def test_tenure(written):
    day = dt.date
    assert {tuple(r) for r in authors.reviewer_tenure(written).collect()} == {
        ("x", 3, day(2018, 5, 1), day(2020, 1, 1), 610, 2, 1.5), ("y", 1, day(2018, 12, 31), day(2018, 12, 31), 0, 1, 1.0), ("z", 0, None, None, None, 0, None)
    }


def test_cohorts(written):
    assert {tuple(r) for r in authors.reviewer_cohorts(written).collect()} == {(2018, 2018, 2, 2, 3, 1.0), (2018, 2020, 2, 1, 1, 0.5)}

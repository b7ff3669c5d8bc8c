"""Language statistics, checks on reviews and listings, and the balanced layout against plain Python."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict

import pytest

from revstat.operators import audits
from revstat.operators.layout import place_evenly
from revstat.plans import comparisons, layout
from revstat.sources import tables
from revstat.sources.sinks import read_report, read_table

from row_compare import rows_of


def letters(text: str) -> list[str]:
    return "".join(c if unicodedata.category(c)[0] == "L" else " " for c in text or "").lower().split()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_words_per_language(spark, request, which):
    folder = request.getfixturevalue(which)
    uses, stars, totals = Counter(), defaultdict(list), Counter()
    for r in tables.table(spark, folder, "edition_reviews").collect():
        tag = (r.language or "").strip().replace("_", "-").split("-")[0].lower()
        found = letters(r.text) if tag else []
        uses.update((tag, w) for w in found)
        totals[tag] += len(found)
        for w in set(found):
            stars[tag, w].append(r.stars)
    want = []
    for (tag, w), n in uses.items():
        rated = [s for s in stars[tag, w] if s is not None]
        want.append((tag, w, n, len(stars[tag, w]), round(n / totals[tag], 9), round(sum(rated) / len(rated), 9) if rated else None))
    assert rows_of(comparisons.words_per_language(spark, folder)) == sorted(want, key=repr)


def test_suspicious_reviews(spark):
    """The copied text and the rush are made up for this test."""
    rows = [(str(i), f"u{i}", "a", "2020-01-01 10:00:00", f"text {chr(97 + i)}") for i in range(4)] + [(str(i), "u9", "a", f"2020-02-{i:02d}", f"text {chr(97 + i)}") for i in range(4, 10)]
    rows += [("20", "v", "b", None, "Lovely Place!"), ("21", "w", "b", "2020-01-01", "lovely place"), ("22", "w", "b", "2020-01-02", "other"), ("23", "x", "b", "", "mine mine"), ("24", "x", "b", "", "Mine mine.")]
    reviews = spark.createDataFrame(rows * 2, "review_id string, user_id string, business_id string, date string, text string")
    got = {r.review_id: (r.copied, r.one_off, r.rushed) for r in audits.suspicious_reviews(reviews).collect()}
    assert got == {str(i): (False, True, True) for i in range(4)} | {"20": (True, True, False)}


def test_listing_changes(spark, tmp_path):
    shape = "business_id string, name string, city string, state string, stars double, is_open bigint, categories string"
    old = [("a", "A", "C", "S", 4.0, 1, "x, y"), ("a", "A", "D", "S", 4.0, 1, "y"), ("b", "B", "C", "S", 1.0, 1, None), ("c", "C", "C", "S", 1.0, 1, "x,,x"), ("c", "C", "C", "S", 1.0, 1, "x")]
    new = [(1, "a", "old", "C", "S", 4.0, 1, "x"), (2, "a", "A", "C", "S", 4.5, 1, "y,z"), (3, "d", "D", None, "S", 1.0, 1, ""), (4, "c", "C", "C", "S", 1.0, 1, " x ,")]
    got = audits.listing_changes(spark.createDataFrame(old, shape), spark.createDataFrame(new, "line_id bigint, " + shape))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a", "city", "D", "removed"), ("a", "stars", "4.0", "removed"), ("a", "stars", "4.5", "added"), ("a", "category", "x", "removed"), ("a", "category", "z", "added"),
        ("b", "listing", None, "removed"), ("d", "listing", None, "added")], key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_balanced_layout(spark, request, which, tmp_path):
    folder, target = request.getfixturevalue(which), str(tmp_path / "layout")
    rows = tables.reviews(spark, folder)
    got = layout.balanced_layout_job(spark, folder, threshold=50, target=target).collect()
    parts, businesses, spread = Counter(), Counter(), Counter()
    for r in got:
        parts[r.partition_id] += r.n_reviews
        businesses[r.business_id] += r.n_reviews
        spread[r.business_id] += 1
    fair = sum(parts.values()) / 30
    assert max(parts.values()) <= 1.05 * fair + 1 and set(parts) <= set(range(30))
    assert businesses == {r.business_id: r["count"] for r in rows.groupBy("business_id").count().collect()}
    assert all(spread[b] <= n / fair + 2 for b, n in businesses.items())
    assert rows_of(read_table(spark, f"{target}/reviews").select(rows.columns)) == rows_of(rows)
    report = json.loads(read_report(spark, f"{target}/report").first()[0])
    assert report["n_partitions"] == 30 and report["n_items"] == [parts[i] for i in range(30)]
    assert dict(report["result"]) == {b: n for b, n in businesses.items() if n > 50}


def test_layout_of_nothing(spark):
    assert place_evenly(spark.createDataFrame([], "business_id string, review_id string")).count() == 0

"""Column expressions against Python's own string and rounding rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revstat.functions import (
    iso_day,
    middle_char_bucket,
    normalize_text,
    round_half_even_exact,
    round_half_up,
    split_categories,
    strip_ws,
    words,
    words_keep_empty,
    year_prefix,
)


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def py_normalize(t):
    return "".join(c if c.isalpha() else " " for c in t).lower()


TEXTS = [
    "Don't STOP_2nite!",
    "İzmir",
    "a\U0001d49cb",
    "ΟΔΟΣ ΟΔΟΣ.",
    "Café au lait",
    "tab\tnew\nline  nbsp zero​width",
    "emoji 😀 here",
    "",
    "123 ... !!!",
    "<b>HTML</b> fragment",
]


def test_normalize_matches_python(spark):
    got = _one(spark, normalize_text, TEXTS)
    assert got == [py_normalize(t) for t in TEXTS]


def test_words_split_on_runs_of_spaces(spark):
    got = _one(spark, words, TEXTS + [None])
    want = [[w for w in py_normalize(t).split(" ") if w] for t in TEXTS] + [None]
    assert got == want
    assert got[0] == ["don", "t", "stop", "nite"]
    assert got[1] == ["i̇zmir"]
    assert got[2] == ["a\U0001d49cb"]


def test_words_keep_empty_leading_piece(spark):
    vals = ["", "5 stars: the food", "123", "good-ish", "(slow) staff", None]
    got = _one(spark, words_keep_empty, vals)
    assert got == [[""], ["", "stars", "the", "food"], [], ["good", "ish"], ["", "slow", "staff"], None]


def test_strip_matches_python(spark):
    vals = ["\ta ", " Pizza　", " \x1c x \x1f", "", "   ", "in ner"]
    assert _one(spark, strip_ws, vals) == [v.strip() for v in vals]


def test_split_categories(spark):
    vals = ["a,b,,", "", "a, a", "\ta ", "a, ,", ",,,", " Cafes, Bakery ", None]
    got = _one(spark, lambda c: split_categories(c), vals)
    assert got == [["a", "b", "", ""], [""], ["a", "a"], ["a"], ["a", "", ""], ["", "", "", ""], ["Cafes", "Bakery"], None]
    got2 = _one(spark, lambda c: split_categories(c, drop_trailing=True), vals)
    assert got2 == [["a", "b"], [""], ["a", "a"], ["a"], ["a", ""], [], ["Cafes", "Bakery"], None]


def test_rounding_rules(spark):
    vals = [4.05, 4.25, 4.35, 4.45, 13 / 3, 2.675, 1.0, 5.0]
    even = _one(spark, round_half_even_exact, vals, "double")
    assert even == [round(v, 1) for v in vals]
    assert even[:4] == [4.0, 4.2, 4.3, 4.5]
    up = _one(spark, round_half_up, vals[:4], "double")
    assert up == [4.1, 4.3, 4.4, 4.5]


def test_rounding_matches_python_on_many_means(spark):
    rng = random.Random(7)
    vals = []
    for _ in range(20000):
        n = rng.randint(1, 400)
        s = sum(rng.randint(1, 5) for _ in range(min(n, 3))) + rng.randint(n, 5 * n)
        vals.append(s / (n + 3))
    got = _one(spark, round_half_even_exact, vals, "double")
    assert got == [round(v, 1) for v in vals]


def test_middle_char_bucket(spark):
    vals = ["abcd", "b1a", "b2a", "b3a", "b9a", "", None]
    assert _one(spark, middle_char_bucket, vals) == [311, 154, 157, 160, 179, 0, None]


def test_year_prefix_and_day(spark):
    vals = ["2018-03-01", "201", "", "03/01/2018", "2019-02-30 10:00:00", "2018-03-01T10:00:00Z", None]
    assert _one(spark, year_prefix, vals) == ["2018", "201", "", "03/0", "2019", "2018", None]
    days = _one(spark, iso_day, vals)
    assert [d.isoformat() if d else None for d in days] == ["2018-03-01", None, None, None, None, "2018-03-01", None]

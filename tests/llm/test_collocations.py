"""Collocations against counting every phrase of small made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revstat.llm.collocations import association, collocations, group_prefixes


def count_all(rows, least: int, inside: int, k: int) -> set:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + d]) for d in (1, 2, 3) for i in range(len(words) - d + 1))
    out = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= inside * a for q, b in phrases.items()):
                continue
            score, cut = min((10**6 * a * a // (f[p[:i]] * f[p[i:]]), i) for i in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:k], 1):
            out.add((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("budget", [50, 2_000_000])
def test_collocations_equal_counting_all(spark, budget):
    """Small budgets divide frequent first words among groups."""
    rng = np.random.default_rng(8)
    words = np.array(["the", "The", "of", "New", "York", "city", "é", "\U0001f600", "a\u00a0b", "don't", "x"])
    ends = np.array([" ", " ", " ", " ", "\t ", ". ", ",", "\n", "\x0b"])
    texts = ["".join(w + e for w, e in zip(rng.choice(words, 40), rng.choice(ends, 40))) for _ in range(60)]
    rows = [("en" if i % 3 else None, t) for i, t in enumerate(texts)] + [("en", "new york city " * 50)] * 3 + [("de", None), ("", "."), ("und", "of of of")]
    docs = spark.createDataFrame([(*r, 0, "s") for r in rows], "lang string, text string, n bigint, phrase string")
    got = collocations(docs, least=4, k=40, budget=budget)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert set(map(tuple, got.collect())) == count_all(rows, 4, 50, 40)
    assert collocations(docs.limit(0)).count() == 0


def test_a_long_text_without_punctuation(spark):
    """The text is taken apart in several slices, and no phrase is lost between them."""
    text = "ab cd ef " * 700_000
    got = collocations(spark.createDataFrame([("en", text)], "lang string, text string")).collect()
    assert sorted((r.phrase, r.a) for r in got) == [("ab cd ef", 700_000), ("cd ef ab", 699_999), ("ef ab cd", 699_999)]


def test_association_is_exact_beyond_64_bits(spark):
    counts = [(10**14 - 1, 10**14 + 7, 10**14 + 9), (10, 10, 10), (3, 7, 11)]
    got = spark.createDataFrame(counts, "a bigint, l bigint, r bigint").select(association(F.col("a"), F.col("l"), F.col("r"))).collect()
    assert [r[0] for r in got] == [10**6 * a * a // (left * right) for a, left, right in counts]


def test_prefix_groups_stay_within_the_budget():
    sizes = np.array([5, 0, 4, 3, 25, 1, 9, 1])
    first, parts = group_prefixes(sizes, 10)
    assert parts.tolist() == [1, 1, 1, 1, 3, 1, 1, 1]
    load = Counter()
    for i in np.flatnonzero(sizes):
        for j in range(parts[i]):
            load[first[i] + j] += sizes[i] / parts[i]
    assert max(load.values()) <= 10

"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random

import pytest

from revstat.llm.periodic_runs import find_runs, periodic_runs
from revstat.llm.queries import run_summary


def all_runs(words: list, exponent: int, shortest: int) -> list:
    """Every longest stretch that a shift by p leaves the same, if no smaller p does."""
    found, covered = [], {}
    for p in range(1, len(words) // exponent + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(shortest, exponent * p) and not any(s <= i and j + p <= e and p % q == 0 for (s, q), e in covered.items()):
                found.append((i, j + p - i, p))
                covered[i, p] = j + p
            i = max(j, i + 1)
    return sorted(found)


@pytest.mark.parametrize("exponent, shortest", [(3, 24), (2, 2), (2, 9)])
def test_runs_equal_trying_all_periods(exponent, shortest):
    draw = random.Random(shortest)
    for _ in range(400):
        kinds, n = draw.choice([1, 2, 3, 6]), draw.randint(0, 90)
        words = [draw.randint(1, kinds) for _ in range(n)]
        start, period = draw.randint(0, n), draw.randint(1, 1 + n // 4)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert periodic_runs(words, exponent, shortest) == all_runs(words, exponent, shortest)


def test_runs_of_documents(spark):
    """Loops, nested loops, odd white space, empty texts, repeated ids and a very long loop."""
    inner = ("a " * 30 + "b\x0b ") * 4
    rows = [(1, "x y " * 12, 0), (1, "x\ty\n" * 12, 0), (2, inner, 0), (3, None, 0), (4, "", 0), (None, " one two ", 0), (5, "start " + "p q r s t " * 40_000 + "end", 0)]
    got = sorted(map(tuple, find_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs int")).collect()), key=str)
    runs = {r[0]: ([tuple(x) for x in r[2]], r[3]) for r in got}
    assert len(got) == 7 and runs[1] == ([(0, 24, 2)], "x y") and runs[3] == runs[4] == ([], "") and runs[None] == ([], "one two")
    assert runs[2] == (sorted([(31 * i, 30, 1) for i in range(4)] + [(0, 124, 31)]), "a b")
    assert runs[5] == ([(1, 200_000, 5)], "start p q r s t end")
    assert find_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_summary_names_the_run_with_most_periods(spark):
    rows = [(1, "a b c " * 9 + "x " * 27 + "y " * 27), (2, "nothing repeats here")]
    got = {r.doc_id: tuple(r)[1:6] for r in run_summary(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (3, 27, 27, 1, 27000), 2: (0, None, None, None, None)}

"""Periodic runs of words, found with a suffix automaton and link-cut access."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", _RUNS), ("collapsed", pa.large_string())])


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of all states, and the state of each prefix.  State 1 is the root."""
    moves, link, length = [{}, {}], [0, 0], [0, 0]
    prefixes, last = [], 1
    for word in words:
        state = len(link)
        moves.append({})
        link.append(1)
        length.append(length[last] + 1)
        at = last
        while at and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at:
            target = moves[at][word]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(link)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[state] = copy
                while at and moves[at].get(word) == target:
                    moves[at][word] = copy
                    at = link[at]
        prefixes.append(state)
        last = state
    return link, length, prefixes


class LastEnds:
    """The suffix-link tree with the last end of every state's words.

    States with the same last end form paths towards the root.  Each path is a
    splay tree in order of length, and the top of that tree holds the end.
    """

    def __init__(self, link: list[int], length: list[int]):
        self.up, self.length = list(link), length
        self.shorter, self.longer = [0] * len(link), [0] * len(link)
        self.end = [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, shorter, longer = self.up, self.shorter, self.longer
        p = up[x]
        g = up[p]
        if shorter[p] == x:
            inner = shorter[p] = longer[x]
            longer[x] = p
        else:
            inner = longer[p] = shorter[x]
            shorter[x] = p
        if inner:
            up[inner] = p
        up[p], up[x] = x, g
        if shorter[g] == p:
            shorter[g] = x
        elif longer[g] == p:
            longer[g] = x
        else:
            self.end[x] = self.end[p]

    def splay(self, x: int) -> None:
        """Bring a state to the top of its path's tree."""
        up, shorter, longer = self.up, self.shorter, self.longer
        while True:
            p = up[x]
            if not p or (shorter[p] != x and longer[p] != x):
                return
            g = up[p]
            if g and (shorter[g] == p or longer[g] == p):
                self._rotate(p if (shorter[g] == p) == (shorter[p] == x) else x)
            self._rotate(x)

    def access(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Give the whole path from ``state`` to the root the last end ``end``.

        Yields each earlier end on the path with the length of the longest
        suffix that had it.
        """
        below, x = 0, state
        while x:
            self.splay(x)
            before = self.end[x]
            if before >= 0:
                yield before, self.length[x]
            rest = self.longer[x]
            if rest:
                self.end[rest] = before
            self.longer[x] = below
            below, x = x, self.up[x]
        self.end[below] = end
        self.splay(state)


def squares_to_runs(words: list) -> dict[tuple[int, int], int]:
    """The end (exclusive) of every maximal run of at least two periods, by (start, smallest period).

    When a word is appended, a suffix of length m that last ended d words
    earlier closes a square if d <= m.  Of all suffixes of a square's length,
    the last end is exactly one period back, so every word of a run from its
    second period on reports the run with its true start.
    """
    link, length, prefixes = suffix_automaton(words)
    ends, runs = LastEnds(link, length), {}
    for i, state in enumerate(prefixes):
        for before, m in ends.access(state, i):
            period = i - before
            if period <= m:
                runs[i - m - period + 1, period] = i + 1
    return runs


def repeated_stretches(marks: np.ndarray, size: int, exponent: int, shortest: int) -> Iterator[tuple[int, int]]:
    """Stretches of words that may hold a run, as (start, end).

    ``marks`` are hashes of the words.  A run of at least ``shortest`` words
    and ``exponent`` periods consists of windows of ``size`` words that recur
    one period away, at most an ``exponent``-th of the run.
    """
    n, width = len(marks), 1
    if n < shortest:
        return
    with np.errstate(over="ignore"):
        while width < size:
            marks = marks[:-width] * np.int64(0x5851F42D4C957F2D) + marks[width:]
            marks ^= marks >> 29
            width *= 2
    order = np.argsort(marks, kind="stable")
    near = (marks[order[1:]] == marks[order[:-1]]) & (order[1:] - order[:-1] <= n // exponent)
    if not near.any():
        return
    gaps = np.full(len(marks), n)
    gap = (order[1:] - order[:-1])[near]
    np.minimum.at(gaps, order[1:][near], gap)
    np.minimum.at(gaps, order[:-1][near], gap)
    at = np.flatnonzero(gaps < n)
    first = np.flatnonzero(np.r_[True, at[1:] > at[:-1] + width])
    for i, j in zip(first, np.r_[first[1:], len(at)]):
        start, end = int(at[i]), int(at[j - 1]) + width
        if end - start >= max(shortest, exponent * int(gaps[at[i:j]].min())):
            yield start, end


def periodic_runs(words: list, exponent: int = 3, shortest: int = 24) -> list[tuple[int, int, int]]:
    """Maximal runs (start, length, smallest period) of at least ``shortest`` words and ``exponent`` periods, in order."""
    least = shortest - shortest // exponent
    size = 1 << (least.bit_length() - 1)
    found = []
    for start, end in repeated_stretches(np.fromiter(map(hash, words), np.int64, len(words)), size, exponent, shortest):
        for (i, period), stop in squares_to_runs(words[start:end]).items():
            if stop - i >= max(shortest, exponent * period):
                found.append((start + i, stop - i, period))
    return sorted(found)


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that only repeat a run's first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def find_runs(docs: DataFrame, exponent: int = 3, shortest: int = 24) -> DataFrame:
    """Find stretches of text that repeat themselves, such as looping output.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are left
    aside.  Words are the runs between ASCII white space, numbered from 0.  A
    run is a longest stretch with one smallest period, of at least ``shortest``
    words and ``exponent`` (2 or more) periods.  Returns one row per input row:
    ``doc_id, n_words, runs`` (start, length and period, by start and then
    period) and ``collapsed``, the text with one period left of each run, its
    words joined by single spaces.  Null and empty texts have no words; repeated
    ids and texts are judged row by row.
    """
    if exponent < 2 or shortest < 2:
        raise ValueError("a run has two periods and two words at least")

    def scan(batches):
        for batch in batches:
            sizes, runs, texts = [], [], []
            for text in batch.column(1):
                # bytes.split() splits exactly at ASCII white space.
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                found = periodic_runs(words, exponent, shortest)
                sizes.append(len(words))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(collapse(words, found) if found else words))
            texts = pa.array(texts, pa.large_binary()).cast(pa.large_string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, _RUNS), texts], schema=_OUT)

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    return rows.mapInArrow(scan, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed string")

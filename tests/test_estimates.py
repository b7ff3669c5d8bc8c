"""Approximate queries against exact answers computed in the test."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
import pytest
from revstat.plans import graphs, reviews as rplans
from revstat.sources import tables


def _reviews_pd(spark, folder):
    return tables.reviews(spark, folder).toPandas()


def test_sample_size_and_rows(spark, sf001):
    full = rplans.dedup_reviews(spark, sf001)
    n = full.count()
    sample = rplans.review_sample(spark, sf001)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sample.select("review_id").distinct().count() == k
    full_rows = set(tuple(r) for r in full.collect())
    assert all(tuple(r) in full_rows for r in sample.collect())


def _word_sets(spark, folder):
    from revstat.plans.text import normalized_text
    out = {}
    for rid, norm in normalized_text(spark, folder).collect():
        if norm is None:
            continue
        s = set(w for w in norm.split(" ") if w)
        if len(s) >= 5:
            out[rid] = s
    return out


def test_components_against_union_find(spark, odd):
    df = _reviews_pd(spark, odd)[["user_id", "business_id"]].drop_duplicates()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, b in df.itertuples(index=False):
        parent[find(("user", u))] = find(("business", b))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        label = min(n[1] for n in nodes if n[0] == "business")
        for n in nodes:
            want[n] = label
    got = {(r.node_type, r.node_id): r.component_id for r in graphs.review_graph_components(spark, odd).collect()}
    assert got == want


def test_similar_businesses_against_counting(spark, sf001):
    df = _reviews_pd(spark, sf001)[["user_id", "business_id"]].drop_duplicates()
    by_user = df.groupby("user_id").business_id.apply(sorted)
    shared = Counter()
    for bs in by_user:
        if len(bs) > 200:
            continue
        for a, b in combinations(bs, 2):
            shared[(a, b)] += 1
            shared[(b, a)] += 1
    per = defaultdict(list)
    for (a, b), n in shared.items():
        if n >= 2:
            per[a].append((-n, b))
    want = set()
    for a, lst in per.items():
        for rank, (negn, b) in enumerate(sorted(lst)[:5], 1):
            want.add((a, rank, b, -negn))
    got = set(tuple(r) for r in graphs.similar_businesses(spark, sf001).collect())
    assert got == want

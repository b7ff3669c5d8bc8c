"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10_000, n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows], SCHEMA)


def test_near_duplicate_stage_links_from_80_percent(spark):
    """Cutting the end leaves 81% and 78% of the shingles."""
    rows = []
    for i in range(20):
        base = words(i, 204)
        rows += [(4 * i, " ".join(base)), (4 * i + 1, " ".join(base[:166]))]
        other = words(100 + i, 204)
        rows += [(4 * i + 2, " ".join(other)), (4 * i + 3, " ".join(other[:160]))]
    kept = {r.doc_id for r in corpus_pipeline.distinct_contents(spark, frame(spark, rows), "").collect()}
    assert kept == {i for i, _ in rows if i % 4 != 1}


def test_duplicate_stages_keep_one_row_of_each_group(spark):
    """Ids are repeated, missing, or shared by two texts."""
    a, b, c, d, e = (" ".join(words(i, 60)) for i in range(5))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (3, c), (4, d), (5, d), (5, e)]
    for stage in (corpus_pipeline.distinct_texts, corpus_pipeline.distinct_contents):
        got = [(r.doc_id, r.text) for r in stage(spark, frame(spark, rows), "").collect()]
        assert sorted(got, key=str) == sorted([(1, a), (None, b), (3, c), (4, d), (5, e)], key=str)


def test_language_stage_drops_rows_without_id(spark):
    docs = frame(spark, [(i, " ".join(["the house and the garden with many old trees"] * 3)) for i in range(20)] + [(None, "12 34"), (7, "56 78")])
    got = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in got.collect()) == list(range(20)) and got.drop("row_key").columns == docs.columns


CLASHING = ("row_key", "row", "group", "target", "whole", "source_size", "place", "copies", "id", "document")


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    """Documents bring columns that stages use themselves, missing ids, and repeated rows; an empty table passes too."""
    text = [" ".join(["the house and the garden with many old trees", *words(i, 30)]) for i in range(21)]
    rows = [(None if i % 4 == 0 else i, text[i % 21], "en", f"s{i % 2}", 0) + ("x",) * len(CLASHING) for i in range(40)]
    shape = SCHEMA + "".join(f", {c} string" for c in CLASHING)
    for name, data, left in (("some", rows, 21), ("none", [], 0)):
        docs = spark.createDataFrame(data, shape)
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        for stage, function in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.written(function(spark, docs, ""), "stage")
            assert [c for c in docs.columns if c != "row_key_0"] == shape.replace(",", "").split(" ")[::2]
            if stage != "mix":
                counted = docs.count()
        assert counted == left and {r.target for r in docs.collect()} <= {"x"}
        packed = corpus_pipeline.run(spark, str(tmp_path / name))
        assert (packed.count() > 0) == bool(data)


def test_mix_of_documents_without_ids(spark):
    rows = [(None, " ".join(words(i, 20)), "en", "ab"[i % 2], 0) for i in range(1000)]
    got = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, SCHEMA), "").groupBy("source").count().collect()
    # Shares of 5 and 2 of 1000 documents.
    assert {r.source: abs(r["count"] - {"a": 5000 / 7, "b": 2000 / 7}[r.source]) <= 1 for r in got} == {"a": True, "b": True}

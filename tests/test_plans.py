"""Properties of the plans: consistency between queries and plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from revstat.operators import layout as lops
from revstat.operators.counting import popular_businesses
from revstat.plans import categories, layout, reviews, text
from revstat.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_sizes_sum_to_count(spark, odd):
    sizes = layout.partition_sizes_custom(spark, odd)
    assert sizes.count() == 30
    assert sizes.agg(F.sum("n_items")).collect()[0][0] == reviews.review_count(spark, odd).collect()[0][0]
    total = layout.partition_total_default(spark, odd).collect()[0]
    assert total.n_partitions >= 1 and total.n_items == tables.reviews(spark, odd).count()


def test_popular_is_layout_independent(spark, sf001):
    r = tables.reviews(spark, sf001).select("business_id")
    a = sorted(popular_businesses(r, 10).collect())
    b = sorted(popular_businesses(lops.place_by_bucket(r, 30), 10).collect())
    c = sorted(popular_businesses(r.repartition(7), 10).collect())
    assert a == b == c


def test_top_k_is_prefix(spark, sf001):
    k10 = [tuple(r) for r in text.top_words(spark, sf001, 10).orderBy("rank").collect()]
    k11 = [tuple(r) for r in text.top_words(spark, sf001, 11).orderBy("rank").collect()]
    assert k11[:10] == k10


def test_no_python_udfs_and_topk_operator(spark, sf001):
    for df in (
        categories.top_categories(spark, sf001),
        text.word_counts(spark, sf001),
        reviews.top_reviewers(spark, sf001),
        categories.category_rollup(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in _plan(reviews.top_reviewers(spark, sf001))


def test_year_filter_reaches_scan(spark, sf001):
    plan = reviews.review_count_in_year(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<date:string>" in plan


def test_business_refresh_is_idempotent(spark, odd, tmp_path):
    from revstat.operators.business import business_refresh
    from revstat.plans.business import business_refresh_upsert
    from revstat.sources.lines import parse_business_lines

    merged = business_refresh_upsert(spark, odd, target=str(tmp_path / "m1"))
    export, _ = parse_business_lines(tables.business_lines(spark, odd))
    again = business_refresh(merged.drop("from_export"), export)
    key = lambda r: tuple("" if x is None else str(x) for x in r)
    assert sorted(merged.collect(), key=key) == sorted(again.collect(), key=key)
    exported = export.select("business_id").distinct().count()
    assert merged.where("from_export").count() == exported
    assert merged.where("from_export").select("business_id").distinct().count() == exported


def test_partition_report_document(spark, sf001, tmp_path):
    import json

    from revstat.sources.sinks import read_report

    saved = layout.partition_report(spark, sf001, threshold=35, target=str(tmp_path / "rep"))
    doc = json.loads(read_report(spark, str(tmp_path / "rep" / "report")).collect()[0][0])
    row = saved.collect()[0]
    assert doc["n_partitions"] == 30 and len(doc["n_items"]) == 30
    assert doc["n_items"] == list(row.n_items)
    assert doc["n_items"] == [r.n_items for r in layout.partition_sizes_custom(spark, sf001).orderBy("partition_id").collect()]
    assert doc["result"] == [[r.business_id, r.n_reviews] for r in row.result]
    want = sorted(tuple(r) for r in reviews.popular_businesses(spark, sf001, 35).collect())
    assert [tuple(p) for p in doc["result"]] == want

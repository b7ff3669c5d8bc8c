"""Rules that data arriving late, twice or malformed must not break."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revstat.operators import business as bops
from revstat.operators import counting
from revstat.sources import lines
from revstat.streaming import incremental
from revstat.streaming.sinks import EpochLog


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "review_id string, business_id string, stars double, ingested_at timestamp")


def test_merge_in_any_order_equals_one_run(spark, tmp_path):
    day = lambda m, d: dt.datetime(2020, m, d, 12)
    rows = [("a", "x", 4.0, day(5, 1)), ("b", "x", 2.0, day(5, 20)), ("c", "y", 5.0, day(3, 2)), ("a", "x", 4.0, day(6, 1)), ("d", "y", 1.0, day(6, 2))]
    listed = spark.createDataFrame([("x", "Bars, Food"), ("y", "Food")], "business_id string, categories string")
    whole = incremental.merge_months(spark, _reviews(spark, rows), listed, str(tmp_path / "one"))
    for part in (rows[:1], rows[:2], rows[2:3], rows):  # a month in two halves, then an older month
        parts = incremental.merge_months(spark, _reviews(spark, part), listed, str(tmp_path / "many"))
    want = {("Bars", 2, 6.0), ("Food", 4, 12.0)}
    assert {tuple(r)[:3] for r in whole.collect()} == want
    assert {tuple(r)[:3] for r in parts.collect()} == want


def test_rollup_keeps_each_rows_own_combination(spark):
    listed = spark.createDataFrame(
        [("x", "AZ", "Mesa", "Bars"), ("x", "AZ", "Tempe", "Food")], "business_id string, state string, city string, categories string"
    )
    reviews = spark.createDataFrame([("r", "x")], "review_id string, business_id string")
    got = {tuple(r) for r in bops.category_rollup(reviews, listed).where("level = 3").collect()}
    assert got == {(3, "AZ", "Mesa", "Bars", 1), (3, "AZ", "Tempe", "Food", 1)}


@pytest.mark.parametrize(
    ("line", "reason"),
    [('{"business_id":"b"}', None), ('{"business_id":"b"} x', "not_json"), ('{"business_id":"b"}{"business_id":"c"}', "not_json"),
     ('{"business_id":"b"},{"business_id":"c"}', "not_json"), ('{"business_id":"a","business_id":"b"}', None), ("[1]", "not_object"), ("{", "not_json")],
)
def test_one_json_object_per_line(spark, line, reason):
    checked = lines.with_checks(spark.createDataFrame([(1, "f", line)], "line_id bigint, source_file string, line string"), lines.BUSINESS_ID_RULES)
    assert checked.first().reason == reason
    if reason is None:
        assert lines.business_rows(checked).first().business_id == "b"


def test_arrival_just_after_the_deadline_is_late(spark):
    rows = spark.createDataFrame(
        [("late", "2020-01-01", "2020-01-09 00:00:00.000001"), ("on time", "2020-01-01", "2020-01-09 00:00:00")], "review_id string, date string, t string"
    ).select("review_id", "date", F.col("t").cast("timestamp").alias("ingested_at"))
    assert [r.review_id for r in bops.late_reviews(rows).collect()] == ["late"]


def test_unreadable_batches_are_an_error(spark, tmp_path):
    log = EpochLog(str(tmp_path / "log"))
    assert log.read(spark, "n bigint").count() == 0
    log.write(spark.range(3).toDF("n"), 0)
    log.write(spark.range(2).toDF("n"), 0)
    log.write(spark.range(1).toDF("n"), 1)
    assert sorted(r.n for r in log.rows(spark).collect()) == [0, 0, 1]  # a replayed batch counts once
    for part in (tmp_path / "log" / "epoch=0").rglob("part-*.parquet"):
        part.write_text("damaged for this test")
        part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception):
        log.read(spark, "n bigint").collect()


def test_year_filter_is_pushed_to_the_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([("2018-01-01",), (None,), ("2019-01-01",)], "date string").write.parquet(path)
    counted = counting.review_count_in_year(spark.read.parquet(path), "2018")
    assert "StringStartsWith(date,2018)" in counted._jdf.queryExecution().toString()
    assert counted.first()[0] == 1

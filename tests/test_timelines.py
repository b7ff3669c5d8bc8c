"""Running totals and active spans on small rows with results worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from revstat.functions.text import moment


def test_moments_are_exact_forms_only(spark):
    good = {"2020-02-29": "2020-02-29 00:00:00", "12/31/2019": "2019-12-31 00:00:00", "2020-01-02 03:04:05": "2020-01-02 03:04:05", "2020-01-02T23:59:59Z": "2020-01-02 23:59:59"}
    bad = ["2021-02-29", "2020-01-02 24:00:00", "2020-01-02T03:04:05", "2020-01-02 03:04:05Z", "2020-01-02 03:04", "2020-01-02\n", "12/31/2019 01:00:00", "201", "", None]
    rows = spark.createDataFrame([(x,) for x in [*good, *bad]], "date string").select("date", F.date_format(moment("date"), "yyyy-MM-dd HH:mm:ss").alias("t"))
    assert {r.date: r.t for r in rows.collect()} == good | dict.fromkeys(bad)

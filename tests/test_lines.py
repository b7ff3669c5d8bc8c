"""Raw JSON line rules: usable rows, reject reasons and load summaries."""

from __future__ import annotations

import json

from revstat.sources import lines

# Invented lines made up for the test; they imitate common delivery faults.
GOOD = {"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4, "date": "2018-01-01",
        "text": "café", "useful": 2}
LINES = [
    (1, json.dumps(GOOD)),
    (2, json.dumps(dict(GOOD, review_id="r2", stars="4.5")) + "\r"),
    (3, "{'review_id': 'r3'}"),
    (4, "[" + json.dumps(GOOD) + "]"),
    (5, json.dumps(GOOD)[:30]),
    (6, "   "),
    (7, json.dumps({k: v for k, v in GOOD.items() if k != "text"})),
    (8, json.dumps(dict(GOOD, user_id=None))),
    (9, json.dumps(dict(GOOD, stars="four"))),
    (10, json.dumps(dict(GOOD, business_id=7))),
    (11, json.dumps(dict(GOOD, review_id="r11", source={"app": "x"}, stars=5.0), ensure_ascii=True)),
    (12, ""),
    (13, json.dumps({k: v for k, v in GOOD.items() if k not in ("stars", "date")})),
]


def _frame(spark):
    return spark.createDataFrame([(i, "f.json", l) for i, l in LINES], "line_id bigint, source_file string, line string")


def test_usable_rows_and_types(spark):
    typed, _ = lines.parse_review_lines(_frame(spark))
    got = {r.line_id: r for r in typed.collect()}
    assert sorted(got) == [1, 2, 11]
    assert got[1].stars == 4.0 and got[2].stars == 4.5 and got[11].stars == 5.0
    assert got[1].text == "café" and got[1].useful == 2 and got[1].funny is None


def test_reject_reasons(spark):
    _, bad = lines.parse_review_lines(_frame(spark))
    got = {r.line_id: (r.reason, r.field) for r in bad.collect()}
    assert got == {
        3: ("not_json", None),
        4: ("not_object", None),
        5: ("not_json", None),
        7: ("missing_field", "text"),
        8: ("null_field", "user_id"),
        9: ("bad_type", "stars"),
        10: ("bad_type", "business_id"),
        13: ("missing_field", "stars"),
    }


def test_job_rules_read_only_their_keys(spark):
    checked = lines.with_checks(_frame(spark), lines.BUSINESS_ID_RULES)
    usable = {r.line_id for r in lines.usable(checked).collect()}
    assert usable == {1, 2, 7, 8, 9, 11, 13}


def test_business_lines(spark):
    rows = [
        (1, "b.json", json.dumps({"business_id": "b1", "name": "A", "stars": "3.5", "categories": None})),
        (2, "b.json", json.dumps({"business_id": "b2", "city": "X", "is_open": 1, "attributes": {"wifi": "'free'"}})),
        (3, "b.json", json.dumps({"name": "no id"})),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, source_file string, line string")
    typed, bad = lines.parse_business_lines(df)
    got = {r.line_id: r for r in typed.collect()}
    assert got[1].stars == 3.5 and got[1].categories is None and got[1].name == "A"
    assert got[2].city == "X" and got[2].is_open == 1 and got[2].stars is None
    assert [(r.line_id, r.reason, r.field) for r in bad.collect()] == [(3, "missing_field", "business_id")]

"""The documented jobs on JSON Lines files, compared with reports worked out by hand."""

from __future__ import annotations

import json

from revstat.plans import jobs
from revstat.sources import lines
from revstat.sources.sinks import read_report

# All rows, ids and texts are made up for these tests.
REVIEWS = [
    {"business_id": "b1", "user_id": "u1", "stars": 5, "date": "2018-01-02", "text": "Good pizza, good!"},
    {"business_id": "b1", "user_id": "u2", "stars": "4.0", "date": "2018-03-02", "text": "the pizza"},
    {"business_id": "b2", "user_id": "u1", "stars": 2.5, "date": "2017-01-02", "text": "Slow"},
]
BUSINESS = [{"business_id": "b1", "categories": "Pizza, Bars"}, {"business_id": "b2", "categories": "Bars"}, {"business_id": "b3"}]


def write_files(folder):
    odd = ["", "  ", "{'business_id': 'b1'}", json.dumps(REVIEWS[0]) + " x", '{"business_id": 7}']
    (folder / "reviews.json").write_text("\r\n".join([json.dumps(r) for r in REVIEWS] + odd), encoding="utf-8")
    (folder / "business.json").write_text("\n".join(json.dumps(b) for b in BUSINESS) + "\n", encoding="utf-8")
    (folder / "stopwords").write_text("the \nslow\n", encoding="utf-8")
    return [str(folder / name) for name in ("reviews.json", "business.json", "stopwords")]


def test_reports_from_files(spark, tmp_path):
    target = str(tmp_path / "out")
    got = {tuple(r) for r in jobs.reports_from_files(spark, *write_files(tmp_path), target).collect()}

    def report(job):
        return json.loads(read_report(spark, f"{target}/{job}/report").collect()[0][0])

    assert report("review_profile_job") == {"A": 3, "B": 2, "C": 2, "D": [["u1", 2], ["u2", 1]], "E": ["good", "pizza"]}
    # Bars has 5, 4 and 2.5 stars: 3.83 on average.
    assert report("category_ranking_job") == {"result": [["Pizza", 4.5], ["Bars", 3.8]]}
    assert report("category_ranking_rounded_job") == {"result": [["Pizza", 4.5], ["Bars", 3.8]]}
    assert report("popular_businesses_default_job")["result"] == []
    layout = report("popular_businesses_custom_job")
    # The middle characters are "1" (49 * 22 // 7 = 154) and "2" (157).
    assert layout["n_partitions"] == 30 and {i: n for i, n in enumerate(layout["n_items"]) if n} == {154 % 30: 2, 157 % 30: 1}
    assert ("review_profile_job", "D", 1, "u1", 2.0) in got
    assert ("review_profile_job", "E", 2, "pizza", None) in got
    assert ("category_ranking_job", "result", 2, "Bars", 3.8) in got
    assert ("popular_businesses_custom_job", "n_items", 5, None, 2.0) in got
    assert len(got) == 3 + 2 + 2 + 2 + 2 + 1 + 30


def test_popular_businesses_of_lines(spark, tmp_path):
    reviews = lines.read_text_lines(spark, write_files(tmp_path)[0])
    popular, layout = jobs.popular_of_lines(reviews, str(tmp_path / "out"), threshold=1)
    assert [tuple(r) for r in popular.collect()] == [("b1", 2)]
    assert sum(layout.first().n_items) == 3


def test_lines_are_parsed_once_and_rejects_keep_their_reason(spark, tmp_path):
    reviews = lines.read_text_lines(spark, write_files(tmp_path)[0])
    rows, rejects = lines.store_lines(reviews, lines.BUSINESS_ID_RULES, [lines.text_of("business_id")], str(tmp_path / "t"))
    assert sorted(r.business_id for r in rows.collect()) == ["b1", "b1", "b2"]
    assert sorted(r.reason for r in rejects.collect()) == ["bad_type", "not_json", "not_json"]
    for part in (rows, rejects):
        assert "parse_json" not in part._jdf.queryExecution().toString()


def test_new_report_replaces_the_last_and_deletes_nothing(spark, tmp_path):
    from revstat.sources.sinks import write_report

    path = tmp_path / "report"
    path.mkdir()
    (path / "other").write_text("kept")
    for text in ("first", "second"):
        write_report(spark.createDataFrame([(text,)], "value string"), str(path))
    assert [r[0] for r in read_report(spark, str(path)).collect()] == ["second"]
    assert (path / "other").read_text() == "kept"


def test_empty_lines_give_empty_tables(spark, tmp_path):
    blank = spark.createDataFrame([(1, "f", " ")], "line_id bigint, source_file string, line string")
    rows, rejects = lines.store_lines(blank, lines.REVIEW_RULES, lines.review_fields(), str(tmp_path / "t"))
    assert rows.count() == rejects.count() == 0

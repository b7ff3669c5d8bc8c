"""Address rules against trying every rule on every address."""

from __future__ import annotations

import random
import re

import duckdb

from revstat.llm import queries
from revstat.llm.url_rules import judge_urls

from row_compare import rows_of, same_rows


def split(url: str | None) -> tuple[str, str]:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    return re.sub("[A-Z]", lambda m: m[0].lower(), rest[:end]), rest[end:].split("?")[0].split("#")[0]


def test_rules_equal_trying_all(spark):
    draw = random.Random(4)
    host = lambda n: ".".join(draw.choice(["a", "b", "co", "é"]) for _ in range(draw.randint(1, n)))
    path = lambda: "".join(draw.choice(["/", "x", "y", "/x"]) for _ in range(draw.randint(0, 5)))
    rules = {(host(3), path()): draw.choice(["allow", "block"]) for _ in range(60)} | {("", "/"): "block"}
    urls = [f"http{draw.choice(['', 's'])}://{host(5).upper()}/{path()}{draw.choice(['', '?/x', '#a'])}" for _ in range(900)]
    urls += [None, "", "no address", "http://", "a://b.co", "x://b.co?y", "http://a.b\n/x", "a://" + "b." * 2000 + "a/x"] + ["http://b.a/x/y"] * 300
    pages = spark.createDataFrame([(i % 900 or None, u, "k") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    listed = spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()] + [(None, None, "block"), ("a", "/", None)], "host string, path string, verdict string")
    want = []
    for i, url in enumerate(urls):
        h, p = split(url)
        fits = [(len(a + b), len(a), a + b, v) for (a, b), v in rules.items() if a and (h == a or h.endswith("." + a)) and p.startswith(b)]
        want.append((i % 900 or None, h, p, *(max(fits)[2:] if fits else (None, "allow"))))
    got = judge_urls(pages, listed)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"] and same_rows(rows_of(got), want)
    assert judge_urls(pages.limit(0), listed).count() == 0 and {r.verdict for r in judge_urls(pages, listed.limit(0), "block").collect()} == {"block"}


def test_rules_of_pages_equal_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{sf001}/pages.parquet')")
    got = rows_of(queries.judged_urls(spark, sf001))
    assert same_rows(got, con.execute(queries.JUDGED_URLS_SQL).fetchall()) and len({r[3] for r in got}) > 3

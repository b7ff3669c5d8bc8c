"""Nested allow and block rules for web addresses, matched by a sorted sweep in built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revstat.llm.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def labels(host: Column) -> Column:
    """The labels of a host from the last to the first: com, example, www."""
    return F.reverse(F.split(host, r"\."))


def _interval_ends(rules: DataFrame) -> DataFrame:
    """Where each rule opens and closes in the order of keys.

    All keys that start with a rule's key lie between the two, as the byte FF
    sorts behind all text.
    """
    ends = F.array(
        F.struct(F.col("key").alias("key"), F.lit(1).alias("step")),
        F.struct(F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(-1).alias("step")),
    )
    return rules.withColumn("end", F.explode(ends)).select("domain", "part", "end.key", "end.step", "rule")


def innermost_rules(addresses: DataFrame, rules: DataFrame, splits: int = 1000) -> DataFrame:
    """The longest rule that fits each ``host, path``, as ``host, path, rule`` (text, verdict); others have no row.

    An address stands in the list once for its host and once for each domain
    above it that has rules, under the key "reversed host + path".  There a rule
    is an interval of keys, and intervals nest.  The sweep goes through a
    domain's sorted keys and counts open intervals: that is the height of the
    stack of active rules, and its top is the rule opened last at this height.
    A domain with more than one ``splits``-th of all addresses is swept in
    parts, each with a copy of the domain's rules.
    """
    reversed_host = F.array_join(labels(F.col("host")), ".")
    text = F.concat("host", "path")
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.where("host <> '' and verdict is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rule = F.struct(F.length(text).alias("length"), F.length("host").alias("host_length"), text.alias("text"), "verdict").alias("rule")
    rules = rules.select(reversed_host.alias("domain"), F.concat(reversed_host, "path").cast("binary").alias("key"), F.size(F.split("host", r"\.")).alias("depth"), rule)

    depth = rules.agg(F.max("depth")).first()[0] or 0
    named = addresses.where("host <> ''").withColumn("labels", labels(F.col("host")))
    levels = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(depth, 1))))
    points = named.withColumn("level", F.explode(levels)).select("host", "path", F.array_join(F.slice("labels", F.lit(1), F.col("level")), ".").alias("domain"))
    domains = written(points.join(rules.select("domain").distinct(), "domain").groupBy("domain").agg(F.count(F.lit(1)).alias("n")), "domains")
    total = domains.agg(F.sum("n")).first()[0] or 1
    domains = domains.select("domain", F.ceil(F.col("n") * splits / total).cast("int").alias("parts"))

    points = points.join(domains, "domain").select(
        "domain", F.pmod(F.xxhash64("host", "path"), "parts").cast("int").alias("part"), F.concat("domain", "path").cast("binary").alias("key"),
        F.lit(0).alias("step"), F.lit(None).alias("rule"), "host", "path")
    copies = rules.join(domains, "domain").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    events = points.unionByName(_interval_ends(copies), allowMissingColumns=True)
    # A rule opens before the addresses with the same key.
    order = ["key", F.abs("step").desc()]
    height = F.sum("step").over(Window.partitionBy("domain", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    top = F.last(F.when(F.col("step") == 1, F.col("rule")), ignorenulls=True)
    swept = events.withColumn("height", height)
    swept = swept.withColumn("top", top.over(Window.partitionBy("domain", "part", "height").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    return swept.where("step = 0 and top is not null").groupBy("host", "path").agg(F.max("top").alias("rule"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Allow or block web pages by the longest rule that fits their address.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has ``host, path,
    verdict``.  A rule fits its host and all subdomains if the address's path
    starts with the rule's; the longest "host + path" wins, then the longest
    host.  A rule without host or verdict fits nothing, and of two equal rules
    the one whose verdict sorts last counts (``block`` before ``allow``).

    Returns one row per page: ``page_id, host, path, rule, verdict``.  Pages
    without a fitting rule have a null ``rule`` and the ``default`` verdict.
    Null addresses and those without ``://`` have an empty host and path.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    rows = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    addresses = written(rows.select("host", "path").distinct(), "addresses")
    found = innermost_rules(addresses, rules)
    return rows.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("rule.text").alias("rule"), F.coalesce("rule.verdict", F.lit(default)).alias("verdict"))

"""Checks on reviews and listings that people follow up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstat.functions.text import calendar_day, split_categories
from revstat.operators.business import latest_per_key
from revstat.operators.counting import unique_reviews
from revstat.operators.words import duplicate_texts
from revstat.sources.storage import stored

FACTS = ("name", "city", "state", "stars", "is_open")


def suspicious_reviews(reviews: DataFrame, least_signs: int = 2) -> DataFrame:
    """Reviews with at least ``least_signs`` signs of being planted.

    copied: another author wrote the same words; one_off: the author's only
    review; rushed: written on a day with three or more reviews of the
    business, over twice its average on days with any.
    """
    rows = stored(unique_reviews(reviews, "user_id", "business_id", "date", "text").withColumn("day", calendar_day("date")), "unique_reviews")
    facts = rows.select("review_id", "user_id", "business_id", "day")
    groups = duplicate_texts(rows).join(facts.select("review_id", "user_id"), "review_id")
    shared = groups.groupBy("group_id").agg(F.min("user_id").alias("a"), F.max("user_id").alias("b")).where("a <> b").select("group_id")
    copied = groups.join(shared, "group_id").select("review_id", F.lit(True).alias("copied"))
    once = facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("user_id", F.lit(True).alias("one_off"))
    daily = facts.where("day is not null").groupBy("business_id", "day").agg(F.count(F.lit(1)).alias("n"))
    usual = daily.groupBy("business_id").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("days"))
    rushed = daily.where("n >= 3").join(usual, "business_id").where("n * days > 2 * total").select("business_id", "day", F.lit(True).alias("rushed"))
    signs = ["copied", "one_off", "rushed"]
    marked = facts.join(copied, "review_id", "left").join(once, "user_id", "left").join(rushed, ["business_id", "day"], "left").fillna(False, signs)
    return marked.where(sum(F.col(s).cast("int") for s in signs) >= least_signs).select("review_id", "user_id", "business_id", *signs)


def _facts(rows: DataFrame, release: str) -> DataFrame:
    """(business_id, field, value, release), one row per fact; ``listing`` stands for the business itself."""
    fact = lambda field, value: F.struct(F.lit(field).alias("field"), value.cast("string").alias("value"))
    plain: list[Column] = [fact(c, F.col(c)) for c in FACTS]
    entries = F.transform(F.coalesce(split_categories("categories"), F.array()), lambda c: fact("category", F.nullif(c, F.lit(""))))
    every = rows.select("business_id", F.inline(F.concat(F.array(fact("listing", F.lit("")), *plain), entries)))
    return every.where("value is not null").select("business_id", "field", "value", F.lit(release).alias("release"))


def listing_changes(stored_listing: DataFrame, export: DataFrame) -> DataFrame:
    """Facts that only one of two releases of the business listing has: ``business_id, field, value, change``.

    Of an exported business the last line counts; one stored in several rows
    has the facts of all.  A business that only one release lists gives a
    single ``listing`` row without a value.
    """
    facts = _facts(stored_listing, "removed").unionByName(_facts(latest_per_key(export, "business_id", "line_id"), "added"))
    sides = facts.groupBy("business_id", "field", "value").agg(F.min("release").alias("change"), F.max("release").alias("other"))
    changed = stored(sides.where("change = other").drop("other"), "listing_facts")
    whole = changed.where("field = 'listing'").select("business_id")
    return changed.join(whole, "business_id", "left_anti").unionByName(changed.where("field = 'listing'").withColumn("value", F.lit(None).cast("string")))

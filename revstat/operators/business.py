"""Joins of reviews with the business listing, and listing maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstat.functions.text import iso_day, split_categories
from revstat.operators.categories import distinct_business_categories
from revstat.operators.counting import unique_reviews


DAY_MICROS = 86_400_000_000


def orphan_reviews(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Unique reviews whose business_id is not listed."""
    listed = business.select("business_id").distinct()
    return unique_reviews(reviews, "business_id").join(listed, "business_id", "left_anti").select(
        "review_id", "business_id"
    )


def unreviewed_businesses(reviews: DataFrame, business: DataFrame) -> DataFrame:
    reviewed = reviews.select("business_id").distinct()
    return business.select("business_id").distinct().join(reviewed, "business_id", "left_anti")


def business_listing_conflicts(business: DataFrame) -> DataFrame:
    """Repeated business ids: rows and distinct versions (all columns compared).

    One aggregation over all columns gives the versions with their row
    counts; a second, per id, sums them.  No join is needed.
    """
    versions = business.groupBy(*business.columns).agg(F.count(F.lit(1)).alias("c"))
    return (
        versions.groupBy("business_id")
        .agg(F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def business_rating_gap(reviews: DataFrame, business: DataFrame, min_reviews: int) -> DataFrame:
    rated = unique_reviews(reviews, "business_id", "stars").where(F.col("stars").isNotNull())
    per = rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("review_mean")
    ).where(F.col("n_reviews") >= int(min_reviews))
    listed = business.groupBy("business_id").agg(
        F.min("stars").alias("site_stars"), F.max("stars").alias("hi")
    ).where(F.col("site_stars") == F.col("hi"))
    return per.join(listed, "business_id").select(
        "business_id",
        "site_stars",
        "n_reviews",
        "review_mean",
        (F.col("review_mean") - F.col("site_stars")).alias("gap"),
    )


def city_ratings(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Unique reviews, businesses and mean stars per (state, city).

    Reviews are reduced per business before the join; a review belongs to
    each distinct (state, city) of its business.
    """
    u = unique_reviews(reviews, "business_id", "stars")
    per = u.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("stars").alias("n_rated"),
        F.sum("stars").alias("s"),
    )
    places = business.select("business_id", "state", "city").distinct()
    return (
        per.join(places, "business_id")
        .groupBy("state", "city")
        .agg(
            F.sum("n").cast("bigint").alias("n_reviews"),
            F.count(F.lit(1)).alias("n_businesses"),
            (F.sum("s") / F.sum("n_rated")).alias("mean_stars"),
        )
    )


def category_rollup(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Unique review counts for (state, city, category), (state, category),
    (category) and ().

    The combinations of a business are those of its own rows: a category counts
    only for the places of the rows that list it.  A review belongs to one business, so the distinct reviews of a group are
    the summed reviews of the distinct businesses in it; each grouping set
    deduplicates (business, group) and sums pre-aggregated business counts.
    """
    members = (
        business.select("business_id", "state", "city", F.explode(split_categories("categories")).alias("category")).distinct()
    )
    per = unique_reviews(reviews, "business_id").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    levels = [
        (3, ["state", "city", "category"]),
        (2, ["state", "category"]),
        (1, ["category"]),
        (0, []),
    ]
    out = None
    for level, keys in levels:
        m = members.select("business_id", *keys).distinct().join(per, "business_id")
        g = m.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n_reviews"))
        g = g.select(
            F.lit(level).cast("int").alias("level"),
            *[(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in ["state", "city", "category"]],
            "n_reviews",
        )
        out = g if out is None else out.unionByName(g)
    return out


def late_reviews(reviews: DataFrame, allowed_days: int = 7) -> DataFrame:
    """Unique reviews that arrived more than ``allowed_days`` after their day ended.

    Arithmetic is on epoch microseconds, so the result does not depend on the
    session time zone: a day starts at midnight UTC.
    """
    u = unique_reviews(reviews, "date", "ingested_at")
    day = iso_day("date")
    start = F.unix_date(F.col("day")).cast("bigint") * DAY_MICROS
    t = F.unix_micros(F.col("ingested_at"))
    return (
        u.select("review_id", day.alias("day"), "ingested_at")
        .where(F.col("day").isNotNull())
        .where(t > start + (int(allowed_days) + 1) * DAY_MICROS)
        .select("review_id", "day", "ingested_at", F.floor((t - start) / DAY_MICROS).cast("bigint").alias("delay_days"))
    )


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the largest ``order`` for every ``key``."""
    cols = [c for c in df.columns]
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("r"))
    return best.select("r.*")


BUSINESS_COLUMNS = ["business_id", "name", "city", "state", "stars", "is_open", "categories"]


def business_refresh(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Merge export rows into a stored listing by business_id.

    The export row with the largest ``line_id`` wins per id; stored rows of
    exported ids are replaced, others kept unchanged (repeats included).
    Running the merge again on its own result gives the same rows.
    """
    winners = latest_per_key(export, "business_id", "line_id").select(*BUSINESS_COLUMNS)
    kept = stored.select(*BUSINESS_COLUMNS).join(
        winners.select("business_id"), "business_id", "left_anti"
    )
    return kept.withColumn("from_export", F.lit(False)).unionByName(
        winners.withColumn("from_export", F.lit(True))
    )

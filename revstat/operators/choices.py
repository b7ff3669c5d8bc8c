"""Shortlists of businesses, and categories that go together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revstat.operators.categories import distinct_business_categories
from revstat.operators.counting import valid_ratings
from revstat.sources.storage import stored


def exact_mean(total: Column, n: Column) -> Column:
    """total / n with 22 decimals, which tells any two means of up to ten billion whole ratings apart."""
    return total.cast("decimal(22,10)") / n.cast("decimal(11,0)")


def unbeaten_businesses(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Open businesses that no other of their city beats in rating or number of ratings without losing in the other.

    Of the businesses with equally many ratings only the best mean counts, so
    a city is reduced to one row for each number of ratings.  Going down these
    numbers, a mean stays unbeaten while it is higher than all before.
    """
    rated = valid_ratings(reviews).groupBy("business_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("stars").alias("total"))
    places = business.where("is_open = 1").select("state", "city", "business_id").distinct()
    listed = stored(rated.join(places, "business_id").withColumn("mean", exact_mean(F.col("total"), F.col("n_ratings"))), "rated_places")
    best = listed.groupBy("state", "city", "n_ratings").agg(F.max("mean").alias("mean"))
    more = Window.partitionBy("state", "city").orderBy(F.col("n_ratings").desc()).rowsBetween(Window.unboundedPreceding, -1)
    front = best.withColumn("to_beat", F.max("mean").over(more)).where("to_beat is null or mean > to_beat").drop("to_beat")
    same = [listed[c].eqNullSafe(front[c]) for c in ("state", "city", "n_ratings", "mean")]
    return listed.join(front, same, "left_semi").select("state", "city", "business_id", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_stars"))


def category_sets(business: DataFrame, least_share: float = 0.005, least: int = 2) -> DataFrame:
    """All sets of two or more categories that enough businesses list together, by frequent-pattern growth.

    ``categories`` joins a set's entries in order.  Enough means ``least``
    businesses and ``least_share`` of those with any category.
    """
    entries = distinct_business_categories(business, keep_empty=False)
    baskets = stored(entries.groupBy("business_id").agg(F.collect_set("category").alias("items")).select("items"), "category_baskets")
    total = baskets.count()
    # The smallest whole number of businesses that reaches the share, free of rounding errors.
    enough = max(least, -(-total * round(least_share * 1_000_000) // 1_000_000))
    shape = "categories string, n_categories bigint, n_businesses bigint, share double"
    if total < enough:
        return business.sparkSession.createDataFrame([], shape)
    found = FPGrowth(minSupport=(enough - 0.5) / total).fit(baskets).freqItemsets.where(F.size("items") > 1)
    return found.select(
        F.array_join(F.array_sort("items"), ",").alias("categories"), F.size("items").cast("bigint").alias("n_categories"),
        F.col("freq").alias("n_businesses"), (F.col("freq") / total).alias("share"))

"""Comparisons between languages, kinds of businesses and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstat.functions.text import strip_ws, words
from revstat.operators.counting import unique_reviews, valid_ratings
from revstat.sources.storage import stored

ATTRIBUTES = ("price_range", "takes_reservations", "wifi", "noise_level")


def words_per_language(reviews: DataFrame) -> DataFrame:
    """Uses of every word in each language, the reviews that use it, and their mean stars.

    ``reviews`` has ``language``, ``stars`` and ``text``.  A tag such as
    ``de-AT`` or `` DE`` means ``de``; rows without a tag are left out.  Each
    review marks the first use of its words, so one grouping counts both uses
    and reviews.
    """
    language = F.lower(F.regexp_extract(strip_ws("language"), "^[^-_]*", 0))
    # A one-element explode splits and sorts a text once.
    texts = reviews.select(language.alias("language"), "stars", F.explode(F.array(F.array_sort(words("text")))).alias("sorted")).where("language <> ''")
    uses = F.transform("sorted", lambda w, i: F.struct(w.alias("word"), (F.coalesce(F.get(F.col("sorted"), i - 1), F.lit("")) != w).alias("first")))
    counts = (
        texts.select("language", "stars", F.inline(uses)).groupBy("language", "word")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("first").alias("n_reviews"), F.avg(F.when(F.col("first"), F.col("stars"))).alias("mean_stars"))
    )
    counts = stored(counts, "language_words")
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    return counts.join(totals, "language").select("language", "word", "n", "n_reviews", (F.col("n") / F.col("total")).alias("share"), "mean_stars")


def rating_by_attribute(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Ratings of the businesses with each value of an attribute, by rating and by business.

    A business whose rows give several values of an attribute counts for each.
    """
    rated = valid_ratings(reviews).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    facts = F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(f"attributes.{a}").cast("string").alias("value")) for a in ATTRIBUTES))
    has = business.select("business_id", F.inline(facts)).where("value is not null").distinct()
    return has.join(rated, "business_id", "left").groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_stars"), F.avg(F.col("total") / F.col("n")).alias("mean_of_businesses"))


def city_visitor_flows(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Authors by home city and by the cities they write about.

    Home is where most of an author's reviews belong; of equals, the first by
    state and city.  Every author visits their home, so the authors of a home
    are those of its own row.
    """
    places = business.select("business_id", "state", "city").distinct()
    wrote = unique_reviews(reviews, "user_id", "business_id").groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"))
    visits = stored(wrote.join(places, "business_id").groupBy("user_id", "state", "city").agg(F.sum("n").alias("n")), "visits")
    home = visits.groupBy("user_id").agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("state").alias("home_state"), F.col("city").alias("home_city"))).alias("h"))
    flows = (
        visits.join(home, "user_id").groupBy("h.home_state", "h.home_city", "state", "city")
        .agg(F.count(F.lit(1)).alias("n_authors"), F.sum("n").alias("n_reviews"))
    )
    flows = stored(flows, "flows")
    at_home = flows.where("home_state <=> state and home_city <=> city").select(F.col("state").alias("s"), F.col("city").alias("c"), F.col("n_authors").alias("residents"))
    same = F.col("home_state").eqNullSafe(F.col("s")) & F.col("home_city").eqNullSafe(F.col("c"))
    return flows.join(at_home, same).select(*flows.columns, (F.col("n_authors") / F.col("residents")).alias("share"))

"""What to know about each business: its trend, its words, its place in the city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstat.functions.text import calendar_day
from revstat.operators.business import latest_per_key
from revstat.operators.counting import unique_reviews
from revstat.operators.ranking import top_k_per_group
from revstat.operators.words import word_occurrences
from revstat.sources.storage import shared_root


def rated_only(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("stars").between(1.0, 5.0))


def rating_trend(reviews: DataFrame, months: int = 12) -> DataFrame:
    """Per business and month: its ratings, those of the last ``months`` and of as many before.

    Reviews are summed per month first, so the windows run over months only.
    Months without reviews have no row but count as months of a span.
    """
    rated = rated_only(unique_reviews(reviews, "business_id", "stars", "date"))
    monthly = (
        rated.select("business_id", "stars", F.trunc(calendar_day("date"), "month").alias("month"))
        .where("month is not null")
        .groupBy("business_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    )
    place = Window.partitionBy("business_id").orderBy(F.year("month") * 12 + F.month("month"))
    last, prior = place.rangeBetween(1 - months, 0), place.rangeBetween(1 - 2 * months, -months)
    return monthly.select(
        "business_id", "month", F.col("n").alias("n_reviews"), (F.col("s") / F.col("n")).alias("mean_stars"),
        F.sum("n").over(last).alias("n_12m"), (F.sum("s").over(last) / F.sum("n").over(last)).alias("mean_12m"),
        F.coalesce(F.sum("n").over(prior), F.lit(0)).alias("n_prior_12m"),
        (F.sum("s").over(prior) / F.sum("n").over(prior)).alias("mean_prior_12m"),
    )


def distinctive_words(reviews: DataFrame, stopwords: DataFrame, k: int = 5) -> DataFrame:
    """Per business, the k words that are frequent in its reviews and rare elsewhere (TF-IDF)."""
    shared_root(reviews.sparkSession)
    occ = word_occurrences(unique_reviews(reviews, "business_id", "text"), stopwords, keep=["business_id"])
    counts = occ.groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.select("business_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_businesses")).where(F.col("n_businesses") < total)
    score = F.round(F.col("n") * F.ln(F.lit(float(total)) / F.col("n_businesses")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    ranked = top_k_per_group(scored, ["business_id"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("business_id", "rank", "word", "n", "n_businesses", "score")


def merge_reviews(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per review_id; a parsed line replaces a stored review, the largest ``line_id`` wins."""
    newest = latest_per_key(parsed, "review_id", "line_id").drop("line_id")
    kept = stored.dropDuplicates(["review_id"]).join(newest.select("review_id"), "review_id", "left_anti")
    return kept.unionByName(newest, allowMissingColumns=True)


def city_guide(reviews: DataFrame, listing: DataFrame, k: int = 10, weight: float = 20.0) -> DataFrame:
    """Per (state, city), the k open businesses with the best rating.

    A business's mean is drawn towards the mean of all ratings, as if it had
    ``weight`` more ratings of that mean, so a few lucky ratings do not lead.
    """
    per = rated_only(reviews).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    ratings, stars = per.agg(F.sum("n"), F.sum("s")).first()
    mean = stars / ratings if ratings else 0.0
    places = listing.where("is_open = 1").select("state", "city", "business_id").distinct()
    scored = places.join(per, "business_id").withColumn(
        "score", F.round((F.col("s") + F.lit(weight * mean)) / (F.col("n") + F.lit(weight)), 6)
    )
    ranked = top_k_per_group(scored, ["state", "city"], [F.col("score").desc(), F.col("business_id").asc()], k)
    return ranked.select("state", "city", "rank", "business_id", F.col("n").alias("n_ratings"), (F.col("s") / F.col("n")).alias("mean_stars"), "score")

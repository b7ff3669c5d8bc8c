"""How long authors stay, how readers vote, and when businesses are open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstat.functions.text import iso_day
from revstat.operators.counting import unique_reviews

VOTES = ("useful", "funny", "cool")
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def typed_day(c: str) -> Column:
    """The calendar date that a text starts with, as YYYY-MM-DD or MM/DD/YYYY, else null."""
    turned = F.regexp_replace(F.substring(c, 1, 10), r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$1-$2")
    return iso_day(turned)


def author_years(reviews: DataFrame) -> DataFrame:
    """Dated unique reviews per author and year, with their first and last day; undated ones have a null year."""
    u = unique_reviews(reviews, "user_id", "date").select("user_id", typed_day("date").alias("day"))
    return u.groupBy("user_id", F.year("day").alias("year")).agg(
        F.count("day").alias("n"), F.min("day").alias("first"), F.max("day").alias("last")
    )


def reviewer_tenure(reviews: DataFrame) -> DataFrame:
    """Per author, the days between first and last review and the reviews per active year."""
    per = author_years(reviews).groupBy("user_id").agg(
        F.sum("n").alias("n_reviews"), F.min("first").alias("first_day"), F.max("last").alias("last_day"), F.count("year").alias("n_active_years")
    )
    return per.select(
        "user_id", "n_reviews", "first_day", "last_day", F.datediff("last_day", "first_day").cast("bigint").alias("tenure_days"),
        "n_active_years", F.try_divide("n_reviews", "n_active_years").alias("reviews_per_active_year"),
    )


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """How many authors of each first year still write in each later one."""
    years = author_years(reviews).where("year is not null")
    first = years.groupBy("user_id").agg(F.min("year").alias("cohort_year"))
    size = first.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    own = years.withColumnRenamed("user_id", "author").join(first, F.col("author").eqNullSafe(F.col("user_id")))
    active = own.groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("n_active"), F.sum("n").alias("n_reviews"))
    return active.join(size, "cohort_year").select(
        "cohort_year", "year", "cohort_size", "n_active", "n_reviews", (F.col("n_active") / F.col("cohort_size")).alias("retention")
    )


def votes_by_rating(reviews: DataFrame) -> DataFrame:
    """Votes per star rating; negative values are no votes and are counted apart."""
    out = [F.count(F.lit(1)).alias("n_reviews")]
    for c in VOTES:
        votes = F.when(F.col(c) >= 0, F.col(c))
        out += [F.coalesce(F.sum(votes), F.lit(0)).alias(f"{c}_total"), F.avg(votes).alias(f"{c}_mean"), F.count_if(F.col(c) < 0).alias(f"{c}_negative")]
    return unique_reviews(reviews, "stars", *VOTES).groupBy("stars").agg(*out)


def hours_coverage(business: DataFrame) -> DataFrame:
    """Per state and weekday, the share of open businesses that list hours for the day."""
    listed = [F.coalesce(F.max(F.col(f"hours.{d}") != ""), F.lit(False)).alias(d) for d in WEEKDAYS]
    places = business.where("is_open = 1").groupBy("state", "business_id").agg(*listed)
    days = F.array(*(F.struct(F.lit(d).alias("weekday"), F.count_if(d).alias("n_listed")) for d in WEEKDAYS))
    states = places.groupBy("state").agg(F.count(F.lit(1)).alias("n_open"), days.alias("days"))
    return states.select("state", "n_open", F.inline("days")).select(
        "state", "weekday", "n_open", "n_listed", (F.col("n_listed") / F.col("n_open")).alias("share")
    )

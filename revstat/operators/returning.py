"""New, returning and lost authors, estimated from stored summaries.

For each city and month, a theta sketch of bounded size stands for the set of
authors.  Sketches can be united, intersected and subtracted, so questions
about any months and cities are answered from the summaries alone.  The same
author or review taken in twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revstat.sources.storage import completed, next_numbered

# 2^14 hashes at most (128 KB): one standard error is 0.8% of the set, or of the union of two.
SIZE = 14
SUMMARY = "state string, city string, month date, authors binary"


def add_reviews(reviews: DataFrame, business: DataFrame, path: str) -> None:
    """Add summaries of the given reviews, such as those of a new month, to the table at ``path``."""
    places = business.select("business_id", "state", "city").distinct()
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86_400).cast("int")), "month")
    wrote = reviews.select("business_id", "user_id", month.alias("month")).distinct().join(places, "business_id")
    summaries = wrote.groupBy("state", "city", "month").agg(F.theta_sketch_agg("user_id", SIZE).alias("authors"))
    summaries.write.parquet(next_numbered(reviews.sparkSession, path, "run"))


def summaries(spark: SparkSession, path: str) -> DataFrame:
    """All stored summaries: ``state, city, month, authors``.  A month added in several runs has several rows."""
    runs = completed(spark, f"{path}/run=*")
    return spark.read.schema(SUMMARY).parquet(*runs) if runs else spark.createDataFrame([], SUMMARY)


def union_of(authors: str) -> Column:
    return F.theta_union_agg(authors, SIZE).alias("authors")


def returning_authors(stored: DataFrame) -> DataFrame:
    """Authors of each city and year, and how many of them are new or returning since the year before, or lost.

    Rows without state and city are for all cities together.
    """
    yearly = stored.groupBy("state", "city", F.year("month").alias("year")).agg(union_of("authors"))
    everywhere = yearly.groupBy("year").agg(union_of("authors")).select(F.lit(None).alias("state"), F.lit(None).alias("city"), "year", "authors")
    rows = yearly.withColumn("everywhere", F.lit(False)).unionByName(everywhere.withColumn("everywhere", F.lit(True)))
    order = Window.partitionBy("everywhere", "state", "city").orderBy("year")
    rows = rows.withColumn("before", F.when(F.lag("year").over(order) == F.col("year") - 1, F.lag("authors").over(order)))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    first = F.col("before").isNull()
    return rows.select(
        "state", "city", "year", size(F.col("authors")).alias("n_authors_est"),
        F.when(first, 0).otherwise(size(F.theta_intersection("authors", "before"))).alias("n_returning_est"),
        size(F.when(first, F.col("authors")).otherwise(F.theta_difference("authors", "before"))).alias("n_new_est"),
        F.when(first, 0).otherwise(size(F.theta_difference("before", "authors"))).alias("n_lost_est"),
    )

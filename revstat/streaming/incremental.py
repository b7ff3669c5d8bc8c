"""Per-category rating totals merged by monthly batches of arrivals.

State is a folder of merge runs, numbered in the order they ran.  A run takes
the reviews whose ids no earlier run recorded, whatever month they arrived in,
and is written by a single Spark job as ``<state>/run=<number>/month=<m>/``
with three kinds of rows:

``id``     the review ids the run added, under the first month each arrived in;
``delta``  the run's additions per category and month (n_ratings, sum_stars);
``total``  the totals after the run, stored under its last month.

The job's ``_SUCCESS`` marker commits the run, so a run that failed part way
is left out and redone.  Only recorded ids decide what is new: a month may be merged
in parts and months may come in any order, with the totals of a single run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.operators.categories import entry_multiplicity
from revstat.sources.storage import completed, next_numbered, run_folder

STATE_SCHEMA = "kind string, category string, n_ratings bigint, sum_stars double, review_id string, month string"
TOTALS_SCHEMA = "category string, n_ratings bigint, sum_stars double, mean_stars double"


def written(rows: DataFrame) -> DataFrame:
    """The rows from a written table, so that every later step sees the same ones."""
    path = run_folder(rows.sparkSession, "merge")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def arrival_month(col: str = "ingested_at"):
    """'YYYY-MM' of a timestamp in UTC, independent of the session time zone."""
    days = F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def committed_runs(spark: SparkSession, state: str) -> list[str]:
    """Paths of the runs whose job completed, oldest first."""
    return completed(spark, f"{state}/run=*")


def _state(spark: SparkSession, runs: list[str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], STATE_SCHEMA)
    folder = runs[0].rsplit("/", 1)[0]
    return spark.read.option("basePath", folder).parquet(*runs).drop("run").withColumn("month", F.col("month").cast("string"))


def merge_pending_months(spark: SparkSession, reviews: DataFrame, business: DataFrame, state: str) -> list[str]:
    """Merge the reviews not merged before; return the months that they arrived in."""
    runs = committed_runs(spark, state)
    rows = (
        reviews.select("review_id", "business_id", "stars", arrival_month().alias("month"))
        .groupBy("review_id")
        .agg(F.min_by(F.struct("business_id", "stars"), F.col("month")).alias("r"), F.min("month").alias("month"))
        .select("review_id", "r.business_id", "r.stars", "month")
    )
    prior = _state(spark, runs)
    rows = written(rows.join(prior.where(F.col("kind") == "id").select("review_id"), "review_id", "left_anti"))
    months = sorted(r[0] for r in rows.select("month").distinct().collect())
    if not months:
        return []
    rated = rows.where(F.col("stars").isNotNull())
    per = rated.groupBy("month", "business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    deltas = (
        per.join(entry_multiplicity(business), "business_id")
        .groupBy("month", "category")
        .agg(F.sum(F.col("n") * F.col("mult")).cast("bigint").alias("n_ratings"),
             F.sum(F.col("s") * F.col("mult")).alias("sum_stars"))
    )
    old = _latest_totals(spark, runs)
    totals = (
        old.select("category", "n_ratings", "sum_stars")
        .unionByName(deltas.select("category", "n_ratings", "sum_stars"))
        .groupBy("category")
        .agg(F.sum("n_ratings").cast("bigint").alias("n_ratings"), F.sum("sum_stars").alias("sum_stars"))
    )
    null_s, null_l, null_d = F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("double")
    out = (
        rows.select(F.lit("id").alias("kind"), null_s.alias("category"), null_l.alias("n_ratings"),
                    null_d.alias("sum_stars"), "review_id", "month")
        .unionByName(deltas.select(F.lit("delta").alias("kind"), "category", "n_ratings", "sum_stars",
                                   null_s.alias("review_id"), "month"))
        .unionByName(totals.select(F.lit("total").alias("kind"), "category", "n_ratings", "sum_stars",
                                   null_s.alias("review_id"), F.lit(months[-1]).alias("month")))
    )
    out.write.partitionBy("month").parquet(next_numbered(spark, state, "run"))
    return months


def _latest_totals(spark: SparkSession, runs: list[str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], "category string, n_ratings bigint, sum_stars double")
    return _state(spark, [runs[-1]]).where(F.col("kind") == "total").select("category", "n_ratings", "sum_stars")


def read_totals(spark: SparkSession, state: str) -> DataFrame:
    t = _latest_totals(spark, committed_runs(spark, state))
    return t.select("category", "n_ratings", "sum_stars", (F.col("sum_stars") / F.col("n_ratings")).alias("mean_stars"))


def merge_months(spark: SparkSession, reviews: DataFrame, business: DataFrame, state: str) -> DataFrame:
    """Merge all pending months and return the stored totals with their means."""
    merge_pending_months(spark, reviews, business, state)
    return read_totals(spark, state)

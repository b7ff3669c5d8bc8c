"""The documented batch jobs, end to end: raw lines in, reports out.

The ``*_of_lines`` functions take the lines as DataFrames, whatever they were
read from; the ``*_job`` functions read them from a data folder, and
``reports_from_files`` from JSON Lines and text files.

Each job parses its lines once into a typed table in its run folder (so the
several aggregates of a report read the parsed rows rather than parsing
again, and a lost executor only recomputes from that table), keeps rejected
lines beside it with their reasons, and writes its JSON report, replacing
any earlier one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.operators import categories as cops
from revstat.operators import layout as lops
from revstat.operators import reports
from revstat.operators.counting import popular_businesses
from revstat.operators.words import load_stopwords
from revstat.sources import lines, tables
from revstat.sources.sinks import read_table, write_report, write_table
from revstat.sources.storage import run_folder

YEAR = "2018"
TOP_M = 10
TOP_N = 10
TOP_CATEGORIES = 1000
THRESHOLD = 1000
N_PARTITIONS = 30


def _saved(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_table(df.sparkSession, path)


def profile_of_rows(rows: DataFrame, stopwords: DataFrame, target: str, year: str = YEAR,
                    m: int = TOP_M, n: int = TOP_N) -> DataFrame:
    """The profile of typed reviews, saved as a one-row table and as a report."""
    saved = _saved(reports.review_profile(rows, stopwords, year, m, n), f"{target}/profile")
    write_report(reports.profile_json(saved), f"{target}/report")
    return saved


def profile_of_lines(review_lines: DataFrame, stopwords: DataFrame, target: str, year: str = YEAR,
                     m: int = TOP_M, n: int = TOP_N) -> DataFrame:
    fields = [lines.text_of("user_id"), lines.text_of("date"), lines.text_of("text")]
    rows, _ = lines.store_lines(review_lines, lines.PROFILE_RULES, fields, f"{target}/reviews")
    return profile_of_rows(rows, stopwords, target, year, m, n)


def ranking_of_lines(review_lines: DataFrame, business_lines: DataFrame, target: str,
                     n: int = TOP_CATEGORIES, rank_on: str = "exact") -> DataFrame:
    """The n categories with the highest mean stars, saved as a table and as a report."""
    v = F.col("v")
    stars = lines.as_double(lines.field(v, "stars")).alias("stars")
    categories = lines.as_string(lines.field(v, "categories")).alias("categories")
    rated, _ = lines.store_lines(review_lines, lines.RATING_RULES, [lines.text_of("business_id"), stars], f"{target}/reviews")
    listed, _ = lines.store_lines(business_lines, lines.BUSINESS_ID_RULES, [lines.text_of("business_id"), categories], f"{target}/business")
    saved = _saved(cops.top_categories(rated, listed, n, rank_on), f"{target}/ranking")
    write_report(reports.ranking_json(saved), f"{target}/report")
    return saved


def popular_of_lines(review_lines: DataFrame, target: str, threshold: int = THRESHOLD,
                     n_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Popular businesses, and the one-row report on how their reviews are laid out.

    Without ``n_partitions`` the layout is the one Spark chose for reading;
    with it, rows are placed by their middle-character bucket.  Businesses are
    counted on the rows as read, so one with a large part of all reviews is
    summed in every task first.
    """
    rows, _ = lines.store_lines(review_lines, lines.BUSINESS_ID_RULES, [lines.text_of("business_id")], f"{target}/reviews")
    rows = rows.select("business_id")
    placed = lops.place_by_bucket(rows, n_partitions) if n_partitions else rows
    n = n_partitions or lops.partition_count(rows)
    saved = _saved(popular_businesses(rows, threshold), f"{target}/popular")
    report = _saved(reports.layout_report(F.lit(n), lops.partition_sizes(placed, n), saved), f"{target}/layout")
    write_report(reports.layout_json(report), f"{target}/report")
    return saved, report


# ------------------------------------------------------- from a data folder

def _stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return load_stopwords(tables.stopword_lines(spark, folder))


def review_profile(spark: SparkSession, folder: str, year: str = YEAR, m: int = TOP_M,
                   n: int = TOP_N, target: str | None = None) -> DataFrame:
    """The review profile over the typed review table, written as a report."""
    target = target or run_folder(spark, "review_profile")
    rows = tables.reviews(spark, folder).select("user_id", "date", "text")
    return profile_of_rows(rows, _stopwords(spark, folder), target, year, m, n)


def review_profile_job(spark: SparkSession, folder: str, year: str = YEAR, m: int = TOP_M,
                       n: int = TOP_N, target: str | None = None) -> DataFrame:
    """The review profile from raw review lines and the stopword list."""
    target = target or run_folder(spark, "review_profile_job")
    return profile_of_lines(tables.review_lines(spark, folder), _stopwords(spark, folder), target, year, m, n)


def category_ranking_job(spark: SparkSession, folder: str, n: int = TOP_CATEGORIES,
                         target: str | None = None) -> DataFrame:
    """Top categories from raw lines, ranked on the unrounded mean."""
    target = target or run_folder(spark, "category_ranking")
    return ranking_of_lines(tables.review_lines(spark, folder), tables.business_lines(spark, folder), target, n)


def category_ranking_rounded_job(spark: SparkSession, folder: str, n: int = TOP_CATEGORIES,
                                 target: str | None = None) -> DataFrame:
    """Top categories from raw lines, rounded half up first and ranked on that."""
    target = target or run_folder(spark, "category_ranking_rounded")
    return ranking_of_lines(tables.review_lines(spark, folder), tables.business_lines(spark, folder), target, n, "rounded")


def popular_businesses_default_job(spark: SparkSession, folder: str, threshold: int = THRESHOLD,
                                   target: str | None = None) -> DataFrame:
    """Popular businesses from raw lines, with the default layout's report."""
    target = target or run_folder(spark, "popular_default")
    return popular_of_lines(tables.review_lines(spark, folder), target, threshold)[0]


def popular_businesses_custom_job(spark: SparkSession, folder: str, threshold: int = THRESHOLD,
                                  n_partitions: int = N_PARTITIONS, target: str | None = None) -> DataFrame:
    """Popular businesses from raw lines laid out by the middle-character bucket."""
    target = target or run_folder(spark, "popular_custom")
    return popular_of_lines(tables.review_lines(spark, folder), target, threshold, n_partitions)[0]


# --------------------------------------------------------------- from files

def _entries(df: DataFrame, job: str, field: str, position=None, name=None, value=None) -> DataFrame:
    return df.select(
        F.lit(job).alias("job"), F.lit(field).alias("field"),
        (F.lit(None) if position is None else F.col(position)).cast("bigint").alias("position"),
        (F.lit(None) if name is None else F.col(name)).cast("string").alias("name"),
        (F.lit(None) if value is None else F.col(value)).cast("double").alias("value"),
    )


def _listed(report: DataFrame, column: str, value: str) -> DataFrame:
    """The elements of a report's list with their positions from 1."""
    return report.select(F.posexplode(column).alias("i", value)).withColumn("i", F.col("i") + 1)


def reports_from_files(spark: SparkSession, review_path: str, business_path: str, stopword_path: str,
                       target: str | None = None) -> DataFrame:
    """Run all five documented jobs on files and list the entries of their reports.

    ``review_path`` and ``business_path`` name JSON Lines files, folders or
    patterns, ``stopword_path`` a text with one word a line.  Every job writes
    its report to ``<target>/<job>/report``.  An entry has the job, the
    report's field, its position in a list, its name and its number.
    """
    target = target or run_folder(spark, "reports_from_files")
    reviews, business = lines.read_text_lines(spark, review_path), lines.read_text_lines(spark, business_path)
    stopwords = load_stopwords(spark.read.text(stopword_path), "value")

    job = "review_profile_job"
    profile = profile_of_lines(reviews, stopwords, f"{target}/{job}")
    found = [_entries(profile, job, key, value=c) for key, c in (("A", "n_reviews"), ("B", "n_in_year"), ("C", "n_reviewers"))]
    authors = _listed(profile, "top_reviewers", "r").select("i", "r.*")
    found += [_entries(authors, job, "D", "i", "user_id", "n_reviews"), _entries(_listed(profile, "top_words", "w"), job, "E", "i", "w")]
    for job, rank_on in (("category_ranking_job", "exact"), ("category_ranking_rounded_job", "rounded")):
        ranked = ranking_of_lines(reviews, business, f"{target}/{job}", rank_on=rank_on)
        found.append(_entries(ranked, job, "result", "rank", "category", "avg_stars"))
    job = "popular_businesses_default_job"
    found.append(_entries(popular_of_lines(reviews, f"{target}/{job}")[0], job, "result", name="business_id", value="n_reviews"))
    job = "popular_businesses_custom_job"
    popular, layout = popular_of_lines(reviews, f"{target}/{job}", n_partitions=N_PARTITIONS)
    found += [
        _entries(popular, job, "result", name="business_id", value="n_reviews"),
        _entries(layout, job, "n_partitions", value="n_partitions"),
        _entries(_listed(layout, "n_items", "n"), job, "n_items", "i", value="n"),
    ]
    return reduce(DataFrame.unionByName, found)

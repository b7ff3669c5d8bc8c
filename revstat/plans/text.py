"""Queries over review texts: normalisation, word counts, text groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.functions.text import digit_year
from revstat.operators import words as wops
from revstat.operators.counting import unique_reviews
from revstat.sources import tables

TOP_N = 10


def _stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return wops.load_stopwords(tables.stopword_lines(spark, folder))


def load_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """The stopword set: stripped, case kept, one row per word."""
    return _stopwords(spark, folder)


LOAD_STOPWORDS_SQL = (
    "SELECT DISTINCT regexp_replace(word, '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x20\\x85\\xa0\\x{1680}"
    "\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\n\\x0b\\x0c\\r"
    "\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}"
    "\\x{3000}]+$', '', 'g') AS word FROM stopwords"
)


def normalized_text(spark: SparkSession, folder: str) -> DataFrame:
    return wops.normalized_texts(tables.reviews(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return wops.word_counts(tables.reviews(spark, folder), _stopwords(spark, folder))


def word_counts_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    return wops.word_counts(tables.reviews(spark, folder), _stopwords(spark, folder), keep_empty=True)


def top_words(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    return wops.top_words(tables.reviews(spark, folder), _stopwords(spark, folder), n)


def top_words_per_year(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    u = unique_reviews(tables.reviews(spark, folder), "date", "text")
    u = u.select(digit_year("date").alias("year"), "text").where(F.col("year").isNotNull())
    occ = wops.word_occurrences(u, _stopwords(spark, folder), keep=("year",))
    return wops.top_words_by(occ, ["year"], k)


def top_words_per_rating(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    u = unique_reviews(tables.reviews(spark, folder), "stars", "text").where(F.col("stars").isNotNull())
    occ = wops.word_occurrences(u, _stopwords(spark, folder), keep=("stars",))
    return wops.top_words_by(occ, ["stars"], k)


def word_mean_stars(spark: SparkSession, folder: str, min_reviews: int = 100) -> DataFrame:
    return wops.word_mean_stars(tables.reviews(spark, folder), _stopwords(spark, folder), min_reviews)


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    return wops.duplicate_texts(tables.reviews(spark, folder))


def review_word_stats(spark: SparkSession, folder: str) -> DataFrame:
    return wops.review_word_stats(tables.reviews(spark, folder))

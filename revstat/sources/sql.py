"""The rankings as table functions for SQL.

    SELECT * FROM top_categories(10)
    SELECT b.name, p.n_reviews FROM popular_businesses(500) p JOIN business b USING (business_id)

A function's argument reaches the plan as a constant, so Spark keeps the first
rows in each task, as for the Python queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstat.functions.numeric import round_half_even_exact
from revstat.operators.categories import category_means
from revstat.operators.counting import count_by
from revstat.operators.words import load_stopwords, word_counts

FUNCTIONS_SQL = [
    """
    CREATE OR REPLACE TEMPORARY FUNCTION top_categories(n BIGINT COMMENT 'how many')
    RETURNS TABLE (rank BIGINT, category STRING, avg_stars DOUBLE)
    COMMENT 'Categories with the highest mean rating'
    RETURN SELECT rank, category, avg_stars FROM (
      SELECT category, avg_stars, row_number() OVER (ORDER BY mean_stars DESC, category) AS rank FROM revstat_category_means)
    WHERE rank <= n
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION top_reviewers(m BIGINT COMMENT 'how many')
    RETURNS TABLE (rank BIGINT, user_id STRING, n_reviews BIGINT)
    COMMENT 'Authors with the most reviews'
    RETURN SELECT rank, user_id, n_reviews FROM (
      SELECT user_id, n_reviews, row_number() OVER (ORDER BY n_reviews DESC, user_id) AS rank FROM revstat_reviewer_counts)
    WHERE rank <= m
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION top_words(n BIGINT COMMENT 'how many')
    RETURNS TABLE (rank BIGINT, word STRING, n BIGINT)
    COMMENT 'The most frequent words of all reviews, without stopwords'
    RETURN SELECT rank, word, n_uses FROM (
      SELECT word, n_uses, row_number() OVER (ORDER BY n_uses DESC, word) AS rank FROM revstat_word_counts)
    WHERE rank <= top_words.n
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION popular_businesses(threshold BIGINT COMMENT 'reviews to surpass')
    RETURNS TABLE (business_id STRING, n_reviews BIGINT)
    COMMENT 'Businesses with more reviews than the threshold'
    RETURN SELECT business_id, n_reviews FROM revstat_business_counts WHERE n_reviews > threshold
    """,
]


def register_rankings(reviews: DataFrame, business: DataFrame, stopword_lines: DataFrame) -> SparkSession:
    """Make ``top_categories(n)``, ``top_reviewers(m)``, ``top_words(n)`` and ``popular_businesses(threshold)`` known to SQL.

    They belong to the session and read the given tables anew each time.
    """
    means = category_means(reviews, business)
    views = {
        "revstat_category_means": means.select("category", "mean_stars", round_half_even_exact("mean_stars").alias("avg_stars")),
        "revstat_reviewer_counts": count_by(reviews, "user_id"),
        "revstat_word_counts": word_counts(reviews, load_stopwords(stopword_lines)).withColumnRenamed("n", "n_uses"),
        "revstat_business_counts": count_by(reviews, "business_id"),
    }
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    for statement in FUNCTIONS_SQL:
        reviews.sparkSession.sql(statement)
    return reviews.sparkSession

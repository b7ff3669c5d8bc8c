"""Word statistics over review texts.

Words come from ``revstat.functions.words`` (letters only, lower case,
split on spaces).  Stopwords are stripped lines of a word list, matched
case-sensitively by an anti-join; the list is tiny, so the optimizer
broadcasts it by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstat.functions.text import normalize_text, strip_ws, words, words_keep_empty
from revstat.operators.counting import unique_reviews
from revstat.operators.ranking import top_k, top_k_per_group


def load_stopwords(lines: DataFrame, col: str = "word") -> DataFrame:
    """Distinct stripped lines; case kept, an empty line gives ''."""
    return lines.select(strip_ws(col).alias("word")).where(F.col("word").isNotNull()).distinct()


def word_occurrences(df: DataFrame, stopwords: DataFrame | None, keep=(), keep_empty=False) -> DataFrame:
    """One row per word occurrence of ``text``, stopwords removed."""
    split = words_keep_empty("text") if keep_empty else words("text")
    occ = df.select(*keep, F.explode(split).alias("word"))
    if stopwords is not None:
        occ = occ.join(stopwords, "word", "left_anti")
    return occ


def word_counts(reviews: DataFrame, stopwords: DataFrame, keep_empty: bool = False) -> DataFrame:
    occ = word_occurrences(reviews.select("text"), stopwords, keep_empty=keep_empty)
    return occ.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(reviews: DataFrame, stopwords: DataFrame, n: int) -> DataFrame:
    ranked = top_k(word_counts(reviews, stopwords), [F.col("n").desc(), F.col("word").asc()], n)
    return ranked.select("rank", "word", "n")


def top_words_by(occurrences: DataFrame, group: list[str], k: int) -> DataFrame:
    """Per group, the k most frequent words (count desc, word asc)."""
    counts = occurrences.groupBy(*group, "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, group, [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select(*group, "rank", "word", "n")


def normalized_texts(reviews: DataFrame) -> DataFrame:
    u = unique_reviews(reviews, "text")
    return u.select("review_id", normalize_text("text").alias("normalized"))


def review_word_stats(reviews: DataFrame) -> DataFrame:
    u = unique_reviews(reviews, "text")
    w = F.coalesce(words("text"), F.array().cast("array<string>"))
    split = u.select("review_id", F.explode(F.array(w)).alias("w"))
    return split.select(
        "review_id",
        F.size("w").cast("bigint").alias("n_words"),
        F.size(F.array_distinct("w")).cast("bigint").alias("n_distinct_words"),
    )


def word_mean_stars(reviews: DataFrame, stopwords: DataFrame, min_reviews: int) -> DataFrame:
    """Per word: reviews containing it and their mean stars (each review once)."""
    u = unique_reviews(reviews, "stars", "text").where(F.col("stars").isNotNull())
    per_review = u.select("stars", F.explode(F.array_distinct(words("text"))).alias("word"))
    per_review = per_review.join(stopwords, "word", "left_anti")
    return (
        per_review.groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"))
        .where(F.col("n_reviews") >= int(min_reviews))
    )


def duplicate_texts(reviews: DataFrame) -> DataFrame:
    """Reviews whose word lists are equal, grouped, with the smallest id.

    Texts are keyed by a SHA-256 of their space-joined words (words hold no
    spaces, so the join is one-to-one), which keeps long texts out of the
    shuffle.  Group statistics are a partial aggregate, so a boilerplate text
    shared by a third of all reviews does not gather its rows in one task.
    """
    u = unique_reviews(reviews, "text")
    keyed = (
        u.select("review_id", F.explode(F.array(words("text"))).alias("w"))
        .where(F.size("w") > 0)
        .select("review_id", F.sha2(F.concat_ws(" ", "w"), 256).alias("text_key"))
    )
    groups = (
        keyed.groupBy("text_key")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("review_id").alias("group_id"))
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(groups, "text_key").select("review_id", "group_id", "group_size")

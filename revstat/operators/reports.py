"""One-row reports that gather several small results into one row.

Each part is a one-row aggregate; they are stacked with ``unionByName`` and
folded into one row by a global aggregate, so no join is needed.  The lists
inside (top reviewers, top words, popular businesses) are bounded by their
k, except the popular-business list, which is bounded by the number of
businesses over the threshold: at scale, write ``popular_businesses`` as a
table and keep the report for the partition sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstat.operators.counting import count_by, in_year
from revstat.operators.ranking import top_k
from revstat.operators.words import word_counts
from revstat.sources.sinks import pairs


def ranked_list(ranked: DataFrame, fields: list[str], alias: str) -> DataFrame:
    """Fold ranked rows into one row holding array<struct<fields>> in rank order."""
    s = F.sort_array(F.collect_list(F.struct("rank", *fields)))
    return ranked.agg(F.transform(s, lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias(alias))


def fold_rows(parts: list[DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """Combine one-row frames, each holding some of ``columns``, into one row."""
    typed = []
    for p in parts:
        typed.append(
            p.select(*[
                (F.col(c) if c in p.columns else F.lit(None)).cast(t).alias(c) for c, t in columns
            ])
        )
    stacked = reduce(lambda a, b: a.unionByName(b), typed)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c, _ in columns])


TOP_REVIEWERS_TYPE = "array<struct<user_id:string,n_reviews:bigint>>"


def review_profile(reviews: DataFrame, stopwords: DataFrame, year: str, m: int, n: int,
                   texts: DataFrame | None = None) -> DataFrame:
    """Totals, reviews in a year, distinct reviewers, top reviewers and top words.

    ``texts`` optionally supplies the texts from another frame with a ``text``
    column; by default the review texts are used.
    """
    counts = reviews.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.coalesce(in_year("date", year), F.lit(False))).alias("n_in_year"),
    )
    reviewers = reviews.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n_reviewers"))
    per_user = count_by(reviews, "user_id")
    top_users = ranked_list(
        top_k(per_user, [F.col("n_reviews").desc(), F.col("user_id").asc()], m),
        ["user_id", "n_reviews"],
        "top_reviewers",
    )
    wc = word_counts(texts if texts is not None else reviews, stopwords)
    top_w = top_k(wc, [F.col("n").desc(), F.col("word").asc()], n)
    top_w = top_w.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "word"))), lambda r: r["word"]).alias("top_words")
    )
    return fold_rows(
        [counts, reviewers, top_users, top_w],
        [
            ("n_reviews", "bigint"),
            ("n_in_year", "bigint"),
            ("n_reviewers", "bigint"),
            ("top_reviewers", TOP_REVIEWERS_TYPE),
            ("top_words", "array<string>"),
        ],
    )


def profile_json(profile: DataFrame) -> DataFrame:
    """The profile as one JSON document {"A","B","C","D","E"}."""
    doc = F.struct(
        F.col("n_reviews").alias("A"),
        F.col("n_in_year").alias("B"),
        F.col("n_reviewers").alias("C"),
        pairs(F.col("top_reviewers"), "user_id", "n_reviews").alias("D"),
        F.col("top_words").alias("E"),
    )
    return profile.select(F.to_json(doc).alias("value"))


def ranking_json(ranked: DataFrame) -> DataFrame:
    """A category ranking as {"result": [[category, avg_stars], ...]} in rank order."""
    lst = F.sort_array(F.collect_list(F.struct("rank", "category", "avg_stars")))
    return ranked.agg(
        F.to_json(F.struct(pairs(lst, "category", "avg_stars").alias("result"))).alias("value")
    )


def layout_report(n_partitions: Column, sizes: DataFrame, popular: DataFrame) -> DataFrame:
    """(n_partitions, n_items, result) from partition sizes and popular businesses."""
    items = sizes.agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("partition_id", "n_items"))), lambda r: r["n_items"]
        ).alias("n_items")
    )
    result = popular.agg(
        F.sort_array(F.collect_list(F.struct("business_id", "n_reviews"))).alias("result")
    )
    folded = fold_rows(
        [items, result],
        [
            ("n_items", "array<bigint>"),
            ("result", "array<struct<business_id:string,n_reviews:bigint>>"),
        ],
    )
    return folded.select(n_partitions.cast("int").alias("n_partitions"), "n_items", "result")


def layout_json(report: DataFrame) -> DataFrame:
    doc = F.struct(
        "n_partitions",
        "n_items",
        pairs(F.col("result"), "business_id", "n_reviews").alias("result"),
    )
    return report.select(F.to_json(doc).alias("value"))

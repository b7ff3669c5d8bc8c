"""Category splitting, the review-category join and category rankings.

The ranking means are weighted by review: a review counts once for each
category entry of each business row of its business.  Instead of
repeating every review per entry, reviews are first reduced to one
(count, sum of stars) row per business; the join then multiplies these by
how often each category appears among the business's entries.  The answer
is the same, the join input shrinks from reviews to businesses, and the one
business that holds a tenth of all reviews becomes a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstat.functions.numeric import round_half_even_exact, round_half_up
from revstat.functions.text import split_categories
from revstat.operators.counting import unique_reviews
from revstat.operators.ranking import top_k


def business_categories(business: DataFrame, drop_trailing: bool = False) -> DataFrame:
    """One row per category entry per business row (a multiset)."""
    return business.select(
        "business_id",
        F.explode(split_categories("categories", drop_trailing)).alias("category"),
    )


def distinct_business_categories(business: DataFrame, keep_empty: bool = True) -> DataFrame:
    """The distinct categories of each business over all of its rows."""
    bc = business_categories(business).distinct()
    return bc if keep_empty else bc.where(F.col("category") != "")


def category_ratings(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Every rated review row paired with each category entry of its business."""
    rated = reviews.select("business_id", "stars").where(F.col("stars").isNotNull())
    return rated.join(business_categories(business), "business_id").select(
        "business_id", "category", "stars"
    )


def entry_multiplicity(business: DataFrame) -> DataFrame:
    """(business_id, category, mult): how often each entry occurs over a business's rows."""
    return business_categories(business).groupBy("business_id", "category").agg(
        F.count(F.lit(1)).alias("mult")
    )


def category_sums(rated: DataFrame, business: DataFrame) -> DataFrame:
    """(category, n_ratings, sum_stars) over the review-category pairs of ``rated``.

    ``rated`` holds (business_id, stars) rows with non-null stars.
    """
    per_business = rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")
    )
    return (
        per_business.join(entry_multiplicity(business), "business_id")
        .groupBy("category")
        .agg(
            F.sum(F.col("n") * F.col("mult")).alias("n_ratings"),
            F.sum(F.col("s") * F.col("mult")).alias("sum_stars"),
        )
    )


def category_means(reviews: DataFrame, business: DataFrame) -> DataFrame:
    rated = reviews.select("business_id", "stars").where(F.col("stars").isNotNull())
    sums = category_sums(rated, business)
    return sums.select(
        "category",
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
        (F.col("sum_stars") / F.col("n_ratings")).alias("mean_stars"),
    )


def rank_categories(means: DataFrame, n: int, rank_on: str = "exact") -> DataFrame:
    """Top n categories from (category, mean_stars).

    ``rank_on="exact"`` ranks on the unrounded mean and then rounds from the
    exact binary value, halves to even; ``rank_on="rounded"`` rounds half up
    first and ranks on the rounded value.  Ties go by category.
    """
    if rank_on == "exact":
        best = top_k(means, [F.col("mean_stars").desc(), F.col("category").asc()], n)
        return best.select("rank", "category", round_half_even_exact("mean_stars").alias("avg_stars"))
    if rank_on == "rounded":
        r = means.select("category", round_half_up("mean_stars").alias("avg_stars"))
        best = top_k(r, [F.col("avg_stars").desc(), F.col("category").asc()], n)
        return best.select("rank", "category", "avg_stars")
    raise ValueError(f"rank_on must be 'exact' or 'rounded', not {rank_on!r}")


def top_categories(reviews: DataFrame, business: DataFrame, n: int, rank_on: str = "exact") -> DataFrame:
    return rank_categories(category_means(reviews, business), n, rank_on)


def category_means_rounded(reviews: DataFrame, business: DataFrame) -> DataFrame:
    m = category_means(reviews, business)
    return m.select(
        "category",
        round_half_even_exact("mean_stars").alias("avg_even"),
        round_half_up("mean_stars").alias("avg_half_up"),
    )


def category_pairs(business: DataFrame) -> DataFrame:
    """Unordered pairs of categories listed together, with business counts.

    Each business contributes the pairs of its own distinct categories, a
    set bounded by the length of its listing.
    """
    cats = distinct_business_categories(business, keep_empty=False)
    a = cats.select("business_id", F.col("category").alias("category_a"))
    b = cats.select("business_id", F.col("category").alias("category_b"))
    return (
        a.join(b, "business_id")
        .where(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("n_businesses"))
    )


def category_year_means(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Mean stars per (category, year) over unique rated reviews with a year."""
    from revstat.functions.text import digit_year

    u = unique_reviews(reviews, "business_id", "stars", "date")
    u = u.select("business_id", "stars", digit_year("date").alias("year")).where(
        F.col("stars").isNotNull() & F.col("year").isNotNull()
    )
    per = u.groupBy("business_id", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    cats = distinct_business_categories(business)
    return (
        per.join(cats, "business_id")
        .groupBy("category", "year")
        .agg(F.sum("n").alias("n_reviews"), F.sum("s").alias("s"))
        .select("category", "year", F.col("n_reviews").cast("bigint"), (F.col("s") / F.col("n_reviews")).alias("mean_stars"))
    )


def category_catalog(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Businesses listing each category and the unique reviews they received.

    A review belongs to exactly one business, so the distinct reviews of a
    category are the sum of the distinct reviews of its businesses.
    """
    cats = distinct_business_categories(business, keep_empty=False)
    per_business = unique_reviews(reviews, "business_id").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        cats.join(per_business, "business_id", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n_businesses"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_reviews"),
        )
    )


def top_words_per_category(reviews: DataFrame, business: DataFrame, stopwords: DataFrame, k: int) -> DataFrame:
    """The k most frequent words of each category's reviews.

    Word occurrences are summed per business first, so the join with the
    categories carries one row per (business, word) instead of one per
    occurrence.
    """
    from revstat.operators.words import word_occurrences
    from revstat.operators.ranking import top_k_per_group

    u = unique_reviews(reviews, "business_id", "text")
    occ = word_occurrences(u, stopwords, keep=("business_id",))
    per_business = occ.groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("c"))
    cats = distinct_business_categories(business)
    counts = (
        per_business.join(cats, "business_id")
        .groupBy("category", "word")
        .agg(F.sum("c").cast("bigint").alias("n"))
    )
    ranked = top_k_per_group(counts, ["category"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("category", "rank", "word", "n")

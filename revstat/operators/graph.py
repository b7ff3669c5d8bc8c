"""Graph queries over the bipartite author-business review graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstat.operators.ranking import top_k_per_group
from revstat.sources.storage import shared_root


def review_edges(reviews: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) pairs."""
    return reviews.select("user_id", "business_id").distinct()


def connected_components(reviews: DataFrame) -> DataFrame:
    """Label every author and business with the smallest business id of its component.

    Labels spread alternately from businesses to authors and back, each node
    taking the smallest label among its neighbours and itself, until no
    business label changes.  Each round is two joins and two partial
    aggregates over the edge list; the labels are checkpointed to the shared
    folder every round so lineage stays short and a lost executor only
    recomputes one round.
    """
    spark = reviews.sparkSession
    shared_root(spark)
    edges = review_edges(reviews).checkpoint()
    labels = edges.select("business_id").distinct().withColumn("label", F.col("business_id")).checkpoint()
    user_labels = None
    while True:
        user_labels = (
            edges.join(labels, "business_id")
            .groupBy("user_id").agg(F.min("label").alias("label"))
            .checkpoint()
        )
        new = (
            edges.join(user_labels, "user_id")
            .groupBy("business_id").agg(F.min("label").alias("spread"))
            .join(labels, "business_id")
            .select("business_id", F.least("spread", "label").alias("label"), (F.col("spread") < F.col("label")).alias("moved"))
            .checkpoint()
        )
        changed = new.where("moved").limit(1).count()
        labels = new.select("business_id", "label")
        if changed == 0:
            break
    users = user_labels.select(F.lit("user").alias("node_type"), F.col("user_id").alias("node_id"), F.col("label").alias("component_id"))
    businesses = labels.select(F.lit("business").alias("node_type"), F.col("business_id").alias("node_id"), F.col("label").alias("component_id"))
    return users.unionByName(businesses)


def similar_businesses(reviews: DataFrame, k: int = 5, max_businesses: int = 200, min_shared: int = 2) -> DataFrame:
    """Per business, the k businesses sharing most reviewers.

    Authors with more than ``max_businesses`` businesses are left out, which
    bounds the pairs any one author contributes.  Pairs are generated once
    (a < b), counted with a partial aggregate, filtered, then mirrored.
    """
    edges = review_edges(reviews)
    active = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") <= int(max_businesses))
    kept = edges.join(active.select("user_id"), "user_id", "left_semi")
    a = kept.select("user_id", F.col("business_id").alias("a"))
    b = kept.select("user_id", F.col("business_id").alias("b"))
    shared = (
        a.join(b, "user_id").where(F.col("a") < F.col("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared"))
        .where(F.col("n_shared") >= int(min_shared))
    )
    both = shared.select(F.col("a").alias("business_id"), F.col("b").alias("other_id"), "n_shared").unionByName(
        shared.select(F.col("b").alias("business_id"), F.col("a").alias("other_id"), "n_shared")
    )
    ranked = top_k_per_group(both, ["business_id"], [F.col("n_shared").desc(), F.col("other_id").asc()], k)
    return ranked.select("business_id", "rank", "other_id", "n_shared")

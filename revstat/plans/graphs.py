"""Graph queries over the author-business review graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstat.operators import graph
from revstat.sources import tables


def review_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.connected_components(tables.reviews(spark, folder))


def similar_businesses(spark: SparkSession, folder: str, k: int = 5, max_businesses: int = 200) -> DataFrame:
    return graph.similar_businesses(tables.reviews(spark, folder), k, max_businesses)

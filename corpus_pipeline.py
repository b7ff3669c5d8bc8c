"""From raw documents to packed token sequences.

Each stage takes all documents that the one before kept and is written as
Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.llm.exact_duplicates import exact_duplicates
from revstat.llm.languages import UNKNOWN, fit_text_model, identify
from revstat.llm.mixing import mix_plan, place_of, with_copies
from revstat.llm.near_duplicates import near_duplicates
from revstat.llm.packing import pack
from revstat.llm.queries import vocabulary_path
from revstat.llm.tables import written
from revstat.sources.tables import table


KEY = {"corpus_pipeline": "row key"}


def key_of(docs: DataFrame) -> str | None:
    """The column that ``keyed`` added, known by its metadata and not by its name."""
    return next((f.name for f in docs.schema if f.metadata == KEY), None)


def keyed(docs: DataFrame) -> DataFrame:
    """The documents as a written table with a key that no two rows share.

    A ``doc_id`` may be missing, delivered twice or used for two texts, so
    stages decide on rows.  The column stays with the documents up to the mix,
    so their texts are copied for it only once.  Its name is one that the
    documents don't use.
    """
    if key_of(docs):
        return docs
    name = next(x for x in ("row_key", *(f"row_key_{i}" for i in range(len(docs.columns)))) if x not in docs.columns)
    return written(docs.withColumn(name, F.monotonically_increasing_id().alias(name, metadata=KEY)), "rows")


def by_key(rows: DataFrame) -> DataFrame:
    """The texts with their row keys as ids."""
    return rows.select(F.col(key_of(rows)).alias("doc_id"), "text")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose keys are not in the column ``row`` of ``dropped``.

    The short list is written first, so Spark knows its size and moves the
    texts only when the list is too long to be sent to every task.
    """
    gone = written(dropped.select("row"), "dropped")
    return rows.join(gone, rows[key_of(rows)] == gone["row"], "left_anti")


def one_of_each(rows: DataFrame, groups: DataFrame, *first: Column) -> DataFrame:
    """Keep exactly one row of each group of ``(row, group)``, where rows are named by their keys.

    The row that comes first by ``first`` stays, then the one with the smallest
    ``doc_id``; rows without an id come last.
    """
    key = F.col(key_of(rows)).alias("row")
    order = F.struct(*(x.alias(f"first_{i}") for i, x in enumerate(first)), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), key)
    stays = groups.join(rows.select(key, order.alias("order")), "row").groupBy("group").agg(F.min("order")["row"].alias("row"))
    return without(rows, rows.select(key).join(stays, "row", "left_anti"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any of the languages that the documents declare."""
    model = fit_text_model(docs)
    if model.languages == [UNKNOWN]:
        return docs
    rows = keyed(docs)
    found = identify(rows.select(F.col(key_of(rows)).alias("id"), "text", F.col("source").alias("address")), model)
    return without(rows, found.where(F.col("lang") == UNKNOWN).withColumnRenamed("id", "row"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents that are equal apart from white space, the longest."""
    rows = keyed(docs)
    groups = exact_duplicates(by_key(rows)).select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return one_of_each(rows, groups, -F.char_length(F.coalesce("text", F.lit(""))))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents whose five-word shingles agree to 80% or more."""
    rows = keyed(docs)
    groups = near_duplicates(by_key(rows), percent=80).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return one_of_each(rows, groups)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their shares."""
    docs = docs.drop(key_of(docs) or "")
    plan = written(mix_plan(docs), "mix")
    rows = with_copies(docs.select(F.struct("*").alias("document"), "source", place_of().alias("place")), plan).where("copies > 0")
    return rows.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids, one row per piece of a document."""
    return pack(docs, vocabulary_path())


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs

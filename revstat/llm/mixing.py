"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revstat.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``(source_size, weight)``.

    The sum of all sizes is shared by weight.  A source stops at ``max_epochs``
    times its size, and its excess goes to the others by weight, until none is
    above its limit.  Each round needs three sums over the sources; the level
    (words per unit of weight) only rises, so the rounds end.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, full = 0.0, -1
    while True:
        capped = cap < F.col("weight") * F.lit(level)
        used, free, n = sources.agg(
            F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0)), F.count_if(capped)
        ).first()
        if n == full or not free:
            break
        level, full = max(level, (total - used) / free), n
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def place_of(seed: int = 17) -> Column:
    """A document's fixed place in a seeded order, from 0 to 2**63 - 1.

    It depends on the text too, as documents may lack an id or share one.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 1)


def word_count() -> Column:
    return F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("bigint")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, last_place``.

    Every document of the source is taken ``whole`` times, and once more if its
    place in the seeded order is at most ``last_place``.  That cut meets the
    rest of the target to within half a document.  The order is cut into 4096
    slices per source whose sums are added up first, so only the one slice with
    the cut is ordered row by row.
    """
    sized = written(
        docs.select("source", word_count().alias("size"), place_of(seed).alias("place")).withColumn("slice", F.shiftright("place", 51)),
        "sizes",
    )
    parts = written(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    sources = parts.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    filled = water_fill(written(sources.withColumn("weight", weight), "sources"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    filled = filled.withColumn("whole", F.floor(epochs).cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    cut = (
        parts.withColumn("before", before).join(filled.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
        .where("rest > 0 and before <= rest and rest < before + slice_size").select("s", F.col("slice").alias("t"), "before", "rest")
    )
    inside = Window.partitionBy("source").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        sized.join(cut, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("t")))
        .withColumn("middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
        .groupBy("s", "t").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("place"))
        .select("s", F.coalesce("place", F.shiftleft("t", 51) - 1).alias("last_place"))
    )
    return filled.join(last, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("last_place", F.lit(-1)).alias("last_place")
    )


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size, target, copies`` to rows with the ``source`` and ``place`` of documents that ``plan`` was made for."""
    plan = plan.withColumnRenamed("source", "planned_source")
    copies = F.col("whole") + (F.col("place") <= F.col("last_place")).cast("int")
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("planned_source")))
    return joined.select(*rows.columns, "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """How often each document goes into a mix with the wanted share per source.

    ``docs`` needs ``doc_id, text, source``.  Returns one row per input row:
    ``doc_id, source, size, source_size, target, copies, taken``.  Sizes are
    numbers of words; sources in code-point order, null last, have the weights
    in turn.  The same rows always give the same mix.  Null and empty texts have
    size 0; without words every target is 0.  Rows with equal ids and texts are
    taken equally often.
    """
    docs = docs.select("doc_id", "text", "source")
    plan = written(mix_plan(docs, weights, max_epochs, seed), "mix")
    sized = docs.select("doc_id", "source", word_count().alias("size"), place_of(seed).alias("place"))
    return with_copies(sized, plan).select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))

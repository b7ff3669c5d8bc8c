"""Exact duplicates through an extendible-hash index, in built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstat.llm.tables import written

SPACES = " \t\n\x0b\x0c\r"


def without_spaces(text: Column) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for c in SPACES:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Buckets of an extendible-hash directory over distinct 64-bit ``key``s.

    The directory doubles, one more leading bit each time, until no bucket
    holds more than ``capacity`` keys; a bucket that fits earlier keeps its
    shorter prefix.  Returns ``(slot, depth, bucket)`` for each slot of the
    full directory, and the directory's number of bits.
    """
    total = keys.count()
    bits = 1
    while True:
        slots = keys.groupBy(slot_of(F.col("key"), bits).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
        if (2**bits * capacity >= total and not slots.where(F.col("n") > capacity).head(1)) or bits == 62:
            break
        bits += 1 if 2**bits * capacity >= total else max(1, (total // (2**bits * capacity)).bit_length() - 1)
    up = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    up = up.withColumn("prefix", F.expr(f"shiftright(slot, {bits} - depth)"))
    fits = up.groupBy("depth", "prefix").agg(F.sum("n").alias("n")).where(F.col("n") <= capacity).drop("n")
    own = up.join(fits, ["depth", "prefix"]).groupBy("slot").agg(F.min("depth").alias("depth"))
    return own.withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)")), bits


def slot_of(key: Column, bits: int) -> Column:
    """The leading ``bits`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - bits)


def exact_duplicates(docs: DataFrame, capacity: int = 4096) -> DataFrame:
    """Find texts that are equal apart from ASCII white space.

    ``docs`` needs ``doc_id`` (bigint) and ``text``.  Returns one row per input
    row: ``doc_id, keep_id, group_size, kept, text_sha256``.  In each
    group the row with the most code points in its original text stays, then
    the one with the smallest id; rows without an id come last.  Null texts
    count as empty, and empty texts are equal.  Rows that repeat the kept id
    are all kept.

    Keys are 64-bit hashes.  An extendible directory splits them into buckets
    of at most ``capacity`` distinct keys, and the index rows are written in
    bucket order to the shared folder.  A key that occurs once is done.  For
    the others the texts themselves are compared: each text meets the index row
    of its key, equal texts are counted, and different texts under one key stay
    apart as a chain.
    """
    normal = without_spaces(F.col("text"))
    rows = written(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.char_length(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("length"),
            normal.alias("normal"),
        ).select("doc_id", "length", F.xxhash64("normal").alias("key"), F.sha2("normal", 256).alias("text_sha256")),
        "fingerprints",
    )
    keys = written(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "keys")
    slots, bits = directory(keys, capacity)
    index = written(
        keys.withColumn("slot", slot_of(F.col("key"), bits)).join(slots, "slot").select("bucket", "depth", "key", "n")
        .repartitionByRange("bucket").sortWithinPartitions("bucket", "key"),
        "index",
    )
    repeated = index.where("n > 1").select("bucket", "key")
    texts = docs.select(normal.alias("normal")).select(F.xxhash64("normal").alias("key"), "normal")
    # Texts meet their keys by key range at any size, as the list of repeated keys grows with the input.
    chains = (
        texts.join(repeated.hint("merge"), "key").groupBy("bucket", "key", "normal").agg(F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("normal", 256).alias("text_sha256"), "group_size")
    )
    best = F.min(F.struct((-F.col("length")).alias("l"), F.col("doc_id").isNull().alias("u"), F.col("doc_id").alias("keep_id")))
    stays = rows.groupBy("key", "text_sha256").agg(best.alias("best"))
    groups = chains.join(stays, ["key", "text_sha256"]).select("key", "text_sha256", "group_size", F.col("best.keep_id").alias("keep_id"), F.lit(True).alias("shared"))
    keep = F.when(F.col("shared"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return (
        rows.join(groups, ["key", "text_sha256"], "left")
        .select(
            "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
            F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
        )
    )

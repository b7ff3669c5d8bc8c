"""Harmonic packing of token sequences."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstat.llm.tables import written
from revstat.llm.tokens import Encoder, read_vocabulary

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint, part int, place bigint"


def piece_lengths(n: int, capacity: int) -> list[int]:
    """Cut ``n`` tokens into lengths that fill sequences in equal numbers.

    After the full sequences, a rest of at least an eighth of the capacity gives
    the largest capacity/k (rounded down) that it holds, again and again.  What
    is left stays whole, as does a rest that nearly fills a sequence.
    """
    out = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        whole = rest < max(1, capacity // 8) or rest >= capacity - capacity // 64
        piece = rest if whole else capacity // -(-capacity // rest)
        out.append(piece)
        rest -= piece
    return out


def fill_batches(vocabulary: str, capacity: int, end_id: int):
    """A mapInArrow function that encodes, cuts and packs the documents of a task.

    Pieces of one length share sequences, capacity // length to each.  Complete
    sequences leave at once; at the end the pieces of incomplete ones leave with
    a null sequence and their place among this task's pieces of that length.
    """

    def run(batches):
        encoder = Encoder(vocabulary)
        part = TaskContext.get().partitionId()
        waiting, made = defaultdict(list), 0
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                few = batch.slice(low, 1000)
                out = []
                for doc, ids in zip(few.column(0).to_pylist(), encoder.encode(few.column(1))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    start = 0
                    for n in piece_lengths(len(ids), capacity):
                        held = waiting[n]
                        held.append((doc, start, n, len(ids), ids[start : start + n].tobytes()))
                        start += n
                        if len(held) == capacity // n:
                            out += [(*x, (part << 32) + made, i * n, part, None) for i, x in enumerate(held)]
                            made += 1
                            held.clear()
                if out:
                    yield _batch(out)
        rest = [(*x, None, None, part, i) for held in waiting.values() for i, x in enumerate(held)]
        if rest:
            yield _batch(rest)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = [x.split()[0] for x in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _last_sequences(capacity: int):
    """Pack the pieces that fill no sequence of their length, longest first."""

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["length", "part", "place"]).to_pylist(), key=lambda r: (-r["length"], r["part"], r["place"]))
        room: list[int] = []
        for r in rows:
            at = next((i for i, x in enumerate(room) if x >= r["length"]), len(room))
            if at == len(room):
                room.append(capacity)
            r["number"], r["offset"] = at, capacity - room[at]
            room[at] -= r["length"]
        return pa.Table.from_pylist(rows, pa.schema([("length", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("number", pa.int64()), ("offset", pa.int64())]))

    return run


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack documents into token sequences of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; null counts as empty.  Each
    document is its ids and then ``end_id``.  Returns one row per piece:
    ``doc_id, start, length, doc_tokens, ids, sequence_id, offset`` with the ids
    as little-endian unsigned 32-bit numbers.  Rows that repeat a document are
    packed each time.  An empty table gives no sequence.

    Every task fills sequences on its own, a fixed number of equally long pieces
    to each.  Only incomplete sequences (at most one per length and task) are
    completed across tasks, by numbering the pieces of each length; what then
    fills no sequence is under one sequence per length, a bounded number of
    pieces, which one task packs longest first.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = written(docs.mapInArrow(fill_batches(vocabulary, capacity, end_id), PIECES), "pieces")
    columns = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    rest = pieces.where("sequence_id is null").drop("sequence_id", "offset")

    counts = rest.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    by_length = Window.partitionBy("length")
    bases = counts.select(
        "length", "part", (F.sum("n").over(by_length.orderBy("part")) - F.col("n")).alias("base"), F.sum("n").over(by_length).alias("total")
    )
    each = F.expr(f"{capacity} div length")
    numbered = (
        rest.select("length", "part", "place").join(bases, ["length", "part"])
        .withColumn("at", F.col("base") + F.col("place"))
        .withColumn("complete", F.col("at") < F.col("total") - F.col("total") % each)
    )
    # The upper half of the ids is free: a task's own sequences start at its number times 2**32.
    shared = numbered.where("complete").select(
        "length", "part", "place",
        (F.lit(2**62) + F.col("length") * F.lit(2**48) + F.expr(f"at div ({capacity} div length)")).alias("sequence_id"),
        (F.col("at") % each * F.col("length")).alias("offset"),
    )
    last = (
        numbered.where("not complete").select("length", "part", "place").withColumn("one", F.lit(1)).groupBy("one")
        .applyInArrow(_last_sequences(capacity), "length bigint, part int, place bigint, number bigint, offset bigint")
        .select("length", "part", "place", (F.lit(2**61) + F.col("number")).alias("sequence_id"), "offset")
    )
    placed = rest.join(shared.unionByName(last), ["length", "part", "place"])
    return pieces.where("sequence_id is not null").select(*columns).unionByName(placed.select(*columns))

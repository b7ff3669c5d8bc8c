"""Near-duplicate documents by MinHash banding with links confirmed on full shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstat.llm.components import components
from revstat.llm.shingles import MinHash, mix, shingle_set, text_bytes
from revstat.llm.tables import written

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def sketch_batches(bands: int, rows: int):
    """A mapInArrow function: set size, set fingerprint and band keys per document."""

    def run(batches):
        minhash = MinHash(bands, rows)
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            n = len(offsets) - 1
            size, a, b = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            keys = np.zeros((n, bands), np.int64)
            for i in range(n):
                s = shingle_set(raw[offsets[i] : offsets[i + 1]])
                if len(s):
                    size[i], a[i], b[i] = len(s), s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)
                    keys[i] = minhash.band_keys(minhash.signature(s))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of all intersections between two lists of shingle sets.

    Sets become 0/1 rows over the shingles found on both sides; products of
    ``width`` columns at a time keep memory bounded.
    """
    flat_l, flat_r = np.concatenate(left), np.concatenate(right)
    rows_l = np.repeat(np.arange(len(left)), [len(s) for s in left])
    rows_r = np.repeat(np.arange(len(right)), [len(s) for s in right])
    common = np.intersect1d(flat_l, flat_r)
    at_l, at_r = np.searchsorted(common, flat_l), np.searchsorted(common, flat_r)
    at_l[at_l == len(common)] = 0
    at_r[at_r == len(common)] = 0
    keep_l = common[at_l] == flat_l if len(common) else np.zeros(len(flat_l), bool)
    keep_r = common[at_r] == flat_r if len(common) else np.zeros(len(flat_r), bool)
    rows_l, at_l, rows_r, at_r = rows_l[keep_l], at_l[keep_l], rows_r[keep_r], at_r[keep_r]
    order_l, order_r = np.argsort(at_l, kind="stable"), np.argsort(at_r, kind="stable")
    rows_l, at_l, rows_r, at_r = rows_l[order_l], at_l[order_l], rows_r[order_r], at_r[order_r]
    out = np.zeros((len(left), len(right)), np.float64)
    for low in range(0, len(common), width):
        m_l, m_r = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        for m, rows, at in ((m_l, rows_l, at_l), (m_r, rows_r, at_r)):
            i, j = np.searchsorted(at, [low, low + width])
            m[rows[i:j], at[i:j] - low] = 1
        out += m_l @ m_r.T
    return out.astype(np.int64)


def links(ids: np.ndarray, side: np.ndarray, sets: list[np.ndarray], minhash: MinHash, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between rows of side 0 and side 1.

    Where all rows have side 0, the rows are linked among themselves.
    Signatures that agree far too rarely for the threshold rule a row out;
    what is left is compared on the full sets.
    """
    first = np.flatnonzero(side == 0)
    second = np.flatnonzero(side == 1) if (side == 1).any() else first
    signatures = np.stack([minhash.signature(s) for s in sets])
    want = percent / 100
    least = want - 5 * (want * (1 - want) / signatures.shape[1]) ** 0.5
    near = np.zeros((len(first), len(second)), bool)
    for i, x in enumerate(first):
        near[i] = (signatures[second] == signatures[x]).mean(axis=1) >= least
        near[i] &= second != x
    rows, cols = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    if len(rows) == 0:
        return []
    first, second, near = first[rows], second[cols], near[np.ix_(rows, cols)]
    both = shared_counts([sets[i] for i in first], [sets[i] for i in second])
    size = np.array([len(s) for s in sets])
    union = size[first][:, None] + size[second][None, :] - both
    found, root = [], {}

    def top(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, j in np.argwhere(near & (100 * both >= percent * union)):
        a, b = top(int(ids[first[i]])), top(int(ids[second[j]]))
        if a != b:
            root[max(a, b)] = min(a, b)
            found.append((int(ids[first[i]]), int(ids[second[j]])))
    return found


def near_duplicates(docs: DataFrame, percent: int = 80, bands: int = 48, rows: int = 7, block: int = 1000, block_shingles: int = 1_000_000) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (bigint) and ``text``.  Returns one row per input
    row: ``doc_id, n_shingles, component_id, kept``.

    - Documents with equal sets form a class, found by set fingerprint, so a
      large group of copies becomes one node.
    - Classes that share a band of ``rows`` minima are tied to the smallest
      class of that band, one tie per class and band, never all pairs.  With
      48 bands of 7 minima, two sets at similarity 0.80 share none with a
      chance of about 1 in 80,000.
    - Ties give loose groups.  Only texts in loose groups are read again; each
      group is compared on signatures and then on full sets, in blocks of about
      ``block`` documents, so no task holds a whole large group.
    - Confirmed links give the components.

    Null or empty texts have no shingles and link with nothing.  Rows that
    repeat a ``doc_id`` are one document.  A row without ``doc_id`` only joins
    documents with an equal set, and is kept where there is none.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(docs.mapInArrow(sketch_batches(bands, rows), SKETCH_SCHEMA), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    classes = written(
        sketches.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands")),
        "classes",
    )
    banded = classes.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least <> most")
    ties = banded.join(shared.select("band", "least"), "band").select(F.col("node").alias("a"), F.col("least").alias("b"))
    loose = written(components(ties), "loose")

    confirmed = _confirmed_links(docs, classes, loose, MinHash(bands, rows), percent, block, block_shingles)
    groups = components(confirmed)
    named = classes.select(*key, "node").join(groups, "node", "left").select(*key, F.coalesce("component", "node").alias("component"))
    return (
        sketches.drop("bands").join(named, key, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _confirmed_links(docs, classes, loose, minhash, percent, block, block_shingles) -> DataFrame:
    """Links on full sets inside loose groups, from one task per pair of blocks."""
    members = loose.join(classes.select("node", "n_shingles"), "node")
    split = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(block)), F.ceil(F.sum("n_shingles") / F.lit(block_shingles))).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    places = (
        members.join(split, "component")
        .select("node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            "node", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            F.when(F.col("own") <= F.col("other"), 0).otherwise(1).alias("side"),
        )
    )
    # The list of grouped documents grows with the input, so it is never sent to every task.
    texts = docs.join(loose.select(F.col("node").alias("doc_id")).hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    work = texts.join(places, F.col("doc_id") == F.col("node")).select("component", "low", "high", "side", "node", "text")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        raw, offsets = text_bytes(table["text"].chunk(0))
        sets = [shingle_set(raw[i:j]) for i, j in zip(offsets[:-1], offsets[1:])]
        found = links(table["node"].to_numpy(), table["side"].to_numpy(), sets, minhash, percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return work.groupBy("component", "low", "high").applyInArrow(compare, "a bigint, b bigint")

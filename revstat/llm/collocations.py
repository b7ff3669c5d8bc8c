"""Phrase collocations from word suffix trees that are built in independent groups."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstat.llm.tables import written
from revstat.operators.ranking import top_k_per_group

NO_LANGUAGE = "und"
# 0xFF never occurs in UTF-8, so it can mark the end of a piece.
END = b"\xff"
_PLAIN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r" + bytes(range(65, 91)), END * 10 + bytes(range(97, 123)))
_GAP = re.compile(rb"[ \t\n]")
BUCKETS = 1 << 14
# Suffixes collected before they are sent off, and the text taken apart at once.  A slice has
# at most 2**20 words, and so many different ones may be held before it, so ids have 21 bits.
HELD, SLICE_BYTES, ID_BITS = 1 << 22, 1 << 21, 21


class Leaves:
    """Suffixes of one language, cut after three words, with the ids of their words; id 0 ends a piece."""

    def __init__(self, lang: str):
        self.seed, self.carry = crc32(lang.encode()), []
        self.clear()

    def clear(self) -> None:
        self.index = defaultdict()
        self.index.default_factory = self.index.__len__
        self.index[END]
        self.held, self.size = [], 0

    def add(self, data: bytes, last: bool = False) -> None:
        """Take in a stretch of text that ends between two words."""
        words = self.carry + data.translate(_PLAIN).replace(END, b" \xff ").split() + [END, END] * last
        self.carry = words[-2:]
        if len(words) > 2:
            ids = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
            third = np.where(ids[1:-1] > 0, ids[2:], 0)
            self.held.append(((ids[:-2] << 2 * ID_BITS) + (ids[1:-1] << ID_BITS) + third)[ids[:-2] > 0])
            self.size += len(words)

    @property
    def full(self) -> bool:
        return self.size > HELD or len(self.index) > 1 << (ID_BITS - 1)

    def take(self) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """All words, the hash of each, the different suffixes as three rows of word ids, and their totals; starts anew."""
        words = list(self.index)
        hashes = np.fromiter((crc32(w, self.seed) for w in words), np.int64, len(words))
        codes, totals = np.unique(np.concatenate(self.held), return_counts=True)
        self.clear()
        mask = (1 << ID_BITS) - 1
        return words, hashes, np.stack([codes >> 2 * ID_BITS, codes >> ID_BITS & mask, codes & mask]), totals


def suffixes(batches) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Read ``lang, text`` batches in bounded memory: ``Leaves.take`` per language, whenever enough are held."""
    languages: dict[str, Leaves] = {}

    def full():
        for lang, leaves in languages.items():
            if leaves.held:
                yield lang, *leaves.take()

    for batch in batches:
        rows = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if text.is_valid:
                rows[lang].append(text.as_buffer())
        for lang, texts in rows.items():
            leaves = languages.setdefault(lang, Leaves(lang))
            data, at = b"\n".join(texts), 0
            while at < len(data):
                gap = _GAP.search(data, at + SLICE_BYTES)
                end = gap.start() if gap else len(data)
                leaves.add(data[at:end], last=end == len(data))
                at = end
                if leaves.full or sum(x.size for x in languages.values()) > HELD:
                    yield from full()
        # The carried words are the ends of pieces, so a language may be forgotten between batches.
        if len(languages) > 1000:
            yield from full()
            languages.clear()
    yield from full()


def _bucket_sizes(batches):
    sizes = np.zeros(BUCKETS, np.int64)
    for _, _, hashes, leaves, totals in suffixes(batches):
        np.add.at(sizes, hashes[leaves[0]] % BUCKETS, totals)
    at = np.flatnonzero(sizes)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(sizes[at], pa.int64())], ["bucket", "n"])


def group_prefixes(sizes: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups for each bucket of first words.

    Small buckets share a group of up to ``budget`` suffixes.  A larger one
    gets groups of its own, which divide it by the second word.
    """
    parts = np.maximum(1, -(-sizes // budget))
    first, group, room = np.zeros(len(sizes), np.int64), 0, budget
    for i in np.flatnonzero(sizes):
        if parts[i] > 1 or sizes[i] > room:
            group, room = group + 1, budget
        first[i] = group
        if parts[i] > 1:
            group, room = group + int(parts[i]), budget
        else:
            room -= int(sizes[i])
    return first, parts


BLOCK = "lang string, part bigint, whole boolean, words binary, leaves binary, totals binary"


def _blocks(first: np.ndarray, parts: np.ndarray):
    """Send each group its suffixes: equal ones counted, words written once for each block."""
    def blocks(batches):
        for lang, words, hashes, leaves, totals in suffixes(batches):
            bucket = hashes[leaves[0]] % BUCKETS
            group = first[bucket] + hashes[leaves[1]] // BUCKETS % parts[bucket]
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order])) + 1
            for some in np.split(order, cuts) if len(order) else []:
                used, local = np.unique(leaves[:, some], return_inverse=True)
                local = local.reshape(3, -1).astype(np.uint16 if len(used) < 1 << 16 else np.uint32)
                row = {
                    "lang": lang, "part": int(group[some[0]]), "whole": bool(parts[bucket[some[0]]] == 1),
                    "words": b" ".join(words[i] for i in used), "leaves": local.tobytes(), "totals": totals[some].astype(np.int32).tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], _BLOCK)
    return blocks


_BLOCK = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("whole", pa.bool_()), ("words", pa.binary()), ("leaves", pa.binary()), ("totals", pa.binary())])
NODE = "lang string, phrase string, size int, n bigint"
_NODE = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])


def _subtree(least: int):
    """Build the suffix tree of one group and read the totals of its nodes."""
    def subtree(blocks: pa.Table) -> pa.Table:
        index = defaultdict()
        index.default_factory = index.__len__
        index[END]
        leaves, totals = [], []
        for b in blocks.select(["words", "leaves", "totals"]).to_pylist():
            ids = np.fromiter(map(index.__getitem__, b["words"].split(b" ")), np.int64)
            count = np.frombuffer(b["totals"], np.int32)
            kind = np.uint16 if len(b["leaves"]) == 6 * len(count) else np.uint32
            leaves.append(ids[np.frombuffer(b["leaves"], kind).reshape(3, -1)])
            totals.append(count)
        leaves, totals, words = np.concatenate(leaves, axis=1), np.concatenate(totals).astype(np.int64), list(index)
        order = np.lexsort((leaves[2], (leaves[0] << 32) + leaves[1]))
        leaves, totals = leaves[:, order], totals[order]
        whole = blocks.column("whole")[0].as_py()
        phrases, sizes, counts = [None], [0], [int(totals.sum())]
        change = np.arange(leaves.shape[1]) == 0
        for depth in range(3):
            # A node begins where the words down to its depth change; its total is that of the leaves below.
            change[1:] |= leaves[depth, 1:] != leaves[depth, :-1]
            start = np.flatnonzero(change)
            n = np.add.reduceat(totals, start)
            kept = (leaves[depth, start] > 0) & (n >= (least if whole or depth else 1))
            phrases += [b" ".join(words[i] for i in path).decode() for path in leaves[: depth + 1, start[kept]].T]
            sizes += [depth + 1] * int(kept.sum())
            counts += n[kept].tolist()
        lang = [blocks.column("lang")[0].as_py()] * len(phrases)
        return pa.Table.from_arrays([pa.array(lang, pa.string()), pa.array(phrases, pa.string()), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], schema=_NODE)
    return subtree


def phrase_counts(docs: DataFrame, least: int = 10, budget: int = 2_000_000) -> DataFrame:
    """Exact occurrences of all phrases of one to three words with at least ``least`` of them.

    Returns ``lang, phrase, size, n``; a row of size 0 holds a language's number
    of words.  The first pass counts first words in a fixed number of buckets,
    from which groups of at most about ``budget`` suffixes are made.  The
    second sends every suffix to its group.  Each group then builds its part of
    the suffix tree on its own, down to three words.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    sizes = np.zeros(BUCKETS, np.int64)
    for r in rows.mapInArrow(_bucket_sizes, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        sizes[r.bucket] = r.n
    blocks = rows.mapInArrow(_blocks(*group_prefixes(sizes, budget)), BLOCK)
    nodes = blocks.groupBy("lang", "part").applyInArrow(_subtree(least), NODE)
    # A first word whose groups divide it has a total in each.
    return written(nodes, "phrase_parts").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def association(a: Column, l: Column, r: Column) -> Column:
    """1,000,000 a² / (l r), rounded down; exact for counts of up to 15 digits."""
    a, l, r = (x.cast("decimal(15,0)") for x in (a, l, r))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, l * r)


def collocations(docs: DataFrame, least: int = 10, inside: int = 50, k: int = 2000, budget: int = 2_000_000) -> DataFrame:
    """The phrases of two or three words that belong together most, for each language.

    ``docs`` needs ``lang`` and ``text``.  A-Z are lower-cased.  Punctuation
    ``. , ; : ! ?`` and line ends divide a text into pieces, and blanks and tabs
    divide those into words; phrases don't cross pieces.  A missing language
    counts as ``und``; null and empty texts have no words.

    A phrase with a occurrences, at least ``least``, is cut in two where its
    parts (l and r occurrences) explain it best: at the lowest score a² / (l r)
    in millionths, rounded down, and at the first such cut.  A phrase is left out if ``inside`` percent or
    more of its occurrences lie in one longer phrase.  Returns the ``k`` best of
    each language: ``lang, rank, phrase, a, l, r, n, score``, n being the words
    of the language.  Equal scores go by a, then by phrase.
    """
    counts = written(phrase_counts(docs, least, budget), "phrases")
    phrases = counts.where(F.col("size").between(2, 3) & (F.col("n") >= least)).select("lang", "phrase", "size", F.col("n").alias("a"))
    start = lambda words: F.substring_index("phrase", " ", words)
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("head", F.when(F.col("k") == 1, start(1)).otherwise(start(2)))
    cuts = cuts.withColumn("tail", F.when(F.col("size") - F.col("k") == 1, start(-1)).otherwise(start(-2)))
    of = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cuts.join(of("head", "l"), ["lang", "head"]).join(of("tail", "r"), ["lang", "tail"])
    scored = scored.withColumn("score", association(F.col("a"), F.col("l"), F.col("r")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = phrases.where("size = 3").select("lang", F.explode(F.array(start(2), start(-2))).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < int(inside) * F.col("a"), F.lit(True)))
    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = top_k_per_group(own, ["lang"], order, k)
    words = counts.where("size = 0").select("lang", F.col("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

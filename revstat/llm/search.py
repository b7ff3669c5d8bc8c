"""Exact BM25 top-k search with block-max pruning, shard by shard with shared thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstat.llm.shingles import text_bytes, word_hashes
from revstat.llm.tables import handed_out, small_batches, written
from revstat.sources.storage import run_folder

BLOCK = 1024  # neighbouring documents that share bounds
COMMON, LEAST = 0.07, 256  # terms in a greater share, and more, of a shard's documents are kept as blocks
TOGETHER = 128  # queries answered at once
FIRST, GROWTH = 3, 4  # shards searched without thresholds; how many times more have been searched after each next round
HELD = 2_000_000  # distinct words of documents that are counted together
K1, B = 1.2, 0.75
FOUND = "query_id bigint, doc_id bigint, score double"
SLACK = 2e-9  # scores count to nine places


def _term_counts(batches):
    """How many documents hold each term, and the numbers of documents and words, in parts to be added up."""

    def counted(sets, docs, words):
        terms, n = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        none = [0] * len(terms)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(terms.view(np.int64), 0)), pa.array(np.append(n, 0)), pa.array([*none, docs]), pa.array([*none, words])],
            ["term", "df", "docs", "words"],
        )

    sets, held, words = [], 0, 0
    for batch in batches:
        raw, offsets = text_bytes(batch.column(0))
        for i, j in zip(offsets[:-1], offsets[1:]):
            hashes = word_hashes(raw[i:j])
            sets.append(np.unique(hashes))
            held, words = held + len(sets[-1]), words + len(hashes)
        if held >= HELD:
            yield counted(sets, len(sets), words)
            sets, held, words = [], 0, 0
    yield counted(sets, len(sets), words)


def _query_terms(batches):
    """The distinct words of each query and how often it uses them."""
    for batch in batches:
        raw, offsets = text_bytes(batch.column(1))
        sets = [np.unique(word_hashes(raw[i:j]), return_counts=True) for i, j in zip(offsets[:-1], offsets[1:])]
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(s) for s, _ in sets])
        terms = np.concatenate([*(s for s, _ in sets), np.zeros(0, np.uint64)]).view(np.int64)
        uses = np.concatenate([*(n for _, n in sets), np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(terms), pa.array(uses)], ["id", "term", "uses"])


def inverse_frequency(total: int, df: np.ndarray) -> np.ndarray:
    return np.log1p((total - df + 0.5) / (df + 0.5))


def _ranges(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges one after another, and which range each is of."""
    each = np.repeat(np.arange(len(count)), count)
    return (start - np.cumsum(count) + count)[each] + np.arange(len(each)), each


class Shard:
    """Inverted index of some documents: postings by term with the term's BM25 part, idf left out.

    Documents are numbered by their most used word and then by length, so the
    ``BLOCK`` neighbours of a block are mostly of one language and size.  The
    postings of common terms are kept block by block, with the greatest part
    in each block; those of all other terms as plain lists.  Blocks have single
    precision: they find the documents whose exact scores are then added up.
    """

    def __init__(self, ids: np.ndarray, bags: list[tuple[np.ndarray, np.ndarray]], mean_words: float):
        sizes = np.array([len(t) for t, _ in bags])
        words = np.array([n.sum() for _, n in bags])
        most_used = np.array([t[n.argmax()] if len(t) else 0 for t, n in bags], np.uint64)
        order = np.lexsort((ids, words, most_used))
        self.ids, place = ids[order], np.argsort(order).astype(np.int32)
        term, uses = (np.concatenate([bag[i] for bag in bags]) for i in (0, 1))
        part = uses * (K1 + 1) / (uses + K1 * (1 - B + B * np.repeat(words, sizes) / mean_words))
        by = np.argsort(term, kind="stable")
        self.part, self.doc = part[by], np.repeat(place, sizes)[by]
        self.terms, self.start = np.unique(term[by], return_index=True)
        self.df = np.diff(np.append(self.start, len(term)))
        self.blocks = -(-len(ids) // BLOCK)
        common = np.flatnonzero(self.df > max(LEAST, COMMON * len(ids)))
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.dense = np.zeros((self.blocks, len(common), BLOCK), np.float32)
        for row, (i, n) in enumerate(zip(self.start[common], self.df[common])):
            doc = self.doc[i : i + n]
            self.dense[doc // BLOCK, row, doc % BLOCK] = self.part[i : i + n]
        self.error = (len(common) + 8) * 2.0**-23
        self.most = self.dense.max(axis=2).T * (1 + self.error)
        # The common terms of each document once more, to add up exact scores.
        row = np.empty(len(term), np.int32)
        row[by] = np.repeat(self.row, self.df)
        counts = np.bincount(np.repeat(np.arange(len(ids)), sizes)[row >= 0], minlength=len(ids))
        self.own_row, self.own_part = row[row >= 0], part[row >= 0]
        self.own_start, self.own_count = (np.cumsum(counts) - counts)[order], counts[order]

    def search(self, terms: np.ndarray, idf: np.ndarray, sizes: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best documents of each query: query numbers, ids and scores; equal scores by smaller id.

        ``sizes`` says how many of the ``terms`` each query has.  Documents that
        score less than the query's ``floor`` may be left out.

        Rare terms are added up first.  With the greatest parts of the common
        ones they bound the scores in each block.  The most promising blocks
        are scored first; a block is skipped for each query whose floor, or
        k-th best score so far, it cannot reach.  Only terms that a block and
        one of the queries have are multiplied.
        """
        n = len(sizes)
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        there = self.terms[at] == terms
        query, at, idf = np.repeat(np.arange(n), sizes)[there], at[there], idf[there]
        row = self.row[at]
        common, rare = row >= 0, row < 0
        weight = np.zeros((n, self.most.shape[0]))
        weight[query[common], row[common]] = idf[common]
        ends = np.cumsum(np.bincount(query[rare], minlength=n))
        start, df, idf = self.start[at[rare]], self.df[at[rare]], idf[rare]
        exact = np.zeros((n, self.blocks * BLOCK))
        for q, (i, j) in enumerate(zip([0, *ends[:-1]], ends)):
            if i < j:
                postings, each = _ranges(start[i:j], df[i:j])
                exact[q] = np.bincount(self.doc[postings], self.part[postings] * idf[i:j][each], exact.shape[1])
        score = exact.astype(np.float32).reshape(n, self.blocks, BLOCK)
        bound = weight @ self.most + score.max(axis=2) * (1 + self.error)
        asked, single = weight.any(axis=0), weight.astype(np.float32)
        order = np.argsort(-bound.sum(axis=0))
        groups = np.split(order, [len(order) // 16 + 1, len(order) // 4 + 1])
        for group in groups:
            for b in group:
                live = np.flatnonzero(bound[:, b] >= floor - SLACK)
                both = np.flatnonzero(asked & (self.most[:, b] > 0))
                if len(live) and len(both):
                    score[live, b] += single[np.ix_(live, both)] @ self.dense[b, both]
            if group is not groups[-1] and len(group) * BLOCK >= k:
                floor = np.maximum(floor, np.partition(score[:, group].reshape(n, -1), -k, axis=1)[:, -k] * (1 - self.error))
        least = np.maximum((floor - SLACK) * (1 - self.error), np.finfo(np.float32).tiny).astype(np.float32)
        query, doc = np.nonzero(score.reshape(n, -1) >= least[:, None])
        score = exact[query, doc]
        for i in range(0, len(doc), 4000):
            q, d = query[i : i + 4000], doc[i : i + 4000]
            own, each = _ranges(self.own_start[d], self.own_count[d])
            score[i : i + 4000] += np.bincount(each, weight[q[each], self.own_row[own]] * self.own_part[own], len(d))
        ids = self.ids[doc]
        best = np.lexsort((ids, -score.round(9), query))
        query = query[best]
        first = (np.arange(len(query)) - np.searchsorted(query, query) < k) & (score[best] >= floor[query] - SLACK)
        return query[first], ids[best[first]], score[best[first]]


def _answers(files: list[str], floors: list[str], total: int, mean_words: float, k: int):
    """Index the documents of a task, one shard, and return up to k rows for each query of the ``files``.

    ``floors`` are files with scores that k documents of other shards reach.
    """

    def run(batches):
        ids, bags = [], []
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            ids.append(batch["id"].to_numpy())
            for x, y in zip(offsets[:-1], offsets[1:]):
                terms, uses = np.unique(word_hashes(raw[x:y]), return_counts=True)
                bags.append((terms, uses.astype(np.int32)))
        if not any(len(terms) for terms, _ in bags):
            return
        index = Shard(np.concatenate(ids), bags, mean_words)
        del ids, bags
        known = [pq.read_table(SparkFiles.get(name)) for name in floors]
        named = np.concatenate([*(x["id"].to_numpy() for x in known), np.zeros(0, np.int64)])
        least = np.concatenate([*(x["score"].to_numpy() for x in known), np.zeros(0)])
        by = np.argsort(named)
        named, least = np.append(named[by], 0), np.append(least[by], 0.0)
        for name in files:
            for rows in pq.ParquetFile(SparkFiles.get(name)).iter_batches(TOGETHER):
                asked = rows["id"].to_numpy()
                at = np.searchsorted(named[:-1], asked)
                floor = np.where(named[at] == asked, least[at], 0.0)
                terms = rows["terms"].flatten().to_numpy().view(np.uint64)
                idf = inverse_frequency(total, rows["df"].flatten().to_numpy())
                query, found, score = index.search(terms, idf, rows["terms"].value_lengths().to_numpy(), k, floor)
                yield pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(found), pa.array(score)], ["query_id", "doc_id", "score"])

    return run


def rounds(shards: int) -> list[tuple[int, int]]:
    """Which shards are searched together: few at first, then ever more."""
    edges = [0, min(FIRST, shards)]
    while edges[-1] < shards:
        edges.append(min(GROWTH * edges[-1], shards))
    return list(zip(edges[:-1], edges[1:]))


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, shard_postings: int = 5_000_000) -> DataFrame:
    """The k documents with the highest BM25 scores for each query text.

    ``docs`` needs ``doc_id, text``; ``queries`` needs ``query_id, text``; ids
    are bigint, and rows without one are left out, as no result could name
    them.  Returns ``query_id, rank, doc_id, score``.  Each distinct word of a
    query counts once.  Null and empty texts match nothing and are matched by
    nothing; a query's own document is a match like any other.  Of equal
    scores (to nine places) the smaller id ranks first.

    Document frequencies and lengths are counted over all documents, so scores
    from different shards compare.  Documents are dealt into shards of about
    ``shard_postings`` pairs of a document and one of its words, which bounds a
    task's memory.  Each executor gets one copy of the queries, as files of word
    hashes, and each shard reads them there: more shards take no more disk.

    Shards are searched in rounds, each of several times as many as before.  A
    round starts from the k-th best scores of all earlier ones, so it finds
    about as many rows as the first: rows grow with the queries and the number
    of rounds, not with the shards.  Every query still meets every shard, as
    long queries share common words with most documents.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    counts = written(
        docs.select("text").mapInArrow(_term_counts, "term bigint, df bigint, docs bigint, words bigint").groupBy("term")
        .agg(F.sum("df").alias("df"), F.sum("docs").alias("docs"), F.sum("words").alias("words")),
        "terms",
    )
    total, words, postings = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("docs", "words", "df"))).first()
    shards = max(1, -(-postings // shard_postings))
    asked = queries.where("query_id is not null").select(F.col("query_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    used = asked.mapInArrow(_query_terms, "id bigint, term bigint, uses bigint").join(counts.select("term", "df").where("df > 0"), "term")
    known = used.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term", "df"))).alias("all"), F.max(F.struct("uses", "df", "term"))["term"].alias("most_used"))
    # Queries with the same most used word, and so mostly of one language, are answered together.
    files = handed_out(known.orderBy("most_used", "id").select("id", F.col("all.term").alias("terms"), F.col("all.df").alias("df")), "queries")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), "doc_id"))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    folder, floors = run_folder(docs.sparkSession, "found"), []
    for low, high in rounds(shards):
        found = (
            docs.where(shard.between(low, high - 1)).repartitionById(high - low, shard - low)
            .mapInArrow(_answers(files, floors, total, max(1.0, words / max(1, total)), k), FOUND)
        )
        with small_batches(docs.sparkSession):
            found.write.parquet(f"{folder}/from={low}")
        ranked = docs.sparkSession.read.schema(FOUND).parquet(f"{folder}/from=*").withColumn("rank", best)
        if high < shards:
            floors = handed_out(ranked.where(F.col("rank") == k).select(F.col("query_id").alias("id"), "score"), "floors")
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")

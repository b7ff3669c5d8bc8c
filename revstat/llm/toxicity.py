"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 32
PADDING = -20.0  # log-odds of places without a word
_EDGE = re.compile(r"^\W+|\W+$")


def features(word: str) -> list[str]:
    """The word without outer punctuation, and its first 4, 5 and 6 letters."""
    word = _EDGE.sub("", word.lower())
    return [word, *(f"{word[:n]}*" for n in (6, 5, 4) if len(word) > n)]


def _along(emission: np.ndarray, enter: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of the toxic state at each place, given what reaches the first place of each row from before it."""
    out = np.empty_like(emission)
    out[:, 0] = emission[:, 0] + enter
    for t in range(1, emission.shape[1]):
        out[:, t] = emission[:, t] + _step(out[:, t - 1], toxic, clean)
    return out


def _step(a: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    return np.logaddexp(toxic[0], a + toxic[1]) - np.logaddexp(clean[0], a + clean[1])


def _messages(emission: np.ndarray, follows: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """``_along`` for chains that continue from row to row where ``follows`` is set.

    All rows run at once.  Rows are run again while what the row before passes
    on still changes, which for all but a few rows ends after the second time.
    """
    out, enter, rows = np.empty_like(emission), np.zeros(len(emission)), np.arange(len(emission))
    while len(rows):
        out[rows] = _along(emission[rows], enter[rows], toxic, clean)
        passed = np.where(follows, _step(np.roll(out[:, -1], 1), toxic, clean), 0.0)
        rows = np.flatnonzero(np.abs(passed - enter) > 1e-9)
        enter[rows] = passed[rows]
    return out


def toxic_marginals(emission: np.ndarray, move: np.ndarray, follows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many two-state chains laid out in rows of equal length.

    ``emission`` holds each token's log-odds of being toxic, ``move`` the 2x2
    transition scores.  A row continues the chain of the row before it where
    ``follows`` is set.  Returns the marginal of the toxic state per token, and
    the log-odds up to each token and from each token on.  Work is in log-odds,
    so long chains do not underflow.
    """
    follows = np.zeros(len(emission), bool) if follows is None else follows
    ahead = _messages(emission, follows, move[:, 1], move[:, 0])
    back = _messages(emission[::-1, ::-1], np.roll(follows, -1)[::-1], move[1], move[0])[::-1, ::-1]
    return 1 / (1 + np.exp(-np.clip(ahead + back - emission, -500, 500))), ahead, back


def chain_marginals(emission: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of separate chains, one per row, and the expected number of each transition."""
    p, ahead, back = toxic_marginals(emission, move)
    a, b = ahead[:, :-1], back[:, 1:]
    pair = np.stack([np.full_like(a, move[0, 0]), b + move[0, 1], a + move[1, 0], a + b + move[1, 1]])
    pair = np.exp(pair - pair.max(axis=0))
    return p, (pair / pair.sum(axis=0)).sum(axis=(1, 2)).reshape(2, 2)


@dataclass
class TokenModel:
    """Feature weights (log-odds), the weight every token has, and transitions."""

    weights: dict[str, float]
    bias: float
    move: np.ndarray

    def emission(self, words: list[str]) -> np.ndarray:
        get = self.weights.get
        return np.array([self.bias + sum(get(f, 0.0) for f in features(w)) if w else PADDING for w in words])


def without_copies(texts: list[list[str]], anchors: int = 4) -> list[int]:
    """Indices of texts that share none of their ``anchors`` least shingles with an earlier one."""
    seen, kept = set(), []
    for i, words in enumerate(texts):
        own = sorted({zlib.crc32(" ".join(words[j : j + 5]).encode()) for j in range(max(1, len(words) - 4))})[:anchors]
        if not seen.intersection(own):
            kept.append(i)
        seen.update(own)
    return kept


def toxic_features(toxic: list[set[str]], clean: list[set[str]]) -> set[str]:
    """Words, and beginnings of words, that tell toxic documents from clean ones.

    A feature counts if so many toxic documents have it that, were it equally
    common in both, finding (nearly) none in the clean ones would be expected
    for less than one in a hundred of such sets of features.  A beginning also
    needs three different words, and no clean document may have it.
    """
    seen = Counter(f for doc in clean for f in doc)
    total = Counter(f for doc in toxic for f in doc)
    share = len(toxic) / max(1, len(clean))
    least = max(3.0, np.log(100 * max(1, len(total))) / np.log1p(1 / max(share, 1e-9)))
    kinds = Counter(f for w in total if w[-1:] != "*" for f in features(w)[1:])
    return {
        f for f, n in total.items()
        if n >= least and len(f) > 2 and (not seen[f] and kinds[f] >= 3 if f[-1] == "*" else seen[f] * share * 50 <= n)
    }


def train(texts: list[str], toxic: list[bool], steps: int = 60, rate: float = 0.5, decay: float = 1e-4) -> TokenModel | None:
    """Fit the chain on windows of words, labelled by the features that explain the toxic texts."""
    known: dict[str, list[str]] = {}

    def of(word):
        if word not in known:
            known[word] = features(word)
        return known[word]

    words = [x.split() for x in texts]
    sets = [{f for w in set(ws) for f in of(w)} for ws in words]
    bad = [i for i, y in enumerate(toxic) if y]
    marks = toxic_features([sets[bad[i]] for i in without_copies([words[i] for i in bad])], [s for s, y in zip(sets, toxic) if not y])
    if not marks:
        return None
    telling = {f for w, fs in known.items() if marks.intersection(fs) for f in fs}
    rows, labels = [], []
    for k, ws in enumerate(words):
        gold = [toxic[k] and any(f in marks for f in of(w)) for w in ws]
        plain = 0
        for i in range(0, len(ws), WINDOW):
            hit = any(gold[i : i + WINDOW])
            alike = not toxic[k] and any(not telling.isdisjoint(of(w)) for w in ws[i : i + WINDOW])
            if hit or alike or plain < 2:  # windows with a toxic word or one that resembles it, and two others of each text
                plain += not hit
                rows.append(ws[i : i + WINDOW])
                labels.append(gold[i : i + WINDOW])
    names: dict[str, int] = {}
    width = len(features("abcdefgh"))
    ids = np.zeros((len(rows), WINDOW, width), np.int32)
    gold, real = np.zeros((len(rows), WINDOW)), np.zeros((len(rows), WINDOW), bool)
    for r, (ws, ys) in enumerate(zip(rows, labels)):
        real[r, : len(ws)], gold[r, : len(ws)] = True, ys
        for t, w in enumerate(ws):
            for j, f in enumerate(of(w)):
                ids[r, t, j] = names.setdefault(f, len(names) + 1)
    weight, bias, move = np.zeros(len(names) + 1), 0.0, np.zeros((2, 2))
    state = gold.astype(int)
    pairs = np.array([[((state[:, :-1] == i) & (state[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)], float)
    squares, bias_sq, move_sq = np.full(len(weight), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(steps):
        emission = np.where(real, bias + weight[ids].sum(axis=2), PADDING)
        p, expected = chain_marginals(emission, move)
        error = np.where(real, gold - p, 0.0)
        slope = np.bincount(ids.ravel(), np.repeat(error.ravel(), width), len(weight)) - decay * len(rows) * weight / 100
        slope[0] = 0
        squares += slope**2
        weight += rate * slope / np.sqrt(squares)
        bias_sq += error.sum() ** 2
        bias += rate * error.sum() / bias_sq**0.5
        move_sq += (pairs - expected) ** 2
        move += rate * (pairs - expected) / np.sqrt(move_sq)
    return TokenModel({f: float(weight[i]) for f, i in names.items() if abs(weight[i]) > 1e-3}, float(bias), move)


def _scorer(model: TokenModel | None):
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                few = batch.slice(low, 500)
                score, spans = score_texts(few.column(1), model)
                yield pa.RecordBatch.from_arrays([few.column(0), pa.array(score), pa.array(spans, span)], ["doc_id", "score", "spans"])

    return run


def score_texts(texts: pa.Array, model: TokenModel | None) -> tuple[np.ndarray, list]:
    """Highest token marginal of each text, and the spans of tokens that are likelier toxic than not."""
    n = len(texts)
    score, spans = np.zeros(n), [[] for _ in range(n)]
    if model is None or n == 0:
        return score, spans
    texts = pc.replace_substring_regex(texts.cast(pa.large_string()).fill_null(""), r"[\t-\r]", " ")
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    at = coded.indices.to_numpy()
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    emission = model.emission(coded.dictionary.to_pylist())
    # Each text is one chain over whole rows of the grid; the rest of its last row is padding.
    sizes = np.diff(bounds)
    rows = -(-sizes // WINDOW)
    first = np.concatenate([[0], np.cumsum(rows)]) * WINDOW
    place = np.arange(len(at)) + np.repeat(first[:-1] - bounds[:-1], sizes)
    grid = np.full(first[-1], PADDING)
    grid[place] = emission[at]
    follows = np.ones(len(grid) // WINDOW, bool)
    follows[first[:-1][sizes > 0] // WINDOW] = False
    p = toxic_marginals(grid.reshape(-1, WINDOW), model.move, follows)[0].ravel()[place]
    filled = sizes > 0
    score[filled] = np.maximum.reduceat(p, bounds[:-1][filled]).round(6)
    hits = np.flatnonzero(p >= 0.5)
    if len(hits):
        size = pc.utf8_length(coded.dictionary).to_numpy()[at]
        ends = np.cumsum(size + 1) - 1
        doc = np.searchsorted(bounds, hits, "right") - 1
        starts = ends[hits] - size[hits]
        zero = np.where(bounds[doc] > 0, ends[bounds[doc] - 1] + 1, 0)
        for d, i, j in zip(doc.tolist(), (starts - zero).tolist(), (ends[hits] - zero).tolist()):
            if spans[d] and spans[d][-1]["stop"] + 1 == i:
                spans[d][-1]["stop"] = j
            else:
                spans[d].append({"start": i, "stop": j})
    return score, spans


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` labelled texts of either label, the same ones each time."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col("toxic") == value, per_label / n).otherwise(share)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # about 2 * per_label rows


def toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> DataFrame:
    """Score every document for toxicity with a model learnt from ``labels``.

    ``docs`` needs ``doc_id, text``; ``labels`` needs ``doc_id, toxic`` (0 or 1)
    and only rows that may be learnt from.  The model is fitted on a sample of
    about ``per_label`` texts per label.  Returns ``doc_id, score, spans``: the
    score is the highest marginal probability of any word being toxic, and the
    spans are the (start, stop) code points of likely toxic words, neighbours
    joined.  Null and empty texts score 0, as does everything where the labels
    show no toxic pattern.
    """
    sample = labelled_sample(docs, labels, per_label).toArrow()
    model = train([x or "" for x in sample["text"].to_pylist()], [y == 1 for y in sample["toxic"].to_pylist()])
    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scorer(model), f"doc_id {kind}, score double, spans array<struct<start: bigint, stop: bigint>>")

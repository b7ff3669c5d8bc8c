"""Language identification by fusing text, markup, address and host evidence."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstat.llm.html_text import main_text
from revstat.llm.shingles import text_bytes
from revstat.llm.tables import written

UNKNOWN = "und"
_SIZE = 1 << 16
_DOUBT = 120.0
_LETTER = np.zeros(256, np.uint32)  # 0 for everything but letters and bytes of other scripts
_LETTER[ord("a") : ord("z") + 1] = np.arange(1, 27)
_LETTER[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_LETTER[0x80:] = np.arange(27, 27 + 128)
_DECLARED = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]{2,3})""", re.IGNORECASE)


def trigrams(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of a byte array, and which of them hold a letter in the middle."""
    x = _LETTER[raw]
    return ((x[:-2] * np.uint32(31337) + x[1:-1] * np.uint32(211) + x[2:]) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64), x[1:-1] > 0


def unknown_score(n: np.ndarray) -> np.ndarray:
    """The score of the unknown class for texts of ``n`` trigrams.

    Long texts in a language outside the model stay below 1/4096 per trigram,
    texts in a known language above it.  A few names or odd words can push a
    short text below, so ``_DOUBT`` is allowed once per text, but no text is
    known that chance explains better.
    """
    return -np.minimum(n * np.log(4096) + _DOUBT, n * np.log(_SIZE))


class TextModel:
    """Naive Bayes over letter trigrams; ``languages`` ends with the unknown class."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = [*languages, UNKNOWN]
        share = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * _SIZE))
        self.table = np.vstack([share, np.ones((1, _SIZE))]).T  # the last column counts trigrams.astype(np.float32).copy()

    @classmethod
    def fit(cls, texts: list[str], labels: list[str]) -> TextModel:
        languages = sorted(set(labels))
        counts = np.zeros((len(languages), _SIZE))
        for text, label in zip(texts, labels):
            raw = np.frombuffer(text.encode(), np.uint8)
            if len(raw) > 2:
                at, letter = trigrams(raw)
                counts[languages.index(label)] += np.bincount(at[letter], minlength=_SIZE)
        return cls(languages, counts)

    def probabilities(self, texts: pa.Array, trust: float = 0.2) -> np.ndarray:
        """Text-only class probabilities; neighbouring trigrams overlap, so each counts ``trust``."""
        raw, offsets = text_bytes(texts)
        score = np.zeros((len(texts), len(self.languages)))
        for i, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            for a in range(low, high - 2, 1 << 18):
                at, letter = trigrams(raw[a : min(high, a + (1 << 18) + 2)])
                score[i] += self.table[at[letter]].sum(axis=0, dtype=np.float64)
        score[:, -1] = unknown_score(score[:, -1])
        score *= trust
        score[score[:, -1] == 0, -1] = 3.0  # no letters: nothing speaks for any language
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def fit_text_model(labelled: DataFrame, per_language: int = 1000) -> TextModel:
    """Fit on about ``per_language`` texts of each language in ``labelled`` (``text, lang``), the same ones each time."""
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text <> '' and lang <> ''")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    sample = (
        rows.join(F.broadcast(sizes), "lang")  # one row per language
        .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(per_language * 1_000_000) / F.col("n")).select("text", "lang").toArrow()
    )
    return TextModel.fit(sample["text"].to_pylist(), sample["lang"].to_pylist())


def _evidence(model: TextModel, markup: bool):
    def run(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                few = batch.slice(low, 1000)
                texts, declared = few.column(1), pa.nulls(few.num_rows, pa.string())
                if markup:
                    pages = [x or "" for x in texts.to_pylist()]
                    found = [_DECLARED.search(x) for x in pages]
                    declared = pa.array([m and m[1].lower() for m in found], pa.string())
                    texts = pa.array([main_text(x) for x in pages], pa.string())
                p = model.probabilities(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1, dtype=np.int32) * p.shape[1]), pa.array(p.ravel()))
                yield pa.RecordBatch.from_arrays([few.column(0), few.column(2), declared, lists], ["id", "address", "declared", "text_p"])

    return run


def _sums(n: int, values: Column) -> Column:
    return F.array(*(F.sum(F.get(values, F.lit(i))) for i in range(n)))


def identify(rows: DataFrame, model: TextModel, markup: bool = False, strength: float = 5.0) -> DataFrame:
    """The most likely language of each row of ``(id, text, address)``.

    ``address`` is a URL or host name (or any name of where the text is from)
    and may be null; with ``markup`` the text is HTML, whose main text is
    judged and whose declared language counts as evidence.  Returns ``id, lang,
    probability, declared, host``; ``lang`` is ``und`` where there is no text to
    judge or no language fits.

    - Text: a naive Bayes model of letter trigrams.
    - Declared language: how often each language declares it, from the sums of
      text probabilities per declared value.
    - Address: a prior per host, smoothed towards the host's domain, that
      towards the address suffix, and that towards all rows.  Each level counts
      as ``strength`` rows.  All priors are sums per group, added up before the
      shuffle, so a host with most of the rows is one small row per task.
    """
    languages = model.languages
    n = len(languages)
    kind = dict(rows.dtypes)["id"]
    scored = rows.select("id", F.col("text").cast("string").alias("text"), F.col("address").cast("string").alias("address")).mapInArrow(
        _evidence(model, markup), f"id {kind}, address string, declared string, text_p array<double>"
    )
    host = F.lower(F.regexp_extract("address", r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/@?#]*@)?([^/:?#]*)", 1))
    scored = written(
        scored.withColumn("host", F.coalesce(host, F.lit("")))
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$|^([^.]*)$", 0))
        .withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1)),
        "evidence",
    )
    p = F.col("text_p")
    hosts = scored.groupBy("host", "domain", "suffix").agg(_sums(n, p).alias("own"))
    domains = hosts.groupBy("domain", "suffix").agg(_sums(n, F.col("own")).alias("own"))
    suffixes = domains.groupBy("suffix").agg(_sums(n, F.col("own")).alias("own"))
    everything = suffixes.agg(_sums(n, F.col("own")).alias("own")).first()
    total = np.nan_to_num(np.array(everything.own if everything and everything.own[0] is not None else [0.0] * n, float))
    base = (total + 1) / (total.sum() + n)

    def smooth(own: str, above: Column) -> Column:
        size = F.aggregate(own, F.lit(0.0), lambda s, x: s + x)
        return F.zip_with(own, above, lambda x, q: (x + F.lit(strength) * q) / (size + F.lit(strength)))

    first = suffixes.select("suffix", smooth("own", F.array(*map(F.lit, base.tolist()))).alias("q"))
    second = domains.join(first, "suffix").select("domain", "suffix", smooth("own", F.col("q")).alias("q"))
    third = hosts.join(second, ["domain", "suffix"]).select("host", smooth("own", F.col("q")).alias("prior"))

    claims = scored.where("declared is not null").groupBy("declared").agg(_sums(n, p).alias("claimed"))
    claim = F.transform(
        F.arrays_zip("claimed", F.array(*map(F.lit, total.tolist())).alias("total")), lambda x: (x["claimed"] + 0.1) / (x["total"] + 1)
    )
    joined = scored.join(third, "host", "left").join(claims.select("declared", claim.alias("claim")), "declared", "left")
    weight = F.zip_with(F.zip_with(p, "prior", lambda a, b: a * b), F.coalesce("claim", F.array(*[F.lit(1.0)] * n)), lambda a, b: a * b)
    best = F.array_max(F.zip_with("weight", F.array(*map(F.lit, languages)), lambda w, name: F.struct(w.alias("w"), name.alias("name"))))
    return (
        joined.withColumn("weight", weight).withColumn("best", best)
        .select("id", F.col("best.name").alias("lang"), (F.col("best.w") / F.aggregate("weight", F.lit(0.0), lambda s, x: s + x)).alias("probability"), "declared", "host")
    )

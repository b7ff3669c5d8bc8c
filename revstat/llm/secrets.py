"""Secret scans over an incremental ledger of content-addressed texts."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstat.llm.tables import written
from revstat.sources.storage import completed, next_numbered

# Kind, pattern, the group whose length counts, and the least length that is reported.
# A shorter match is dropped, but the text it covers is not searched again.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
    ("private_key", re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"), 0, 1),
    ("web_token", re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 30),
    ("url_login", re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,100}:[^\s/@]{1,100}@"), 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")
# A changed rule changes the version, so texts are scanned anew.
RULES_VERSION = hashlib.sha256(repr([(kind, p.pattern, p.flags, group, least) for kind, p, group, least in RULES]).encode()).hexdigest()[:12]
FINDINGS = "array<struct<kind: string, start: bigint, stop: bigint>>"
LEDGER = f"blob string, rules string, findings {FINDINGS}"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All findings of a text as (kind, start, end) in code points, by start and then rule."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(RULES):
        if kind == "hex":
            # Runs are maximal, so asking for the least length finds the same ones.
            found += [(m.start(), rank, kind, m.end()) for m in _HEX.finditer(text)]
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


_HEX = re.compile(r"[0-9a-f]{16,}")


def _scan(batches):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
    for batch in batches:
        found = [[{"kind": k, "start": i, "stop": j} for k, i, j in find_secrets(x or "")] for x in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["blob", "findings"])


def scan_new(docs: DataFrame, ledger: DataFrame | None = None, version: str = RULES_VERSION) -> DataFrame:
    """Ledger rows ``blob, rules, findings`` for texts that ``ledger`` lacks under ``version``.

    ``docs`` needs ``text``.  A blob is the SHA-256 of a text, so a text that
    occurs at many paths or in many versions is scanned once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules") == version).select("blob"), "blob", "left_anti")
    return (
        blobs.dropDuplicates(["blob"]).mapInArrow(_scan, f"blob string, findings {FINDINGS}")
        .select("blob", F.lit(version).alias("rules"), "findings")
    )


def secret_findings(docs: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings of every document, and the ledger with the newly scanned texts.

    ``docs`` needs ``doc_id`` and ``text``; null counts as empty and has no
    findings.  The first result has one row per input row: ``doc_id, blob,
    findings``, a list of (kind, start, stop) in code points, end exclusive,
    ordered by start and then rule.  Pass the second result, written to a
    table, as ``ledger`` of the next run: only texts and rule versions that it
    lacks are then scanned.
    """
    new = written(scan_new(docs, ledger), "findings")
    ledger = new if ledger is None else ledger.unionByName(new)
    return _joined(docs, ledger), ledger


def kept_findings(docs: DataFrame, folder: str) -> DataFrame:
    """Findings of every document, with the ledger kept in ``folder`` between runs.

    Each run adds one numbered version with the texts that no earlier one holds
    under the present rules.  A run that failed part way is left out.  Runs at
    the same time may both scan a text; it still counts once.
    """
    spark = docs.sparkSession
    runs = completed(spark, f"{folder}/version=*")
    path = next_numbered(spark, folder)
    scan_new(docs, spark.read.schema(LEDGER).parquet(*runs) if runs else None).write.parquet(path)
    return _joined(docs, spark.read.schema(LEDGER).parquet(*runs, path))


def _joined(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    known = ledger.where((F.col("rules") == RULES_VERSION) & (F.size("findings") > 0)).select("blob", "findings").dropDuplicates(["blob"])
    paths = docs.select("doc_id", F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias("blob"))
    return paths.join(known, "blob", "left").select("doc_id", "blob", F.coalesce("findings", F.lit([]).cast(FINDINGS)).alias("findings"))

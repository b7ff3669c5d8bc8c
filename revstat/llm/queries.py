"""Corpus queries over the tables of a data folder.

Each query applies one operator, with production parameters, to a whole table
and returns a row for each of its rows (packing: for each piece).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.llm import collocations, exact_duplicates, html_text, languages, licenses, mixing, near_duplicates, packing, periodic_runs, search, secrets, toxicity, url_rules
from revstat.sources.storage import run_folder
from revstat.sources.tables import table


def vocabulary_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, folder, "documents")
    scored = toxicity.toxicity(docs, table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85% or more."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), percent=85, bands=32, rows=8)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary_path(), capacity=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a weighted mix of all sources takes."""
    mix = mixing.mix_sources(table(spark, folder, "documents"), weights=(5, 2, 1), max_epochs=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, with a text model learnt from the documents' languages."""
    model = languages.fit_text_model(table(spark, folder, "documents"))
    pages = table(spark, folder, "pages").select(F.col("page_id").alias("id"), F.col("html").alias("text"), F.col("url").alias("address"))
    return languages.identify(pages, model, markup=True).withColumnRenamed("id", "page_id")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(table(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are equal apart from white space, and the one that stays."""
    return exact_duplicates.exact_duplicates(table(spark, folder, "documents"))


def _spans(findings: Column) -> Column:
    return F.concat_ws(",", F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("findings", lambda x: x["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts per base kind, a digest of the base findings, and all spans.

    ``ledger`` names the folder where scanned texts are recorded.  Give the same
    one each time, and only new texts are scanned.
    """
    found = secrets.kept_findings(table(spark, folder, "documents"), ledger or run_folder(spark, "secrets"))
    counts = [F.size(_of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    base = _of_kinds(*secrets.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(_spans(base), 256).alias("base_sha256"), _spans(F.col("findings")).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every document whose id is divisible by 20."""
    docs = table(spark, folder, "documents")
    return search.top_documents(docs, docs.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text"), k=10)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_notices(table(spark, folder, "documents"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts.
    """
    found = periodic_runs.find_runs(docs)
    more = lambda best, x: x["length"] * best["period"] > best["length"] * x["period"]
    found = found.withColumn("best", F.reduce("runs", F.get("runs", F.lit(0)), lambda best, x: F.when(more(best, x), x).otherwise(best)))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", *(x[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words that belong together most in each language's documents."""
    return collocations.collocations(table(spark, folder, "documents"), least=10, inside=50, k=2000)


# A wider rule gives way to a longer one inside it.
URL_RULES_SQL = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""

JUDGED_URLS_SQL = r"""
WITH rules AS (SELECT * FROM (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
  ) AS r(rule_host, rule_path, verdict)),
rests AS (SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM rests),
judged AS (
  SELECT host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule, arg_max(verdict, length(rule_host || rule_path)) AS verdict
  FROM (SELECT DISTINCT host, path FROM parts) JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
  GROUP BY host, path)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN judged USING (host, path)
"""


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's address is allowed, and by which rule."""
    return url_rules.judge_urls(table(spark, folder, "pages"), spark.sql(URL_RULES_SQL))

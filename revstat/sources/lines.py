"""Raw JSON Lines: parsing into typed rows, with a reason for every reject.

Each line is parsed on its own with ``try_parse_json`` into a VARIANT, so a
malformed line never fails the job; it is set aside with the first check it
fails:

``not_json``      not one standard JSON value (single quotes, cut-off lines)
``not_object``    valid JSON but not an object (e.g. wrapped in ``[ ]``)
``missing_field`` a required key is absent
``null_field``    a required key is JSON null
``bad_type``      an id/date/text is not a string, or stars is neither a number
                  nor a string holding a decimal number

Blank and white-space-only lines are skipped and counted apart.  Each job
states which keys it requires (``FieldRule`` lists), so a job reading only
``business_id`` keeps lines that a full review parse would reject.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.functions.text import strip_ws
from revstat.sources.storage import next_numbered

# A string holding a decimal number, such as "4", "4.0", "-1.5e0".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


@dataclass(frozen=True)
class FieldRule:
    """A required key of a line and the kind of value it must hold."""

    name: str
    kind: str  # "string" or "number"


REVIEW_RULES = (
    FieldRule("review_id", "string"),
    FieldRule("user_id", "string"),
    FieldRule("business_id", "string"),
    FieldRule("stars", "number"),
    FieldRule("date", "string"),
    FieldRule("text", "string"),
)
PROFILE_RULES = (
    FieldRule("user_id", "string"),
    FieldRule("date", "string"),
    FieldRule("text", "string"),
)
RATING_RULES = (FieldRule("business_id", "string"), FieldRule("stars", "number"))
BUSINESS_ID_RULES = (FieldRule("business_id", "string"),)


def field(v: Column, name: str) -> Column:
    """The variant value of a top-level key; SQL null when the key is absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def _type_of(fv: Column) -> Column:
    return F.schema_of_variant(fv)


def is_string(fv: Column) -> Column:
    return _type_of(fv) == "STRING"


def is_number(fv: Column) -> Column:
    t = _type_of(fv)
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def is_numeric(fv: Column) -> Column:
    """A JSON number, or a JSON string holding a decimal number."""
    return is_number(fv) | (
        is_string(fv) & F.variant_get(fv, "$", "string").rlike(DECIMAL_TEXT)
    )


def as_double(fv: Column) -> Column:
    """Double of a number or decimal string; null for anything else."""
    return (
        F.when(is_number(fv), F.variant_get(fv, "$", "double"))
        .when(
            is_string(fv) & F.variant_get(fv, "$", "string").rlike(DECIMAL_TEXT),
            F.variant_get(fv, "$", "string").try_cast("double"),
        )
    )


def as_string(fv: Column) -> Column:
    """The string of a JSON string; null for other values."""
    return F.when(is_string(fv), F.variant_get(fv, "$", "string"))


def as_long(fv: Column) -> Column:
    """The integer of a JSON number; null when absent, null or not a number."""
    return F.when(is_number(fv), F.try_variant_get(fv, "$", "bigint"))


def _first(conds: list[tuple[Column, str]]) -> Column:
    """Name of the first rule whose condition holds, else null."""
    out = F.lit(None).cast("string")
    for cond, name in reversed(conds):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


END = "end of line"


def with_checks(lines: DataFrame, rules, line_col: str = "line") -> DataFrame:
    """Add ``v`` (parsed variant), ``blank``, ``reason`` and ``field``.

    ``reason`` is null for usable lines and for blank lines.
    """
    line = F.col(line_col)
    # A one-element explode is a Generate node, which evaluates the parse once
    # per line; as a plain column alias the optimizer would inline the parse
    # into every check that reads it.
    # The line is parsed as the first of two elements, so text after its value
    # shows.  Of repeated keys the last one counts, as in most JSON readers.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{END}"]')))
    df = lines.select("*", F.explode(F.array(pair)).alias("pair"))
    alone = (F.try_variant_get("pair", "$[1]", "string") == END) & F.variant_get("pair", "$[2]", "variant").isNull()
    df = df.select("*", F.explode(F.array(F.when(alone, F.variant_get("pair", "$[0]", "variant")))).alias("v")).drop("pair")
    df = df.withColumn("blank", strip_ws(line) == "")
    v = F.col("v")
    fvs = {r.name: field(v, r.name) for r in rules}
    missing = [(fvs[r.name].isNull(), r.name) for r in rules]
    nulls = [(F.is_variant_null(fvs[r.name]), r.name) for r in rules]
    bad = [
        (~(is_string(fvs[r.name]) if r.kind == "string" else is_numeric(fvs[r.name])), r.name)
        for r in rules
    ]
    missing_f, null_f, bad_f = _first(missing), _first(nulls), _first(bad)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    reason = (
        F.when(F.col("blank"), F.lit(None).cast("string"))
        .when(v.isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(missing_f.isNotNull(), F.lit("missing_field"))
        .when(null_f.isNotNull(), F.lit("null_field"))
        .when(bad_f.isNotNull(), F.lit("bad_type"))
    )
    fld = (
        F.when(reason == "missing_field", missing_f)
        .when(reason == "null_field", null_f)
        .when(reason == "bad_type", bad_f)
    )
    return df.withColumn("reason", reason).withColumn("field", fld)


def usable(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("blank") & F.col("reason").isNull())


def rejects(checked: DataFrame, keep=("line_id", "source_file")) -> DataFrame:
    """Non-blank lines that failed a check, with reason and field."""
    cols = [c for c in keep if c in checked.columns]
    return checked.where(F.col("reason").isNotNull()).select(*cols, "reason", "field")


def text_of(name: str) -> Column:
    return F.variant_get(F.col("v"), f"$.{name}", "string").alias(name)


def review_fields() -> list[Column]:
    """The typed columns of a full review line."""
    v = F.col("v")
    return [
        text_of("review_id"),
        text_of("user_id"),
        text_of("business_id"),
        as_double(field(v, "stars")).alias("stars"),
        text_of("date"),
        text_of("text"),
        as_long(field(v, "useful")).alias("useful"),
        as_long(field(v, "funny")).alias("funny"),
        as_long(field(v, "cool")).alias("cool"),
    ]


def business_fields() -> list[Column]:
    """The typed columns of a business line."""
    v = F.col("v")
    return [
        text_of("business_id"),
        as_string(field(v, "name")).alias("name"),
        as_string(field(v, "city")).alias("city"),
        as_string(field(v, "state")).alias("state"),
        as_double(field(v, "stars")).alias("stars"),
        as_long(field(v, "is_open")).alias("is_open"),
        as_string(field(v, "categories")).alias("categories"),
    ]


def review_rows(checked: DataFrame) -> DataFrame:
    """Typed review rows of the usable lines of a full review check."""
    return usable(checked).select("line_id", *review_fields())


def business_rows(checked: DataFrame) -> DataFrame:
    """Typed business rows of the usable lines of a business check."""
    return usable(checked).select("line_id", *business_fields())


def parse_review_lines(lines: DataFrame, line_col: str = "line"):
    """(typed reviews, rejects) of a DataFrame of raw review lines."""
    checked = with_checks(lines, REVIEW_RULES, line_col)
    return review_rows(checked), rejects(checked)


def parse_business_lines(lines: DataFrame, line_col: str = "line"):
    """(typed business rows, rejects) of a DataFrame of raw business lines."""
    checked = with_checks(lines, BUSINESS_ID_RULES, line_col)
    return business_rows(checked), rejects(checked)


def store_lines(lines: DataFrame, rules, fields: list[Column], path: str) -> tuple[DataFrame, DataFrame]:
    """Parse every line once into a table at ``path``; return its usable rows and its rejects.

    The table is partitioned by ``usable``: typed rows lie in ``usable=true``,
    and the quarantine, with reasons, in ``usable=false``.  Blank lines are in
    neither.
    """
    spark = lines.sparkSession
    judged = with_checks(lines, rules).where(~F.col("blank")).withColumn("usable", F.col("reason").isNull())
    typed = judged.select("line_id", "source_file", "reason", "field", "usable", F.when(F.col("usable"), F.struct(*fields)).alias("row"))
    target = next_numbered(spark, path)
    typed.write.partitionBy("usable").parquet(target)
    stored = spark.read.schema(typed.schema).parquet(target)
    return (
        stored.where("usable").select("line_id", "row.*"),
        stored.where("not usable").select("line_id", "source_file", "reason", "field"),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines files as (line_id, source_file, line), one row per line.

    ``line_id`` is unique within the read; it follows file and partition
    order but is not contiguous.
    """
    raw = spark.read.text(path).withColumnRenamed("value", "line")
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("source_file"),
        "line",
    )

"""Ledger CSV exports stored one physical line per row, read by header name.

Spark's CSV reader binds a schema by position, so a file with extra or
reordered columns would be misread. Here each line is tokenized with
``from_csv`` into a wide row of strings, with a sentinel field appended: the
sentinel's position gives the line's field count, and a line truncated inside
a quote swallows the sentinel and is rejected. Each file's header maps names
to positions. The widest header sets how many fields are parsed. The header
table has one row per file; adaptive execution broadcasts it or splits the lines
of a very large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.scalars import DECIMAL_PATTERN, WHOLE_PATTERN
from txrisk.session import materialize
from txrisk.sources.tables import read_table, table_path

REQUIRED = ("step", "type", "amount", "nameOrig", "isFraud")
# Field text that means a missing value.
NULL_TOKENS = ("", "NA", "NaN", "null", "N/A", "NULL", "nan")
_SENTINEL = "\u0000\u0001end-of-line"
_BOM = "﻿"


def tokenize(df: DataFrame, line: str, out: str, width: int) -> DataFrame:
    """Adds ``out``: the fields of column ``line`` as an array, NULL when it does not tokenize cleanly.

    The parse, the wide array and the cut are separate projections, so the
    parser appears once in the plan however often the fields are used.
    """
    schema = ", ".join(f"c{i} string" for i in range(width + 1))
    opts = {"quote": '"', "escape": '"', "nullValue": "\u0002", "emptyValue": "", "mode": "PERMISSIVE"}
    keep = [c for c in df.columns if c != out]
    parsed = df.select(*keep, F.from_csv(F.concat(F.col(line), F.lit("," + _SENTINEL)), schema, opts).alias("_row"))
    wide = parsed.select(*keep, F.array(*[F.col("_row").getField(f"c{i}") for i in range(width + 1)]).alias("_wide"))
    n = F.array_position(F.col("_wide"), F.lit(_SENTINEL)) - 1
    return wide.select(*keep, F.when(n >= 0, F.slice(F.col("_wide"), F.lit(1), n.cast("int"))).alias(out))


def _is_null_token(v: Column) -> Column:
    return v.isNull() | v.isin(*NULL_TOKENS)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (file_name, line_no), trailing CR removed; repeated rows are copies."""
    lines = raw.groupBy("file_name", "line_no").agg(F.first("line").alias("line"))
    return lines.withColumn("line", F.regexp_replace("line", "\r$", ""))


def physical_lines(spark: SparkSession, root: str) -> DataFrame:
    return distinct_lines(read_table(spark, root, "ledger_csv"))


def widest_header(lines: DataFrame) -> int:
    """An upper bound of any header's field count: one more than its commas."""
    commas = F.char_length("line") - F.char_length(F.replace("line", F.lit(","), F.lit("")))
    return (lines.filter(F.col("line_no") == 1).agg(F.max(commas)).first()[0] or 0) + 1


def headers(lines: DataFrame, width: int) -> DataFrame:
    """Per file: header names, a leading byte-order mark removed."""
    first = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace("line", "^" + _BOM, "").alias("header")
    )
    head = tokenize(first, "header", "names", width).select("file_name", "names")
    missing = F.filter(
        F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.coalesce(F.array_contains(F.col("names"), c), F.lit(False))
    )
    return head.withColumn("missing_columns", missing)


def _field(fields: Column, names: Column, name: str) -> Column:
    pos = F.array_position(names, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def parse_lines(lines: DataFrame, heads: DataFrame, width: int) -> DataFrame:
    """Every data line with its typed values and a reject reason (NULL when it parses)."""
    data = tokenize(lines.filter((F.col("line_no") > 1) & (F.col("line") != "")), "line", "_fields", width)
    j = data.join(heads, "file_name", "left")
    names = F.col("names")
    raw = {c: _field(F.col("_fields"), names, c) for c in REQUIRED}

    def whole(v: Column, sql_type: str) -> Column:
        return F.when(v.rlike(WHOLE_PATTERN), v.try_cast(sql_type))

    amount_text = F.trim(raw["amount"])
    amount = F.when(_is_null_token(raw["amount"]), F.lit(None).cast("double")).when(
        amount_text.rlike(DECIMAL_PATTERN), amount_text.try_cast("double")
    )
    step = whole(raw["step"], "int")
    label = whole(raw["isFraud"], "tinyint")
    reason = (
        F.when(names.isNull(), F.lit("no_header"))
        .when(F.size("missing_columns") > 0, F.lit("missing_columns"))
        .when(F.col("_fields").isNull() | (F.size("_fields") != F.size(names)), F.lit("field_count"))
        .when(step.isNull(), F.lit("bad_step"))
        .when(label.isNull(), F.lit("bad_isFraud"))
        .when(~_is_null_token(raw["amount"]) & amount.isNull(), F.lit("bad_amount"))
    )
    return j.select(
        "file_name",
        "line_no",
        step.alias("step"),
        F.when(~_is_null_token(raw["type"]), raw["type"]).alias("type"),
        amount.alias("amount"),
        F.when(~_is_null_token(raw["nameOrig"]), raw["nameOrig"]).alias("nameOrig"),
        label.alias("isFraud"),
        reason.alias("reason"),
        F.col("line"),
    )


def scanned_lines(spark: SparkSession, root: str) -> DataFrame:
    """All data lines of all exported files, parsed, written once per input version."""

    def build() -> DataFrame:
        lines = physical_lines(spark, root)
        width = widest_header(lines)
        return parse_lines(lines, headers(lines, width), width)

    return materialize(spark, build, "ledger_csv_parsed", [table_path(root, "ledger_csv")])


def transactions_from_csv(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", "step", "type", "amount", "nameOrig", "isFraud"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")

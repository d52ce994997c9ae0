"""Jobs over the exported ledger CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.temporal import trailing_features
from txrisk.sources.csv_export import (
    headers,
    physical_lines,
    rejected_lines,
    scanned_lines,
    transactions_from_csv,
    widest_header,
)
from txrisk.spec import FeatureSpec

# Rows of one account ordered by step, then file, then line: the export's file position.
CSV_SPEC = FeatureSpec(order=("file_name", "line_no"))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed transactions read by header name, with their file position."""
    return transactions_from_csv(scanned_lines(spark, root))


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines that did not parse, with file, line number and reason."""
    return rejected_lines(scanned_lines(spark, root))


def csv_rejects_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per file: data lines, parsed and rejected counts, and required columns its header lacks."""
    parsed = scanned_lines(spark, root)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("parsed")
    )
    lines = physical_lines(spark, root)
    heads = headers(lines, widest_header(lines)).select("file_name", "missing_columns")
    out = heads.join(per_file, "file_name", "full")
    lines = F.coalesce(F.col("lines"), F.lit(0))
    parsed_n = F.coalesce(F.col("parsed"), F.lit(0))
    return out.select(
        "file_name",
        lines.cast("bigint").alias("lines"),
        parsed_n.cast("bigint").alias("parsed"),
        (lines - parsed_n).cast("bigint").alias("rejected"),
        F.coalesce(F.col("missing_columns"), F.array().cast("array<string>")).alias("missing_columns"),
    )


def csv_temporal_features(spark: SparkSession, root: str) -> DataFrame:
    """Temporal features straight from the parsed export, file position breaking ties."""
    tx = transactions_from_csv(scanned_lines(spark, root))
    feats = trailing_features(tx, CSV_SPEC)
    return feats.select(
        "file_name",
        "line_no",
        "nameOrig",
        "step",
        "amount_log",
        "tx_count_2h",
        "tx_count_6h",
        "tx_avg_amt_2h",
        "tx_sum_amt_6h",
        "tx_max_amt_2h",
        "hours_since_last_tx",
        "tx_count_so_far",
        "is_returning_user",
    )

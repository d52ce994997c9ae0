"""Scoring request bodies: one row per request, and one row per record.

A body is ``{"records": [{feature: value, ...}, ...]}``. Records become
``MAP<STRING,STRING>``, which keeps an absent key apart from a JSON null.
Values keep their text exactly as written, numbers included; Spark's JSON
reader rewrites number text (``1e5`` becomes ``100000.0``), so the body is
tokenized by a small Arrow-batched helper and everything after it is Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.json_records import parse_records
from txrisk.session import materialize
from txrisk.sources.ledger import first_landed
from txrisk.sources.tables import read_table, table_path

def first_received(df: DataFrame) -> DataFrame:
    """One row per request_id, the copy with the earliest received_at."""
    return first_landed(df, key="request_id", landed="received_at").drop("deliveries")


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests, one per request_id, with ``records`` parsed (NULL for an invalid body).

    Written once per input version, so the Python tokenizer runs once and
    every request job reads typed records.
    """
    raw = read_table(spark, root, "score_requests")
    parsed = first_received(raw).withColumn("records", parse_records(F.col("body")))
    return materialize(spark, parsed, "score_requests_parsed", [table_path(root, "score_requests")])


def explode_records(reqs: DataFrame, *keep: str) -> DataFrame:
    """One row per record: request_id, the kept columns, pos (0-based) and record."""
    return reqs.select("request_id", *keep, F.posexplode("records").alias("pos", "record"))


def body_reason(records: Column) -> Column:
    """'invalid_body' for a body without a valid record list, 'empty_records' for an empty one."""
    return F.when(records.isNull(), F.lit("invalid_body")).when(F.size(records) == 0, F.lit("empty_records"))

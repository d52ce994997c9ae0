"""Scoring-service measures from its access log.

Every measure is an ordinary aggregate, so rows are combined before the
shuffle and a pod or handler carrying most of the traffic never lands whole
in one task. Quantiles use ``percentile_approx``, a mergeable sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Request paths the service handles; any other path counts as 'none'.
HANDLERS = ("/predict", "/healthcheck", "/ready", "/metrics", "/docs", "/openapi.json")
# Upper bounds of the cumulative latency histogram, in milliseconds.
LATENCY_BUCKETS_MS = (100, 500, 1000)
BUCKET_NAMES = ("le_100ms", "le_500ms", "le_1s")


def handler(path: Column) -> Column:
    """The path before any query string when it names a handler exactly, else 'none'."""
    base = F.substring_index(path, "?", 1)
    return F.when(base.isin(*HANDLERS), base).otherwise(F.lit("none"))


def status_class(status: Column) -> Column:
    return F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per request_id; copies of a line are identical."""
    return log.dropDuplicates(["request_id"])


def measures() -> list[Column]:
    d = F.col("duration_ms")
    cols = [
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce(F.col("request_bytes"), F.lit(0))).cast("bigint").alias("request_bytes"),
        F.sum("response_bytes").cast("bigint").alias("response_bytes"),
        F.sum(d).alias("duration_ms"),
    ]
    cols += [F.count_if(d <= F.lit(b)).alias(n) for b, n in zip(LATENCY_BUCKETS_MS, BUCKET_NAMES)]
    return cols


GROUP = ("pod", "handler", "method", "status_class")


def with_groups(log: DataFrame) -> DataFrame:
    return log.withColumn("handler", handler(F.col("path"))).withColumn("status_class", status_class(F.col("status")))


def scoring_metrics(log: DataFrame) -> DataFrame:
    return with_groups(distinct_lines(log)).groupBy(*GROUP).agg(*measures())


def latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    per = with_groups(distinct_lines(log)).groupBy("handler").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return per.select(
        "handler",
        "requests",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def inference_latency_summary(log: DataFrame) -> DataFrame:
    lines = distinct_lines(log).filter(F.col("inference_ms").isNotNull())
    return lines.groupBy("app_version", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg("inference_ms").alias("mean_ms"),
        F.max("inference_ms").alias("max_ms"),
        (F.sum("inference_ms") / F.sum("duration_ms")).alias("share_of_duration"),
    )


MEASURE_NAMES = ("requests", "request_bytes", "response_bytes", "duration_ms", *BUCKET_NAMES)


def scoring_metrics_by_interval(log: DataFrame, every: str = "15 seconds") -> DataFrame:
    """The scoring metrics per fixed interval of ``ts``, aligned to whole UTC minutes."""
    lines = with_groups(distinct_lines(log))
    start = F.window("ts", every).start.alias("window_start")
    return lines.groupBy(start, *GROUP).agg(*measures())

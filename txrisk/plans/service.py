"""Jobs over the scoring service's access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import service as S
from txrisk.sources.tables import read_table


def scoring_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Requests, bytes and a cumulative latency histogram per pod, handler, method and status class."""
    return S.scoring_metrics(read_table(spark, root, "access_log"))


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per handler."""
    return S.latency_quantiles(read_table(spark, root, "access_log"))


def inference_latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Model time of successful predictions per service version and UTC day."""
    return S.inference_latency_summary(read_table(spark, root, "access_log"))


_HANDLER_SQL = """CASE WHEN split_part(path, '?', 1) IN ('/predict', '/healthcheck', '/ready', '/metrics', '/docs', '/openapi.json')
            THEN split_part(path, '?', 1) ELSE 'none' END"""

# Reference SQL for the per-group service metrics.
SCORING_METRICS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (request_id) * FROM access_log)
SELECT pod, {_HANDLER_SQL} AS handler, method, left(CAST(status AS VARCHAR), 1) || 'xx' AS status_class,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(sum(coalesce(request_bytes, 0)) AS BIGINT) AS request_bytes,
       CAST(sum(response_bytes) AS BIGINT) AS response_bytes,
       sum(duration_ms) AS duration_ms,
       CAST(count(*) FILTER (WHERE duration_ms <= 100) AS BIGINT) AS le_100ms,
       CAST(count(*) FILTER (WHERE duration_ms <= 500) AS BIGINT) AS le_500ms,
       CAST(count(*) FILTER (WHERE duration_ms <= 1000) AS BIGINT) AS le_1s
FROM l GROUP BY ALL
"""

# Reference SQL for the inference-time summary per version and UTC day.
INFERENCE_LATENCY_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT ON (request_id) * FROM access_log)
SELECT app_version, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS predictions,
       avg(inference_ms) AS mean_ms, max(inference_ms) AS max_ms,
       sum(inference_ms) / sum(duration_ms) AS share_of_duration
FROM l WHERE inference_ms IS NOT NULL GROUP BY ALL
"""


def scoring_metrics_by_interval(spark: SparkSession, root: str) -> DataFrame:
    """The service metrics per 15-second interval over the whole log, as the stream ends up."""
    return S.scoring_metrics_by_interval(read_table(spark, root, "access_log"))

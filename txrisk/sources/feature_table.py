"""A feature table that later hours are added to and recomputed hours replace.

Writes only append. Every row carries when it was written, and readers take, per
step, the rows of its newest write; a step is always written whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITTEN = "written_at"


def upsert_steps(rows: DataFrame, path: str) -> None:
    """Add whole steps to the table at ``path``, in place of earlier writes of the same steps."""
    rows.withColumn(WRITTEN, F.current_timestamp()).write.mode("append").parquet(path)


def read_features(spark: SparkSession, path: str, step: str = "step") -> DataFrame:
    """The newest rows of every step."""
    table = spark.read.parquet(path)
    newest = table.groupBy(step).agg(F.max(WRITTEN).alias(WRITTEN))
    return table.join(newest, [step, WRITTEN]).drop(WRITTEN)

"""Tables that are published as a whole, each write taking the place of the one before.

A write goes to a folder of its own below the table's path, and readers take the
newest finished one. So a reader never meets half a table, a job that still reads
the one before is not disturbed, and no file is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from txrisk.session import list_children, path_exists


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and read it back."""
    target = f"{path}/{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of the table at ``path``."""
    done = [c for c in list_children(spark, path) if path_exists(spark, f"{path}/{c}/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"nothing is published at {path}")
    return spark.read.parquet(f"{path}/{max(done)}")

"""The transaction ledger as landed, and its one-row-per-transaction form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.session import materialize, written
from txrisk.sources.tables import read_table, table_path


def first_landed(df: DataFrame, key: str = "tx_id", landed: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the copy with the earliest ``landed`` and the delivery count.

    Copies equal in key and landing time are identical, so the pick is unique.
    ``min_by`` is an ordinary aggregate, so copies are combined before the
    shuffle and a heavily redelivered transaction never lands whole in one task.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(
            F.min_by(F.struct(*others), F.col(landed)).alias("_first"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in others], "deliveries")
    )


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, since Spark orders NaN above every number."""
    return F.nanvl(c, F.lit(None).cast("double"))


def landed_once(df: DataFrame, key: str = "tx_id", landed: str = "loaded_at") -> DataFrame:
    """``first_landed``, with whole rows shuffled only for keys that landed more than once.

    Those keys are found from the key column alone and written. All other rows
    pass as they are.
    """
    again = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.col(key).alias("_again"))
    again = written(again, "landed-again")
    repeated = df[key].eqNullSafe(again["_again"])
    once = df.join(again, repeated, "left_anti").withColumn("deliveries", F.lit(1).cast("bigint"))
    return once.unionByName(first_landed(df.join(again, repeated, "left_semi"), key, landed))


def deduped_transfers(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with one row per transaction, written once per input version."""
    raw = read_table(spark, root, "transfers")
    return materialize(spark, lambda: landed_once(raw), "transfers_first_landed", [table_path(root, "transfers")])


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated transfers without the delivery count, NaN amounts as NULL."""
    df = deduped_transfers(spark, root).drop("deliveries")
    return df.withColumn("amount", nan_to_null(F.col("amount")))

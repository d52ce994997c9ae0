"""Per-transaction feature jobs over the ledger."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.scalars import amount_log, to_hours, to_interval
from txrisk.operators.snapshot import account_snapshot
from txrisk.operators.temporal import account_history, trailing_features
from txrisk.session import work_dir
from txrisk.sources.feature_table import read_features, upsert_steps
from txrisk.sources.ledger import deduped_transfers, transactions
from txrisk.sources.published import publish
from txrisk.spec import DEFAULT_SPEC


def temporal_features(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its trailing 2- and 6-hour activity, recency and history."""
    return trailing_features(transactions(spark, root), DEFAULT_SPEC)


def _one_feature(spark: SparkSession, root: str, name: str) -> DataFrame:
    return temporal_features(spark, root).select("tx_id", name)


def tx_count_2h(spark: SparkSession, root: str) -> DataFrame:
    """Non-null amounts of the account in the trailing two hours, this row included."""
    return _one_feature(spark, root, "tx_count_2h")


def tx_count_6h(spark: SparkSession, root: str) -> DataFrame:
    """Non-null amounts of the account in the trailing six hours, this row included."""
    return _one_feature(spark, root, "tx_count_6h")


def tx_max_amt_2h(spark: SparkSession, root: str) -> DataFrame:
    """Largest amount of the account in the trailing two hours."""
    return _one_feature(spark, root, "tx_max_amt_2h")


def tx_avg_amt_2h(spark: SparkSession, root: str) -> DataFrame:
    """Mean amount of the account in the trailing two hours."""
    return _one_feature(spark, root, "tx_avg_amt_2h")


def tx_sum_amt_6h(spark: SparkSession, root: str) -> DataFrame:
    """Total amount of the account in the trailing six hours."""
    return _one_feature(spark, root, "tx_sum_amt_6h")


def hours_since_last_tx(spark: SparkSession, root: str) -> DataFrame:
    """Hours since the account's previous transaction; -1 on its first."""
    return _one_feature(spark, root, "hours_since_last_tx")


def tx_count_so_far(spark: SparkSession, root: str) -> DataFrame:
    """Number of the account's earlier transactions, from 0."""
    return _one_feature(spark, root, "tx_count_so_far")


def is_returning_user(spark: SparkSession, root: str) -> DataFrame:
    """1 when the account has an earlier transaction, else 0."""
    return _one_feature(spark, root, "is_returning_user")


def amount_log_job(spark: SparkSession, root: str) -> DataFrame:
    """ln(1 + amount) per transaction, NaN amounts as NULL."""
    df = transactions(spark, root)
    return df.select("tx_id", "amount", amount_log(F.col("amount")).alias("amount_log"))


def step_to_interval(spark: SparkSession, root: str) -> DataFrame:
    """Each step as a duration of that many hours, and the duration back in hours."""
    df = transactions(spark, root).select("tx_id", "step", to_interval(F.col("step")).alias("tx_time"))
    return df.withColumn("hours", to_hours(F.col("tx_time")))


INCREMENTAL_COLUMNS = (
    "tx_id",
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


def features_for_steps(tx: DataFrame, first_step: int, last_step: int, spec=DEFAULT_SPEC) -> DataFrame:
    """Features of the rows in [first_step, last_step], equal to those of a full recomputation.

    Windows run only over the steps the frames reach; everything older is
    reduced to one row per account (its row count and last step), which
    carries the prior counts and recency. Both filters reach the scan.
    """
    reach = max(spec.short_hours, spec.long_hours) - 1
    start = first_step - reach
    recent = tx.filter(F.col(spec.step).between(start, last_step))
    history = account_history(tx.filter(F.col(spec.step) < start), spec)
    feats = trailing_features(recent, spec, history)
    return feats.filter(F.col(spec.step).between(first_step, last_step))


def feature_table_path(spark: SparkSession, root: str, name: str = "temporal") -> str:
    """Where the features of the ledger below ``root`` are kept, however much it grows."""
    return f"{work_dir(spark)}/feature-tables/{name}-{hashlib.sha1(root.encode()).hexdigest()[:16]}"


def temporal_features_incremental(
    spark: SparkSession, root: str, first_step: int = 720, last_step: int = 743
) -> DataFrame:
    """Compute features for newly arrived hours only and upsert them into the feature table."""
    path = feature_table_path(spark, root)
    rows = features_for_steps(transactions(spark, root), first_step, last_step).select(*INCREMENTAL_COLUMNS)
    upsert_steps(rows, path)
    return read_features(spark, path).filter(F.col("step").between(first_step, last_step)).select(*INCREMENTAL_COLUMNS)


def account_feature_snapshot(spark: SparkSession, root: str, as_of_step: int | None = None) -> DataFrame:
    """Publish every account's activity as of an hour, by default the ledger's last.

    Callers of the scoring service add a new transaction of that hour to its
    account's row and so get the transaction's features.
    """
    tx = transactions(spark, root)
    if as_of_step is None:
        as_of_step = tx.agg(F.max("step")).first()[0] or 0
    return publish(account_snapshot(tx, as_of_step), feature_table_path(spark, root, "accounts"))


def dedupe_transfers(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction, the first landed copy, with its delivery count (written once)."""
    return deduped_transfers(spark, root)


# Reference SQL (DuckDB, tables as views): the first landed copy of each transaction.
FIRST_LANDED_SQL = """
SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount)
FROM transfers
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY loaded_at) = 1
"""

# Reference SQL for the trailing-window features, written as a self-join so it
# shares nothing with the block plan.
TEMPORAL_FEATURES_SQL = f"""
WITH tx AS ({FIRST_LANDED_SQL}),
frames AS (
  SELECT a.tx_id,
         count(b.amount) FILTER (WHERE b.step > a.step - 2) AS tx_count_2h,
         count(b.amount) FILTER (WHERE b.step > a.step - 6) AS tx_count_6h,
         max(b.amount) FILTER (WHERE b.step > a.step - 2) AS tx_max_amt_2h,
         avg(b.amount) FILTER (WHERE b.step > a.step - 2) AS tx_avg_amt_2h,
         sum(b.amount) FILTER (WHERE b.step > a.step - 6) AS tx_sum_amt_6h,
         count(*) FILTER (WHERE b.tx_id <> a.tx_id) AS tx_count_so_far,
         max(b.step) FILTER (WHERE b.tx_id <> a.tx_id) AS prev_step
  FROM tx a
  JOIN tx b ON a.nameOrig = b.nameOrig
           AND (b.step < a.step OR (b.step = a.step AND b.tx_id <= a.tx_id))
  GROUP BY a.tx_id
)
SELECT t.*,
       CASE WHEN t.amount > -1 THEN ln(1 + t.amount) END AS amount_log,
       f.tx_count_2h, f.tx_count_6h, f.tx_avg_amt_2h, f.tx_sum_amt_6h, f.tx_max_amt_2h,
       CAST(CASE WHEN f.tx_count_so_far = 0 THEN -1 ELSE t.step - f.prev_step END AS DOUBLE) AS hours_since_last_tx,
       CAST(f.tx_count_so_far AS INT) AS tx_count_so_far,
       CAST(f.tx_count_so_far > 0 AS INT) AS is_returning_user
FROM tx t JOIN frames f USING (tx_id)
"""

# Reference SQL: the first landed copy of each transaction, unchanged, with its delivery count.
DEDUPE_TRANSFERS_SQL = """
SELECT t.*, d.deliveries
FROM (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY loaded_at) = 1) t
JOIN (SELECT tx_id, CAST(count(*) AS BIGINT) AS deliveries FROM transfers GROUP BY tx_id) d USING (tx_id)
"""

# Reference SQL: ln(1 + amount), NULL at or below -1 and for missing amounts.
AMOUNT_LOG_SQL = f"""
SELECT tx_id, amount, CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log FROM ({FIRST_LANDED_SQL})
"""


# Reference SQL: each account's activity as of the ledger's last hour.
ACCOUNT_FEATURE_SNAPSHOT_SQL = f"""
WITH tx AS ({FIRST_LANDED_SQL}), last AS (SELECT max(step) AS step FROM tx),
a AS (SELECT tx.*, last.step - tx.step AS age FROM tx, last)
SELECT nameOrig, count(amount) FILTER (WHERE age < 2) AS count_2h, sum(amount) FILTER (WHERE age < 2) AS sum_2h,
       max(amount) FILTER (WHERE age < 2) AS max_2h, count(amount) FILTER (WHERE age < 6) AS count_6h,
       sum(amount) FILTER (WHERE age < 6) AS sum_6h, CAST(min(age) AS DOUBLE) AS hours_since_last_tx,
       count(*) AS tx_count_so_far
FROM a GROUP BY nameOrig
"""


def one_feature_sql(name: str) -> str:
    """Reference SQL for one column of the temporal features."""
    return f"SELECT tx_id, {name} FROM ({TEMPORAL_FEATURES_SQL})"

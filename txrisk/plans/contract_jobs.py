"""Ledger jobs that hold transactions to the feature contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import contract as C
from txrisk.operators.ordering import global_position
from txrisk.operators.temporal import trailing_features
from txrisk.plans.features import TEMPORAL_FEATURES_SQL
from txrisk.sources.contract import load_contract
from txrisk.sources.ledger import transactions
from txrisk.sources.tables import read_table
from txrisk.spec import DEFAULT_SPEC

# A category column with more distinct values than this is not categorical.
MAX_CATEGORIES = 100_000


def type_vocabulary(spark: SparkSession, root: str) -> list[str]:
    """Distinct non-null types of the whole ledger, in code-point order."""
    raw = read_table(spark, root, "transfers")
    values = raw.select("type").dropna().distinct().limit(MAX_CATEGORIES + 1).collect()
    if len(values) > MAX_CATEGORIES:
        raise ValueError("type has too many distinct values to be a category")
    return sorted((r[0] for r in values), key=lambda v: v.encode("utf-8"))


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct transaction type of the ledger with its 0-based code-point rank."""
    raw = read_table(spark, root, "transfers")
    distinct = raw.select("type").dropna().distinct()
    ranked = global_position(distinct, ["type"], name="code")
    return ranked.select("type", F.col("code").cast("int").alias("code"))


def inferred_categories(spark: SparkSession, root: str) -> DataFrame:
    """Types coded by the categories found in the data; a NULL type gets a NULL code."""
    tx = transactions(spark, root)
    codes = global_position(tx.select("type").dropna().distinct(), ["type"], name="code")
    return tx.join(codes, "type", "left").select("tx_id", "type", F.col("code").cast("int").alias("type_code"))


def _strict(spark: SparkSession, root: str, on_error: str) -> DataFrame:
    spec = load_contract(spark, root)
    tx = transactions(spark, root).select("tx_id", "type")
    return C.strict_categories(tx, "type", spec.allowed["type"], on_error=on_error)


def strict_categories(spark: SparkSession, root: str, on_error: str = "quarantine") -> DataFrame:
    """Types cast to the contract's vocabulary; unknown or NULL types carry an error."""
    return _strict(spark, root, on_error).select("tx_id", "type", "type_code", "error")


def category_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The transactions whose type is outside the contract's vocabulary."""
    return strict_categories(spark, root).filter(F.col("error").isNotNull())


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The model input: the contract features in order, then the label."""
    spec = load_contract(spark, root)
    feats = trailing_features(transactions(spark, root), DEFAULT_SPEC)
    return feats.select("tx_id", *spec.features, "isFraud")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per allowed type, then the numeric features unchanged."""
    spec = load_contract(spark, root)
    feats = trailing_features(transactions(spark, root), DEFAULT_SPEC)
    flags = [(F.col("type") == F.lit(v)).cast("int") for v in spec.allowed["type"]]
    flags = [F.coalesce(f, F.lit(0)).alias(f"type_{v}") for f, v in zip(flags, spec.allowed["type"])]
    return feats.select("tx_id", *flags, *spec.numeric)


def narrow_types(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features cast to their training types; an out-of-range integer fails the job."""
    spec = load_contract(spark, root)
    feats = trailing_features(transactions(spark, root), DEFAULT_SPEC)
    return C.narrow(feats, {f: spec.training_types[f] for f in spec.numeric}, keep=["tx_id"])


def account_time_order(spark: SparkSession, root: str) -> DataFrame:
    """The ledger in account, step and transaction order with each row's global position."""
    tx = transactions(spark, root).select("tx_id", "nameOrig", "step")
    return global_position(tx, ["nameOrig", "step", "tx_id"])


# Reference SQL: contract features in order, then the label.
SELECT_FEATURES_SQL = f"""
SELECT tx_id, type, amount, amount_log, tx_count_2h, tx_count_6h, tx_avg_amt_2h, tx_sum_amt_6h,
       tx_max_amt_2h, hours_since_last_tx, tx_count_so_far, is_returning_user, isFraud
FROM ({TEMPORAL_FEATURES_SQL})
"""

# Reference SQL: one flag per allowed type (the contract lists CASH_IN, CASH_OUT, DEBIT, PAYMENT, TRANSFER).
ONE_HOT_ENCODE_SQL = f"""
SELECT tx_id,
       CAST(coalesce(type = 'CASH_IN', false) AS INT) AS type_CASH_IN,
       CAST(coalesce(type = 'CASH_OUT', false) AS INT) AS type_CASH_OUT,
       CAST(coalesce(type = 'DEBIT', false) AS INT) AS type_DEBIT,
       CAST(coalesce(type = 'PAYMENT', false) AS INT) AS type_PAYMENT,
       CAST(coalesce(type = 'TRANSFER', false) AS INT) AS type_TRANSFER,
       amount, amount_log, tx_count_2h, tx_count_6h, tx_avg_amt_2h, tx_sum_amt_6h, tx_max_amt_2h,
       hours_since_last_tx, tx_count_so_far, is_returning_user
FROM ({TEMPORAL_FEATURES_SQL})
"""

# Reference SQL: numeric features in their training types.
NARROW_TYPES_SQL = f"""
SELECT tx_id, CAST(amount AS FLOAT) AS amount, CAST(amount_log AS FLOAT) AS amount_log,
       CAST(tx_count_2h AS SMALLINT) AS tx_count_2h, CAST(tx_count_6h AS SMALLINT) AS tx_count_6h,
       CAST(tx_avg_amt_2h AS FLOAT) AS tx_avg_amt_2h, CAST(tx_sum_amt_6h AS FLOAT) AS tx_sum_amt_6h,
       CAST(tx_max_amt_2h AS FLOAT) AS tx_max_amt_2h, CAST(hours_since_last_tx AS FLOAT) AS hours_since_last_tx,
       CAST(tx_count_so_far AS INT) AS tx_count_so_far, CAST(is_returning_user AS TINYINT) AS is_returning_user
FROM ({TEMPORAL_FEATURES_SQL})
"""

# Reference SQL: distinct non-null types ranked in code-point order.
CATEGORY_VOCABULARY_SQL = """
SELECT type, CAST(row_number() OVER (ORDER BY type) - 1 AS INT) AS code
FROM (SELECT DISTINCT type FROM transfers WHERE type IS NOT NULL)
"""

_FIRST = "(SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY loaded_at) = 1)"

# Reference SQL: each type's rank among the ledger's categories.
INFERRED_CATEGORIES_SQL = f"""
SELECT t.tx_id, t.type, v.code AS type_code
FROM {_FIRST} t LEFT JOIN ({CATEGORY_VOCABULARY_SQL}) v ON t.type = v.type
"""

# Reference SQL: types against the contract's allowed values.
STRICT_CATEGORIES_SQL = f"""
WITH allowed AS (SELECT allowed_values AS a FROM feature_contract WHERE feature = 'type')
SELECT t.tx_id, t.type,
       CASE WHEN list_position(allowed.a, t.type) > 0 THEN CAST(list_position(allowed.a, t.type) - 1 AS INT) END AS type_code,
       CASE WHEN t.type IS NULL THEN 'null_category'
            WHEN coalesce(list_position(allowed.a, t.type), 0) = 0 THEN 'unknown_category' END AS error
FROM {_FIRST} t, allowed
"""

# Reference SQL: the global account, step and transaction order.
ACCOUNT_TIME_ORDER_SQL = f"""
SELECT tx_id, nameOrig, step, CAST(row_number() OVER (ORDER BY nameOrig, step, tx_id) - 1 AS BIGINT) AS position
FROM {_FIRST}
"""


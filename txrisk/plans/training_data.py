"""The training table and its splits and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import metrics
from txrisk.operators.split import stratified_split as two_way
from txrisk.operators.split import three_way_column
from txrisk.operators.temporal import trailing_features
from txrisk.session import materialize
from txrisk.sources.ledger import transactions
from txrisk.sources.tables import table_path
from txrisk.spec import DEFAULT_SPEC, FEATURES

SEED = 21
LABEL = "isFraud"


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 70/30 split of the transactions with exact per-class sizes."""
    tx = transactions(spark, root).select("tx_id", LABEL)
    return two_way(tx, LABEL, fraction=0.30, seed=SEED).select("tx_id", LABEL, "part")


def train_val_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact stratified 70/15/15 train, validation and test assignment, seed 21."""
    tx = transactions(spark, root).select("tx_id", LABEL)
    return tx.withColumn("split", three_way_column(tx, LABEL, seed=SEED))


def training_table(spark: SparkSession, root: str, before_step: int | None = None) -> DataFrame:
    """Features in contract order, the label and the split, written once per ledger version.

    With ``before_step``, as the table would have been with only the earlier transactions.
    """

    def build() -> DataFrame:
        tx = transactions(spark, root)
        tx = tx if before_step is None else tx.filter(F.col("step") < before_step)
        # The past of a young ledger may hold a single fraud outside its training rows, or none.
        split = three_way_column(tx, LABEL, seed=SEED, least_held=2 if before_step is None else 0)
        feats = trailing_features(tx, DEFAULT_SPEC)
        return feats.select("tx_id", *FEATURES, LABEL, split.alias("split"))

    name = "training_table" if before_step is None else f"training_table_before_{before_step}"
    return materialize(spark, build, name, [table_path(root, "transfers")], f"{DEFAULT_SPEC} {SEED}")


def prepare_training_data(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the model's training table."""
    return training_table(spark, root)


def split_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split and class of the training table."""
    return training_table(spark, root).groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))


def _train_rows(spark: SparkSession, root: str) -> DataFrame:
    tx = transactions(spark, root).select("tx_id", LABEL)
    return tx.filter(three_way_column(tx, LABEL, seed=SEED) == "train")


def positive_class_weight(spark: SparkSession, root: str) -> DataFrame:
    """Training negatives per training positive."""
    return metrics.positive_weight(_train_rows(spark, root), LABEL)


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each class weighted inversely to its share of the training split."""
    return metrics.balanced_weights(_train_rows(spark, root), LABEL)


# Reference SQL: the split sizes follow from the quota rule alone.
SPLIT_CLASS_COUNTS_SQL = """
WITH tx AS (
  SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY loaded_at) = 1
),
c AS (SELECT isFraud, count(*) AS n FROM tx GROUP BY isFraud),
t AS (SELECT sum(n) AS total, sum(n) - CAST(ceil(0.30 * sum(n)) AS BIGINT) AS kept FROM c),
q1 AS (
  SELECT c.isFraud, c.n, (t.kept * c.n) // t.total AS base, (t.kept * c.n) % t.total AS rem, t.kept FROM c, t
),
r1 AS (
  SELECT *, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, isFraud)
                          <= kept - sum(base) OVER () THEN 1 ELSE 0 END AS train
  FROM q1
),
h AS (SELECT isFraud, n - train AS m, train FROM r1),
t2 AS (SELECT sum(m) AS total, sum(m) - CAST(ceil(0.50 * sum(m)) AS BIGINT) AS kept FROM h),
q2 AS (
  SELECT h.isFraud, h.m, h.train, (t2.kept * h.m) // t2.total AS base, (t2.kept * h.m) % t2.total AS rem, t2.kept
  FROM h, t2
),
r2 AS (
  SELECT *, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, isFraud)
                          <= kept - sum(base) OVER () THEN 1 ELSE 0 END AS validation
  FROM q2
)
SELECT 'train' AS split, isFraud, CAST(train AS BIGINT) AS rows FROM r2
UNION ALL SELECT 'validation', isFraud, CAST(validation AS BIGINT) FROM r2
UNION ALL SELECT 'test', isFraud, CAST(m - validation AS BIGINT) FROM r2
"""

# Reference SQL: negatives per positive in the training split, from the quotas alone.
POSITIVE_CLASS_WEIGHT_SQL = f"""
WITH q AS ({SPLIT_CLASS_COUNTS_SQL})
SELECT sum(rows) FILTER (WHERE isFraud = 0) AS negatives, sum(rows) FILTER (WHERE isFraud = 1) AS positives,
       CAST(sum(rows) FILTER (WHERE isFraud = 0) AS DOUBLE) / greatest(sum(rows) FILTER (WHERE isFraud = 1), 1) AS positive_weight
FROM q WHERE split = 'train'
"""

# Reference SQL: class-balanced weights of the training split.
BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH q AS ({SPLIT_CLASS_COUNTS_SQL})
SELECT CAST(isFraud AS TINYINT) AS isFraud, rows, sum(rows) OVER () / (count(*) OVER () * rows) AS weight
FROM q WHERE split = 'train'
"""

"""Metrics over the ledger's own columns: its fraud flag, its amount, a stand-in probability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.scalars import stand_in_probability
from txrisk.operators import metrics
from txrisk.sources.ledger import transactions

LABEL = "isFraud"


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support of the ledger's fraud flag against the label."""
    return metrics.class_report(transactions(spark, root), LABEL, "isFlaggedFraud").drop("_tp")


def report_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro and weighted averages of that class report."""
    return metrics.report_summary(metrics.class_report(transactions(spark, root), LABEL, "isFlaggedFraud"))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the amount as a score for the fraud label."""
    return metrics.roc_auc(transactions(spark, root), LABEL, "amount")


def roc_auc_approx(spark: SparkSession, root: str) -> DataFrame:
    """Bucketed ROC AUC of the amount, for tables too large to rank."""
    return metrics.roc_auc_approx(transactions(spark, root), LABEL, "amount")


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy of a stand-in probability derived from the amount."""
    return metrics.log_loss(transactions(spark, root), LABEL, stand_in_probability(F.col("amount")))


_TX = "WITH tx AS (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM transfers QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY loaded_at) = 1)"

# Reference SQL for the fraud flag's class report.
CLASS_REPORT_SQL = f"""
{_TX},
cm AS (SELECT CAST(isFraud AS INT) AS t, CAST(isFlaggedFraud AS INT) AS p, count(*) AS n FROM tx GROUP BY 1, 2),
cls AS (SELECT t AS c FROM cm UNION SELECT p FROM cm),
s AS (
  SELECT c,
         coalesce((SELECT sum(n) FROM cm WHERE t = c AND p = c), 0) AS tp,
         coalesce((SELECT sum(n) FROM cm WHERE p = c), 0) AS predicted,
         coalesce((SELECT sum(n) FROM cm WHERE t = c), 0) AS support
  FROM cls
),
m AS (
  SELECT c, CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall, support FROM s
)
SELECT CAST(c AS INT) AS class, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CAST(support AS BIGINT) AS support
FROM m
"""

# Reference SQL for the exact ROC AUC: pairs won plus half the ties, over P × N.
ROC_AUC_SQL = f"""
{_TX},
v AS (SELECT amount AS s, isFraud AS y FROM tx WHERE amount IS NOT NULL),
g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM v GROUP BY s),
c AS (SELECT s, pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c
"""

# Reference SQL for the stand-in log loss.
LOG_LOSS_SQL = f"""
{_TX},
p AS (SELECT isFraud AS y, (least(greatest(floor(coalesce(amount, 0)), 0), 298) + 1) / 300.0 AS p FROM tx)
SELECT CAST(count(*) AS BIGINT) AS rows, -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS log_loss FROM p
"""

# Reference SQL for accuracy and the macro and weighted averages of the class report.
REPORT_SUMMARY_SQL = f"""
WITH r AS ({CLASS_REPORT_SQL}),
acc AS (
  SELECT CAST(count(*) FILTER (WHERE CAST(isFraud AS INT) = CAST(isFlaggedFraud AS INT)) AS DOUBLE) / count(*) AS a,
         CAST(count(*) AS BIGINT) AS n
  FROM ({_TX.removeprefix("WITH tx AS (").removesuffix(")")})
)
SELECT 'accuracy' AS row, CAST(NULL AS DOUBLE) AS precision, CAST(NULL AS DOUBLE) AS recall, a AS f1, n AS support FROM acc
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM acc) FROM r
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), (SELECT n FROM acc) FROM r
"""

"""Classification metrics as DataFrames: class report, averages, ROC AUC, log loss, weights.

Everything aggregates first, so what reaches a join or a single task is
bounded by the number of classes or of score buckets, never by the rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct scores one task ranks at most when computing the exact AUC.
AUC_SCORES_PER_BUCKET = 200_000
AUC_MAX_BUCKETS = 20_000


def confusion(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Rows per (truth, prediction) pair."""
    return df.groupBy(F.col(truth).cast("int").alias("t"), F.col(pred).cast("int").alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )


REPORT_SCHEMA = "class INT, precision DOUBLE, recall DOUBLE, f1 DOUBLE, support BIGINT, _tp DOUBLE"
# Classes of a classification label; more cells than this is not a confusion matrix.
MAX_CELLS = 1_000_000


def _ratio(a: float, b: float) -> float:
    return a / b if b else 0.0


def class_report(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Per class in either column: precision, recall, F1 and support; 0/0 gives 0.

    One distributed pass counts (truth, prediction) pairs; the matrix, at
    most classes squared cells, is read back and the report built from it,
    as MLlib's multiclass metrics do.
    """
    cells = confusion(df, truth, pred).limit(MAX_CELLS + 1).collect()
    if len(cells) > MAX_CELLS:
        raise ValueError("too many classes for a class report")
    tp, predicted, support = {}, {}, {}
    for c in cells:
        t, p, n = c["t"], c["p"], int(c["n"])
        predicted[p] = predicted.get(p, 0) + n
        support[t] = support.get(t, 0) + n
        if t == p:
            tp[t] = tp.get(t, 0) + n
    rows = []
    for k in sorted(set(predicted) | set(support), key=lambda v: (v is None, v)):
        prec = _ratio(tp.get(k, 0), predicted.get(k, 0))
        rec = _ratio(tp.get(k, 0), support.get(k, 0))
        f1 = _ratio(2 * prec * rec, prec + rec)
        rows.append((k, prec, rec, f1, support.get(k, 0), float(tp.get(k, 0))))
    return df.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def report_summary(report: DataFrame) -> DataFrame:
    """Accuracy, macro and support-weighted averages of a class report."""
    total = F.sum("support")
    acc = report.agg(
        F.lit("accuracy").alias("row"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        (F.sum("_tp") / total).alias("f1"),
        total.cast("bigint").alias("support"),
    )
    macro = report.agg(
        F.lit("macro avg").alias("row"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        total.cast("bigint").alias("support"),
    )
    weighted = report.agg(
        F.lit("weighted avg").alias("row"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
        total.cast("bigint").alias("support"),
    )
    return acc.unionByName(macro).unionByName(weighted)


def _valid_score(score: Column) -> Column:
    return score.isNotNull() & ~F.isnan(score)


def _score_table(df: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score."""
    y = F.col(label).cast("int")
    return (
        df.filter(_valid_score(F.col(score)))
        .groupBy(F.col(score).cast("double").alias("s"))
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    )


def _bucketize(per_score: DataFrame, buckets: int, rel_error: float) -> DataFrame:
    if buckets <= 1:
        return per_score.withColumn("b", F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(per_score.approxQuantile("s", probs, rel_error)))
    splits = [float("-inf"), *cuts, float("inf")]
    return Bucketizer(splits=splits, inputCol="s", outputCol="b").transform(per_score)


def _auc_from_buckets(table: DataFrame, within_bucket_exact: bool) -> DataFrame:
    """AUC from per-score (or per-bucket) counts: Σ pos × (negatives below + ties / 2) / (P × N)."""
    totals = table.groupBy("b").agg(F.sum("pos").alias("pb"), F.sum("neg").alias("nb"))
    # One row per bucket: a bounded table, so its global running sum may use one task.
    before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("b", F.coalesce(F.sum("nb").over(before), F.lit(0)).alias("neg_before_bucket"))
    if within_bucket_exact:
        inner = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
        rows = table.join(F.broadcast(offsets), "b").select(
            "pos",
            "neg",
            (
                F.col("pos")
                * (F.col("neg_before_bucket") + F.coalesce(F.sum("neg").over(inner), F.lit(0)) + F.col("neg") / 2.0)
            ).alias("wins"),
        )
    else:
        rows = totals.join(offsets, "b").select(
            F.col("pb").alias("pos"),
            F.col("nb").alias("neg"),
            (F.col("pb") * (F.col("neg_before_bucket") + F.col("nb") / 2.0)).alias("wins"),
        )
    agg = rows.agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum("wins").alias("_wins"),
    )
    p, n = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    auc = F.when((p > 0) & (n > 0), F.col("_wins") / (p.cast("double") * n.cast("double")))
    return agg.select(p.alias("positives"), n.alias("negatives"), auc.alias("auc"))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve, ties counting half; NULL with one class.

    Distinct scores are cut into ranges of bounded size by approximate
    quantiles; each range is ranked in its own task, and a bounded table of
    range totals supplies the negatives below each range.
    """
    per_score = _score_table(df, label, score)
    distinct = per_score.count()
    buckets = min(AUC_MAX_BUCKETS, max(1, -(-distinct // AUC_SCORES_PER_BUCKET)))
    table = _bucketize(per_score, buckets, 1.0 / (4 * buckets))
    return _auc_from_buckets(table, within_bucket_exact=True)


def roc_auc_approx(df: DataFrame, label: str, score: str, buckets: int = 1000) -> DataFrame:
    """AUC with scores grouped into quantile buckets, each bucket counted as a tie.

    Every quantile value has a bucket of its own, so a score that many rows
    share is an exact tie and costs nothing. The error is at most the sum of
    pos_b × neg_b / (2 P N) over the buckets between them, none of which holds
    much more than 1 / buckets of the rows.
    """
    valid = df.filter(_valid_score(F.col(score))).select(
        F.col(score).cast("double").alias("s"), F.col(label).cast("int").alias("y")
    )
    cuts = sorted(set(valid.approxQuantile("s", [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))))
    edges = sorted({e for c in cuts if math.isfinite(c) for e in (c, math.nextafter(c, math.inf))})
    b = Bucketizer(splits=[float("-inf"), *edges, float("inf")], inputCol="s", outputCol="b").transform(valid)
    table = b.groupBy("b").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    return _auc_from_buckets(table.withColumn("s", F.col("b")), within_bucket_exact=False)


def log_loss(df: DataFrame, label: str, prob: Column, eps: float = 1e-15) -> DataFrame:
    """Unweighted mean binary cross-entropy, the probability clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(prob, F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        (-F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    )


def positive_weight(df: DataFrame, label: str) -> DataFrame:
    """negatives / max(1, positives): the weight of a positive row in boosted training."""
    y = F.col(label).cast("int")
    agg = df.agg(F.count_if(y == 0).alias("negatives"), F.count_if(y == 1).alias("positives"))
    return agg.select(
        "negatives",
        "positives",
        (F.col("negatives") / F.greatest(F.col("positives"), F.lit(1))).cast("double").alias("positive_weight"),
    )


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows and weight n / (classes × n_c), so weighted class totals are equal."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    # ``per`` has one row per class, so the unpartitioned window is over a bounded table.
    n = F.sum("rows").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return per.select(label, "rows", (n / (k * F.col("rows"))).cast("double").alias("weight"))

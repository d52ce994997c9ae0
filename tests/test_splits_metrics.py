"""Split quotas and classification metrics: golden values and the SQL oracles."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_frames_match, duck
from txrisk.operators import metrics
from txrisk.operators.split import kept_quotas, stratified_split, three_way_quotas, train_val_test_split
from txrisk.plans import evaluation as EV
from txrisk.plans import training_data as TD

LABELS = [0, 0, 0, 0, 0, 1, 1, 1]
SCORES = [0.1, 0.2, 0.4, 0.5, 0.8, 0.4, 0.7, 0.9]


def _golden(spark):
    rows = [(i, y, s, int(s > 0.5)) for i, (y, s) in enumerate(zip(LABELS, SCORES))]
    return spark.createDataFrame(rows, "tx_id long, isFraud int, score double, pred int")


def test_quota_rule_example():
    train, val = three_way_quotas({0: 983, 1: 17}, 0.30, 0.50)
    assert train == {0: 688, 1: 12}
    assert val == {0: 148, 1: 2}


def test_quota_rule_exact_ceiling():
    # 0.3 * 10 is 3.0000000000000004 in binary floating point; the quota uses the exact product.
    assert sum(kept_quotas({0: 7, 1: 3}, 0.3).values()) == 7


def test_tiny_class_is_an_error():
    with pytest.raises(ValueError):
        kept_quotas({0: 10, 1: 1}, 0.3)


def test_held_out_part_may_lack_a_class_when_allowed():
    with pytest.raises(ValueError):
        three_way_quotas({0: 1467, 1: 3}, 0.30, 0.50)
    train, val = three_way_quotas({0: 1467, 1: 3}, 0.30, 0.50, least_held=0)
    assert (train, val) == ({0: 1027, 1: 2}, {0: 220, 1: 0})
    with pytest.raises(ValueError):
        three_way_quotas({0: 1469, 1: 1}, 0.30, 0.50, least_held=0)


def test_split_sizes_and_independence_from_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("tx_id"), (F.col("id") % 37 == 0).cast("int").alias("isFraud"))
    a = train_val_test_split(df, "isFraud").select("tx_id", "split")
    b = train_val_test_split(df.repartition(13, "isFraud"), "isFraud").select("tx_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {(r["split"], r["isFraud"]): r["count"] for r in train_val_test_split(df, "isFraud").groupBy("split", "isFraud").count().collect()}
    n1 = 5000 // 37 + 1
    train, val = three_way_quotas({0: 5000 - n1, 1: n1}, 0.30, 0.50)
    assert counts[("train", 0)] == train[0] and counts[("train", 1)] == train[1]
    assert counts[("validation", 0)] == val[0] and counts[("validation", 1)] == val[1]


def test_two_way_split_refines_hot_buckets(spark, monkeypatch):
    from txrisk.operators import split as S

    monkeypatch.setattr(S, "DIRECT_READ_ROWS", 3)
    df = spark.range(0, 3000).select(F.col("id").alias("tx_id"), (F.col("id") % 10 == 0).cast("int").alias("isFraud"))
    got = {(r["part"], r["isFraud"]): r["count"] for r in stratified_split(df, "isFraud").groupBy("part", "isFraud").count().collect()}
    kept = kept_quotas({0: 2700, 1: 300}, 0.30)
    assert got[("kept", 0)] == kept[0] and got[("kept", 1)] == kept[1]


def test_golden_class_report(spark):
    rep = {r["class"]: r for r in metrics.class_report(_golden(spark), "isFraud", "pred").collect()}
    assert math.isclose(rep[0]["precision"], 0.8) and math.isclose(rep[0]["f1"], 0.8)
    assert math.isclose(rep[1]["recall"], 2 / 3) and rep[1]["support"] == 3
    summ = {r["row"]: r for r in metrics.report_summary(metrics.class_report(_golden(spark), "isFraud", "pred")).collect()}
    assert math.isclose(summ["accuracy"]["f1"], 0.75)
    assert math.isclose(summ["macro avg"]["precision"], (0.8 + 2 / 3) / 2)
    assert math.isclose(summ["weighted avg"]["f1"], 0.75)


def test_golden_auc_log_loss_and_weights(spark):
    g = _golden(spark)
    auc = metrics.roc_auc(g, "isFraud", "score").collect()[0]
    assert (auc["positives"], auc["negatives"]) == (3, 5) and math.isclose(auc["auc"], 11.5 / 15)
    ll = metrics.log_loss(g, "isFraud", F.col("score")).collect()[0]["log_loss"]
    assert math.isclose(ll, 0.565030, abs_tol=1e-6)
    pw = metrics.positive_weight(g, "isFraud").collect()[0]
    assert math.isclose(pw["positive_weight"], 5 / 3)
    bw = {r["isFraud"]: r["weight"] for r in metrics.balanced_weights(g, "isFraud").collect()}
    assert math.isclose(bw[0], 0.8) and math.isclose(bw[1], 4 / 3)
    neg = g.filter("isFraud = 0")
    assert metrics.roc_auc(neg, "isFraud", "score").collect()[0]["auc"] is None
    assert metrics.positive_weight(neg, "isFraud").collect()[0]["positive_weight"] == 5.0


def test_exact_auc_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(metrics, "AUC_SCORES_PER_BUCKET", 7)
    df = spark.range(0, 400).select(
        (F.col("id") % 3 == 0).cast("int").alias("y"), ((F.col("id") * 7919) % 101).cast("double").alias("s")
    )
    many = metrics.roc_auc(df, "y", "s").collect()[0]["auc"]
    monkeypatch.setattr(metrics, "AUC_SCORES_PER_BUCKET", 10_000)
    one = metrics.roc_auc(df, "y", "s").collect()[0]["auc"]
    assert math.isclose(many, one, rel_tol=1e-12)
    approx = metrics.roc_auc_approx(df, "y", "s", buckets=50).collect()[0]["auc"]
    assert abs(approx - one) <= 0.01 * one


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (TD.split_class_counts, TD.SPLIT_CLASS_COUNTS_SQL, ["split", "isFraud"]),
        (EV.class_report, EV.CLASS_REPORT_SQL, "class"),
        (EV.roc_auc, EV.ROC_AUC_SQL, "positives"),
        (EV.log_loss, EV.LOG_LOSS_SQL, "rows"),
    ],
)
def test_jobs_match_sql(spark, sf01, job, sql, key):
    assert_frames_match(job(spark, sf01), duck(sf01).sql(sql).df(), key)


def test_weights_follow_quotas(spark, sf001):
    pw = TD.positive_class_weight(spark, sf001).collect()[0]
    counts = {r["isFraud"]: r["rows"] for r in TD.split_class_counts(spark, sf001).filter("split = 'train'").collect()}
    assert (pw["negatives"], pw["positives"]) == (counts[0], counts[1])
    bw = {r["isFraud"]: r for r in TD.balanced_class_weights(spark, sf001).collect()}
    n = counts[0] + counts[1]
    assert math.isclose(bw[1]["weight"], n / (2 * counts[1]))
    assert math.isclose(bw[0]["rows"] * bw[0]["weight"], bw[1]["rows"] * bw[1]["weight"])


def test_approximate_auc_with_a_heavily_repeated_score(spark):
    # 40% of the scores are equal; half of the others lie just above.
    df = spark.range(20_000).selectExpr("CAST(id % 7 = 0 AS INT) AS y", "CASE WHEN id % 5 < 2 THEN 0.5 ELSE 0.5 + (id % 997) * 1e-6 - (id % 7) * 1e-5 END AS s")
    exact, near = (f(df, "y", "s").first()["auc"] for f in (metrics.roc_auc, metrics.roc_auc_approx))
    assert abs(near - exact) <= 0.01 * exact

"""Model pipelines on a small profile: invariants, early stopping, save and load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txrisk.models import store
from txrisk.models.conform import MISSING_FILL, ConformStage
from txrisk.models.scoring import score_rows, score_table
from txrisk.models.training import BoostedParams, ForestParams, best_round, first_trees, fit_boosted, fit_forest
from txrisk.operators import metrics
from txrisk.plans.contract_jobs import type_vocabulary
from txrisk.plans.training_data import training_table
from txrisk.spec import NUMERIC_FEATURES

SMALL_BOOSTED = BoostedParams(max_rounds=8, patience=3)
SMALL_FOREST = ForestParams(trees=5, max_depth=6)


def test_patience_rule():
    losses = [5, 4, 3, 3.5, 3.2, 3.1, 2.9, 3.0, 3.0, 3.0]
    assert best_round(losses, patience=3) == (3, 6)
    assert best_round(losses, patience=4) == (7, 10)
    assert best_round([3, 2, 2, 2, 2, 1], patience=3) == (2, 5)
    assert best_round([1.0], patience=50) == (1, 1)


@pytest.fixture(scope="module")
def small_fit(spark, sf001):
    table = training_table(spark, sf001)
    vocab = type_vocabulary(spark, sf001)
    tr = table.filter(F.col("split") == "train")
    va = table.filter(F.col("split") == "validation")
    pw = metrics.positive_weight(tr, "isFraud").collect()[0]["positive_weight"]
    return table, vocab, fit_boosted(tr, va, vocab, pw, SMALL_BOOSTED)


def test_boosted_invariants(spark, small_fit):
    table, vocab, fit = small_fit
    assert 1 <= fit.trees <= SMALL_BOOSTED.max_rounds
    assert sum(1 for r in fit.curve if r["best"]) == 1
    scored = score_rows(table, fit.model, ["tx_id", "isFraud"])
    bad = scored.filter(
        (F.col("probability") < 0) | (F.col("probability") > 1) | ((F.col("probability") > 0.5).cast("int") != F.col("prediction"))
    )
    assert bad.count() == 0


def test_cut_ensemble_equals_shorter_fit(spark, small_fit):
    from pyspark.ml.classification import GBTClassifier

    table, vocab, fit = small_fit
    from txrisk.models.training import _prepared, feature_stages

    stages = feature_stages(vocab, False, table)
    tr = _prepared(stages, table.filter(F.col("split") == "train"), "isFraud", F.lit(1.0))
    gbt = GBTClassifier(labelCol="label", weightCol="weight", maxDepth=3, maxIter=6, seed=21, subsamplingRate=0.8)
    full = gbt.fit(tr)
    short = gbt.copy({gbt.maxIter: 3}).fit(tr)
    a = first_trees(full, 3).transform(tr).select("probability").collect()
    b = short.transform(tr).select("probability").collect()
    assert a == b


def test_save_load_round_trip_and_refusal(spark, small_fit, tmp_path):
    table, vocab, fit = small_fit
    uri = str(tmp_path / "model")
    with pytest.raises(store.NotAModel):
        store.load_model(spark, uri)
    manifest = {"model_type": "boosted", "model_version": "test", "type_categories": vocab, "supports_proba": True}
    store.save_model(spark, fit.model, uri, manifest, fit.curve)
    loaded, m = store.load_model(spark, uri)
    assert m["type_categories"] == vocab and m["model_version"] == "test"
    a = sorted(score_rows(table, fit.model, ["tx_id"]).collect())
    b = sorted(score_rows(table, loaded, ["tx_id"]).collect())
    assert a == b
    store.save_model(spark, fit.model, uri, {**manifest, "model_version": "newer"})
    assert store.load_model(spark, uri)[1]["model_version"] == "newer"


def test_score_table_rejects_unknown_types(spark, small_fit):
    table, vocab, fit = small_fit
    manifest = {"type_categories": vocab, "model_version": "v"}
    ok, bad = score_table(table, fit.model, manifest, ["tx_id", "type"])
    assert ok.filter(F.col("type").isNull()).count() == 0
    assert bad.filter(F.col("type").isNotNull()).count() == 0
    assert ok.count() + bad.count() == table.count()


def test_forest_on_one_hot(spark, sf001):
    table = training_table(spark, sf001)
    vocab = type_vocabulary(spark, sf001)
    tr = table.filter(F.col("split") == "train")
    weights = {int(r["isFraud"]): r["weight"] for r in metrics.balanced_weights(tr, "isFraud").collect()}
    fit = fit_forest(tr, vocab, weights, SMALL_FOREST)
    assert fit.model.stages[-1].getNumTrees == 5
    vec = fit.model.transform(table.limit(5)).select("features").first()["features"]
    assert vec.size == len(vocab) + len(NUMERIC_FEATURES)


def test_conform_stage_is_idempotent(spark):
    df = spark.createDataFrame(
        [("A", None, 1), ("B", float("nan"), 2), (None, 3.0, 3)], "type string, amount double, tx_count_2h int"
    )
    stage = ConformStage("type", ["A"], ["amount", "tx_count_2h"])
    once = stage.transform(df)
    twice = stage.transform(once)
    assert once.collect() == twice.collect()
    rows = once.collect()
    assert rows[0]["amount"] == MISSING_FILL and rows[1]["type"] is None and rows[1]["amount"] == MISSING_FILL


def test_per_round_auc_matches_cut_models(spark, small_fit):
    from txrisk.models.training import _prepared, feature_stages, prefix_aucs
    from pyspark.ml.classification import GBTClassifier

    table, vocab, fit = small_fit
    stages = feature_stages(vocab, False, table)
    va = _prepared(stages, table.filter(F.col("split") != "train"), "isFraud", F.lit(1.0))
    tr = _prepared(stages, table.filter(F.col("split") == "train"), "isFraud", F.lit(1.0))
    full = GBTClassifier(labelCol="label", weightCol="weight", maxDepth=3, maxIter=4, seed=21).fit(tr)
    curve = prefix_aucs(full, va, 4)
    from pyspark.ml.functions import vector_to_array

    for r in (1, 4):
        probs = first_trees(full, r).transform(va).select("label", vector_to_array("probability")[1].alias("p"))
        want = metrics.roc_auc(probs, "label", "p").collect()[0]["auc"]
        assert abs(curve[r - 1] - want) < 1e-12


def test_scores_ignore_partitioning(spark, small_fit):
    table, vocab, fit = small_fit
    manifest = {"type_categories": vocab, "model_version": "v"}
    a, _ = score_table(table, fit.model, manifest, ["tx_id"])
    b, _ = score_table(table.repartition(11, "isFraud"), fit.model, manifest, ["tx_id"])
    assert sorted(a.collect()) == sorted(b.collect())

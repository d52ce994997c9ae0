"""Training, evaluation, saving and scoring jobs for the fraud classifier.

A fit is keyed by the ledger's version and the settings. The first job that
needs a model fits it and saves it under the work folder; later jobs over
the same ledger load that artifact once instead of fitting again. Every fit
has a version of its own. Scores come from the model in service: the one that
was last published for the ledger, or else its own fit.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models import store
from txrisk.models.conform import MISSING_FILL
from txrisk.models.scoring import score_rows, score_table
from txrisk.models.training import BoostedParams, ForestParams, fit_boosted, fit_forest
from txrisk.operators import metrics
from txrisk.plans.contract_jobs import type_vocabulary
from txrisk.plans.training_data import LABEL, training_table
from txrisk.session import fingerprint, fresh_dir, work_dir
from txrisk.sources.contract import load_contract
from txrisk.sources.tables import table_path
from txrisk.spec import FEATURES


def model_kind(model_type: str) -> str:
    """'xgb' in any letter case selects boosted trees; any other value a forest."""
    return "boosted" if str(model_type).lower() == "xgb" else "forest"


# Bumped when what a saved fit holds changes, so older fits are not reused.
ARTIFACT_FORMAT = 5


def default_params(kind: str) -> BoostedParams | ForestParams:
    return BoostedParams() if kind == "boosted" else ForestParams()


def model_uri(spark: SparkSession, root: str, model_type: str = "xgb", params=None, rows: str = "all") -> str:
    """Where the fit of this ledger version with these settings is kept; ``rows`` names the rows it is fitted on."""
    kind = model_kind(model_type)
    key = fingerprint(spark, [table_path(root, "transfers"), table_path(root, "feature_contract")])
    settings = {**asdict(params or default_params(kind)), "format": ARTIFACT_FORMAT} | ({} if rows == "all" else {"rows": rows})
    return f"{work_dir(spark)}/models/{kind}-{key}-{hashlib.sha1(json.dumps(settings, sort_keys=True).encode()).hexdigest()[:8]}"


def _split_rows(table: DataFrame) -> dict:
    return {r["split"]: int(r["count"]) for r in table.groupBy("split").count().collect()}


def _auc(scored: DataFrame) -> float | None:
    """AUC of scored rows; they are kept while its passes read them, so the model scores once."""
    from pyspark import StorageLevel

    kept = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return metrics.roc_auc(kept, LABEL, "probability").collect()[0]["auc"]
    finally:
        kept.unpersist()


def fit_table(
    spark: SparkSession, table: DataFrame, vocab: list[str], contract_version: str, uri: str, kind: str = "boosted", params=None
) -> tuple[PipelineModel, dict]:
    """Fit on the training split, measure on validation and test, save with a manifest under a new version."""
    params = params or default_params(kind)
    rows = _split_rows(table)
    tr = table.filter(F.col("split") == "train")
    va = table.filter(F.col("split") == "validation")
    te = table.filter(F.col("split") == "test")
    extra: dict = {}
    if kind == "boosted":
        pw = metrics.positive_weight(tr, LABEL).collect()[0]["positive_weight"]
        fit = fit_boosted(tr, va, vocab, pw, params)
        extra.update(positive_weight=pw, val_log_loss=fit.report["val_log_loss"])
    else:
        weights = {int(r[LABEL]): float(r["weight"]) for r in metrics.balanced_weights(tr, LABEL).collect()}
        fit = fit_forest(tr, vocab, weights, params)
        extra.update(class_weight_0=weights.get(0), class_weight_1=weights.get(1))
    val_auc, test_auc = (_auc(score_rows(part, fit.model, [LABEL])) for part in (va, te))
    manifest = {
        "model_type": kind,
        "model_version": f"{contract_version}+{uuid.uuid4().hex[:12]}",
        "contract_version": contract_version,
        "features": list(FEATURES),
        "type_categories": vocab,
        "supports_proba": True,
        "missing_fill": MISSING_FILL,
        "trees": int(fit.trees),
        "train_rows": rows.get("train", 0),
        "validation_rows": rows.get("validation", 0),
        "test_rows": rows.get("test", 0),
        "val_auc": val_auc,
        "test_auc": test_auc,
        "input_key": uri.rsplit("/", 1)[-1],
        **extra,
    }
    saved = store.save_model(spark, fit.model, uri, manifest, fit.curve)
    return fit.model, saved


def trained(spark: SparkSession, root: str, model_type: str = "xgb", params=None) -> tuple[PipelineModel, dict]:
    """The saved fit for this ledger and settings, fitting it first when there is none."""
    uri = model_uri(spark, root, model_type, params)
    if store.has_model(spark, uri):
        return store.load_model(spark, uri)
    version = load_contract(spark, root).version
    return fit_table(spark, training_table(spark, root), type_vocabulary(spark, root), version, uri, model_kind(model_type), params)


def service_uri(spark: SparkSession, root: str) -> str:
    """Where the model that scores the ledger below ``root`` is published, however much it grows."""
    return f"{work_dir(spark)}/models/in-service-{hashlib.sha1(root.encode()).hexdigest()[:16]}"


def in_service(spark: SparkSession, root: str) -> tuple[PipelineModel, dict]:
    """The published model of this ledger, or its own fit when none has been published."""
    uri = service_uri(spark, root)
    return store.load_model(spark, uri) if store.has_model(spark, uri) else trained(spark, root)


def republish(spark: SparkSession, model: PipelineModel, manifest: dict, uri: str) -> dict:
    """Save a fitted model, its curve and its manifest at another place, version included."""
    keep = {k: v for k, v in manifest.items() if k not in ("uri", "model_path", "curve_path", "written_at")}
    curve = None
    if manifest.get("curve_path"):
        curve = [r.asDict() for r in store.read_curve(spark, manifest).orderBy("round").collect()]
    return store.save_model(spark, model, uri, keep, curve)


def _one_row(spark: SparkSession, row: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([row], schema)


def train_fraud_model(spark: SparkSession, root: str, model_type: str = "xgb") -> DataFrame:
    """Train end to end from the ledger and report split sizes, trees and test AUC."""
    _, m = trained(spark, root, model_type)
    return _one_row(
        spark,
        {k: m[k] for k in ("model_type", "train_rows", "validation_rows", "test_rows", "trees", "test_auc")},
        "model_type STRING, train_rows BIGINT, validation_rows BIGINT, test_rows BIGINT, trees INT, test_auc DOUBLE",
    )


def train_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted boosted trees with early stopping: rounds kept and validation metrics."""
    _, m = trained(spark, root, "xgb")
    return _one_row(
        spark,
        {"model_type": m["model_type"], "rounds": m["trees"], "positive_weight": m["positive_weight"],
         "val_auc": m["val_auc"], "val_log_loss": m["val_log_loss"]},
        "model_type STRING, rounds INT, positive_weight DOUBLE, val_auc DOUBLE, val_log_loss DOUBLE",
    )


def early_stopping(spark: SparkSession, root: str) -> DataFrame:
    """Validation log loss per boosting round and the round the kept model predicts with."""
    _, m = trained(spark, root, "xgb")
    return store.read_curve(spark, m).select("round", "val_log_loss", "val_auc", "best")


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced random forest: trees, class weights and test AUC."""
    _, m = trained(spark, root, "forest")
    return _one_row(
        spark,
        {"model_type": m["model_type"], "trees": m["trees"], "class_weight_0": m["class_weight_0"],
         "class_weight_1": m["class_weight_1"], "test_auc": m["test_auc"]},
        "model_type STRING, trees INT, class_weight_0 DOUBLE, class_weight_1 DOUBLE, test_auc DOUBLE",
    )


def artifact_uri(spark: SparkSession, root: str) -> str:
    """The published artifact location for models of this ledger."""
    key = model_uri(spark, root, "xgb").rsplit("/", 1)[-1]
    return f"{work_dir(spark)}/artifacts/fraud-model-{key}"


def save_to(spark: SparkSession, root: str, uri: str) -> dict:
    """Publish the default model at ``uri``; the newest save is the one readers load."""
    return republish(spark, *trained(spark, root, "xgb"), uri)


def model_save(spark: SparkSession, root: str) -> DataFrame:
    """Save preprocessing, classifier and manifest as one artifact and describe what was written."""
    m = save_to(spark, root, artifact_uri(spark, root))
    return _one_row(
        spark,
        {k: m[k] for k in ("uri", "model_type", "features", "type_categories", "model_version", "written_at")},
        "uri STRING, model_type STRING, features ARRAY<STRING>, type_categories ARRAY<STRING>, "
        "model_version STRING, written_at TIMESTAMP",
    )


def model_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The saved model's ordered features, categories, probability support and version."""
    uri = artifact_uri(spark, root)
    if not store.has_model(spark, uri):
        save_to(spark, root, uri)
    model, m = store.load_model(spark, uri)
    fitted = list(model.stages[-2].getInputCols())
    features = [m["features"][0], *fitted[1:]] if fitted else m["features"]
    return _one_row(
        spark,
        {"features": features, "type_categories": m["type_categories"], "supports_proba": m["supports_proba"],
         "model_type": m["model_type"], "model_version": m["model_version"]},
        "features ARRAY<STRING>, type_categories ARRAY<STRING>, supports_proba BOOLEAN, "
        "model_type STRING, model_version STRING",
    )


def _ledger_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of every transaction: the training table holds them for the whole ledger."""
    return training_table(spark, root)


def score_batch(spark: SparkSession, root: str, return_proba: bool = True) -> DataFrame:
    """Class and positive-class probability for every transaction; unknown types get NULLs."""
    model, m = in_service(spark, root)
    ok, bad = score_table(_ledger_features(spark, root), model, m, ["tx_id"], return_proba)
    return ok.unionByName(bad.drop("reason"))


def score_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Transactions the model cannot score, with the reason."""
    model, m = in_service(spark, root)
    _, bad = score_table(_ledger_features(spark, root), model, m, ["tx_id", "type"])
    return bad.select("tx_id", "type", "reason")


def model_load(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the model in memory and of its saved-then-loaded copy, side by side."""
    model, m = trained(spark, root, "xgb")
    uri = fresh_dir(spark, "round-trip")
    store.save_model(spark, model, uri, {k: v for k, v in m.items() if k in ("model_type", "model_version",
                     "features", "type_categories", "supports_proba", "missing_fill", "trees")})
    loaded, lm = store.load_model(spark, uri)
    feats = _ledger_features(spark, root)
    first, _ = score_table(feats, model, m, list(feats.columns))
    first = first.select(*feats.columns, F.col("probability").alias("probability_saved"))
    both, _ = score_table(first, loaded, lm, ["tx_id", "probability_saved"])
    return both.select("tx_id", "probability_saved", F.col("probability").alias("probability_loaded"))


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Class report, accuracy, averages and AUC of the saved model on the test split.

    The test split is scored once and kept for the two passes that read it:
    the confusion counts and the AUC.
    """
    from pyspark import StorageLevel

    model, m = trained(spark, root, "xgb")
    test = training_table(spark, root).filter(F.col("split") == "test")
    scored = score_rows(test, model, [LABEL]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = metrics.class_report(scored, LABEL, "prediction")
        auc = metrics.roc_auc(scored, LABEL, "probability").collect()[0]["auc"]
        classes = report.select(
            F.col("class").cast("string").alias("row"), "precision", "recall", "f1", "support"
        )
        rows = classes.unionByName(metrics.report_summary(report)).collect()
    finally:
        scored.unpersist()
    return spark.createDataFrame(
        [(*r, auc) for r in rows],
        "row STRING, precision DOUBLE, recall DOUBLE, f1 DOUBLE, support BIGINT, auc DOUBLE",
    )


def predict_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every stored request as the prediction endpoint would, model loaded once."""
    from txrisk.operators.requests import respond, route
    from txrisk.sources.requests import requests

    model, m = in_service(spark, root)
    contract = load_contract(spark, root)
    return respond(route(requests(spark, root), contract), contract, model, m)

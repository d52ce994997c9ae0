"""The saved model: pipeline, validation curve and manifest under one URI.

Every save goes to fresh folders under the URI, ``model-<stamp>`` and
``manifest-<stamp>``, the manifest last. A reader takes the newest finished
manifest and loads the model it names, so a later save replaces an earlier
one for every reader, nothing is ever deleted, and a half-written model is
never taken for a model. A URI without a manifest is not a model.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from txrisk.session import list_children, path_exists

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("curve_path", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("contract_version", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("type_categories", T.ArrayType(T.StringType())),
        T.StructField("supports_proba", T.BooleanType()),
        T.StructField("missing_fill", T.DoubleType()),
        T.StructField("trees", T.IntegerType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("validation_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("positive_weight", T.DoubleType()),
        T.StructField("class_weight_0", T.DoubleType()),
        T.StructField("class_weight_1", T.DoubleType()),
        T.StructField("val_auc", T.DoubleType()),
        T.StructField("val_log_loss", T.DoubleType()),
        T.StructField("test_auc", T.DoubleType()),
        T.StructField("input_key", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

CURVE_SCHEMA = "round INT, val_log_loss DOUBLE, val_auc DOUBLE, best BOOLEAN"


class NotAModel(FileNotFoundError):
    """The URI holds no finished manifest."""


def save_model(spark: SparkSession, model: PipelineModel, uri: str, manifest: dict, curve: list | None = None) -> dict:
    """Write the pipeline, then its curve, then the manifest, each to a fresh folder."""
    uri = uri.rstrip("/")
    stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    model_path = f"{uri}/model-{stamp}"
    model.write().save(model_path)
    curve_path = None
    if curve:
        curve_path = f"{uri}/curve-{stamp}"
        spark.createDataFrame(curve, CURVE_SCHEMA).coalesce(1).write.parquet(curve_path)
    row = {name: None for name in MANIFEST_SCHEMA.fieldNames()}
    row.update(manifest)
    row.update(
        uri=uri,
        model_path=model_path,
        curve_path=curve_path,
        written_at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
    )
    spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.json(f"{uri}/manifest-{stamp}")
    return row


def latest_manifest(spark: SparkSession, uri: str) -> dict:
    uri = uri.rstrip("/")
    done = [
        c for c in list_children(spark, uri) if c.startswith("manifest-") and path_exists(spark, f"{uri}/{c}/_SUCCESS")
    ]
    if not done:
        raise NotAModel(f"no manifest under {uri}: not a saved model")
    rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{uri}/{max(done)}").collect()
    return rows[0].asDict()


def has_model(spark: SparkSession, uri: str) -> bool:
    try:
        latest_manifest(spark, uri)
    except NotAModel:
        return False
    return True


_LOADED: dict[str, PipelineModel] = {}


def load_model(spark: SparkSession, uri: str) -> tuple[PipelineModel, dict]:
    """The newest saved pipeline under ``uri`` and its manifest.

    A saved version never changes, so a pipeline is read once per process
    and version; a newer save under the same URI is read when it appears.
    """
    manifest = latest_manifest(spark, uri)
    path = manifest["model_path"]
    if path not in _LOADED:
        _LOADED[path] = PipelineModel.load(path)
    return _LOADED[path], manifest


def read_curve(spark: SparkSession, manifest: dict):
    if not manifest.get("curve_path"):
        return None
    return spark.read.parquet(manifest["curve_path"])

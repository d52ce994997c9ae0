"""Scoring with a saved pipeline: class and positive-class probability per row."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive_probability() -> Column:
    return F.element_at(vector_to_array(F.col("probability")), -1)


def known_category(manifest: dict, category: str = "type") -> Column:
    return F.col(category).isin(*manifest["type_categories"])


def score_rows(df: DataFrame, model: PipelineModel, keep: list[str], prob: str = "probability") -> DataFrame:
    """``keep`` columns plus the positive-class probability and the 0/1 prediction (p > 0.5)."""
    out = model.transform(df).select(*keep, positive_probability().alias("_p"))
    return out.select(
        *keep,
        F.col("_p").alias(prob),
        (F.col("_p") > 0.5).cast("int").alias("prediction"),
    )


def score_table(
    df: DataFrame, model: PipelineModel, manifest: dict, keep: list[str], return_proba: bool = True
) -> tuple[DataFrame, DataFrame]:
    """(scored, rejected): rows with a category the model knows are scored; others are rejected.

    Both carry ``keep``, ``prediction``, ``probability`` and ``model_version``;
    rejected rows have NULL prediction and probability and a ``reason``.
    """
    version = F.lit(manifest["model_version"])
    ok = score_rows(df.filter(known_category(manifest)), model, keep)
    if not return_proba:
        ok = ok.withColumn("probability", F.lit(None).cast("double"))
    ok = ok.select(*keep, "prediction", "probability", version.alias("model_version"))
    bad = df.filter(~F.coalesce(known_category(manifest), F.lit(False))).select(
        *keep,
        F.lit(None).cast("int").alias("prediction"),
        F.lit(None).cast("double").alias("probability"),
        version.alias("model_version"),
        F.when(F.col("type").isNull(), F.lit("null_category")).otherwise(F.lit("unknown_category")).alias("reason"),
    )
    return ok, bad

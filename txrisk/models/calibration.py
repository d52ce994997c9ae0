"""Turning a model's probabilities into observed rates."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calibrated(scored: DataFrame, known: Column, label: str, probability: str = "probability") -> DataFrame:
    """Adds ``calibrated``: the never falling function of the probability closest to the 0/1 label.

    Closest by squared difference over the rows for which ``known`` holds. Between
    two of their probabilities the function is linear, beyond them constant. Null
    probabilities stay null; without a row to learn from, probabilities stay as they are.
    ``scored`` is read twice. The driver holds only the steps of the function.
    """
    # Rows of one probability count as one point, so the fit sorts different values only.
    points = scored.where(known & F.col(probability).isNotNull()).groupBy(probability)
    points = points.agg(F.avg(label).alias("_rate"), F.count("*").cast("double").alias("_rows"))
    if points.isEmpty():
        return scored.withColumn("calibrated", F.col(probability))
    fit = IsotonicRegression(featuresCol=probability, labelCol="_rate", weightCol="_rows", predictionCol="calibrated").fit(points)
    return fit.transform(scored)

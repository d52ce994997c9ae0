"""The conform stage: the first stage of every saved model.

It holds the frame to the feature contract so training and scoring share one
definition: the category column keeps only known values, numeric features
become doubles with missing values set to a low fill value (MLlib trees
refuse NULL and NaN), and other columns pass through untouched. Rows whose
category is unknown are dropped, kept with a NULL category (which the index
stage gives its own bucket), or fail the job, as ``on_error`` says.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands in for a missing numeric value; below any real feature value.
MISSING_FILL = -1.0e15


class ConformStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    category = Param(Params._dummy(), "category", "categorical feature", typeConverter=TypeConverters.toString)
    categories = Param(Params._dummy(), "categories", "allowed categories", typeConverter=TypeConverters.toListString)
    numeric = Param(Params._dummy(), "numeric", "numeric features in order", typeConverter=TypeConverters.toListString)
    fill = Param(Params._dummy(), "fill", "value for a missing numeric", typeConverter=TypeConverters.toFloat)
    onError = Param(
        Params._dummy(), "onError", "unknown category: drop, null or raise", typeConverter=TypeConverters.toString
    )

    def __init__(self, category="type", categories=None, numeric=None, fill=MISSING_FILL, onError="null"):
        super().__init__()
        self._setDefault(category="type", categories=[], numeric=[], fill=MISSING_FILL, onError="null")
        self._set(
            category=category,
            categories=list(categories or []),
            numeric=list(numeric or []),
            fill=float(fill),
            onError=onError,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cat = self.getOrDefault("category")
        allowed = self.getOrDefault("categories")
        fill = float(self.getOrDefault("fill"))
        mode = self.getOrDefault("onError")
        known = F.col(cat).isin(*allowed)
        df = dataset
        if mode == "drop":
            df = df.filter(known)
        elif mode == "raise":
            df = df.withColumn(
                cat,
                F.when(known, F.col(cat)).otherwise(
                    F.raise_error(F.concat(F.lit(f"unknown {cat}: "), F.coalesce(F.col(cat), F.lit("NULL"))))
                ),
            )
        elif mode == "null":
            df = df.withColumn(cat, F.when(known, F.col(cat)))
        else:
            raise ValueError("onError must be 'drop', 'null' or 'raise'")
        for f in self.getOrDefault("numeric"):
            v = F.col(f).cast("double")
            df = df.withColumn(f, F.coalesce(F.nanvl(v, F.lit(None).cast("double")), F.lit(fill)))
        return df

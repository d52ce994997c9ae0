"""Fitting the two classifiers on the training table.

Boosted trees: conform, index the category (the trees split on it natively),
then grow trees from histograms (see ``boosting``) with positive rows weighted
by negatives per positive. Every round measures the validation log loss of the
trees so far; a patience rule ends the fit and picks the round, and the kept
model has the trees up to it.

Forest: conform, index, one-hot with no category dropped (an unknown value is
all zeros), assemble, ``RandomForestClassifier`` with class-balanced weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import SparkContext, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.models import boosting
from txrisk.models.conform import MISSING_FILL, ConformStage
from txrisk.spec import NUMERIC_FEATURES


@dataclass(frozen=True)
class BoostedParams:
    max_depth: int = 6
    max_rounds: int = 300
    learning_rate: float = 0.1
    row_sample: float = 0.8
    feature_sample: float = 0.8
    bins: int = 256
    seed: int = 21
    patience: int = 50
    # Also measure the validation AUC of every round (one extra pass, rows times rounds wide).
    track_auc: bool = False


@dataclass(frozen=True)
class ForestParams:
    trees: int = 200
    max_depth: int = 18
    row_sample: float = 0.8
    bins: int = 256
    seed: int = 21
    max_memory_mb: int = 1024


@dataclass
class Fit:
    model: PipelineModel
    model_type: str
    trees: int
    report: dict = field(default_factory=dict)
    curve: list = field(default_factory=list)


def feature_stages(
    vocabulary: list[str], one_hot: bool, sample: DataFrame, category: str = "type", numeric=NUMERIC_FEATURES
):
    """Conform, index and assemble: every stage before the classifier, already fitted.

    ``sample`` only supplies the schema the one-hot encoder is fitted on; the
    encoder takes its size from the index stage's metadata.
    """
    conform = ConformStage(category, vocabulary, list(numeric), MISSING_FILL, onError="null")
    index = StringIndexerModel.from_labels(vocabulary, inputCol=category, outputCol=f"{category}_index", handleInvalid="keep")
    stages = [conform, index]
    if one_hot:
        # The index stage's last value is its unknown bucket; dropping it leaves one column per category.
        encoder = OneHotEncoder(inputCols=[f"{category}_index"], outputCols=[f"{category}_onehot"], dropLast=True)
        stages.append(encoder.fit(index.transform(conform.transform(sample))))
        first = f"{category}_onehot"
    else:
        first = f"{category}_index"
    stages.append(VectorAssembler(inputCols=[first, *numeric], outputCol="features", handleInvalid="error"))
    return stages


def best_round(losses: list[float], patience: int) -> tuple[int, int]:
    """(best round, stop round), rounds from 1.

    The best round is the lowest loss up to the stop round, ties to the
    earlier; the stop round is the first that comes ``patience`` rounds after
    the best so far without a lower loss, or the last round.
    """
    best, best_loss = 1, losses[0]
    for r in range(2, len(losses) + 1):
        if losses[r - 1] < best_loss:
            best, best_loss = r, losses[r - 1]
        if r - best >= patience:
            return best, r
    return best, len(losses)


def first_trees(model: GBTClassificationModel, k: int) -> GBTClassificationModel:
    """The boosted ensemble limited to its first ``k`` trees and their weights.

    MLlib's Scala API constructs a model from trees and weights; PySpark has
    no wrapper for that constructor, so it is called through the JVM gateway.
    """
    if k >= model.getNumTrees:
        return model
    jm = model._java_obj
    sc = SparkContext.getOrCreate()
    jvm, gateway = sc._jvm, sc._gateway
    trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, k)
    weights = gateway.new_array(jvm.double, k)
    all_trees, all_weights = jm.trees(), list(jm.treeWeights())
    for i in range(k):
        trees[i] = all_trees[i]
        weights[i] = float(all_weights[i])
    cut = jvm.org.apache.spark.ml.classification.GBTClassificationModel(jm.uid(), trees, weights)
    out = GBTClassificationModel(cut)
    out._resetUid(jm.uid())
    model._copyValues(out)
    return out


def prefix_aucs(model: GBTClassificationModel, rows: DataFrame, rounds: int) -> list:
    """Validation AUC of the first r trees for r = 1 .. rounds, ties counting half.

    Every tree scores the rows in one plan; each row's prefix margins are
    exploded to (round, margin), and one grouped pass ranks margins per
    round. The probability is increasing in the margin, so margins rank the
    same way.
    """
    trees, weights = model.trees[:rounds], model.treeWeights[:rounds]
    df = rows.select("features", "label")
    for i, tree in enumerate(trees):
        df = tree.copy().setPredictionCol(f"_t{i}").transform(df)
    terms = F.array(*[F.col(f"_t{i}") * F.lit(float(w)) for i, w in enumerate(weights)])
    start = F.struct(F.array().cast("array<double>").alias("m"), F.lit(0.0).alias("s"))
    prefix = F.aggregate(
        terms, start, lambda acc, x: F.struct(F.concat(acc["m"], F.array(acc["s"] + x)).alias("m"), (acc["s"] + x).alias("s"))
    )["m"]
    cells = df.select("label", F.posexplode(prefix).alias("r", "margin"))
    per_margin = cells.groupBy("r", "margin").agg(
        F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg")
    )
    below = Window.partitionBy("r").orderBy("margin").rowsBetween(Window.unboundedPreceding, -1)
    wins = per_margin.withColumn(
        "wins", F.col("pos") * (F.coalesce(F.sum("neg").over(below), F.lit(0)) + F.col("neg") / 2.0)
    )
    per_round = wins.groupBy("r").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.sum("wins").alias("w"))
    out = {
        int(x["r"]) + 1: (x["w"] / (x["p"] * x["n"]) if x["p"] and x["n"] else None) for x in per_round.collect()
    }
    return [out.get(r) for r in range(1, rounds + 1)]


def _prepared(stages, df: DataFrame, label: str, weight, spread: bool = False) -> DataFrame:
    """Features, label and weight, cached for the passes of a fit.

    With ``spread``, an input with fewer partitions than the cluster has cores
    is spread over all of them: tree fitting runs one task per partition and
    level. Larger inputs already have more partitions and are left alone.
    """
    out = PipelineModel(stages).transform(df).select("features", F.col(label).cast("double").alias("label"))
    out = out.withColumn("weight", weight)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if spread and out.rdd.getNumPartitions() < cores:
        out = out.repartition(cores)
    return out.persist(StorageLevel.MEMORY_AND_DISK)


def fit_boosted(
    train: DataFrame, validation: DataFrame, vocabulary: list[str], positive_weight: float,
    params: BoostedParams = BoostedParams(), label: str = "isFraud",
) -> Fit:
    stages = feature_stages(vocabulary, one_hot=False, sample=train)
    categories, numeric = len(vocabulary) + 1, list(NUMERIC_FEATURES)
    if categories > params.bins:
        raise ValueError(f"{categories} categories do not fit {params.bins} bins")
    both = train.withColumn("held", F.lit(False)).unionByName(validation.withColumn("held", F.lit(True)))
    both = PipelineModel(stages[:-1]).transform(both).select("type_index", *numeric, F.col(label).cast("double").alias("label"), "held")
    edges = boosting.bin_edges(both.filter(~F.col("held")), numeric, params.bins)
    rows = boosting.blocks(both, "type_index", numeric, edges, both.count()).persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def stalled(losses: list[float]) -> bool:
        best, stop = best_round(losses, params.patience)
        return stop - best >= params.patience

    try:
        trees, losses = boosting.boost(
            rows, len(numeric) + 1, params.max_depth, params.max_rounds, params.learning_rate, params.row_sample,
            params.feature_sample, params.bins, positive_weight, params.seed, stalled,
        )
    finally:
        rows.unpersist()
    best, stop = best_round(losses, params.patience)
    settings = GBTClassifier(
        featuresCol="features", labelCol="label", weightCol="weight",
        maxDepth=params.max_depth, maxIter=params.max_rounds, stepSize=params.learning_rate,
        subsamplingRate=params.row_sample, featureSubsetStrategy=str(params.feature_sample),
        maxBins=params.bins, seed=params.seed,
    )
    kept = boosting.as_model(trees[:best], edges, categories, settings)
    aucs = [None] * stop
    if params.track_auc:
        va = _prepared(stages, validation, label, F.lit(1.0))
        try:
            aucs = prefix_aucs(boosting.as_model(trees[:stop], edges, categories, settings), va, stop)
        finally:
            va.unpersist()
    curve = [
        {"round": r, "val_log_loss": losses[r - 1], "val_auc": aucs[r - 1], "best": r == best}
        for r in range(1, stop + 1)
    ]
    model = PipelineModel([*stages, kept])
    report = {"rounds": best, "positive_weight": float(positive_weight), "val_log_loss": losses[best - 1]}
    return Fit(model=model, model_type="boosted", trees=best, report=report, curve=curve)


def fit_forest(
    train: DataFrame, vocabulary: list[str], class_weights: dict[int, float],
    params: ForestParams = ForestParams(), label: str = "isFraud",
) -> Fit:
    stages = feature_stages(vocabulary, one_hot=True, sample=train)
    inputs = len(vocabulary) + len(NUMERIC_FEATURES)
    w = F.lit(None).cast("double")
    for c, cw in sorted(class_weights.items()):
        w = F.when(F.col("label") == float(c), F.lit(float(cw))).otherwise(w)
    tr = _prepared(stages, train, label, w, spread=True)
    try:
        rf = RandomForestClassifier(
            featuresCol="features", labelCol="label", weightCol="weight",
            numTrees=params.trees, maxDepth=params.max_depth, impurity="gini",
            featureSubsetStrategy=str(max(1, math.isqrt(inputs))), subsamplingRate=params.row_sample,
            bootstrap=True, maxBins=params.bins, seed=params.seed, maxMemoryInMB=params.max_memory_mb,
            cacheNodeIds=True, checkpointInterval=10,
        )
        forest = rf.fit(tr)
    finally:
        tr.unpersist()
    model = PipelineModel([*stages, forest])
    report = {"class_weight_0": float(class_weights.get(0, 0.0)), "class_weight_1": float(class_weights.get(1, 0.0))}
    return Fit(model=model, model_type="forest", trees=params.trees, report=report)

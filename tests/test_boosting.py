"""Boosted trees grown from histograms, against plain loops over the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.models import boosting
from txrisk.models.scoring import score_rows
from txrisk.models.training import BoostedParams, fit_boosted
from txrisk.spec import NUMERIC_FEATURES


def _blocks(spark, n=900, parts=3):
    random = np.random.default_rng(4)
    bins = random.integers(0, 8, (3, n)).astype(np.uint8)
    label = ((bins[1] > 4) ^ np.isin(bins[0], [1, 6]) ^ (random.random(n) < 0.1)).astype(np.uint8)
    cuts = np.array_split(np.arange(n), parts)
    made = [boosting.Block(bins[:, c], label[c], np.full(len(c), boosting.SAMPLED, np.uint8), np.zeros(len(c)), i) for i, c in enumerate(cuts)]
    return bins, label, spark.sparkContext.parallelize(made, parts)


def _gain(first, second, left):
    score = lambda rows: first[rows].sum() ** 2 / (second[rows].sum() + boosting.LEAF_PENALTY)
    return score(left) + score(~left) - score(np.full(len(left), True))


def test_every_split_has_the_best_gain_of_its_node(spark):
    bins, label, rows = _blocks(spark)
    tree, _ = boosting.grow(rows, 3, 0.1, [0, 1, 2], 8, 2.0)
    weight = np.where(label == 1, 2.0, 1.0)
    first, second = weight * (0.5 - label), weight * 0.25
    assert len(tree.splits) > 4
    for (level, at), split in tree.splits.items():
        node = boosting.places(tree, bins, level) == at
        inside = bins[:, node]
        best = max(_gain(first[node], second[node], inside[f] <= b) for f in (1, 2) for b in range(7) if 0 < (inside[f] <= b).sum() < node.sum())
        # A category may go either way for each of its values.
        subsets = ([v for v in range(8) if mask >> v & 1] for mask in range(1, 255))
        best = max(best, *(_gain(first[node], second[node], np.isin(inside[0], s)) for s in subsets))
        mine = _gain(first[node], second[node], ~split.goes_right(inside))
        assert tree.gains[level, at] == pytest.approx(mine)
        # The order of categories is exact up to the penalty on small nodes.
        assert mine >= 0.97 * best
    last = boosting.places(tree, bins, 3)
    for at in np.unique(last):
        if (2, at >> 1) in tree.splits:
            rows_of = last == at
            assert tree.values[at] == pytest.approx(-0.1 * first[rows_of].sum() / (second[rows_of].sum() + boosting.LEAF_PENALTY))


def test_fit_ends_with_patience_and_its_losses_are_the_models(spark):
    numeric = [(F.rand(i) * 100).alias(c) for i, c in enumerate(NUMERIC_FEATURES)]
    rows = spark.range(3000).select("id", F.element_at(F.array(F.lit("A"), F.lit(None), F.lit("B")), (F.col("id") % 3 + 1).cast("int")).alias("type"), *numeric)
    noisy = (F.col("amount") > 60) != (F.rand(50) < 0.3)
    rows = rows.withColumn("isFraud", noisy.cast("int")).withColumn("amount_log", F.when(F.col("id") % 7 > 0, F.col("amount_log"))).cache()
    train, held = rows.filter("id % 4 > 0"), rows.filter("id % 4 = 0")
    fit = fit_boosted(train, held, ["A", "B"], 1.0, BoostedParams(max_rounds=60, patience=4, learning_rate=0.5, max_depth=4))
    best = next(r["round"] for r in fit.curve if r["best"])
    assert fit.trees == best == fit.model.stages[-1].getNumTrees and len(fit.curve) == best + 4 < 60
    p = F.col("probability")
    loss = score_rows(held, fit.model, ["isFraud"]).agg(F.avg(F.when(F.col("isFraud") == 1, -F.log(p)).otherwise(-F.log(1 - p)))).first()[0]
    assert math.isclose(loss, fit.curve[best - 1]["val_log_loss"], rel_tol=1e-9)
    # Each tree uses its own share of the features and no other.
    for tree in fit.model.stages[-1].trees:
        assert sum(x > 0 for x in tree.featureImportances.toArray()) <= 8


def test_passes_of_a_tree_read_only_what_was_drawn_for_it():
    random = np.random.default_rng(8)
    bins, label, margin = random.integers(0, 8, (4, 600)).astype(np.uint8), random.integers(0, 2, 600).astype(np.uint8), random.normal(size=600)
    part = random.integers(0, 3, 600).astype(np.uint8)
    drawn = boosting._drawn([0, 2], 3.0)(boosting.Block(bins, label, part, margin, 1))
    used, held = part == boosting.SAMPLED, part == boosting.VALIDATION
    assert drawn.bins[1] is None and drawn.bins[3] is None
    assert (drawn.bins[0] == bins[0, used]).all() and (drawn.bins[2] == bins[2, used]).all()
    p, weight = 1 / (1 + np.exp(-margin)), np.where(label == 1, 3.0, 1.0)
    assert drawn.first == pytest.approx((weight * (p - label))[used]) and drawn.second == pytest.approx((weight * p * (1 - p))[used])
    loss = -np.log(np.where(label == 1, p, 1 - p))[held].sum()
    assert drawn.loss == pytest.approx([loss, held.sum()])


def test_rows_of_a_node_without_a_split_stay_left():
    bins = np.array([[0, 1, 2, 3], [5, 1, 7, 0]], np.uint8)
    right = boosting.Split(0, np.array([False, False, True, True]), 1)
    tree = boosting.Tree(3, {(0, 0): right, (1, 1): boosting.Split(1, np.arange(8) > 3, 3)}, {}, np.zeros(8))
    assert [boosting.places(tree, bins, level).tolist() for level in range(4)] == [[0, 0, 0, 0], [0, 0, 1, 1], [0, 0, 3, 2], [0, 0, 6, 4]]


def test_features_with_the_same_bins_are_taken_and_counted_once(monkeypatch):
    random = np.random.default_rng(9)
    bins, label = random.integers(0, 8, (4, 400)).astype(np.uint8), random.integers(0, 2, 400).astype(np.uint8)
    bins[3] = bins[1]
    part = np.full(400, boosting.SAMPLED, np.uint8)
    drawn = boosting._drawn([0, 1, 2, 3], 1.0)(boosting.Block(bins, label, part, np.zeros(400), 1))
    assert drawn.bins[3] is drawn.bins[1] and drawn.bins[2] is not drawn.bins[1]
    calls, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *a, **k: calls.append(1) or bincount(*a, **k))
    sums = next(boosting._sums(boosting.Tree(1, {}, {}, np.zeros(2)), 0, [0], [0, 1, 2, 3], 8)([drawn]))
    # Three different columns, each with two derivatives and a number of rows.
    assert len(calls) == 9
    sums = sums[:-2].reshape(3, 4, 8)
    for f in range(4):
        assert sums[0, f] == pytest.approx(bincount(bins[f], 0.5 - label, 8)) and sums[1, f] == pytest.approx(bincount(bins[f], minlength=8) / 4)


def test_losses_are_those_of_the_trees_so_far(spark):
    bins, label, _ = _blocks(spark)
    held = np.arange(900) % 4 == 0
    cuts = np.array_split(np.arange(900), 3)
    part = np.where(held, boosting.VALIDATION, boosting.LEFT_OUT).astype(np.uint8)
    made = [boosting.Block(bins[:, c], label[c], part[c], np.zeros(len(c)), i) for i, c in enumerate(cuts)]
    rounds = 2 * boosting.KEPT_ROUNDS + 1
    trees, losses = boosting.boost(spark.sparkContext.parallelize(made, 3), 3, 3, rounds, 0.3, 0.8, 0.7, 8, 2.0, 5, lambda _: False)
    margin = np.zeros(900)
    for tree, loss in zip(trees, losses, strict=True):
        margin += tree.values[boosting.places(tree, bins, 3)]
        assert loss == pytest.approx(np.logaddexp(0, np.where(label == 1, -margin, margin))[held].mean())

"""Gradient-boosted trees for a 0/1 label, grown level by level from histograms.

Every feature is cut into bins once. Rows then travel as blocks of one byte per
feature, a few of which make a task's share, so a pass over the data costs little more
than counting. Each level of a tree is one pass: tasks add up gradients per node,
feature and bin, and the sums decide the splits. Of two sibling nodes only the one
with fewer rows is counted; the other is what is left of their parent. The passes of a
tree read only the rows and features drawn for it, with their gradients.

Trees follow the second-order rule for log loss. The first trees that the
validation rows favour become an ordinary MLlib model.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from txrisk.session import work_dir

#: Rows of a block, rows that are worth a task of their own, and the most that a task keeps.
BLOCK_ROWS, TASK_ROWS, MOST_TASK_ROWS = 1 << 16, 1 << 17, 1 << 25
#: Penalty on leaf values, and the least second-order weight of a child.
LEAF_PENALTY, LEAST_CHILD = 1.0, 1.0
#: Every so many rounds the rows' margins are kept (younger trees are added when a round begins), and written, so that lineage stays short.
KEPT_ROUNDS, CHECKPOINT_ROUNDS = 2, 50
#: Of so many rows one is counted to learn which of two nodes has fewer.
COUNTED_ROWS = 8
#: Up to this many partial sums are added in one step.
FEW_PARTS = 64
VALIDATION, LEFT_OUT, SAMPLED = 0, 1, 2


@dataclass(frozen=True)
class Split:
    """Sends a row right when ``right`` holds for the bin of its feature: all bins above ``last``, unless it is a category."""

    feature: int
    right: np.ndarray
    last: int

    def goes_right(self, bins: np.ndarray) -> np.ndarray:
        if self.feature:
            return bins[self.feature] > self.last
        # The table of right bins, applied to each byte: several times faster than indexing.
        return np.frombuffer(bins[0].tobytes().translate(self.right.tobytes().ljust(256, b"\0")), bool)


@dataclass
class Tree:
    """Splits by (level, place in the level), and the leaf value of each place below the last level."""

    depth: int
    splits: dict
    gains: dict
    values: np.ndarray


@dataclass
class Block:
    """Bins (one row per feature), labels, parts and margins of some rows; ``key`` seeds their sampling."""

    bins: np.ndarray
    label: np.ndarray
    part: np.ndarray
    margin: np.ndarray
    key: int


@dataclass
class Drawn:
    """The rows drawn for a tree: bins by feature (None where the tree may not use it) and both derivatives.

    ``loss`` has the summed log loss of the block's validation rows and their number.
    """

    bins: list
    first: np.ndarray
    second: np.ndarray
    loss: np.ndarray


def bin_edges(rows: DataFrame, numeric: list[str], bins: int) -> list[np.ndarray]:
    """Per feature the upper edges of all bins but the last, at even shares of the rows."""
    shares = [i / bins for i in range(1, bins)]
    return [np.unique(np.array(q, dtype=float)) for q in rows.approxQuantile(numeric, shares, 1 / (4 * bins))]


def blocks(rows: DataFrame, category: str, numeric: list[str], edges: list[np.ndarray], count: int) -> RDD:
    """The rows as ``Block``s, spread evenly; ``rows`` also has ``label`` and ``held`` (true for validation)."""

    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        column = lambda c: np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in batches])
        bins = [column(category).astype(np.uint8)]
        bins += [np.searchsorted(e, column(c), side="left").astype(np.uint8) for c, e in zip(numeric, edges, strict=True)]
        values = [np.stack(bins).tobytes(), column("label").astype(np.uint8).tobytes(), column("held").astype(np.uint8).tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in values], names=["bins", "label", "held"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield packed(waiting)
                waiting, n = [], 0
        if n:
            yield packed(waiting)

    def unpacked(row) -> Block:
        label = np.frombuffer(row.label, np.uint8)
        part = np.where(np.frombuffer(row.held, np.uint8) == 1, VALIDATION, LEFT_OUT).astype(np.uint8)
        bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(label))
        return Block(bins, label, part, np.zeros(len(label)), zlib.crc32(row.bins))

    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(cores, -(-count // TASK_ROWS)), -(-count // MOST_TASK_ROWS))
    packed_rows = rows.select(category, *numeric, "label", "held").mapInArrow(run, "bins binary, label binary, held binary")
    return packed_rows.repartition(tasks).rdd.map(unpacked)


def node_rows(tree: Tree, bins: np.ndarray | list, level: int) -> tuple[dict[int, np.ndarray], int]:
    """The rows of every node of a level, as a mask with one bit a row, and how many rows there are.

    Rows stay in the left child of a node that has no split.
    """
    rows = next(len(b) for b in bins if b is not None)
    nodes = {0: np.packbits(np.ones(rows, bool))}
    for above in range(level):
        below = {}
        for at, inside in nodes.items():
            split = tree.splits.get((above, at))
            below[2 * at] = inside
            if split is not None:
                below[2 * at + 1] = np.packbits(split.goes_right(bins)) & inside
                below[2 * at] = inside ^ below[2 * at + 1]
        nodes = below
    return nodes, rows


def numbers(masks: dict[int, np.ndarray], rows: int) -> np.ndarray:
    """For every row the number of the mask that holds it, 0 if none does."""
    out = np.zeros(rows, np.uint8 if max(masks) < 256 else np.int32)
    for bit in range(max(masks).bit_length()):
        held = [m for n, m in masks.items() if n >> bit & 1]
        if held:
            out += np.unpackbits(np.bitwise_or.reduce(held), count=rows) * out.dtype.type(1 << bit)
    return out


def places(tree: Tree, bins: np.ndarray | list, level: int) -> np.ndarray:
    """The place of every row among the nodes of a level."""
    return numbers(*node_rows(tree, bins, level))


def _next_round(trees: list[Tree], share: float, seed: int) -> Callable[[Block], Block]:
    """Adds the last trees to the margins and draws the next one's rows."""

    def run(block: Block) -> Block:
        margin = block.margin
        for tree in trees:
            margin = margin + tree.values[places(tree, block.bins, tree.depth)]
        drawn = np.random.default_rng([seed, block.key]).random(len(margin), np.float32) < share
        part = np.where(block.part == VALIDATION, np.uint8(VALIDATION), np.where(drawn, np.uint8(SAMPLED), np.uint8(LEFT_OUT)))
        return Block(block.bins, block.label, part, margin, block.key)

    return run


def _drawn(features: list[int], weight: float) -> Callable[[Block], Drawn]:
    """Takes the sampled rows' derivatives and ``features``, and the validation rows' loss."""

    def run(block: Block) -> Drawn:
        held = np.flatnonzero(block.part == VALIDATION)
        wrong = np.where(block.label[held] == 1, -1.0, 1.0) * block.margin[held]
        loss = (np.maximum(wrong, 0.0) + np.log1p(np.exp(-np.abs(wrong)))).sum()
        used = np.flatnonzero(block.part == SAMPLED)
        label = block.label[used]
        p = 1.0 / (1.0 + np.exp(-block.margin[used]))
        w = np.where(label == 1, weight, 1.0)
        bins: list = [None] * len(block.bins)
        for f in features:
            # Features with the same order, such as an amount and its logarithm, have the same bins and share one array.
            same = next((g for g in features if g < f and np.array_equal(block.bins[g], block.bins[f])), None)
            bins[f] = block.bins[f].take(used) if same is None else bins[same]
        return Drawn(bins, (w * (p - label)).astype(np.float32), (w * p * (1.0 - p)).astype(np.float32), np.array([loss, len(held)]))

    return run


def _sums(tree: Tree, level: int, counted: list[int], features: list[int], bins: int):
    """Per task: both derivatives and rows by feature, counted node and bin, then the validation rows' loss and number.

    The number of rows only tells which child is cheaper to count, so every ``COUNTED_ROWS``-th row is enough for it.
    """

    def run(part: Iterator[Drawn]) -> Iterator[np.ndarray]:
        size = len(counted) * bins
        total = np.zeros((3, len(features), size))
        loss = np.zeros(2)
        for block in part:
            loss += block.loss
            first, second, used, base = block.first, block.second, None, 0
            if level:
                nodes, rows = node_rows(tree, block.bins, level)
                masks = [nodes[at] for at in counted]
                used = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(masks), count=rows).view(bool))
                base = numbers(dict(enumerate(masks)), rows).take(used).astype(np.intp) * bins
                first, second = first.take(used), second.take(used)
            first, second = first.astype(float), second.astype(float)
            known: dict[int, tuple] = {}
            for i, f in enumerate(features):
                column = block.bins[f]
                if id(column) not in known:
                    cell = (column if used is None else column.take(used)).astype(np.intp) + base
                    known[id(column)] = (
                        np.bincount(cell, first, size), np.bincount(cell, second, size), np.bincount(cell[::COUNTED_ROWS], minlength=size)
                    )
                for k in range(3):
                    total[k, i] += known[id(column)][k]
        yield np.concatenate([total.ravel(), loss])

    return run


def _added(parts: RDD) -> np.ndarray:
    return sum(parts.collect()) if parts.getNumPartitions() <= FEW_PARTS else parts.treeReduce(add)


def _score(first, second):
    return first * first / (second + LEAF_PENALTY)


def _leaf(sums: np.ndarray, rate: float) -> float:
    return -rate * sums[0] / (sums[1] + LEAF_PENALTY)


def best_split(sums: np.ndarray, features: list[int]) -> tuple[float, Split | None]:
    """The split of a node with the highest gain, from its sums by feature and bin.

    Bins of feature 0, a category, are first ordered by their mean gradient.
    """
    best, found = 1e-9, None
    whole = sums[:2, 0].sum(axis=1)
    for i, f in enumerate(features):
        first, second = sums[:2, i]
        order = np.arange(len(first))
        if f == 0:
            order = np.argsort(first / (second + LEAF_PENALTY), kind="stable")
        left = np.cumsum(sums[:2, i][:, order], axis=1)[:, :-1]
        right = whole[:, None] - left
        gain = _score(*left) + _score(*right) - _score(*whole)
        gain[(left[1] < LEAST_CHILD) | (right[1] < LEAST_CHILD)] = -math.inf
        at = int(np.argmax(gain))
        if gain[at] > best:
            goes = np.zeros(len(first), bool)
            goes[order[at + 1 :]] = True
            best, found = float(gain[at]), Split(f, goes, at)
    return best, found


def grow(rows: RDD, depth: int, rate: float, features: list[int], bins: int, weight: float) -> tuple[Tree, float]:
    """One tree for the sampled rows, and the validation rows' mean log loss before it."""
    drawn = rows.map(_drawn(features, weight)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        return _grown(drawn, depth, rate, features, bins)
    finally:
        drawn.unpersist()


def _grown(drawn: RDD, depth: int, rate: float, features: list[int], bins: int) -> tuple[Tree, float]:
    tree = Tree(depth, {}, {}, np.zeros(1 << depth))
    loss, counted = math.nan, [0]
    parents: dict = {}
    for level in range(depth):
        flat = _added(drawn.mapPartitions(_sums(tree, level, counted, features, bins)))
        if level == 0:
            loss = flat[-2] / flat[-1] if flat[-1] else math.nan
        sums = flat[:-2].reshape(3, len(features), len(counted), bins)
        nodes = {}
        for i, at in enumerate(counted):
            nodes[at] = sums[:, :, i]
            if level:
                nodes[at ^ 1] = parents[at >> 1] - sums[:, :, i]
        parents, counted = {}, []
        for at, node in nodes.items():
            gain, split = best_split(node, features)
            whole, below = node[:, 0].sum(axis=1), depth - level
            if level == 0:
                tree.values[:] = _leaf(whole, rate)
            if split is None:
                continue
            right = node[:, features.index(split.feature)][:, split.right].sum(axis=1)
            tree.splits[level, at], tree.gains[level, at] = split, gain
            for child, sums_of in ((2 * at, whole - right), (2 * at + 1, right)):
                tree.values[child << (below - 1) : (child + 1) << (below - 1)] = _leaf(sums_of, rate)
            parents[at] = node
            counted.append(2 * at + int(right[2] < whole[2] - right[2]))
        if not counted:
            break
    return tree, loss


def boost(
    rows: RDD, features: int, depth: int, rounds: int, rate: float, row_share: float, feature_share: float,
    bins: int, weight: float, seed: int, stop: Callable[[list[float]], bool],
) -> tuple[list[Tree], list[float]]:
    """Trees until ``stop`` holds for the validation losses, and the loss of the first r trees for each r.

    Rows of class 1 weigh ``weight``. Every tree draws its own share of rows and features.
    """
    work_dir(SparkSession.builder.getOrCreate())
    random = np.random.default_rng(seed)
    trees: list[Tree] = []
    losses: list[float] = []
    # The margins of ``kept`` lack the trees in ``since``.
    kept, since = rows, []
    try:
        for r in range(rounds + 1):
            before, now = kept, kept.map(_next_round(since, row_share, seed + r))
            if len(since) == KEPT_ROUNDS:
                kept, since = now.persist(StorageLevel.MEMORY_AND_DISK_DESER), []
                if r % CHECKPOINT_ROUNDS == 0:
                    kept.checkpoint()
            chosen = sorted(random.choice(features, max(1, int(feature_share * features)), replace=False).tolist())
            tree, loss = grow(now, depth if r < rounds else 1, rate, chosen, bins, weight)
            if before is not kept and before is not rows:
                before.unpersist()
            if r:
                losses.append(float(loss))
            if r == rounds or (losses and stop(losses)):
                return trees, losses
            trees.append(tree)
            since = [*since, tree]
    finally:
        if kept is not rows:
            kept.unpersist()


def as_model(trees: list[Tree], edges: list[np.ndarray], categories: int, settings: GBTClassifier) -> GBTClassificationModel:
    """The trees as an MLlib model, built through the JVM gateway as PySpark has no wrapper for its constructors.

    MLlib doubles a margin before it becomes a probability, so leaves hold half of theirs.
    """
    sc = SparkContext.getOrCreate()
    gateway, ml = sc._gateway, sc._jvm.org.apache.spark.ml

    def doubles(values):
        array = gateway.new_array(sc._jvm.double, len(values))
        for i, v in enumerate(values):
            array[i] = float(v)
        return array

    # Importances weigh gains by these counts; the gains here are totals already.
    once = sc._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(doubles([1.0, 0.0, 0.0]), 1)

    def node(tree: Tree, level: int, at: int):
        split = tree.splits.get((level, at)) if level < tree.depth else None
        if split is None:
            return ml.tree.LeafNode(float(tree.values[at << (tree.depth - level)]) / 2, 0.0, once)
        if split.feature == 0:
            rule = ml.tree.CategoricalSplit(0, doubles(np.flatnonzero(~split.right[:categories])), categories)
        else:
            rule = ml.tree.ContinuousSplit(split.feature, float(edges[split.feature - 1][split.last]))
        below = node(tree, level + 1, 2 * at), node(tree, level + 1, 2 * at + 1)
        return ml.tree.InternalNode(0.0, 0.0, tree.gains[level, at], *below, rule, once)

    features = len(edges) + 1
    array = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    for i, tree in enumerate(trees):
        array[i] = ml.regression.DecisionTreeRegressionModel(node(tree, 0, 0), features)
    model = GBTClassificationModel(ml.classification.GBTClassificationModel(settings.uid, array, doubles([1.0] * len(trees)), features, 2))
    model._resetUid(settings.uid)
    settings._copyValues(model)
    return model

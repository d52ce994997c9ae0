"""Hard negatives: rows of another label that score almost as high as an anchor's best rows of its own.

Scores are inner products of integer vectors. Every row stores its angles to a few
reference directions. By the triangle inequality for angles, two rows' angles to
one direction bound the angle between them, and with their norms the score. Only
rows whose bounds reach into the wanted range of scores are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.frames import saved

#: Reference directions, and the most rows they are chosen from. Other choices change the speed, not the result.
DIRECTIONS, SAMPLE = 8, 1000
#: Rows of a block in the mean; a task compares one block of anchors with one of all rows.
ANCHOR_BLOCK, ROW_BLOCK = 2048, 8192
#: Score bounds that a task holds at a time.
BOUNDS_AT_ONCE = 1 << 20
#: More than the rounding of an angle, and of a score in proportion to the norms.
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9


def spread_directions(vectors: np.ndarray, n: int = DIRECTIONS) -> np.ndarray:
    """Up to ``n`` unit vectors out of the rows, each the farthest from those before it."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, vectors.shape[1])
    chosen = [0]
    nearest = units @ units[0]
    while len(chosen) < min(n, len(units)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every row's norm and its angles to the directions; a zero vector counts as orthogonal to all."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ directions.T / np.where(norms > 0, norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def score_bounds(norm: np.ndarray, angles: np.ndarray, norms: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds from below and above of the inner product of every row of one side with every row of the other."""
    near = np.zeros((len(angles), len(others)))
    far = np.full_like(near, np.pi)
    for own, other in zip(angles.T, others.T, strict=True):
        np.maximum(near, np.abs(own[:, None] - other), out=near)
        both = own[:, None] + other
        np.minimum(far, np.minimum(both, 2 * np.pi - both), out=far)
    product = norm[:, None] * norms
    slack = product * SCORE_SLACK + SCORE_SLACK
    low = product * np.cos(np.minimum(far + ANGLE_SLACK, np.pi)) - slack
    high = product * np.cos(np.maximum(near - ANGLE_SLACK, 0)) + slack
    return low, high


class Rows:
    """A block of rows as arrays."""

    def __init__(self, table: pa.Table, width: int):
        column = lambda name: table.column(name).combine_chunks()
        self.id, self.label, self.norm = (column(c).to_numpy(zero_copy_only=False) for c in ("id", "label", "norm"))
        self.vector = column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        self.angles = column("angles").flatten().to_numpy(zero_copy_only=False).reshape(len(self.id), -1)


def _compared(anchors: Rows, rows: Rows) -> Iterator[tuple]:
    """(anchor's place, bounds of its scores from below and above, mask of its label, mask of other ids)."""
    step = max(1, BOUNDS_AT_ONCE // len(rows.id))
    for at in range(0, len(anchors.id), step):
        part = slice(at, at + step)
        low, high = score_bounds(anchors.norm[part], anchors.angles[part], rows.norm, rows.angles)
        same = anchors.label[part, None] == rows.label
        other = anchors.id[part, None] != rows.id
        yield from zip(range(at, at + step), low, high, same, other)


def _scores(anchor: np.ndarray, rows: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products; below 2^53 they are so in floating point too, which is faster."""
    if largest < 2**53:
        return (rows.astype(np.float64) @ anchor.astype(np.float64)).astype(np.int64)
    return rows @ anchor


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _table(out: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*out, strict=True)) or [[] for _ in names]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def _positives(left: pa.Table, right: pa.Table, k: int, width: int, largest: float) -> pa.Table:
    """Each anchor's ``k`` best rows of its own label within the block."""
    out = []
    if len(left) and len(right):
        anchors, rows = Rows(left, width), Rows(right, width)
        for i, low, high, same, other in _compared(anchors, rows):
            wanted = np.flatnonzero(same & other)
            if len(wanted) > k:
                # k rows score at least this much, so one that cannot reach it is not among the best.
                wanted = wanted[high[wanted] >= np.partition(low[wanted], -k)[-k]]
            scores = _scores(anchors.vector[i], rows.vector[wanted], largest)
            best = _best(rows.id[wanted], scores, k)
            out += [(anchors.id[i], rows.id[wanted[b]], scores[b]) for b in best]
    return _table(out, ["anchor_id", "positive_id", "positive_score"])


def _negatives(left: pa.Table, right: pa.Table, k: int, width: int, largest: float, least: int) -> pa.Table:
    """Per anchor and score of a positive the ``k`` best rows of other labels in its range, within the block."""
    out = []
    if len(left) and len(right):
        anchors, rows, tops = Rows(left, width), Rows(right, width), left.column("tops").to_pylist()
        for i, low, high, same, other in _compared(anchors, rows):
            ranges = [(-(-least * top // 100), top) for top in tops[i]]
            reached = np.zeros(len(low), bool)
            for start, top in ranges:
                reached |= (high >= start) & (low <= top)
            wanted = np.flatnonzero(reached & ~same & other)
            scores = _scores(anchors.vector[i], rows.vector[wanted], largest)
            for start, top in ranges:
                inside = np.flatnonzero((scores >= start) & (scores <= top))
                best = inside[_best(rows.id[wanted[inside]], scores[inside], k)]
                out += [(anchors.id[i], top, rows.id[wanted[b]], scores[b]) for b in best]
    return _table(out, ["anchor_id", "positive_score", "negative_id", "negative_score"])


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "v",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the hardest rows of other labels.

    ``vector_col`` holds arrays of longs and ``label_col`` integers; the rows for
    which ``is_anchor`` is true are the anchors. An anchor's positives are its
    ``positives`` highest-scoring other rows of its label. A positive's negatives
    are the ``negatives`` highest-scoring rows of other labels that score no more
    than it and at least ``least_percent`` percent of it. Ties go to the smaller
    id, and where there are fewer rows, all count.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (of the negative, from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Rows with a null
    id, label, vector or component take no part and fully repeated rows count
    once. Of an anchor id's differing rows the one with the smallest label, then
    vector, asks; none of them is compared with it. Missing trailing components
    count as zero. Products must fit 64 bits.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<bigint>").alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    usable = usable.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)")
    usable = saved(usable.dropDuplicates(["id", "label", "v"]), "negatives-rows")
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    total, asking, width, largest = usable.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v")), F.max(square)).first()
    width, largest = max(width or 1, 1), float(largest or 0)
    padded = usable.withColumn("v", F.slice(F.concat("v", F.array_repeat(F.lit(0).cast("long"), width)), 1, width))
    sample = [r.v for r in padded.orderBy(F.xxhash64("id"), "label", "v").limit(SAMPLE).select("v").collect()]
    directions = spread_directions(np.array(sample or [[0] * width], np.float64))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            norms, angles = angles_to(values.astype(np.float64), directions)
            offsets = pa.array(np.arange(len(angles) + 1) * len(directions), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(angles.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms), lists], [*batch.schema.names, "norm", "angles"])

    columns = ["id", "label", "v", "norm", "angles"]
    measured = saved(padded.mapInArrow(measure, "id bigint, label bigint, v array<bigint>, asks boolean, norm double, angles array<double>"), "negatives-angles")
    anchor_blocks, row_blocks = -(-asking // ANCHOR_BLOCK) or 1, -(-total // ROW_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = measured.where("asks").groupBy("id").agg(F.min(F.struct("label", "v", "norm", "angles")).alias("a")).select(F.col("id").alias("id"), "a.*")
    rows = measured.select(*columns, block(row_blocks).alias("to_row"), each(anchor_blocks).alias("to_anchor")).groupBy("to_anchor", "to_row")

    def against_all(anchors: DataFrame, function, schema: str) -> DataFrame:
        dealt = anchors.select("*", block(anchor_blocks).alias("anchor_block"), each(row_blocks).alias("row_block"))
        return dealt.groupBy("anchor_block", "row_block").cogroup(rows).applyInArrow(function, schema)

    own = partial(_positives, k=positives, width=width, largest=largest)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = against_all(asked, own, "anchor_id bigint, positive_id bigint, positive_score bigint")
    found = saved(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"), "negatives-positives")
    tops = found.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("tops"))
    others = partial(_negatives, k=negatives, width=width, largest=largest, least=least_percent)
    hard = against_all(asked.join(tops, F.col("id") == F.col("anchor_id")), others, "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return found.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def negatives_of_embeddings(embeddings: DataFrame, every: int = 100, scale: int = 256) -> DataFrame:
    """Hard negatives over float vectors turned into integers: floor of ``scale`` times each component.

    Anchors are the rows whose id is divisible by ``every``. Rows with a null or
    non-finite component take no part.
    """
    finite = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return hard_negatives(embeddings.where(finite).select("vec_id", "label", whole.alias("v")), F.col("vec_id") % every == 0)

"""Hard negatives against plain scoring of all rows, over made-up vectors."""

import numpy as np
import pytest

from txrisk.llm import negatives
from txrisk.llm.negatives import angles_to, hard_negatives, negatives_of_embeddings, score_bounds, spread_directions


def test_bounds_hold_and_exclude():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12)) * 300
    rows = np.round(centres[rng.integers(0, 6, 500)] + rng.normal(size=(500, 12)) * 20)
    rows[:3] = [[0] * 12, rows[7], -rows[7]]
    norms, angles = angles_to(rows, spread_directions(rows))
    low, high = score_bounds(norms, angles, norms, angles)
    scores = rows @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high < 0.8 * scores.max(axis=1, keepdims=True)).mean() > 0.5


def plain_negatives(rows, every, k=5):
    """(anchor, positive, rank, negative, scores) by scoring and sorting everything."""
    rows = {(i, label, tuple(v)) for i, label, v in rows if label is not None and v is not None and None not in v}
    out = set()
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, m) for j, m, w in rows if j != i)
        own = [(s, j) for s, j, m in scored if m == label][:k]
        for s, j in own:
            hard = [(t, n) for t, n, m in scored if m != label and 80 * -s <= 100 * -t <= 100 * -s][:k]
            out |= {(i, j, r, n, -s, -t) for r, (t, n) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("size", [3, 400_000_000])
def test_hard_negatives(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(negatives, "ROW_BLOCK", 40)
    monkeypatch.setattr(negatives, "BOUNDS_AT_ONCE", 90)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 3)), rng.integers(-size // 9, size, 5).tolist()) for i in range(200)]
    rows += [(200, 0, [0] * 5), (201, 9, [1] * 5), (210, None, [1] * 5), (211, 1, None), (212, 1, [1, None]), (213, 1, [size, 1]), (30, *rows[30][1:])]
    table = spark.createDataFrame(rows, "vec_id long, label int, v array<long>").selectExpr("*", "1 AS id", "2 AS rank", "3 AS norm")
    got = hard_negatives(table, table.vec_id % 10 == 0).collect()
    want = plain_negatives(rows, 10)
    assert len(got) == len(want) > 100
    assert set(map(tuple, got)) == want
    assert hard_negatives(table.limit(0), table.vec_id % 10 == 0).count() == 0


def test_float_components_are_scaled_and_floored(spark):
    rows = [(0, 1, [0.5, -0.001]), (1, 1, [1.0, 0.0]), (2, 2, [0.9, 0.0]), (3, 2, [float("nan"), 0.0]), (4, 2, [float("inf"), 0.0]), (5, 2, None)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    assert list(map(tuple, negatives_of_embeddings(table).collect())) == [(0, 1, 1, 2, 128 * 256, 128 * 230)]

"""Running totals, distances, AUC per group and exact selection against brute force."""

from __future__ import annotations

import random

import pytest

from txrisk.operators import distribution as D


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    monkeypatch.setattr(D, "RANGE_ROWS", 40)
    monkeypatch.setattr(D, "READ_ROWS", 50)


def plain_distance(a, b):
    if not b:
        return None
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)


def test_distances_of_several_groups_and_references(spark):
    rng = random.Random(1)
    draw = lambda: rng.choice([None, float("nan"), float("inf"), -0.0, 0.0, 1.5, rng.random(), round(rng.gauss(1, 1), 1)])
    samples = [(f, g, draw()) for f in "ab" for g in (None, "x", "y") for _ in range(150)] + [("c", "x", 1.0), ("a", "none", None)]
    reference = [(f, draw()) for f in "ab" for _ in range(300)]
    got = D.share_distance(
        spark.createDataFrame(samples, "f string, g string, v double"), spark.createDataFrame(reference, "f string, v double"), "v", ["g"], ["f"]
    )
    want = {}
    usable = lambda v: v is not None and v == v
    for f, g in {r[:2] for r in samples}:
        a = [v for *k, v in samples if k == [f, g] and usable(v)]
        if a:
            want[f, g] = plain_distance(a, [v for k, v in reference if k == f and usable(v)])
    got = {(r.f, r.g): r.distance for r in got.collect()}
    assert got.keys() == want.keys() and got["c", "x"] is None
    assert all(got[k] == pytest.approx(want[k], abs=1e-12) for k in want if k != ("c", "x"))


def test_equal_samples_have_no_distance(spark):
    rows = spark.createDataFrame([(i % 7, i // 7 / 3) for i in range(700)], "day int, p double")
    got = D.share_distance(rows, rows.select("p"), "p", ["day"]).collect()
    assert len(got) == 7 and all(r.distance == 0 for r in got)


def test_auc_per_group(spark):
    rng = random.Random(2)
    rows = [(g, int(rng.random() < 0.3), round(rng.random(), 2)) for g in (1, 2, None) for _ in range(200)] + [(4, 1, 0.5)]
    got = {r.g: r.auc for r in D.auc_by_group(spark.createDataFrame(rows, "g int, y int, s double"), ["g"], "y", "s").collect()}
    for g in (1, 2, None):
        pos, neg = ([s for k, y, s in rows if k == g and y == c] for c in (1, 0))
        assert got[g] == pytest.approx(sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg), abs=1e-12)
    assert got[4] is None


@pytest.mark.parametrize("kind", ["ties", "spread", "large whole numbers"])
def test_exact_selection(spark, kind):
    rng = random.Random(3)
    draw = {"ties": lambda: rng.choice([0.0, 0.0, 7.0, -2.5]), "spread": rng.random, "large whole numbers": lambda: (1 << 62) + rng.randrange(900)}[kind]
    values = [draw() for _ in range(3000)]
    column = spark.createDataFrame([(v,) for v in values + [None]], "v bigint" if kind.startswith("large") else "v double")
    for k in (1, 2, 1499, 1500, 2999, 3000):
        assert D.kth_smallest(column, "v", k) == sorted(values)[k - 1]
    with pytest.raises(ValueError):
        D.kth_smallest(column, "v", 3001)

"""Calibrated probabilities against a plain pooling of neighbours, and decisions of two models."""

import random

from pyspark.sql import functions as F

from txrisk.models.calibration import calibrated


def plain_fit(points):
    """Closest never falling values for (probability, label) pairs, by probability."""
    blocks = []
    for p in sorted({p for p, _ in points}):
        labels = [y for q, y in points if q == p]
        blocks.append([[p], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            ps, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + ps, blocks[-1][1] + total, blocks[-1][2] + n]
    return {p: total / n for ps, total, n in blocks for p in ps}


def test_calibration_equals_plain_pooling(spark):
    rng = random.Random(12)
    rows = []
    for i in range(3000):
        p = None if i % 97 == 0 else round(rng.random(), rng.choice([1, 2, 6]))
        rows.append((i, int(rng.random() < (p or 0) ** 3), rng.choice(["train", "validation"]), p))
    scored = spark.createDataFrame(rows, "tx_id long, isFraud int, split string, probability double").repartition(5)
    got = calibrated(scored, F.col("split") == "validation", "isFraud").collect()
    known = [r for r in got if r.split == "validation" and r.probability is not None]
    want = plain_fit([(r.probability, r.isFraud) for r in known])
    assert len(got) == len(rows) and all((r.calibrated is None) == (r.probability is None) for r in got)
    assert all(abs(r.calibrated - want[r.probability]) < 1e-9 for r in known)
    assert abs(sum(r.calibrated for r in known) - sum(r.isFraud for r in known)) < 1e-6
    ordered = [r.calibrated for r in sorted((r for r in got if r.probability is not None), key=lambda r: r.probability)]
    assert all(a <= b + 1e-12 for a, b in zip(ordered, ordered[1:], strict=False)) and 0 <= ordered[0] and ordered[-1] <= 1


def test_calibration_without_known_rows(spark):
    scored = spark.createDataFrame([(0.5, 1), (None, 0)], "probability double, isFraud int")
    assert {(r.probability, r.calibrated) for r in calibrated(scored, F.lit(False), "isFraud").collect()} == {(0.5, 0.5), (None, None)}

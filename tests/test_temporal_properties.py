"""Trailing features against a brute-force evaluation of the frame definition on generated ledgers."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txrisk.operators.temporal import trailing_features
from txrisk.spec import FeatureSpec

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", None]),
        st.integers(min_value=0, max_value=12),
        st.one_of(st.none(), st.floats(min_value=-50, max_value=500, allow_nan=False).map(lambda x: round(x, 2))),
    ),
    min_size=1,
    max_size=40,
)


def brute_force(rows):
    """rows: (tx_id, account, step, amount); the features by their definitions."""
    out = {}
    for i, (tid, acct, step, amt) in enumerate(rows):
        mine = sorted((r for r in rows if r[1] == acct), key=lambda r: (r[2], r[0]))
        before = [r for r in mine if (r[2], r[0]) <= (step, tid)]
        prior = [r for r in before if r[0] != tid]

        def frame(h):
            return [r[3] for r in before if r[2] > step - h and r[3] is not None]

        f2, f6 = frame(2), frame(6)
        out[tid] = {
            "tx_count_2h": len(f2),
            "tx_count_6h": len(f6),
            "tx_max_amt_2h": max(f2) if f2 else None,
            "tx_avg_amt_2h": sum(f2) / len(f2) if f2 else None,
            "tx_sum_amt_6h": sum(f6) if f6 else None,
            "tx_count_so_far": len(prior),
            "hours_since_last_tx": float(step - prior[-1][2]) if prior else -1.0,
            "is_returning_user": int(bool(prior)),
        }
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows_strategy,
    st.integers(min_value=0, max_value=3),
    st.sampled_from([None, 5, 7, 168]),
)
def test_matches_brute_force(spark, generated, bits, period):
    rows = [(i * 3 + 1, a, s, x) for i, (a, s, x) in enumerate(generated)]
    df = spark.createDataFrame(rows, "tx_id long, nameOrig string, step int, amount double")
    spec = FeatureSpec(block_bits=bits, period_steps=period)
    got = {r["tx_id"]: r for r in trailing_features(df, spec).collect()}
    want = brute_force(rows)
    for tid, feats in want.items():
        for name, value in feats.items():
            g = got[tid][name]
            if isinstance(value, float) and g is not None:
                assert math.isclose(g, value, rel_tol=1e-9, abs_tol=1e-9), (tid, name, g, value)
            else:
                assert g == value, (tid, name, g, value)

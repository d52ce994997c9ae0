"""Redelivered rows collapse to the first landed copy; the others are not shuffled whole."""

from __future__ import annotations

from txrisk.sources.ledger import first_landed, landed_once


def test_only_repeated_keys_are_aggregated(spark):
    rows = [(i, f"account {i}", 5) for i in range(300)] + [(i, f"late {i}", 9) for i in range(0, 300, 7)] + [(7, "early", 1), (None, "a", 2), (None, "b", 1)]
    df = spark.createDataFrame(rows, "tx_id long, nameOrig string, loaded_at long")
    got = landed_once(df)
    key = lambda r: (r.tx_id is None, r.tx_id)
    assert sorted(got.collect(), key=key) == sorted(first_landed(df).collect(), key=key)
    # Rows whose key landed once meet no aggregate: only those of repeated keys do.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("Aggregate") < plan.index("LeftSemi")

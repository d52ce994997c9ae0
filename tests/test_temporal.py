"""Trailing-window features: golden edge cases, the self-join oracle and properties."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import assert_frames_match, duck
from txrisk.operators.temporal import trailing_features
from txrisk.plans import features as P
from txrisk.sources.ledger import transactions
from txrisk.spec import FeatureSpec

SCHEMA = T.StructType(
    [
        T.StructField("tx_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

# tx_id, step, account, amount, then count_2h, count_6h, max_2h, avg_2h, sum_6h, hours_since, so_far, returning
GOLDEN = [
    (0, 1, "A", 100.0, 1, 1, 100.0, 100.0, 100.0, -1.0, 0, 0),
    (2, 1, "A", 300.0, 2, 2, 300.0, 200.0, 400.0, 0.0, 1, 1),
    (3, 2, "A", 200.0, 3, 3, 300.0, 200.0, 600.0, 1.0, 2, 1),
    (4, 3, "A", 40.0, 2, 4, 200.0, 120.0, 640.0, 1.0, 3, 1),
    (5, 7, "A", 10.0, 1, 3, 10.0, 10.0, 250.0, 4.0, 4, 1),
    (6, 8, "A", 0.0, 2, 3, 10.0, 5.0, 50.0, 1.0, 5, 1),
    (1, 1, "B", 50.0, 1, 1, 50.0, 50.0, 50.0, -1.0, 0, 0),
    (7, 20, "B", None, 0, 0, None, None, None, 19.0, 1, 1),
    (8, 21, "B", 80.0, 1, 1, 80.0, 80.0, 80.0, 1.0, 2, 1),
    (9, 5, "C", 9000.0, 1, 1, 9000.0, 9000.0, 9000.0, -1.0, 0, 0),
]
OUT = [
    "tx_count_2h",
    "tx_count_6h",
    "tx_max_amt_2h",
    "tx_avg_amt_2h",
    "tx_sum_amt_6h",
    "hours_since_last_tx",
    "tx_count_so_far",
    "is_returning_user",
]


def _golden_df(spark):
    return spark.createDataFrame([g[:4] for g in GOLDEN], SCHEMA)


def _check_golden(rows):
    got = {r["tx_id"]: r for r in rows}
    for g in GOLDEN:
        r = got[g[0]]
        for name, want in zip(OUT, g[4:]):
            assert r[name] == want, (g[0], name, r[name], want)


def test_golden_edges(spark):
    _check_golden(trailing_features(_golden_df(spark)).collect())


def test_golden_with_tiny_blocks(spark):
    # One ordering value per block forces every in-step prefix through the block context.
    spec = FeatureSpec(block_bits=0)
    _check_golden(trailing_features(_golden_df(spark), spec).collect())


def test_golden_ignores_partitioning(spark):
    df = _golden_df(spark).repartition(7)
    _check_golden(trailing_features(df, FeatureSpec(block_bits=1)).collect())


def test_golden_with_short_periods(spark):
    # Periods of 5 and 6 steps put period boundaries inside the 6-hour frames.
    for period in (5, 6):
        spec = FeatureSpec(period_steps=period)
        _check_golden(trailing_features(_golden_df(spark), spec).collect())


def test_period_shorter_than_frame_is_refused(spark):
    import pytest

    with pytest.raises(ValueError):
        trailing_features(_golden_df(spark), FeatureSpec(period_steps=4))


def test_short_periods_match_oracle(spark, sf001):
    from txrisk.sources.ledger import transactions

    want = duck(sf001).sql(P.TEMPORAL_FEATURES_SQL).df()
    tx = transactions(spark, sf001)
    for spec in (FeatureSpec(period_steps=5), FeatureSpec()):
        assert_frames_match(trailing_features(tx, spec), want, "tx_id")


def test_amount_log_edges(spark):
    df = spark.createDataFrame(
        [(0, 0, "A", 0.0), (1, 0, "A", -0.5), (2, 0, "A", -1.0), (3, 0, "A", -3.0), (4, 0, "A", 9000.0)], SCHEMA
    )
    got = {r["tx_id"]: r["amount_log"] for r in trailing_features(df).collect()}
    assert got[0] == 0.0
    assert got[1] < 0
    assert got[2] is None and got[3] is None
    assert math.isclose(got[4], math.log(9001.0))


def test_matches_self_join_oracle(spark, sf01):
    got = P.temporal_features(spark, sf01)
    want = duck(sf01).sql(P.TEMPORAL_FEATURES_SQL).df()
    assert_frames_match(got, want, "tx_id")


def test_odd_tables_match_oracle(spark, odd):
    got = P.temporal_features(spark, odd)
    want = duck(odd).sql(P.TEMPORAL_FEATURES_SQL).df()
    assert_frames_match(got, want, "tx_id")


def test_short_count_within_long_count(spark, sf001):
    df = P.temporal_features(spark, sf001)
    assert df.filter(F.col("tx_count_2h") > F.col("tx_count_6h")).count() == 0


def test_later_rows_do_not_change_earlier_features(spark, sf001):
    base = P.temporal_features(spark, sf001)
    cut = 400
    early = trailing_features(
        base.select(*[c for c in base.columns if c in ("tx_id", "step", "nameOrig", "amount")]).filter(
            F.col("step") < cut
        )
    )
    a = {r["tx_id"]: tuple(r[c] for c in OUT) for r in early.select("tx_id", *OUT).collect()}
    b = {
        r["tx_id"]: tuple(r[c] for c in OUT)
        for r in base.filter(F.col("step") < cut).select("tx_id", *OUT).collect()
    }
    assert a == b


def _plan(spark, df):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _wide_exchanges(plan):
    return [
        line for line in plan.split("\n")
        if "Exchange" in line and "loaded_at" in plan.split(line, 1)[1].split("Exchange", 1)[0]
    ]


def test_one_wide_exchange(spark, sf001):
    from txrisk.sources.ledger import transactions

    plan = _plan(spark, trailing_features(transactions(spark, sf001)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan
    # The only exchange of full-width rows is the block partitioning, which the join then reuses.
    wide = _wide_exchanges(plan)
    assert len(wide) == 1
    assert re.search(r"hashpartitioning\(_acct_null#\d+, _acct#\d+, step#\d+, _blk#\d+L?,", wide[0])


def test_file_position_breaks_ties(spark):
    from txrisk.plans.csv_jobs import CSV_SPEC

    # Made-up parsed export lines: one account, two files, ties within a step.
    rows = [
        ("b.csv", 2, "A", 1, 10.0),
        ("a.csv", 9, "A", 1, 20.0),
        ("a.csv", 3, "A", 1, 30.0),
        ("a.csv", 4, "A", 3, 40.0),
        ("a.csv", 5, None, 3, 5.0),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, nameOrig string, step int, amount double")
    got = {(r["file_name"], r["line_no"]): r for r in trailing_features(df, CSV_SPEC).collect()}
    assert [got[k]["tx_count_so_far"] for k in [("a.csv", 3), ("a.csv", 9), ("b.csv", 2), ("a.csv", 4)]] == [0, 1, 2, 3]
    assert got[("b.csv", 2)]["tx_sum_amt_6h"] == 60.0 and got[("a.csv", 9)]["tx_max_amt_2h"] == 30.0
    assert got[("a.csv", 4)]["tx_count_2h"] == 1 and got[("a.csv", 4)]["hours_since_last_tx"] == 2.0
    assert got[("a.csv", 5)]["tx_count_so_far"] == 0 and got[("a.csv", 5)]["hours_since_last_tx"] == -1.0


def test_features_bitwise_equal_across_partitionings(spark, sf001):
    from txrisk.sources.ledger import transactions

    tx = transactions(spark, sf001)
    a = sorted(tuple(r) for r in trailing_features(tx).collect())
    b = sorted(tuple(r) for r in trailing_features(tx.repartition(13, "amount")).collect())
    assert a == b


def test_very_large_amounts_count_in_sums(spark):
    rows = [(1, "A", 5, 2e18), (2, "A", 5, 10.0), (3, "A", 6, None), (4, "B", 5, float("inf"))]
    df = spark.createDataFrame(rows, "tx_id long, nameOrig string, step int, amount double")
    for spec in (FeatureSpec(block_bits=0), FeatureSpec(period_steps=5)):
        got = {r["tx_id"]: r for r in trailing_features(df, spec).collect()}
        assert got[2]["tx_avg_amt_2h"] == got[3]["tx_avg_amt_2h"] == 1e18 + 5
        assert got[3]["tx_sum_amt_6h"] == 2e18 + 10
        assert got[4]["tx_sum_amt_6h"] == float("inf")


def test_one_account_with_a_million_rows(spark):
    df = spark.range(1_000_000).selectExpr("id AS tx_id", "'A' AS nameOrig", "CAST(id % 744 AS INT) AS step", "1.0D AS amount")
    totals = trailing_features(df).selectExpr("max(tx_count_so_far)", "max(tx_count_2h)", "sum(is_returning_user)").first()
    assert tuple(totals) == (999_999, 2690, 999_999)


def test_steps_as_durations(spark, sf001):
    from datetime import timedelta

    from txrisk.plans.features import step_to_interval

    rows = step_to_interval(spark, sf001).collect()
    assert {r.tx_id: r.step for r in rows} == {r.tx_id: r.step for r in transactions(spark, sf001).collect()}
    assert all(r.tx_time == timedelta(hours=r.step) and r.hours == r.step for r in rows)

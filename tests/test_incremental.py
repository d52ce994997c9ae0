"""Incremental features equal a full recomputation and upserts keep one row per transaction."""

from __future__ import annotations

from pyspark.sql import functions as F

from txrisk.plans import features as P
from txrisk.sources.feature_table import read_features
from txrisk.sources.ledger import transactions


def _rows(df):
    return sorted(tuple(r) for r in df.select(*P.INCREMENTAL_COLUMNS).collect())


def test_incremental_equals_full(spark, sf01):
    full = P.temporal_features(spark, sf01).filter(F.col("step").between(700, 743))
    inc = P.features_for_steps(transactions(spark, sf01), 700, 743)
    assert _rows(inc) == _rows(full)


def test_later_steps_do_not_change_the_range(spark, sf001):
    tx = transactions(spark, sf001)
    a = P.features_for_steps(tx, 300, 320)
    b = P.features_for_steps(tx.filter(F.col("step") <= 320), 300, 320)
    assert _rows(a) == _rows(b)


def test_landings_stay_in_one_table(spark, sf001, tmp_path):
    root = str(tmp_path / "root")
    ledger = spark.read.parquet(f"{sf001}/transfers.parquet")
    ledger.filter("step <= 650").write.parquet(f"{root}/transfers.parquet")
    P.temporal_features_incremental(spark, root, 600, 650)
    P.temporal_features_incremental(spark, root, 600, 650)
    ledger.filter("step > 650").write.mode("append").parquet(f"{root}/transfers.parquet")
    landed = P.temporal_features_incremental(spark, root, 640, 700)
    want = P.temporal_features(spark, sf001)
    assert _rows(landed) == _rows(want.filter(F.col("step").between(640, 700)))
    table = read_features(spark, P.feature_table_path(spark, root))
    assert _rows(table) == _rows(want.filter(F.col("step").between(600, 700)))

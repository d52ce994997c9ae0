"""The account snapshot: its reference SQL, and the features of the next transaction that follow from it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_frames_match, duck
from txrisk.operators.snapshot import account_snapshot
from txrisk.operators.temporal import trailing_features
from txrisk.plans import features as P
from txrisk.sources.ledger import transactions
from txrisk.sources.published import publish, read_published


@pytest.mark.parametrize("scale", ["sf001", "sf01", "odd"])
def test_snapshot_matches_reference_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = P.account_feature_snapshot(spark, root)
    assert_frames_match(got, duck(root).sql(P.ACCOUNT_FEATURE_SNAPSHOT_SQL).df(), "nameOrig")
    assert read_published(spark, P.feature_table_path(spark, root, "accounts")).count() == got.count()


@pytest.mark.parametrize("as_of", [743, 400, 3])
def test_next_transaction_follows_from_the_snapshot(spark, sf001, as_of):
    tx = transactions(spark, sf001).select("tx_id", "nameOrig", "step", "amount").where(F.col("step") <= as_of)
    snapshot = account_snapshot(tx, as_of)
    coming = snapshot.select(F.lit(1 << 40).cast("long").alias("tx_id"), "nameOrig", F.lit(as_of).alias("step"), F.lit(12.5).alias("amount"))
    features = trailing_features(tx.unionByName(coming)).where(F.col("tx_id") == 1 << 40)
    nothing = F.lit(0.0)
    derived = snapshot.select(
        "nameOrig",
        (F.col("count_2h") + 1).alias("tx_count_2h"),
        (F.col("count_6h") + 1).alias("tx_count_6h"),
        ((F.coalesce("sum_2h", nothing) + 12.5) / (F.col("count_2h") + 1)).alias("tx_avg_amt_2h"),
        (F.coalesce("sum_6h", nothing) + 12.5).alias("tx_sum_amt_6h"),
        F.greatest("max_2h", F.lit(12.5)).alias("tx_max_amt_2h"),
        "hours_since_last_tx",
        F.col("tx_count_so_far").cast("int").alias("tx_count_so_far"),
    )
    assert derived.count() > 0
    assert_frames_match(features.select(derived.columns), derived.toPandas(), "nameOrig")


def test_a_new_snapshot_takes_the_place_of_the_old(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    first = publish(spark.range(3), path)
    publish(spark.range(5, 6), path)
    assert [r.id for r in read_published(spark, path).collect()] == [5]
    assert first.count() == 3

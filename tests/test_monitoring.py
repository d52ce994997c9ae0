"""Score drift, feature skew, alert explanations and retraining against brute force."""

from __future__ import annotations

import os
import random
import shutil
import threading
from dataclasses import replace

import pytest
from txrisk.models.training import BoostedParams
from txrisk.operators.split import time_split_column
from txrisk.plans import modeling
from txrisk.session import fingerprint, materialize
from txrisk.sources.ledger import transactions

SMALL = BoostedParams(max_rounds=4, max_depth=4, patience=3)


@pytest.fixture(scope="module")
def ledger(spark, sf001, tmp_path_factory):
    """A copy of the smallest tables, so that what is published for it serves no other test."""
    root = str(tmp_path_factory.mktemp("ledger"))
    for name in ("transfers", "feature_contract", "score_requests"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), root)
    return root


@pytest.fixture
def small_fits(monkeypatch):
    monkeypatch.setattr(modeling, "default_params", lambda kind: SMALL)


def apart(a, b):
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)


def test_time_split(spark, sf001):
    tx = transactions(spark, sf001).select("tx_id", "step")
    rows = sorted((r.step, r.tx_id, r.split) for r in tx.withColumn("split", time_split_column(tx)).collect())
    held = -(-3 * len(rows) // 10)
    test = -(-held // 2)
    assert [r[2] for r in rows] == ["train"] * (len(rows) - held) + ["validation"] * (held - test) + ["test"] * test


def test_written_tables_follow_files_and_settings(spark, tmp_path):
    folder = tmp_path / "table" / "part=1"
    folder.mkdir(parents=True)
    (folder / "a").write_text("one")
    path = str(tmp_path / "table")
    keys = [fingerprint(spark, [path]), fingerprint(spark, [path], "other")]
    (folder / "a").write_text("two")
    os.utime(folder / "a", (1, 1))
    keys.append(fingerprint(spark, [path]))
    assert len(set(keys)) == 3
    tables = [materialize(spark, spark.range(n), "numbers", [path], s).count() for n, s in ((1, ""), (2, ""), (3, "new"))]
    assert tables == [1, 1, 3]


def test_manifest_describes_the_saved_model(spark, ledger, small_fits):
    saved = modeling.trained(spark, ledger)[1]
    row = modeling.model_manifest(spark, ledger).first()
    types = spark.read.parquet(f"{ledger}/transfers.parquet").select("type").dropna().distinct().collect()
    contract = spark.read.parquet(f"{ledger}/feature_contract.parquet").orderBy("position").collect()
    assert row.features == [r.feature for r in contract]
    assert row.type_categories == sorted((r.type for r in types), key=str.encode) and len(types) > 5
    assert (row.supports_proba, row.model_type, row.model_version) == (True, "boosted", saved["model_version"])
    assert row == modeling.model_manifest(spark, ledger).first()

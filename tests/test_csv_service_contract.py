"""CSV exports read by header, service metrics and ledger contract jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_frames_match, duck
from txrisk.operators import contract as C
from txrisk.operators.ordering import global_position
from txrisk.plans import contract_jobs as K
from txrisk.plans import service as SV
from txrisk.sources.csv_export import distinct_lines, headers, parse_lines, transactions_from_csv, widest_header

BOM = "﻿"


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return distinct_lines(spark.createDataFrame(rows + rows[:2], "file_name string, line_no long, line string"))


def test_csv_by_header_name(spark):
    # Made-up exports: a wide file with reordered columns, a file lacking amount, odd values.
    files = {
        "a.csv": [
            BOM + "memo,isFraud,nameOrig,extra,amount,type,step\r",
            '"pay, now",0,C1,x, 12.5 ,TRANSFER,3\r',
            '"quoted ""memo""",1,C2,y,1.2345e+05,cash-in,4\r',
            "",
            "m,0,C3,z,abc,PAYMENT,5",
            "m,0,C3,z,NA,PAYMENT,12.0",
            "m,,C3,z,NA,PAYMENT,6",
            "m,0,C4,z,NaN,,7",
            "m,0,C4,z",
            '"open quote,0,C5,z,1,PAYMENT,8',
        ],
        "b.csv": ["step,type,nameOrig,isFraud", "1,PAYMENT,C9,0"],
    }
    lines = _lines(spark, files)
    width = widest_header(lines)
    heads = headers(lines, width)
    parsed = parse_lines(lines, heads, width)
    got = {(r["file_name"], r["line_no"]): r for r in parsed.collect()}
    ok = {k: r for k, r in got.items() if r["reason"] is None}
    assert sorted(ok) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 8)]
    assert ok[("a.csv", 2)]["amount"] == 12.5 and ok[("a.csv", 2)]["step"] == 3
    assert ok[("a.csv", 3)]["amount"] == 123450.0 and ok[("a.csv", 3)]["type"] == "cash-in"
    assert ok[("a.csv", 8)]["amount"] is None and ok[("a.csv", 8)]["type"] is None
    assert got[("a.csv", 5)]["reason"] == "bad_amount"
    assert got[("a.csv", 6)]["reason"] == "bad_step"
    assert got[("a.csv", 7)]["reason"] == "bad_isFraud"
    assert got[("a.csv", 9)]["reason"] == "field_count"
    assert got[("a.csv", 10)]["reason"] == "field_count"
    assert got[("b.csv", 2)]["reason"] == "missing_columns"
    assert ("a.csv", 4) not in got
    miss = {r["file_name"]: r["missing_columns"] for r in heads.collect()}
    assert miss == {"a.csv": [], "b.csv": ["amount"]}
    assert transactions_from_csv(parsed).count() == 3


def test_csv_rejects_add_up(spark, sf01):
    from txrisk.plans import csv_jobs

    per_file = csv_jobs.csv_rejects_by_file(spark, sf01).collect()
    total = sum(r["parsed"] for r in per_file)
    assert total == csv_jobs.csv_scan(spark, sf01).count()
    for r in per_file:
        assert r["lines"] == r["parsed"] + r["rejected"]
        if r["missing_columns"]:
            assert r["parsed"] == 0


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (SV.scoring_metrics, SV.SCORING_METRICS_SQL, ["pod", "handler", "method", "status_class"]),
        (SV.inference_latency_summary, SV.INFERENCE_LATENCY_SUMMARY_SQL, ["app_version", "day"]),
    ],
)
def test_service_jobs_match_sql(spark, sf01, job, sql, key):
    got = job(spark, sf01)
    want = duck(sf01).sql(sql).df()
    if "day" in want.columns:
        import pandas as pd

        want["day"] = pd.to_datetime(want["day"]).dt.date
    assert_frames_match(got, want, key)


def test_latency_quantiles_within_rank_error(spark, sf01):
    q = {r["handler"]: r for r in SV.latency_quantiles(spark, sf01).collect()}
    log = spark.read.parquet(f"{sf01}/access_log.parquet").dropDuplicates(["request_id"])
    from txrisk.operators.service import handler

    values = {}
    for r in log.select(handler(F.col("path")).alias("h"), "duration_ms").collect():
        values.setdefault(r["h"], []).append(r["duration_ms"])
    for h, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[h]["requests"] == n
        for name, p in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q[h][name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_global_position_is_total_and_ordered(spark):
    df = spark.range(0, 2000).select(((F.col("id") * 7) % 13).alias("a"), F.col("id").alias("b"))
    pos = global_position(df, ["a", "b"], partitions=5).collect()
    assert [r["position"] for r in pos] == list(range(2000))
    keys = [(r["a"], r["b"]) for r in pos]
    assert keys == sorted(keys)


def test_category_jobs(spark, sf01):
    vocab = K.category_vocabulary(spark, sf01).orderBy("code").collect()
    names = [r["type"] for r in vocab]
    assert names == sorted(names, key=lambda s: s.encode()) and [r["code"] for r in vocab] == list(range(len(names)))
    inferred = K.inferred_categories(spark, sf01)
    assert inferred.filter(F.col("type").isNull() & F.col("type_code").isNotNull()).count() == 0
    strict = K.strict_categories(spark, sf01)
    errs = {r["error"] for r in strict.filter(F.col("error").isNotNull()).collect()}
    assert errs <= {"null_category", "unknown_category"}
    assert strict.filter(F.col("error").isNull() & F.col("type_code").isNull()).count() == 0
    with pytest.raises(ValueError, match="REVERSAL"):
        K.strict_categories(spark, sf01, on_error="raise")


def test_one_hot_has_at_most_one_flag(spark, sf001):
    oh = K.one_hot_encode(spark, sf001)
    flags = [c for c in oh.columns if c.startswith("type_")]
    assert len(flags) == 5
    assert oh.filter(sum(F.col(c) for c in flags) > 1).count() == 0


def test_narrow_types_fail_out_of_range(spark):
    from txrisk.operators.contract import narrow

    df = spark.createDataFrame([(1, 5, 1.1), (2, None, None)], "tx_id long, tx_count_2h long, amount double")
    types = {"tx_count_2h": "int16", "amount": "float32"}
    rows = {r["tx_id"]: r for r in narrow(df, types, keep=["tx_id"]).collect()}
    assert rows[1]["tx_count_2h"] == 5 and rows[2]["tx_count_2h"] is None and rows[2]["amount"] is None
    assert abs(rows[1]["amount"] - 1.1) < 1e-6 and rows[1]["amount"] != 1.1
    big = spark.createDataFrame([(3, 40000, 1.0)], "tx_id long, tx_count_2h long, amount double")
    with pytest.raises(Exception, match="out of smallint range"):
        narrow(big, types, keep=["tx_id"]).collect()


def test_csv_with_many_columns(spark):
    # A made-up export with 75 columns.
    extra = [f"x{i}" for i in range(70)]
    files = {"w.csv": [",".join([*extra, "step", "type", "amount", "nameOrig", "isFraud"]), ",".join(["v"] * 70) + ",3,DEBIT,1.5,C1,0"]}
    lines = _lines(spark, files)
    width = widest_header(lines)
    row = parse_lines(lines, headers(lines, width), width).first()
    assert width == 75 and (row["reason"], row["step"], row["amount"]) == (None, 3, 1.5)


def test_every_unknown_category_is_named(spark):
    df = spark.createDataFrame([(f"made-up-{i}",) for i in range(150)], "type string")
    with pytest.raises(ValueError) as error:
        C.strict_categories(df, "type", ["DEBIT"], on_error="raise")
    assert all(f"'made-up-{i}'" in str(error.value) for i in range(150))

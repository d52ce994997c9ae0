"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("txrisk-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(root, name)}'")
    return con


def _naive(pdf):
    """Timestamps as naive UTC, so Spark and DuckDB results compare."""
    import pandas as pd

    out = pdf.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def assert_frames_match(spark_df, duck_df, key, float_places: int = 6):
    """Compare a Spark result with a DuckDB result row by row on ``key``."""
    import pandas as pd

    left = _naive(spark_df.toPandas())
    right = _naive(duck_df)
    assert sorted(left.columns) == sorted(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    keys = [key] if isinstance(key, str) else list(key)
    m = left.merge(right, on=keys, suffixes=("", "__ref"), how="outer", indicator=True)
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"].head()
    for c in left.columns:
        if c in keys:
            continue
        a, b = m[c], m[c + "__ref"]
        both_null = a.isna() & b.isna()
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            close = (a.astype(float) - b.astype(float)).abs() <= 10 ** (-float_places) * (1 + b.astype(float).abs())
            ok = both_null | close
        else:
            ok = both_null | (a == b)
        assert ok.all(), (c, m.loc[~ok, keys + [c, c + "__ref"]].head())

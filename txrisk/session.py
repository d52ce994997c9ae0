"""Where jobs keep what they write: tables, models and stream checkpoints.

Everything lives under the cluster's shared ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for this session, setting one only in local mode."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="txrisk-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def _jfs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jfs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, p = _jfs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def fingerprint(spark: SparkSession, paths: list[str], settings: str = "") -> str:
    """A short key that changes with any input file's name, size or modification time, and with ``settings``."""
    h = hashlib.sha1(settings.encode())
    for path in paths:
        fs, p = _jfs(spark, path)
        h.update(path.encode())
        found = []
        if fs.exists(p):
            files = fs.listFiles(p, True)
            while files.hasNext():
                status = files.next()
                found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
        h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def materialize(spark: SparkSession, df, name: str, inputs: list[str], settings: str = "") -> DataFrame:
    """Write ``df`` once per input version and ``settings`` under the work folder and read it back.

    ``df`` may be a DataFrame or a function building one, which then runs
    only when no finished copy exists.

    The written table cuts lineage, so later stages recover from lost
    executors by rereading it, and several jobs over the same input share it.
    A finished copy is reused; an unfinished one from an earlier run is left
    alone and a new folder is written beside it.
    """
    base = f"{work_dir(spark)}/tables"
    prefix = f"{name}-{fingerprint(spark, inputs, settings)}-"
    for child in list_children(spark, base):
        if child.startswith(prefix) and path_exists(spark, f"{base}/{child}/_SUCCESS"):
            return spark.read.parquet(f"{base}/{child}")
    target = f"{base}/{prefix}{uuid.uuid4().hex[:12]}"
    frame = df() if callable(df) else df
    frame.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the work folder and read it back, for results that several passes read."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def side_by_side(spark: SparkSession, jobs: list[Callable]) -> list:
    """What the functions return, each run in a thread of its own so that their many short Spark jobs overlap."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [r.result() for r in running]

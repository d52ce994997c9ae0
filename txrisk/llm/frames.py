"""Shared ways of running plain functions over texts and of cutting lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.session import fresh_dir

#: Bytes of text that a task holds as Python objects at a time; a longer text goes alone.
GROUP_BYTES = 2 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    Later stages then start from files that outlive any executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def same_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For stages that return their first argument's columns, perhaps with more behind them.

    Their working columns start with an underscore. Columns of the input that do so
    too get other names while the stage runs.
    """

    @wraps(stage)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        longer = "x" * (1 + max(map(len, docs.columns)))
        out = stage(docs.toDF(*(f"{longer}{i}" if c.startswith("_") else c for i, c in enumerate(docs.columns))), *args, **options)
        return out.toDF(*docs.columns, *out.columns[len(docs.columns) :])

    return run


def text_or_empty(text: str) -> Column:
    """The text column, null counting as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def text_groups(batch: pa.RecordBatch, text: str, size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes."""
    if batch.num_rows == 0:
        return
    ends = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    keep: list[Column],
    text: str,
    make: Callable[[], Callable[[list[str]], list[list]]],
    columns: str,
) -> DataFrame:
    """Add columns computed from each whole text, without a shuffle.

    ``make`` runs once per task and returns a function from a list of texts to
    one list of values per added column; ``columns`` declares those as a DDL
    string. Only ``keep`` stays of the other columns.
    """
    source = docs.select(*keep, text_or_empty(text).alias("_text"))
    kept = source.drop("_text").schema
    added = docs.sparkSession.createDataFrame([], columns).schema
    names = [f.name for f in kept] + [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        types = [to_arrow_type(f.dataType) for f in added]
        for batch in batches:
            for group in text_groups(batch, "_text"):
                values = compute(group.column("_text").to_pylist())
                arrays = [group.column(f.name) for f in kept]
                arrays += [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return source.mapInArrow(run, type(kept)([*kept.fields, *added.fields]))

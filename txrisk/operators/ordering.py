"""Global positions in a sort order, without sending all rows to one task.

Rows are range-partitioned on the sort key and sorted within partitions, so
partition i holds the i-th slice of the order. The frame is checkpointed to
the shared checkpoint folder, which fixes which row sits where even if tasks
are retried; then a table with one count per partition gives each partition
its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import work_dir

_MID = "_mid"
_PART_BITS = 33


def global_position(df: DataFrame, order: list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds ``name``, the 0-based place of each row in ``order`` (which must be total)."""
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    fixed = ranged.sortWithinPartitions(*order).withColumn(_MID, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col(_MID), _PART_BITS)
    counts = fixed.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a single-task running sum is fine.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col(_MID).bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    out = fixed.join(F.broadcast(offsets), part == F.col("_pid")).withColumn(
        name, (F.col("_offset") + local).cast("bigint")
    )
    return out.drop(_MID, "_pid", "_offset").sortWithinPartitions(name)

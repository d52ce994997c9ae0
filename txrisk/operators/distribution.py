"""Running totals over ordered values, and what follows from them: distances, AUC and exact quantiles.

Values are cut into ranges of bounded size. A task orders one range; totals per
range, a small table, carry what lies below it. So no task holds all values of a
group, however large the group is.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import written

#: Rows of a range in the mean, and the most values that a selection reads to the driver.
RANGE_ROWS, READ_ROWS = 200_000, 10_000
_GROUP, _RANGE = "_group", "_range"


def _in_ranges(table: DataFrame, value: str) -> DataFrame:
    """Adds the range of each row's value, all groups sharing the same cuts."""
    ranges = -(-table.count() // RANGE_ROWS)
    if ranges <= 1:
        return table.withColumn(_RANGE, F.lit(0.0))
    cuts = table.approxQuantile(value, [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    edges = [float("-inf"), *sorted(set(cuts) - {float("-inf"), float("inf")}), float("inf")]
    return Bucketizer(splits=edges, inputCol=value, outputCol=_RANGE).transform(table)


def running_totals(table: DataFrame, by: list[str], value: str, sums: list[str]) -> DataFrame:
    """Adds ``<c>_below`` and ``<c>_total`` for each column c of ``sums``.

    ``table`` has one row per group ``by`` and number ``value`` (neither null nor
    NaN) and is read several times. The sums run over the group's rows with a
    smaller value, and over all of the group. Null is a group like any other.
    """
    ranged = _in_ranges(table, value).withColumn(_GROUP, F.struct(F.lit(0).alias("_"), *by))
    before = Window.partitionBy(_GROUP).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(_GROUP)
    ranges = ranged.groupBy(_GROUP, _RANGE).agg(*(F.sum(c).alias(c) for c in sums)).select(
        _GROUP,
        _RANGE,
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in sums),
        *(F.sum(c).over(whole).alias(f"{c}_total") for c in sums),
    )
    inner = Window.partitionBy(_GROUP, _RANGE).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.select("*", *(F.coalesce(F.sum(c).over(inner), F.lit(0)).alias(f"{c}_inside") for c in sums))
    return inside.join(ranges, [_GROUP, _RANGE]).select(
        *table.columns,
        *(column for c in sums for column in ((F.col(f"{c}_before") + F.col(f"{c}_inside")).alias(f"{c}_below"), F.col(f"{c}_total"))),
    )


def _usable(df: DataFrame, value: str) -> DataFrame:
    return df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double"))).withColumn(value, F.col(value).cast("double"))


def share_distance(samples: DataFrame, reference: DataFrame, value: str, groups: list[str], shared: list[str] = ()) -> DataFrame:
    """Per group the Kolmogorov-Smirnov distance between its values and the reference's.

    That is the largest absolute difference, over all x, between the shares of
    values at or below x. ``reference`` serves all groups, or with ``shared``
    columns (never null) those that have the same values there. Null and NaN
    values are left out; a group without any other gets no row, and one without a
    reference a null distance.
    """
    shared = list(shared)
    own = written(_usable(samples, value).groupBy(*shared, *groups, value).agg(F.count("*").alias("n")), "share-samples")
    other = _usable(reference, value).groupBy(*shared, value).agg(F.count("*").alias("m"))
    values = own.select(*shared, value, F.lit(0).cast("bigint").alias("m")).unionByName(other)
    values = written(values.groupBy(*shared, value).agg(F.sum("m").alias("m")), "share-values")
    both = running_totals(own, shared + groups, value, ["n"]).join(running_totals(values, shared, value, ["m"]), [*shared, value])
    # Both shares are steps, so they differ most at a value of the group or right before one.
    share = lambda count, total: F.try_divide(F.col(count), F.col(total))
    before = F.abs(share("n_below", "n_total") - share("m_below", "m_total"))
    here = F.abs((F.col("n_below") + F.col("n")) / F.col("n_total") - F.try_divide(F.col("m_below") + F.col("m"), F.col("m_total")))
    return both.groupBy(*shared, *groups).agg(F.max(F.greatest(before, here)).alias("distance"))


def auc_by_group(scored: DataFrame, groups: list[str], label: str, score: str) -> DataFrame:
    """Per group the exact area under the ROC curve, ties counting half; null when a class is absent."""
    counts = F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    table = written(_usable(scored, score).groupBy(*groups, score).agg(*counts), "auc-scores")
    wins = F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0))
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    return running_totals(table, groups, score, ["neg"]).groupBy(*groups).agg(F.try_divide(wins, pairs).alias("auc"))


def kth_smallest(df: DataFrame, column: str, k: int):
    """The value at place ``k`` (from 1) of a numeric column in ascending order, nulls left out.

    Each pass brackets the place by approximate quantiles and counts exactly what
    lies below, on and between them, so a few passes leave little to read.
    """
    rest = df.select(column).where(F.col(column).isNotNull())
    at = F.col(column).cast("double")
    n, low, high = rest.count(), 0.0, 1.0
    if not 1 <= k <= n:
        raise ValueError(f"there is no place {k} among {n} values")
    while n > READ_ROWS and low < high:
        share, error = k / n, 0.001
        low, high = rest.approxQuantile(column, [max(0.0, share - 2 * error), min(1.0, share + 2 * error)], error)
        parts = [at < low, at == low, (at > low) & (at < high), (at == high) & (at > low), at > high]
        counts = rest.agg(*(F.count_if(p).alias(str(i)) for i, p in enumerate(parts))).first()
        i = 0
        while k > counts[i]:
            k -= counts[i]
            i += 1
        rest, n = rest.where(parts[i]), counts[i]
        low, high = (0.0, 0.0) if i in (1, 3) else (0.0, 1.0)
    # What is left is few rows, or the few different whole numbers that round to one double.
    for value, count in sorted(tuple(r) for r in rest.groupBy(column).count().collect()):
        if k <= count:
            return value
        k -= count

"""Each account's activity as of one hour, from which its next transaction's features follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.temporal import EXACT_TYPE
from txrisk.spec import DEFAULT_SPEC, FeatureSpec


def account_snapshot(tx: DataFrame, as_of_step: int, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per account with a transaction up to ``as_of_step``; later ones are ignored.

    Counts, sums and the maximum cover the non-null amounts of the trailing short
    and long width. One aggregation, combined before the shuffle, so an account
    with very many transactions costs no more than its rows. Sums run in decimal
    where amounts fit, and so do not depend on partitioning.
    """
    short, long = spec.short_hours, spec.long_hours
    amount = F.col(spec.amount)
    exact = amount.try_cast(EXACT_TYPE)
    within = lambda hours, value: F.when(F.col(spec.step) > as_of_step - hours, value)

    def total(hours: int) -> Column:
        small = F.sum(within(hours, exact)).cast("double")
        large = F.sum(within(hours, F.when(exact.isNull(), amount.cast("double"))))
        return F.coalesce(small + large, small, large)

    return tx.where(F.col(spec.step) <= as_of_step).groupBy(spec.account).agg(
        F.count(within(short, amount)).alias(f"count_{short}h"),
        total(short).alias(f"sum_{short}h"),
        F.max(within(short, amount)).alias(f"max_{short}h"),
        F.count(within(long, amount)).alias(f"count_{long}h"),
        total(long).alias(f"sum_{long}h"),
        (F.lit(as_of_step) - F.max(spec.step)).cast("double").alias("hours_since_last_tx"),
        F.count(F.lit(1)).alias("tx_count_so_far"),
    )

"""Trailing-window account features, exact and safe under hot accounts.

Each account's rows are ordered by ``(step, *order)``. The h-hour frame of row
i holds the account's rows j with ``step_j > step_i - h`` that come at or before
i. That is neither SQL's ROWS nor its RANGE frame: it ends at the current row,
not at the last peer of the current step.

Rows are cut into *blocks* ``(account, step, *order[:-1], order[-1] >>
block_bits)``, the account held as a NULL flag and a value so that every key
joins by plain equality. A block never holds more than ``2 ** block_bits``
ordering values, so the work grows with the rows, whatever an account's size.

  1. ``blocks``: one narrow row per block with its row count and the count,
     sum and max of its non-null amounts (partially aggregated before the
     shuffle).
  2. Over the blocks of an account, ordered by step, RANGE frames give totals
     of the previous ``h - 1`` steps, all earlier rows and the previous active
     step. Over the blocks of one step, a ROWS frame gives the earlier blocks'
     totals. Both windows share one exchange, since hashing by account also
     clusters by (account, step).
  3. Rows take running totals inside their block (one wide shuffle) and join
     their block's context on the block key, which their partitioning
     already satisfies, so the wide side is not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.scalars import amount_log, is_returning
from txrisk.spec import DEFAULT_SPEC, FeatureSpec

_BLOCK = "_blk"
_EXACT, _LARGE = "_amt_exact", "_amt_large"
# The account as two never-null columns, so keys join by plain equality and
# a NULL account is still one account.
_ANULL, _AVAL = "_acct_null", "_acct"
_PERIOD, _HALO = "_period", "_halo"
# Sums run in decimal, which is exact and so independent of the order rows
# meet in; the amounts that do not fit, from 1e18 on, are summed apart as doubles.
EXACT_TYPE = "decimal(28,10)"


def _add(a: Column, b: Column) -> Column:
    """a + b where a NULL side counts as absent, NULL when both are."""
    return F.coalesce(a + b, a, b)


def _widths(spec: FeatureSpec) -> tuple[int, ...]:
    return tuple(sorted({spec.short_hours, spec.long_hours}))


def _account_keys(df: DataFrame, acct: str) -> DataFrame:
    return df.withColumn(_ANULL, F.col(acct).isNull()).withColumn(_AVAL, F.coalesce(F.col(acct), F.lit("")))


def _frame_columns(spec: FeatureSpec, by_step) -> list[Column]:
    cols = []
    for h in _widths(spec):
        if h >= 2:
            frame = by_step.rangeBetween(-(h - 1), -1)
            cols += [
                F.coalesce(F.sum("_b_cnt").over(frame), F.lit(0)).alias(f"_p_cnt_{h}"),
                F.sum("_b_sum").over(frame).alias(f"_p_sum_{h}"),
                F.sum("_b_large").over(frame).alias(f"_p_large_{h}"),
                F.max("_b_max").over(frame).alias(f"_p_max_{h}"),
            ]
        else:
            cols += [
                F.lit(0).cast("bigint").alias(f"_p_cnt_{h}"),
                F.lit(None).cast(EXACT_TYPE).alias(f"_p_sum_{h}"),
                F.lit(None).cast("double").alias(f"_p_large_{h}"),
                F.lit(None).cast("double").alias(f"_p_max_{h}"),
            ]
    return cols


def _blocks(rows: DataFrame, spec: FeatureSpec, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_b_rows"),
        F.count(spec.amount).alias("_b_cnt"),
        F.sum(_EXACT).alias("_b_sum"),
        F.sum(_LARGE).alias("_b_large"),
        F.max(spec.amount).alias("_b_max"),
    )


def block_context(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per block: totals of earlier steps within each width, of all earlier rows, and of
    earlier blocks of its step.

    By default one window runs over all blocks of an account, ordered by
    step; both of its frames share one exchange. An account's blocks number
    at most its active steps times the blocks per step, which stays small
    over months. For ledgers spanning years, ``spec.period_steps`` also cuts
    time into periods (see ``_period_context``).
    """
    if spec.period_steps:
        return _period_context(rows, spec)
    step = spec.step
    coarse = list(spec.order[:-1]) + [_BLOCK]
    acct = [_ANULL, _AVAL]
    keys = [*acct, step] + coarse
    blocks = _blocks(rows, spec, keys)
    by_step = Window.partitionBy(*acct).orderBy(step)
    before = by_step.rangeBetween(Window.unboundedPreceding, -1)
    in_step = Window.partitionBy(*acct, step).orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
    cols = [
        *keys,
        "_b_rows",
        F.coalesce(F.sum("_b_rows").over(before), F.lit(0)).alias("_p_rows"),
        F.max(step).over(before).alias("_p_step"),
        F.coalesce(F.sum("_b_rows").over(in_step), F.lit(0)).alias("_q_rows"),
        F.coalesce(F.sum("_b_cnt").over(in_step), F.lit(0)).alias("_q_cnt"),
        F.sum("_b_sum").over(in_step).alias("_q_sum"),
        F.sum("_b_large").over(in_step).alias("_q_large"),
        F.max("_b_max").over(in_step).alias("_q_max"),
        *_frame_columns(spec, by_step),
    ]
    return blocks.select(*cols)


def _period_context(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``block_context`` with time cut into periods of ``spec.period_steps`` steps.

    No task then holds an account's whole history, at the price of three
    more narrow shuffles. Per (account, period), one row of
    totals gives each period the rows and the last active step before it.
    Frame totals are windowed per (account, period); each block is also
    copied, as a halo, into the next period when a frame of that period can
    reach it, and halo copies count only inside frames.
    """
    step = spec.step
    coarse = list(spec.order[:-1]) + [_BLOCK]
    acct = [_ANULL, _AVAL]
    keys = [*acct, step] + coarse
    widths = [h for h in _widths(spec) if h >= 2]
    reach = max(widths, default=1) - 1
    period_len = spec.period_steps
    if period_len < reach:
        raise ValueError("period_steps must be at least the widest frame minus one")
    blocks = _blocks(rows, spec, keys).withColumn(_PERIOD, F.floor(F.col(step) / F.lit(period_len)))

    # One row per (account, period): rows and last step of all earlier periods.
    periods = blocks.groupBy(*acct, _PERIOD).agg(F.sum("_b_rows").alias("_t_rows"), F.max(step).alias("_t_step"))
    earlier = Window.partitionBy(*acct).orderBy(_PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    offsets = periods.select(
        *acct,
        _PERIOD,
        F.coalesce(F.sum("_t_rows").over(earlier), F.lit(0)).alias("_o_rows"),
        F.max("_t_step").over(earlier).alias("_o_step"),
    )

    own = blocks.withColumn(_HALO, F.lit(False))
    halo = blocks.filter(F.col(step) >= (F.col(_PERIOD) + 1) * period_len - reach).select(
        *[F.col(c) for c in blocks.columns if c != _PERIOD],
        (F.col(_PERIOD) + 1).alias(_PERIOD),
        F.lit(True).alias(_HALO),
    )
    both = own.unionByName(halo)
    by_step = Window.partitionBy(*acct, _PERIOD).orderBy(step)
    before = by_step.rangeBetween(Window.unboundedPreceding, -1)
    mine = ~F.col(_HALO)
    cols = [
        *keys,
        _PERIOD,
        _HALO,
        "_b_rows",
        "_b_cnt",
        "_b_sum",
        "_b_large",
        "_b_max",
        F.coalesce(F.sum(F.when(mine, F.col("_b_rows"))).over(before), F.lit(0)).alias("_w_rows"),
        F.max(F.when(mine, F.col(step))).over(before).alias("_w_step"),
        *_frame_columns(spec, by_step),
    ]
    framed = both.select(*cols).filter(mine)

    in_step = Window.partitionBy(*acct, _PERIOD, step).orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
    with_step = framed.select(
        *[c for c in framed.columns if c not in ("_b_cnt", "_b_sum", "_b_large", "_b_max", _HALO)],
        F.coalesce(F.sum("_b_rows").over(in_step), F.lit(0)).alias("_q_rows"),
        F.coalesce(F.sum("_b_cnt").over(in_step), F.lit(0)).alias("_q_cnt"),
        F.sum("_b_sum").over(in_step).alias("_q_sum"),
        F.sum("_b_large").over(in_step).alias("_q_large"),
        F.max("_b_max").over(in_step).alias("_q_max"),
    )
    j = with_step.join(offsets, [*acct, _PERIOD], "inner")
    return j.select(
        *keys,
        "_b_rows",
        (F.col("_w_rows") + F.col("_o_rows")).alias("_p_rows"),
        F.coalesce(F.col("_w_step"), F.col("_o_step")).alias("_p_step"),
        "_q_rows",
        "_q_cnt",
        "_q_sum",
        "_q_large",
        "_q_max",
        *[c for h in _widths(spec) for c in (f"_p_cnt_{h}", f"_p_sum_{h}", f"_p_large_{h}", f"_p_max_{h}")],
    )


def account_history(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per account: rows and the last step of ``df``, to stand in for history before a cut."""
    return _account_keys(df, spec.account).groupBy(_ANULL, _AVAL).agg(
        F.count(F.lit(1)).alias("_h_rows"), F.max(spec.step).alias("_h_step")
    )


def trailing_features(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, history: DataFrame | None = None) -> DataFrame:
    """All input rows and columns plus the trailing-window, recency and history features.

    Adds ``amount_log``, ``tx_count_{s}h``, ``tx_count_{l}h``, ``tx_avg_amt_{s}h``,
    ``tx_sum_amt_{l}h``, ``tx_max_amt_{s}h``, ``hours_since_last_tx``,
    ``tx_count_so_far`` and ``is_returning_user`` (s and l being the short
    and long widths). The amount column should already have NaN as NULL.

    ``history``, from ``account_history`` over the rows before the earliest
    step of ``df``, supplies prior counts and recency for accounts whose earlier
    rows are not in ``df``.
    """
    step, amt = spec.step, spec.amount
    order = list(spec.order)
    coarse = order[:-1] + [_BLOCK]
    keys = [_ANULL, _AVAL, step] + coarse
    base_cols = df.columns
    # The account travels as its key pair only and is rebuilt after the join.
    rows = _account_keys(df, spec.account).drop(spec.account)
    carried = [c for c in base_cols if c != spec.account]
    rows = rows.withColumn(_BLOCK, F.shiftright(F.col(order[-1]).cast("bigint"), spec.block_bits))
    rows = rows.withColumn(_EXACT, F.col(amt).try_cast(EXACT_TYPE))
    rows = rows.withColumn(_LARGE, F.when(F.col(_EXACT).isNull(), F.col(amt).cast("double")))

    ctx = block_context(rows, spec)
    if history is not None:
        # One row per account, joined to the narrow block context (already clustered by account).
        ctx = ctx.join(history, [_ANULL, _AVAL], "left").select(
            *[c for c in ctx.columns if c not in ("_p_rows", "_p_step")],
            (F.col("_p_rows") + F.coalesce(F.col("_h_rows"), F.lit(0))).alias("_p_rows"),
            F.coalesce(F.col("_p_step"), F.col("_h_step")).alias("_p_step"),
        )

    running = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = Window.partitionBy(*keys).orderBy(*order)
    inner = rows.select(
        *carried,
        *[k for k in keys if k not in carried],
        F.count(amt).over(running).alias("_r_cnt"),
        F.sum(_EXACT).over(running).alias("_r_sum"),
        F.sum(_LARGE).over(running).alias("_r_large"),
        F.max(amt).over(running).alias("_r_max"),
        F.row_number().over(ranked).alias("_r_n"),
    )
    joined = inner.join(ctx, on=keys, how="inner")

    s, l = spec.short_hours, spec.long_hours

    def count_h(h: int) -> Column:
        return F.col(f"_p_cnt_{h}") + F.col("_q_cnt") + F.col("_r_cnt")

    def sum_h(h: int) -> Column:
        exact = _add(_add(F.col(f"_p_sum_{h}"), F.col("_q_sum")), F.col("_r_sum")).cast("double")
        return _add(exact, _add(_add(F.col(f"_p_large_{h}"), F.col("_q_large")), F.col("_r_large")))

    def max_h(h: int) -> Column:
        return F.greatest(F.col(f"_p_max_{h}"), F.col("_q_max"), F.col("_r_max"))

    so_far = (F.col("_p_rows") + F.col("_q_rows") + F.col("_r_n") - 1).cast("int")
    since = (
        F.when(so_far == 0, F.lit(-1.0))
        .when((F.col("_q_rows") > 0) | (F.col("_r_n") > 1), F.lit(0.0))
        .otherwise((F.col(step) - F.col("_p_step")).cast("double"))
    )
    short_count = count_h(s)
    account = F.when(~F.col(_ANULL), F.col(_AVAL)).alias(spec.account)
    return joined.select(
        *[account if c == spec.account else F.col(c) for c in base_cols],
        amount_log(F.col(amt)).alias("amount_log"),
        short_count.alias(f"tx_count_{s}h"),
        count_h(l).alias(f"tx_count_{l}h"),
        F.when(short_count > 0, sum_h(s) / short_count.cast("double")).alias(f"tx_avg_amt_{s}h"),
        sum_h(l).alias(f"tx_sum_amt_{l}h"),
        max_h(s).alias(f"tx_max_amt_{s}h"),
        since.alias("hours_since_last_tx"),
        so_far.alias("tx_count_so_far"),
        is_returning(so_far).alias("is_returning_user"),
    )


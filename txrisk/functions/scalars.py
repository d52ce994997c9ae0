"""Scalar column functions: log amount, durations, number parsing, stand-in scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: optional sign and digits.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def amount_log(amount: Column) -> Column:
    """ln(1 + amount); NULL when the amount is NULL or at most -1."""
    return F.log1p(amount)


def to_interval(step: Column) -> Column:
    """A whole number of hours as a day-time interval."""
    return F.make_dt_interval(F.lit(0), step.cast("int"))


def to_hours(interval: Column) -> Column:
    """A day-time interval back to whole hours."""
    return F.floor(interval.cast("interval second").cast("bigint") / F.lit(3600)).cast("bigint")


def is_returning(prior_count: Column) -> Column:
    """1 when the account has an earlier row, else 0."""
    return (prior_count > 0).cast("int")


def stand_in_probability(amount: Column) -> Column:
    """A model-free probability from the amount: (min(max(floor(a), 0), 298) + 1) / 300.

    A NULL or NaN amount counts as 0, so the value lies in [1/300, 299/300].
    """
    a = F.coalesce(F.nanvl(amount, F.lit(None).cast("double")), F.lit(0.0))
    return (F.least(F.greatest(F.floor(a), F.lit(0)), F.lit(298)) + 1) / F.lit(300.0)

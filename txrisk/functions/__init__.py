"""Column expressions shared by the jobs; all are built-in Spark functions."""

from txrisk.functions.scalars import (
    amount_log,
    is_returning,
    stand_in_probability,
    to_hours,
    to_interval,
)

__all__ = [
    "amount_log",
    "is_returning",
    "stand_in_probability",
    "to_hours",
    "to_interval",
]

"""The feature contract: names, order, widths and training types."""

from __future__ import annotations

from dataclasses import dataclass, field

# The model input, in contract order: one categorical column, then ten numerics.
FEATURES = (
    "type",
    "amount",
    "amount_log",
    "tx_count_2h",
    "tx_count_6h",
    "tx_avg_amt_2h",
    "tx_sum_amt_6h",
    "tx_max_amt_2h",
    "hours_since_last_tx",
    "tx_count_so_far",
    "is_returning_user",
)
NUMERIC_FEATURES = FEATURES[1:]

# Narrow type each feature was trained with.
TRAINING_TYPES = {
    "type": "category",
    "amount": "float32",
    "amount_log": "float32",
    "tx_count_2h": "int16",
    "tx_count_6h": "int16",
    "tx_avg_amt_2h": "float32",
    "tx_sum_amt_6h": "float32",
    "tx_max_amt_2h": "float32",
    "hours_since_last_tx": "float32",
    "tx_count_so_far": "int32",
    "is_returning_user": "int8",
}

# Spark SQL type for each narrow training type.
NARROW_SQL_TYPES = {
    "float32": "float",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float64": "double",
}


@dataclass(frozen=True)
class FeatureSpec:
    """Column names and window widths of the temporal feature job.

    ``order`` lists the columns that order an account's rows after ``step``;
    its last column must be integral, since rows are grouped into blocks of
    ``2 ** block_bits`` consecutive values of it. With ``period_steps`` set,
    account history is also summed per period of that many steps, which
    bounds the work of one task on ledgers spanning years.
    """

    account: str = "nameOrig"
    step: str = "step"
    order: tuple[str, ...] = ("tx_id",)
    amount: str = "amount"
    label: str = "isFraud"
    category: str = "type"
    short_hours: int = 2
    long_hours: int = 6
    block_bits: int = 20
    period_steps: int | None = None
    features: tuple[str, ...] = FEATURES
    training_types: dict = field(default_factory=lambda: dict(TRAINING_TYPES))

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if f != self.category)


DEFAULT_SPEC = FeatureSpec()

"""The scoring input contract, read from its table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from txrisk.sources.tables import read_table

# A contract lists model inputs; more rows than this is not a contract.
MAX_CONTRACT_ROWS = 1_000


@dataclass(frozen=True)
class Contract:
    features: tuple[str, ...]
    kinds: dict
    training_types: dict
    allowed: dict
    version: str

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if self.kinds[f] == "numeric")

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if self.kinds[f] == "categorical")


def load_contract(spark: SparkSession, root: str) -> Contract:
    """Features in position order with their kinds, narrow types and allowed values."""
    rows = read_table(spark, root, "feature_contract").limit(MAX_CONTRACT_ROWS + 1).collect()
    if len(rows) > MAX_CONTRACT_ROWS:
        raise ValueError("feature_contract is too large to be a feature contract")
    rows = sorted(rows, key=lambda r: r["position"])
    versions = {r["contract_version"] for r in rows}
    if len(versions) != 1:
        raise ValueError(f"feature_contract mixes versions: {sorted(versions)}")
    return Contract(
        features=tuple(r["feature"] for r in rows),
        kinds={r["feature"]: r["kind"] for r in rows},
        training_types={r["feature"]: r["training_type"] for r in rows},
        allowed={r["feature"]: tuple(r["allowed_values"]) for r in rows if r["allowed_values"] is not None},
        version=versions.pop(),
    )

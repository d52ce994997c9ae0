"""Transaction-risk analytics on Spark.

Per-account activity, recency and history features from transaction ledgers,
a fixed feature contract, exact stratified splits, class-weighted tree
ensembles, evaluation, and batch and streaming scoring of request bodies.
Every job is a DataFrame plan; only model fitting and a few small statistics
are eager.
"""

from txrisk.spec import FEATURES, NUMERIC_FEATURES, FeatureSpec

__all__ = ["FEATURES", "NUMERIC_FEATURES", "FeatureSpec"]

"""Groups of accounts that transactions connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import written


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node above another has only that one below it, and that one none."""
    role = lambda node, up, down: F.struct(F.col(node).alias("node"), F.lit(up).alias("up"), F.lit(down).alias("down"))
    roles = pairs.select(F.inline(F.array(role("high", 1, 0), role("low", 0, 1))))
    roles = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up + down > 1 AND up > 0").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that a chain of links reaches, for links ``a`` and ``b``.

    Every pass hangs nodes from the smallest neighbour known so far, first those
    above a node, then those below, until each group is one star. Passes grow with the
    logarithm of a group's size. Only pairs and one minimum per node are shuffled, so
    a node with very many links is never gathered in one row or task. Neither
    column may be null; a node linked only to itself is its own root.
    """
    pairs = written(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    nodes = pairs.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    pairs = pairs.where("high != low")
    while not _all_stars(pairs):
        least = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        moved = pairs.join(least, F.col("low") == F.col("node"), "left").select("high", F.coalesce("least", "low").alias("low"))
        pairs = written(moved.distinct(), "links")
        least = pairs.groupBy("high").agg(F.min("low").alias("least"))
        ends = F.explode(F.array("high", "low")).alias("high")
        pairs = written(pairs.join(least, "high").select(ends, F.col("least").alias("low")).where("high != low").distinct(), "links")
    return nodes.join(pairs, F.col("node") == F.col("high"), "left").select("node", F.coalesce("low", "node").alias("root"))


def transaction_rings(tx: DataFrame) -> DataFrame:
    """One row per account of ``tx``: its ring, named by its first account, and the ring's totals.

    ``tx`` has ``nameOrig``, ``nameDest``, ``amount`` and ``step``, and is read twice.
    """
    members = written(connected(tx.select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b"))), "ring-members")
    members = members.select(F.col("node").alias("account"), F.col("root").alias("ring"))
    sizes = members.groupBy("ring").agg(F.count("*").alias("accounts"))
    totals = tx.join(members, F.col("nameOrig") == F.col("account")).groupBy("ring").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("amount"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    rings = sizes.join(totals, "ring")
    return members.join(rings, "ring").select("account", "ring", "accounts", "transactions", "amount", "first_step", "last_step")

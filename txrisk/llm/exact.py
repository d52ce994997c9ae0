"""Exact deduplication with frequent digests split from the rest.

Texts that occur very often would send all their rows to one task. A
Misra-Gries summary of each partition finds every digest above a share of all
rows; their winners are computed with partial aggregation and broadcast (their
number is bounded by the share), so those rows never shuffle. All other digests
shuffle normally, in groups of less than that share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.frames import saved, text_or_empty

#: A digest above this share of all rows is handled by broadcast.
FREQUENT_SHARE = 1 / 1000
#: Counters of a summary, as a multiple of 1 / share; the undercount is at most rows / counters.
COUNTERS_PER_SHARE = 4

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def misra_gries(values: Iterator[list], counters: int) -> dict:
    """Counts that are at most 1 / (counters + 1) of all values too low, for at most ``counters`` of them."""
    counts: Counter = Counter()
    for chunk in values:
        counts.update(chunk)
        if len(counts) > counters:
            cut = sorted(counts.values(), reverse=True)[counters]
            counts = Counter({v: n - cut for v, n in counts.items() if n > cut})
    return counts


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Every value of a binary column with at least ``share`` of all rows.

    Some slightly rarer values may be among them, but never more than
    4 / (3 * share) values in all.
    """
    total = df.count()
    counters = round(COUNTERS_PER_SHARE / share)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = misra_gries((b.column(0).to_pylist() for b in batches), counters)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["value", "n"])

    least = total * share - total / (counters + 1)
    summaries = df.select(column).mapInArrow(summarise, "value binary, n bigint")
    return summaries.groupBy("value").agg(F.sum("n").alias("n")).where(F.col("n") >= max(2.0, least)).select("value")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per input row with its group of texts equal up to white space.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``digest``
    (SHA-256 of the text without white space). Of equal texts the one with the
    most characters stays, then the smallest id (null last); of fully equal rows
    exactly one is kept. Null counts as the empty text. Other columns are ignored.
    """
    text = text_or_empty(text_col)
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.char_length(text).alias("chars"),
            F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "exact-digests",
    )
    rank = F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"), "id", "row")
    frequent = F.broadcast(frequent_values(rows, "digest", share).withColumnRenamed("value", "digest"))
    winners = saved(
        rows.join(frequent, "digest").groupBy("digest").agg(F.min(rank).alias("best"), F.count("*").alias("group_size")),
        "exact-winners",
    )
    marked = rows.join(F.broadcast(winners), "digest", "left")
    by_broadcast = marked.where("best IS NOT NULL").select(
        "id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest"
    )
    group = Window.partitionBy("digest").orderBy(F.desc("chars"), F.asc_nulls_last("id"), "row")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_shuffle = marked.where("best IS NULL").select(
        "id",
        F.first("id").over(whole).alias("keep_id"),
        F.count("*").over(whole).alias("group_size"),
        (F.row_number().over(group) == 1).alias("kept"),
        "digest",
    )
    return by_broadcast.unionByName(by_shuffle).withColumnRenamed("id", id_col)


def exact_groups_digest(docs: DataFrame) -> DataFrame:
    """Groups of equal documents, the digest in lowercase hexadecimal."""
    return exact_groups(docs).withColumn("digest", F.lower(F.hex("digest"))).withColumnRenamed("digest", "text_sha256")

"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at most two bits apart are linked. A fingerprint is embedded as the
bit counts of its 32 segments of two bits; the Manhattan distance of two embeddings
is never above the number of differing bits. So linked fingerprints share a cell of
the grid that is at most one step from both, and only those that meet in a cell are
compared. The comparison is exact and lists no pairs: two fingerprints differ in at
most two bits exactly when both are within one bit of some value of a shared cell, so
linking each to the smallest one around every such value gives the same components.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.components import connected_components
from txrisk.llm.frames import map_texts, same_columns, saved, text_or_empty

#: The lower bit of every segment.
LOWER = 0x5555555555555555
#: Hashes whose bits are counted at a time.
CHUNK = 1 << 15


def fingerprint(text: str, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the text's word shingles, 0 without words.

    Words are split at ASCII white space with A-Z in lower case; every shingle
    counts as often as it occurs; a bit is set when it is in over half the hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    stops = np.cumsum(sizes)
    starts = stops - sizes
    n = max(1, len(words) - shingle + 1)
    ends = stops[min(shingle, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends.tolist(), strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        part = hashes[at : at + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > n, bitorder="little")
    return int(bits.view("<i8")[0])


def _within_one_bit(value: Column) -> Column:
    """The value and the 64 that differ from it in one bit."""
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    return F.transform(flips, value.bitwiseXOR)


def _cell(value: Column) -> Column:
    """The bit counts of the value's segments, each in the segment's own two bits."""
    low, high = value.bitwiseAND(F.lit(LOWER)), F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(LOWER))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def fingerprint_components(prints: DataFrame) -> DataFrame:
    """(node, component) for the distinct long values of ``fp`` that have another within two bits."""
    around = _within_one_bit(F.col("fp"))
    cells = prints.select("fp", F.explode(F.array_distinct(F.transform(around, _cell))).alias("cell"))
    shared = cells.groupBy("cell").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high").select("cell")
    # Written first, so that the join knows how few they are.
    shared = saved(shared, "simhash-cells")
    meeting = cells.join(shared, "cell", "left_semi")
    # A cell holds at most two of the values around a fingerprint.
    inside = F.filter(around, lambda value: _cell(value) == F.col("cell"))
    between = saved(meeting.select("fp", F.explode(inside).alias("between")), "simhash-between")
    lowest = between.groupBy("between").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high")
    return connected_components(between.join(lowest, "between").select(F.col("fp").alias("a"), F.col("low").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Fingerprint and component of every row: ``id_col``, ``fp`` (long), ``component_id``.

    The component id is the smallest id reachable over links of at most two
    differing bits (null ids are passed over unless a component has no other).
    Null and wordless texts have fingerprint 0, linked like any other; repeated
    rows are returned each; other columns are ignored.
    """

    def make():
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]

    rows = saved(map_texts(docs, [F.col(id_col).alias("id")], text_col, make, "fp bigint"), "simhash-prints")
    prints = saved(rows.groupBy("fp").agg(F.min("id").alias("least")), "simhash-distinct")
    linked = saved(fingerprint_components(prints).withColumnRenamed("node", "fp"), "simhash-components")
    groups = prints.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = groups.join(least, "component").select("fp", "component_id")
    return rows.join(labels, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def near_duplicates_digest(docs: DataFrame) -> DataFrame:
    """Near-duplicate components with fingerprints in sixteen hexadecimal digits."""
    found = near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


@same_columns
def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each component the row with the smallest id stays.

    Rows are told apart by id and text, so different texts that share an id, or
    have none, count as documents of their own; null ids come last. Of fully
    repeated rows one is kept.
    """
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64(text_or_empty("text")).alias("text"))
    rows = docs.withColumn("_row", own)
    keep = near_duplicates(rows, "_row").where("_row = component_id").select("_row").distinct()
    return rows.join(keep, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)

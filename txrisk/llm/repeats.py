"""Removing long byte strings that stand more than once in a corpus.

Sorted suffixes bring equal strings together. Only suffixes at anchors are
sorted: positions chosen by the bytes around them, so that every string of the
given length holds one and equal strings hold it at the same place. Tasks sort
the suffixes of their own texts into runs, exchange them front-coded (each as the
length of the prefix it shares with the one before, and the rest), and merge them
with loser trees that start every comparison behind the prefix known to be equal.

Suffixes are dealt out by the hash of the bytes behind their anchor, the seed. Where
very many share one, as in a licence that a third of all texts hold, Spark counts the
strings around them instead, so that no task has to hold them all.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.frames import map_texts, saved, text_groups, text_or_empty

LENGTH = 400
#: Bytes of a run's texts, and of text whose suffixes meet in one merge.
RUN_BYTES, PART_BYTES = 4 << 20, 8 << 20
ORDER_BITS = 30
#: Most suffixes of one seed that meet in a merge, and rows of strings to be counted that a task holds at a time.
MOST_TOGETHER, WINDOW_ROWS = 4000, 100_000


def anchors(data: bytes, length: int) -> list[tuple[int, int, int]]:
    """(anchor, first window, last window) for all windows of ``length`` bytes.

    A window's anchor is the leftmost position in its first half where a hash of
    the next eight bytes is smallest.
    """
    half = length // 2
    last = len(data) - length
    if last < 0:
        return []
    grams = np.ndarray((last + half,), "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    least = (grams >> np.uint64(64 - ORDER_BITS) << np.uint64(64 - ORDER_BITS)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= half:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < half:
        least = np.minimum(least[: last + 1], least[half - width : half - width + last + 1])
    at = (least & np.uint64((1 << 64 - ORDER_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return list(zip(at[first].tolist(), first.tolist(), np.append(first[1:] - 1, last).tolist(), strict=True))


def seed(data: bytes, anchor: int, length: int) -> int:
    """Signed hash of the bytes that every window of an anchor holds behind it."""
    value = xxhash.xxh64_intdigest(data[anchor : anchor + length // 2])
    return value - (1 << 64) if value >> 63 else value


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix, the first ``start`` bytes being known to be equal."""
    end = min(len(a), len(b))
    while start < end and a[start : start + 32] == b[start : start + 32]:
        start += 32
    start = min(start, end)
    while start < end and a[start] == b[start]:
        start += 1
    return start


def front_code(entries: list[tuple]) -> list[tuple]:
    """Replace each sorted entry's string by (shared prefix length, rest)."""
    out, before = [], b""
    for text, *rest in entries:
        shared = common_prefix(before, text)
        out.append((shared, text[shared:], *rest))
        before = text
    return out


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge front-coded runs by a loser tree; yields (prefix shared with the last, string, payload...).

    Every waiting string keeps the length of its common prefix with the last one
    returned. The longer prefix wins without looking at a byte; equal ones are
    compared from there on.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    places, texts = [0] * size, [b""] * size
    losers: list[tuple[int, int]] = [(-1, 0)] * size

    def advance(run: int) -> int:
        """Step to the run's next string and return its known prefix; -1 at the end."""
        if run >= len(runs) or places[run] >= len(runs[run]):
            return -1
        shared, rest = runs[run][places[run]][:2]
        texts[run] = texts[run][:shared] + rest
        return shared

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """(winner, loser) of two (run, known prefix)."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[1] < 0:
            return a, b
        x, y = texts[a[0]], texts[b[0]]
        shared = common_prefix(x, y, a[1])
        if x[shared : shared + 1] <= y[shared : shared + 1]:
            return a, (b[0], shared)
        return b, (a[0], shared)

    level = [(run, advance(run)) for run in range(size)]
    node = size
    while len(level) > 1:
        node //= 2
        played = [play(level[2 * i], level[2 * i + 1]) for i in range(node)]
        losers[node : 2 * node] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    winner = level[0]
    while winner[1] >= 0:
        run = winner[0]
        yield winner[1], texts[run], *runs[run][places[run]][2:]
        places[run] += 1
        winner = (run, advance(run))
        node = (size + run) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(group: list[tuple], length: int) -> Iterator[tuple]:
    """(owner, first byte, end) of covered bytes, for suffixes that share an anchor's seed.

    Each entry is (suffix, bytes before it, owner, anchor, first and last window).
    Windows are compared by a 64-bit hash of all their bytes, per distance from the anchor.
    """
    same = Counter((e[0], e[1]) for e in group)
    by_distance: dict[int, Counter] = {}
    for text, left in same:
        whole = left + text
        for at in range(len(whole) - length + 1):
            by_distance.setdefault(len(left) - at, Counter())[hash(whole[at : at + length])] += 1
    for text, left, owner, _, first, last in group:
        if same[text, left] > 1:
            yield owner, first, last + length
            continue
        whole = left + text
        open_ = None
        for at in range(last - first + 2):
            hit = at <= last - first and by_distance[len(left) - at][hash(whole[at : at + length])] > 1
            if hit and open_ is None:
                open_ = first + at
            if not hit and open_ is not None:
                yield owner, open_, first + at - 1 + length
                open_ = None


def _runs(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """Front-coded sorted runs of the candidate suffixes, one row per run and part of the seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch, "text", RUN_BYTES):
                dealt: dict[int, list[tuple]] = {}
                for row in group.to_pylist():
                    data, seeds = row["text"].encode(), set(row["seeds"])
                    for at, first, last in anchors(data, length):
                        if (own := seed(data, at, length)) in seeds:
                            dealt.setdefault(own % parts, []).append((data[at : last + length], data[first:at], row["digest"], at, first, last))
                for part, entries in dealt.items():
                    coded = pickle.dumps(front_code(sorted(entries)))
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([coded], pa.binary())], names=["part", "run"])

    return texts.where(F.size("seeds") > 0).mapInArrow(run, "part int, run binary")


def _crowded_windows(texts: DataFrame, length: int) -> DataFrame:
    """Owner, seed, hash and first byte of every window whose anchor has a crowded seed."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        digests, seeds, hashes, firsts = zip(*rows, strict=True)
        hashes = np.array(hashes, np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(seeds, pa.int64()), pa.array(hashes), pa.array(firsts, pa.int64())], names=["digest", "seed", "window", "first"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for group in text_groups(batch, "text", RUN_BYTES):
                for row in group.to_pylist():
                    data, seeds = row["text"].encode(), set(row["crowded"])
                    for at, first, last in anchors(data, length):
                        if (own := seed(data, at, length)) in seeds:
                            rows += [(row["digest"], own, xxhash.xxh3_64_intdigest(data[i : i + length]), i) for i in range(first, last + 1)]
                            if len(rows) >= WINDOW_ROWS:
                                yield table(rows)
                                rows = []
        if rows:
            yield table(rows)

    return texts.where(F.size("crowded") > 0).mapInArrow(run, "digest binary, seed bigint, window bigint, first bigint")


def repeated_ranges(docs: DataFrame, scanned: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The distinct texts that may hold repeats, and (digest, first, end) of their covered bytes."""
    seeds = scanned.dropDuplicates(["digest"]).select("digest", F.explode("seeds").alias("seed"))
    # Written first, so that the join below can split a seed that very many texts hold.
    often = saved(seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1"), "repeat-often")
    crowded = F.col("n") > MOST_TOGETHER
    sets = F.collect_set(F.when(~crowded, F.col("seed"))).alias("seeds"), F.collect_set(F.when(crowded, F.col("seed"))).alias("crowded")
    wanted = saved(seeds.join(often, "seed").groupBy("digest").agg(*sets), "repeat-seeds")
    texts = docs.select(F.unhex(F.md5("text")).alias("digest"), "text").join(wanted, "digest")
    texts = saved(texts.groupBy("digest").agg(*(F.first(c).alias(c) for c in ("text", "seeds", "crowded"))), "repeat-texts")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def merge(table: pa.Table) -> pa.Table:
        found, group = [], []
        for shared, text, *rest in merge_runs([pickle.loads(r) for r in table.column("run").to_pylist()]):
            if shared < length // 2:
                found += repeated_windows(group, length) if len(group) > 1 else []
                group = []
            group.append((text, *rest))
        found += repeated_windows(group, length) if len(group) > 1 else []
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()), strict=True)], names=["digest", "first", "end"])

    merged = _runs(texts, length, max(1, -(-total // PART_BYTES))).groupBy("part").applyInArrow(merge, "digest binary, first bigint, end bigint")
    windows = saved(_crowded_windows(texts, length), "repeat-windows")
    # Written first for the same reason as the seeds.
    again = saved(windows.groupBy("seed", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "repeat-again")
    counted = windows.join(again, ["seed", "window"], "left_semi").select("digest", "first", (F.col("first") + length).alias("end"))
    return texts, merged.unionByName(counted)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per row what stays when all bytes in repeated strings of ``length`` bytes go.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``spans`` (first and end of each run, in UTF-8
    bytes). A string counts as repeated when it starts anywhere else in the
    corpus, in the same text included and overlaps counted. Null counts as empty;
    equal texts of ``length`` bytes or more go whole; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def make():
        def compute(texts: list[str]) -> list[list]:
            data = [t.encode() for t in texts]
            return [
                [hashlib.sha256(d).hexdigest() for d in data],
                [[seed(d, a, length) for a, _, _ in anchors(d, length)] for d in data],
            ]

        return compute

    keep = [F.col("id"), F.unhex(F.md5("text")).alias("digest"), F.octet_length("text").cast("long").alias("n_bytes")]
    scanned = saved(map_texts(docs, keep, "text", make, "sha256 string, seeds array<bigint>"), "repeat-scan")
    texts, ranges = repeated_ranges(docs, scanned, length)
    ranges = ranges.groupBy("digest").agg(F.collect_list(F.struct("first", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, spans = row["text"].encode(), []
                for r in sorted(row["ranges"], key=lambda r: r["first"]):
                    if spans and r["first"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], r["end"])
                    else:
                        spans.append(dict(r))
                kept, at = hashlib.sha256(), 0
                for s in spans:
                    kept.update(data[at : s["first"]])
                    at = s["end"]
                kept.update(data[at:])
                one = {"digest": row["digest"], "kept": kept.hexdigest(), "spans": spans}
                yield pa.RecordBatch.from_pylist([one], schema=schema)

    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("digest", pa.binary()), ("kept", pa.string()), ("spans", pa.list_(span))])
    results = texts.select("digest", "text").join(ranges, "digest").mapInArrow(cut, "digest binary, kept string, spans array<struct<first:bigint,end:bigint>>")
    copies = scanned.where(F.col("n_bytes") >= length).groupBy("digest").agg(F.count("*").alias("n")).where("n > 1")
    copied = F.col("n").isNotNull()
    rows = scanned.drop("seeds").join(results, "digest", "left").join(copies, "digest", "left")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("n_bytes").alias("end")))
    none = F.array().cast("array<struct<first:bigint,end:bigint>>")
    rows = rows.withColumn("spans", F.when(copied, whole).otherwise(F.coalesce("spans", none)))
    kept = F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "sha256"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return rows.select(F.col("id").alias(id_col), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), kept.alias("kept_sha256"), "spans")

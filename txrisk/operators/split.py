"""Exact stratified splits without a window over a whole class.

Each row gets the key ``(xxhash64(seed, id), id)``. A class keeps exactly its
quota of smallest keys. The cut key of each quota is found by refining 16-bit
hash buckets: each pass is one aggregation that returns at most 2 ** 16 counts
per pending cut, and once the bucket holding the cut is small its keys are
read directly. Assigning rows is then a pure projection against a handful of
literal cut keys, so the split itself never shuffles, and the result depends
only on the seed and the ids, not on partitioning or file order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.distribution import kth_smallest

_HASH = "_split_hash"
_SHIFTS = (48, 32, 16, 0)
# A bucket with at most this many rows is read whole to place the cut.
DIRECT_READ_ROWS = 50_000
# Labels are class values; more distinct ones than this is not a classification label.
MAX_CLASSES = 1_000


def split_hash(seed: int, id_col: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per class, for a label with a bounded number of values."""
    rows = df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    counts = {r[0]: int(r[1]) for r in rows}
    if None in counts:
        raise ValueError(f"{label} has null values")
    return counts


def kept_quotas(counts: dict[int, int], fraction: float, least: int = 2) -> dict[int, int]:
    """Rows each class keeps when ``ceil(fraction * n)`` rows are held out.

    The kept total is shared in proportion to class sizes: each class gets the
    floor of its share, and the leftover rows go one each to the classes with
    the largest remainders, ties to the lower label. A class with fewer than
    ``least`` rows is an error.
    """
    small = [c for c, n in counts.items() if n < least]
    if small:
        raise ValueError(f"classes with fewer than {'two' if least == 2 else least} rows cannot be split: {sorted(small)}")
    n = sum(counts.values())
    held = math.ceil(Fraction(repr(fraction)) * n)
    kept = n - held
    base = {c: kept * nc // n for c, nc in counts.items()}
    rem = {c: kept * nc % n for c, nc in counts.items()}
    left = kept - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


@dataclass(frozen=True)
class CutKey:
    """The largest kept key of a class: rows with a key at or below it are kept."""

    hash: int
    id: int


def _cut_keys(df: DataFrame, label: str, id_col: str, targets: list[tuple[int, int]]) -> dict:
    """The k-th smallest (hash, id) key of class c for each (c, k), 1 <= k <= n_c."""
    found: dict[tuple[int, int], CutKey] = {}
    # Per pending target: (shift and bucket of the enclosing range, rows of the class before it).
    state = {t: (None, 0) for t in targets}
    for shift in _SHIFTS:
        if not state:
            break
        groups: dict = {}
        for t, (rng, before) in state.items():
            groups.setdefault((t[0], rng), []).append((t, before))
        cond = None
        for c, rng in groups:
            one = F.col(label) == F.lit(c)
            if rng is not None:
                one = one & (F.shiftright(F.col(_HASH), rng[0]) == F.lit(rng[1]))
            cond = one if cond is None else (cond | one)
        counts = (
            df.filter(cond)
            .groupBy(F.col(label).alias("c"), F.shiftright(F.col(_HASH), shift).alias("b"))
            .count()
            .collect()
        )
        per_class: dict = {}
        for r in counts:
            per_class.setdefault(r["c"], []).append((r["b"], r["count"]))
        next_state = {}
        for (c, rng), items in groups.items():
            buckets = sorted(
                (b, n) for b, n in per_class.get(c, []) if rng is None or (b >> (rng[0] - shift)) == rng[1]
            )
            for t, before in items:
                k = t[1]
                cum = before
                for b, n in buckets:
                    if cum + n >= k:
                        break
                    cum += n
                if n <= DIRECT_READ_ROWS or shift == 0:
                    keys = (
                        df.filter((F.col(label) == F.lit(c)) & (F.shiftright(F.col(_HASH), shift) == F.lit(b)))
                        .select(_HASH, id_col)
                        .collect()
                    )
                    keys = sorted((int(r[0]), int(r[1])) for r in keys)
                    h, i = keys[k - cum - 1]
                    found[t] = CutKey(h, i)
                else:
                    next_state[t] = ((shift, b), cum)
        state = next_state
    return found


def _at_or_below(cut: CutKey | None, id_col: str, seed: int) -> Column:
    if cut is None:
        return F.lit(False)
    h = split_hash(seed, id_col)
    return (h < F.lit(cut.hash)) | ((h == F.lit(cut.hash)) & (F.col(id_col) <= F.lit(cut.id)))


def _cuts_for(
    df: DataFrame, label: str, id_col: str, counts: dict[int, int], sizes: list[dict[int, int]]
) -> list[dict]:
    """Cut keys for cumulative kept sizes per class; None keeps nothing, 'all' keeps every row."""
    targets = []
    plan: list[dict] = []
    for size in sizes:
        row = {}
        for c, k in size.items():
            if k <= 0:
                row[c] = None
            elif k >= counts[c]:
                row[c] = "all"
            else:
                row[c] = (c, k)
                targets.append((c, k))
        plan.append(row)
    found = _cut_keys(df, label, id_col, sorted(set(targets))) if targets else {}
    return [{c: (found[v] if isinstance(v, tuple) else v) for c, v in row.items()} for row in plan]


def _within(cuts: dict, label: str, id_col: str, seed: int) -> Column:
    cond = F.lit(False)
    for c, cut in cuts.items():
        inside = F.lit(True) if cut == "all" else _at_or_below(cut, id_col, seed)
        cond = cond | ((F.col(label) == F.lit(c)) & inside)
    return cond


def two_way_column(df: DataFrame, label: str, fraction: float = 0.30, seed: int = 21, id_col: str = "tx_id") -> Column:
    """'kept' or 'held_out' per row of any frame with the same ids and labels as ``df``.

    Quotas and cut keys come from ``df``, which needs only ``label`` and
    ``id_col``; the returned expression reads nothing else.
    """
    keyed = df.select(label, id_col).withColumn(_HASH, split_hash(seed, id_col))
    counts = class_counts(keyed, label)
    (cuts,) = _cuts_for(keyed, label, id_col, counts, [kept_quotas(counts, fraction)])
    return F.when(_within(cuts, label, id_col, seed), F.lit("kept")).otherwise(F.lit("held_out"))


def stratified_split(
    df: DataFrame, label: str, fraction: float = 0.30, seed: int = 21, id_col: str = "tx_id"
) -> DataFrame:
    """Adds ``part``: 'kept' or 'held_out', with exact per-class quotas."""
    return df.withColumn("part", two_way_column(df, label, fraction, seed, id_col))


def three_way_quotas(counts: dict[int, int], held_fraction: float, test_fraction: float, least_held: int = 2) -> tuple[dict, dict]:
    """Per-class train and validation sizes; the rest of each class is test.

    Fewer than ``least_held`` held-out rows of a class are an error.
    """
    train = kept_quotas(counts, held_fraction)
    rest = {c: counts[c] - train[c] for c in counts}
    validation = kept_quotas(rest, test_fraction, least_held)
    return train, validation


def three_way_column(
    df: DataFrame,
    label: str,
    seed: int = 21,
    held_fraction: float = 0.30,
    test_fraction: float = 0.50,
    id_col: str = "tx_id",
    least_held: int = 2,
) -> Column:
    """'train', 'validation' or 'test' per row, with exact per-class quotas.

    The held-out part of a first split is split again; both stages rank rows
    by the same seeded key, so validation takes the next keys after train.
    """
    keyed = df.select(label, id_col).withColumn(_HASH, split_hash(seed, id_col))
    counts = class_counts(keyed, label)
    train, validation = three_way_quotas(counts, held_fraction, test_fraction, least_held)
    upto_val = {c: train[c] + validation[c] for c in counts}
    train_cuts, val_cuts = _cuts_for(keyed, label, id_col, counts, [train, upto_val])
    return (
        F.when(_within(train_cuts, label, id_col, seed), F.lit("train"))
        .when(_within(val_cuts, label, id_col, seed), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def train_val_test_split(
    df: DataFrame,
    label: str,
    seed: int = 21,
    held_fraction: float = 0.30,
    test_fraction: float = 0.50,
    id_col: str = "tx_id",
) -> DataFrame:
    """Adds ``split``: 'train', 'validation' or 'test'."""
    return df.withColumn("split", three_way_column(df, label, seed, held_fraction, test_fraction, id_col))


def _at_or_before(df: DataFrame, place: int, step: str, id_col: str) -> Column:
    """True for the first ``place`` rows in the order of (step, id).

    Rows are counted per step, which leaves one step in which to look for the id.
    """
    for value, n in sorted(tuple(r) for r in df.groupBy(step).count().collect()):
        if place <= n:
            break
        place -= n
    last = kth_smallest(df.filter(F.col(step) == value), id_col, place) if place else -1
    return (F.col(step) < value) | ((F.col(step) == value) & (F.col(id_col) <= last) & F.lit(place > 0))


def time_split_column(
    df: DataFrame, held_fraction: float = 0.30, test_fraction: float = 0.50, step: str = "step", id_col: str = "tx_id"
) -> Column:
    """'train', 'validation' or 'test' per row, the earliest rows in 'train' and the latest in 'test'.

    The sizes are those of ``three_way_column``, without regard to classes.
    """
    n = df.count()
    held = math.ceil(Fraction(repr(held_fraction)) * n)
    test = math.ceil(Fraction(repr(test_fraction)) * held)
    return (
        F.when(_at_or_before(df, n - held, step, id_col), F.lit("train"))
        .when(_at_or_before(df, n - test, step, id_col), F.lit("validation"))
        .otherwise(F.lit("test"))
    )

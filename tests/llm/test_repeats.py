"""Repeated byte strings against brute force over small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from txrisk.llm import repeats
from txrisk.llm.repeats import front_code, merge_runs, without_repeats


def test_merge_keeps_order_and_common_prefixes():
    rng = random.Random(15)
    runs = [sorted((bytes(rng.choices(b"ab", k=rng.randint(0, 9))), i) for _ in range(rng.randint(0, 40))) for i in range(7)]
    merged = list(merge_runs([front_code(r) for r in runs]))
    assert sorted(e for r in runs for e in r) == sorted((t, i) for _, t, i in merged)
    texts = [t for _, t, _ in merged]
    assert texts == sorted(texts)
    for before, (shared, text, _) in zip(texts, merged[1:], strict=False):
        assert before[:shared] == text[:shared] and (before == text or before[shared : shared + 1] != text[shared : shared + 1])


def plain(rows, length):
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for (doc, _), d in zip(rows, data, strict=True):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        kept = bytes(c for c, g in zip(d, gone, strict=True) if not g)
        yield doc, len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length", [20, 64, 400])
def test_without_repeats(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "PART_BYTES", 3000)
    rng = random.Random(length)
    make = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [make(length + rng.choice([-1, 0, 1, 30, 200])) for _ in range(12)]
    rows = []
    for i in range(120):
        text = "".join(rng.choice([make(rng.randint(0, length)), rng.choice(shared)[rng.randint(0, 9) :]]) for _ in range(rng.randint(0, 6)))
        rows.append((i, text))
    rows += [(200, None), (201, ""), (202, "a" * 3 * length), (203, "b" * length), (204, "ab" * length), (205, rows[7][1]), (206, rows[8][1] + "!")]
    rows += [(207, shared[0] * 4), (207, shared[0] * 4), (None, "c" * (length - 1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS digest", "2 AS n", "3 AS spans").repartition(4)
    got = sorted((tuple(r)[:5] for r in without_repeats(docs, length=length).collect()), key=str)
    assert got == sorted(plain(rows, length), key=str)


def test_passage_in_very_many_texts_does_not_meet_in_one_task(spark, monkeypatch):
    compare, most = repeats.repeated_windows, 4000

    def bounded(group, length):
        assert len(group) <= most, "all suffixes of a seed in one task"
        return compare(group, length)

    monkeypatch.setattr(repeats, "repeated_windows", bounded)
    rng = random.Random(16)
    make = lambda n: "".join(rng.choices("abcdefghij", k=n))
    passage, rare = make(45), make(40)
    rows = [(i, make(rng.randint(0, 20)) + passage[rng.randint(0, 3) :] + make(rng.randint(0, 20))) for i in range(most + 500)]
    rows += [(9000 + i, make(9) + rare + make(9)) for i in range(3)] + [(9100, passage * 3), (9101, passage[:19])]
    got = sorted(tuple(r)[:5] for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=20).collect())
    assert got == sorted(plain(rows, 20))


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

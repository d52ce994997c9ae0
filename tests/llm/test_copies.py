"""Exact and near copies against brute force over small made-up rows."""

import hashlib
import random
import re

import pytest
import xxhash

from txrisk.llm.components import connected_components
from txrisk.llm.exact import exact_groups, exact_groups_digest, misra_gries
from txrisk.llm.simhash import fingerprint, near_duplicates_digest, one_of_each


def test_misra_gries_bound():
    rng = random.Random(1)
    values = [min(int(rng.paretovariate(0.6)), 5000) for _ in range(20_000)]
    counts = misra_gries((values[i : i + 700] for i in range(0, len(values), 700)), 50)
    assert len(counts) <= 50
    for v in set(values):
        assert values.count(v) - len(values) / 51 <= counts.get(v, 0) <= values.count(v)


@pytest.mark.parametrize("share", [0.001, 0.2])
def test_exact_groups(spark, share):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a b", "ab", "a\tb ", " ab", "c", "d d", "", None, "e" * 9, "f "])) for i in range(300)]
    rows += [(7, "ab"), (7, "ab"), (None, "g"), (500, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS digest", "1 AS kept").repartition(5)
    got = exact_groups_digest(docs).collect() if share == 0.001 else exact_groups(docs, share=share).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i))
    assert len(got) == len(rows)
    assert sum(r.kept for r in got) == len(groups)
    want = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[2], len(v)) for k, v in groups.items()}
    for r in got:
        digest = r[-1] if isinstance(r[-1], str) else r[-1].hex()
        assert want[digest] == (r.keep_id, r.group_size)
        assert not r.kept or r.doc_id == r.keep_id


def plain_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices("Der the ON la É ß x of".split(" "), k=rng.choice([1, 2, 3, 40, 200]))) for _ in range(30)]
    texts = [None, "", " \n"]
    for text in base:
        texts.append(text)
        for _ in range(3):
            words = text.split(" ")
            words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    rows = list(enumerate(texts)) + [(0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "9 AS fp", "8 AS component_id")
    prints = {i: plain_fingerprint(t) for i, t in rows}
    label = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            label[i] = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = near_duplicates_digest(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", label[i]) for i in prints}
    assert len(set(label.values())) < len(label)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))
    assert near_duplicates_digest(docs.limit(0)).count() == 0
    assert fingerprint("") == 0


def test_different_texts_that_share_an_id_all_stay(spark):
    rows = [(1, "one text of its own"), (1, "and quite another one here"), (None, "no id at all for this"), (None, "nor for that other line"), (2, "one text of its own"), (1, "one text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, map(tuple, one_of_each(docs).collect()))) == sorted(map(str, rows[:4]))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 200)] + [(300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 200)}

"""Fraud rings against plain search, on graphs built here and on the ledger."""

import random

import pytest
from txrisk.operators.rings import connected, transaction_rings


def plain_roots(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    roots = {}
    for node in sorted(near, key=str.encode):
        waiting = [node] if node not in roots else []
        while waiting:
            at = waiting.pop()
            if at not in roots:
                roots[at] = node
                waiting += near[at]
    return roots


def test_connected_equals_plain_search(spark):
    rng = random.Random(4)
    chain = [f"c{rng.random()}" for _ in range(600)]
    links = list(zip(chain, chain[1:], strict=False)) + [("hub", f"h{i}") for i in range(3000)] + [("alone", "alone")]
    links += [(f"r{rng.randrange(800)}", f"r{rng.randrange(800)}") for _ in range(500)] + [("é", "Z"), ("Z", "z "), ("z", "🙂"), ("🙂", "￿")]
    links += links[:50] + [(b, a) for a, b in links[600:700]]
    rng.shuffle(links)
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == plain_roots(links)


def test_totals_and_empty_ledger(spark):
    rows = [("a", "m", 2.0, 5), ("b", "m", None, 3), ("b", "m", 1.0, 9), ("x", "x", None, 4)]
    tx = spark.createDataFrame(rows, "nameOrig string, nameDest string, amount double, step int")
    got = sorted(tuple(r) for r in transaction_rings(tx).collect())
    assert got == [(n, "a", 3, 3, 3.0, 3, 9) for n in "abm"] + [("x", "x", 1, 1, None, 4, 4)]
    assert transaction_rings(tx.limit(0)).count() == 0

"""Toxicity: exact neighbours against brute force, and accuracy on held-out rows of a made-up corpus."""

import random
import zlib

import numpy as np

from txrisk.llm.toxicity import BlockMaxIndex, toxicity_digest, without_toxic


def test_index_finds_the_exact_neighbours():
    rng = random.Random(13)

    def vector():
        weights = {t: rng.random() for t in rng.sample(range(40), rng.randint(1, 6))}
        length = np.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    vectors = [vector() for _ in range(700)]
    index = BlockMaxIndex(vectors, 40)
    for _ in range(100):
        query = vector()
        scores = sorted((-round(sum(w * v.get(t, 0) for t, w in query.items()), 12), i) for i, v in enumerate(vectors))
        want = [(-s, i) for s, i in scores if s < 0][:15]
        got = index.nearest(query, 15)
        assert np.allclose([s for s, _ in got], [s for s, _ in want])


def corpus(spark):
    rng = random.Random(14)
    plain, bad = [f"word{i}" for i in range(300)], ["badone", "badtwo", "badthree", "badfour"]
    rows = []
    for i in range(1500):
        words = rng.choices(plain, k=rng.randint(5, 80))
        toxic = i % 8 == 0
        rows.append((i, " ".join(words + rng.choices(bad, k=3) * toxic), toxic))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(2000, None), (2001, ""), (2001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows] + [(2000, None), (9999, 1), (None, 1), (8, 1)], "doc_id long, toxic long")
    return docs.selectExpr("*", "1 AS score", "2 AS toxic", "3 AS word"), labels, {i: y for i, _, y in rows}


def test_held_out_accuracy(spark):
    docs, labels, truth = corpus(spark)
    got = toxicity_digest(docs, labels).collect()
    assert len(got) == 1503
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in got if not r.predicted}


def test_every_telling_term_counts(spark):
    # Made-up words: 300 of them tell toxic texts, and each stands in ten texts.
    rude = lambda i: f"rude{i % 300} rude{(i + 100) % 300} rude{(i + 200) % 300}"
    rows = [(i, f"text{i} plain{i % 50} " + rude(i // 8) * (i % 8 == 0), int(i % 8 == 0)) for i in range(8000)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(10_000 + i, f"plain1 rude{i}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic long")
    found = {r.doc_id for r in toxicity_digest(docs, labels).where("predicted = 1").select("doc_id").collect()}
    assert found >= set(range(10_000, 10_300)) and not found & {i for i, _, y in rows if not y}


def test_no_labels_and_no_rows(spark):
    docs, labels, _ = corpus(spark)
    assert {r.predicted for r in toxicity_digest(docs, labels.limit(0)).collect()} == {0}
    assert toxicity_digest(docs.limit(0), labels).count() == 0

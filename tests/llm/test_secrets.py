"""Secret spans against a plain reading of the rules. All credentials here are made up for the test."""

import hashlib
import random
import re

from txrisk.llm.secrets import labelled_strings, ordinary_limit, secrets, secrets_digest, train_ratio

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
PARTS = ["Password", "token", "api_KEY", "secret", '"', "'", " ", ":", "=", "abc", "s3cr3t", "AKIA", "ABCDEFGHIJ0123456789", "0123456789abcdef", "é", "🙂", "\n", ".", "g"]


def plain_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_base_rules_match_plain_patterns(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.randint(0, 25)))) for i in range(1500)]
    rows += [(5000, None), (5001, ""), (5001, ""), (None, "token=abcdef"), (5002, "é" * 60_000 + " token=abcdef " + "a" * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS spans", "1 AS _text2")
    got = secrets_digest(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in rows:
        spans = plain_spans(text or "")
        joined = ",".join(f"{s[3]}:{s[0]}:{s[2]}" for s in spans)
        assert by_id[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), text
        assert by_id[i].n_assign == sum(s[3] == "assign" for s in spans)
        assert ",".join(s for s in by_id[i].spans.split(",") if s[:6] != "random") == joined
    assert secrets_digest(docs.limit(0)).count() == 0


def test_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = ["customer", "account", "request", "handler", "version", "address", "number", "index", "table1", "page2"]
    key = lambda: "".join(rng.choices(letters, k=32))
    name = lambda: "_".join(rng.choices(words, k=4))
    train = [(i, f"token={key()} {name()} {name()} {name()}") for i in range(400)]
    samples = labelled_strings(spark.createDataFrame(train, "doc_id long, text string"))
    ratio = train_ratio(samples)
    limit = ordinary_limit(samples, ratio)
    letters_only = lambda: "".join(rng.choices(letters[:52], k=32))
    held_out = [(i, (key() if i % 4 == 1 else letters_only()) if i % 2 else name() + "_7" * (i % 4 == 0)) for i in range(400)]
    found = secrets(spark.createDataFrame(held_out, "doc_id long, text string"), ratio, limit).collect()
    for kind in range(4):
        assert sum((len(r.spans) == 1) == bool(kind % 2) for r in found if r.doc_id % 4 == kind) >= 95


def test_models_learn_from_every_document(spark):
    """Equal texts count once; nothing else is left out, however many documents there are."""
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat('number_', id % 22000, ' token=madeup', id % 22000) AS text")
    samples = labelled_strings(docs)
    assert {(r.is_secret, r.n, r.times) for r in samples.groupBy("is_secret").agg({"value": "count", "times": "sum"}).toDF("is_secret", "n", "times").collect()} == {
        (0, 22_000, 22_000),
        (1, 22_000, 22_000),
    }

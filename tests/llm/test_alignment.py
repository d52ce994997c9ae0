"""Aligned tokens against plain sets of token ends, over made-up texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers

from txrisk.llm import alignment
from txrisk.llm.alignment import shared_ends, token_links
from txrisk.llm.bpe import byte_symbols


def test_shared_ends_of_random_cuts():
    rng = np.random.default_rng(3)
    for share in (0.02, 0.3, 0.9):
        total = 3000
        a, b = (np.append(np.flatnonzero(rng.random(total) < share), total) for _ in range(2))
        got = shared_ends(a, b, np.array([0]), np.array([len(a) - 1]))
        assert a[got].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def plain_alignment(texts):
    """Tokens, groups and links of each text by sets of ends and a look at every token's bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {c: i for i, c in enumerate(byte_symbols())}
    out = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            out.append(([], [], "", []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        groups, before = [], (0, 0)
        for end in sorted(set(ends_a) & set(ends_b)):
            stop = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), before, stop)))
            before = stop
        owner_a = [i for i, x in zip(range(len(a)), bytes_a) for _ in x]
        owner_b = [i for i, x in zip(range(len(b)), bytes_b) for _ in x]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        out.append((a, b, ";".join(groups), links))
    return out


def test_links_counts_and_digests(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 500)
    rng = random.Random(5)
    words = ["the", "Straße", "naïve", "1234567", "<s>", "<|endoftext|>", "日本語", "🙂🙂", "aaaaaaaaaa", "x=y;", "\n\n", "  ", "é", "unbelievable", "don't", "\t"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 60]))) for _ in range(80)]
    texts += [None, "", " ", "a▁b", "\0", "a b", "x" + " " * 5000 + "y", "a" * 3000, texts[0], texts[0]]
    rows = [*enumerate(texts), (None, "the end"), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS n_a", "3 AS block").repartition(3)
    plain = plain_alignment([t for _, t in rows])
    counts = Counter(pair for *_, links in plain for pair in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = [
        (
            i, len(a), len(b), groups.count(";") + 1 if a else 0, len(links), sum(counts[x] == best[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if a else "",
        )
        for (i, _), (a, b, groups, links) in zip(rows, plain)
    ]
    found, pairs = token_links(docs)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert {(r.a, r.b): r.total for r in pairs.collect()} == counts
    assert sum(not a for a, *_ in plain) >= 3
    assert token_links(docs.limit(0))[0].count() == 0
    assert token_links(docs.where("text is null"))[0].collect()[0][1:] == (0, 0, 0, 0, 0, 0, "")

"""The corpus pipeline as a whole, over made-up documents whose fate is known."""

import random
from collections import defaultdict

import corpus_pipeline
from txrisk.llm.bpe import bpe_tokens
from txrisk.llm.frames import saved


def test_every_stage_decides_what_the_next_one_sees(spark, tmp_path):
    rng = random.Random(1)
    words = [f"{a}{b}{c}" for a in ("ba", "ke", "li", "mo") for b in ("ra", "te", "su") for c in ("n", "s", "l", "m")]
    text = lambda n=80: " ".join(rng.choices(words, k=n))
    rows, toxic = [], {}
    for i in range(300):
        # Every sixth document is marked as toxic and holds the made-up bad word.
        toxic[i] = int(i % 6 == 0)
        rows.append((i, text() + " grubak" * 3 * toxic[i] + "\nCommon footer of all pages", "en", f"s{i % 15}", 0))
    copied = [i for i in range(300) if not toxic[i]][:20]
    rows += [(1000 + i, rows[i][1], "en", "s3", 0) for i in copied]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, t) for i, t in toxic.items()], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    stages, kept = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        kept = saved(stage(spark, kept, str(tmp_path)), name.replace(" ", "-"))
        stages[name] = kept.collect()
    clean = {i for i, t in toxic.items() if not t}
    assert {r.doc_id for r in stages["toxicity"]} == clean | {1000 + i for i in copied}
    own = {r[0]: r[1].removesuffix("\nCommon footer of all pages") for r in rows}
    assert all(r.text == own[r.doc_id] for r in stages["line dedup"])
    assert {r.doc_id for r in stages["near-duplicate documents"]} == clean
    mixed = defaultdict(int)
    for r in stages["source mixture"]:
        mixed[r.source] += len(r.text.split())
    words_in = sum(len(r.text.split()) for r in stages["near-duplicate documents"])
    assert abs(sum(mixed.values()) - 1.5 * words_in) <= len(mixed)
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    plain = bpe_tokens(spark.createDataFrame([(r.doc_id, r.text) for r in stages["source mixture"]], "doc_id long, text string"))
    tokens = lambda found: sorted((r.doc_id, r.n_tokens, r.ids_sha256) for r in found)
    assert tokens(result) == tokens(stages["tokens"]) == tokens(plain.collect())

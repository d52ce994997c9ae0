"""Toxicity scores by the nearest labelled examples.

Texts become TF-IDF vectors over the terms that labelled examples tie to the
label; a text's score is the vote of the examples with the highest cosine,
weighted by it. The examples stand in an inverted index cut into blocks. The
largest weight of a term within a block bounds every score in it, so blocks that
cannot hold a near neighbour are passed over and the neighbours are still exact.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.frames import map_texts, same_columns, saved, text_or_empty

WORD = re.compile(r"\w+")
#: Labelled rows that are fitted on, those with the smallest hash of their id.
MAX_EXAMPLES = 10_000
#: Terms must differ between the classes by this chi-square value.
LEAST_CHI_SQUARE = 20.0
NEIGHBOURS, BLOCK, BLOCKS_AT_ONCE = 15, 64, 8
#: Weight of the prior in a vote, in neighbours of cosine 1.
PRIOR_WEIGHT = 0.25


class BlockMaxIndex:
    """Inverted index over unit vectors: per term its postings, cut into blocks of vectors, and the largest weight in each."""

    def __init__(self, vectors: list[dict[int, float]], n_terms: int):
        self.n_blocks = -(-len(vectors) // BLOCK)
        terms = np.array([t for v in vectors for t in v], np.int64)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        self.owners = np.repeat(np.arange(len(vectors)), [len(v) for v in vectors])[order]
        self.weights = np.array([w for v in vectors for w in v.values()], float)[order]
        # A cut is a term's postings within one block.
        starts = np.flatnonzero(np.diff(terms * self.n_blocks + self.owners // BLOCK, prepend=-1))
        self.starts = np.append(starts, len(terms))
        self.blocks = self.owners[starts] // BLOCK
        self.block_max = np.maximum.reduceat(self.weights, starts) if len(starts) else self.weights
        self.first_cut = np.searchsorted(terms[starts], np.arange(n_terms + 1))

    def nearest(self, vector: dict[int, float], k: int) -> list[tuple[float, int]]:
        """The ``k`` vectors of highest positive cosine as (cosine, index), ties to smaller indexes."""
        cuts = [np.arange(self.first_cut[t], self.first_cut[t + 1]) for t in vector]
        weights = np.repeat(list(vector.values()), [len(c) for c in cuts])
        cuts = np.concatenate(cuts)
        bounds = np.bincount(self.blocks[cuts], weights * self.block_max[cuts], self.n_blocks)
        order = np.argsort(-bounds, kind="stable")
        ranks = np.empty(self.n_blocks, np.int64)
        ranks[order] = np.arange(self.n_blocks)
        ranks = ranks[self.blocks[cuts]]
        by_rank = np.argsort(ranks, kind="stable")
        cuts, weights, ranks = cuts[by_rank], weights[by_rank], ranks[by_rank]
        best: list[tuple[float, int]] = []
        for at in range(0, self.n_blocks, BLOCKS_AT_ONCE):
            if bounds[order[at]] <= 0 or len(best) == k and bounds[order[at]] < -best[-1][0] - 1e-9:
                break
            a, b = np.searchsorted(ranks, (at, at + BLOCKS_AT_ONCE))
            starts = self.starts[cuts[a:b]]
            sizes = self.starts[cuts[a:b] + 1] - starts
            postings = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            places = np.repeat(ranks[a:b] - at, sizes) * BLOCK + self.owners[postings] % BLOCK
            scores = np.round(np.bincount(places, np.repeat(weights[a:b], sizes) * self.weights[postings], BLOCKS_AT_ONCE * BLOCK), 12)
            least = max(-best[-1][0] if len(best) == k else 0.0, np.partition(scores, -k)[-k])
            hits = np.flatnonzero((scores >= least) & (scores > 0))
            ids = order[at + hits // BLOCK] * BLOCK + hits % BLOCK
            best = sorted([*best, *zip((-scores[hits]).tolist(), ids.tolist(), strict=True)])[:k]
        return [(-s, i) for s, i in best]


@dataclass
class ToxicityModel:
    """Terms with their inverse document frequencies, and the examples' vectors, labels and ids."""

    terms: dict[str, int]
    idf: np.ndarray
    vectors: list[dict[int, float]]
    labels: list[int]
    ids: list

    def __post_init__(self):
        plain = [y for v, y in zip(self.vectors, self.labels, strict=True) if not v]
        self.prior = sum(self.labels) / (len(self.labels) + 1)
        # Texts without any of the terms are scored as such examples are labelled.
        self.plain = (sum(plain) + self.prior) / (len(plain) + 1)
        order = sorted((i for i, v in enumerate(self.vectors) if v), key=lambda i: (max(self.vectors[i], key=self.vectors[i].get), i))
        self.order = order
        self.index = BlockMaxIndex([self.vectors[i] for i in order], len(self.terms))
        self.known: dict[tuple, tuple[float, list]] = {}

    def score(self, counts: dict[int, int]) -> tuple[float, list]:
        """Probability of label 1 and the ids of the neighbours that voted, nearest first."""
        if not counts:
            return self.plain, []
        key = tuple(sorted(counts.items()))
        if key not in self.known:
            if len(self.known) > 50_000:
                self.known = {}
            near = self.index.nearest(unit_vector(counts, self.idf), NEIGHBOURS)
            votes = sum(s * self.labels[self.order[i]] for s, i in near) + PRIOR_WEIGHT * self.prior
            score = min(1.0, votes / (sum(s for s, _ in near) + PRIOR_WEIGHT))
            self.known[key] = (score, [self.ids[self.order[i]] for _, i in near])
        return self.known[key]


def term_counts(text: str, terms: dict[str, int]) -> dict[int, int]:
    """How often each known term stands in a text, by the term's number."""
    words = WORD.findall(text.lower())
    return Counter([terms[w] for w in words if w in terms]) if terms else {}


def unit_vector(counts: dict[int, int], idf: np.ndarray) -> dict[int, float]:
    """TF-IDF weights of length 1."""
    weights = {t: (1 + np.log(n)) * idf[t] for t, n in counts.items()}
    length = np.sqrt(sum(w * w for w in weights.values()))
    return {t: float(w / length) for t, w in weights.items()}


def held_out(id_col: str = "doc_id"):
    """Every fifth id by checksum, never learned from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Choose terms and build the example index from at most ``max_examples`` labelled rows.

    ``labels`` has ``doc_id`` and ``toxic``; held-out rows and null labels are left
    out, repeated ids and equal texts count once. Document frequencies cover all of ``docs``.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    # Copies of one text would tie all its words to the label, so each text is one example.
    examples = saved(texts.join(F.broadcast(known), "doc_id").groupBy(F.xxhash64("text")).agg(*(F.min_by(c, "doc_id").alias(c) for c in ("doc_id", "text", "toxic"))), "labelled-texts")
    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()

    distinct = lambda: lambda texts: [[list(dict.fromkeys(WORD.findall(t.lower()))) for t in texts]]
    words = map_texts(examples, [F.col("toxic")], "text", distinct, "words array<string>").select("toxic", F.explode("words").alias("word"))
    seen = words.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")).where("n >= 2")
    # Chi-square of word against label, from the four cells of their table.
    n, hits = F.col("n").cast("double"), F.col("hits").cast("double")
    apart = hits * (total - toxic - n + hits) - (n - hits) * (toxic - hits)
    scale = n * (total - n) * toxic * (total - toxic)
    chosen = seen.withColumn("chi", F.when(scale > 0, total * apart * apart / scale)).where(F.col("chi") >= LEAST_CHI_SQUARE)
    terms = {r.word: i for i, r in enumerate(chosen.orderBy(F.desc("chi"), "word").collect())}

    present = lambda: lambda texts: [[list(term_counts(t, terms)) for t in texts]]
    found = map_texts(docs, [], "text", present, "terms array<int>").select(F.explode("terms").alias("term"))
    frequency = {r.term: r.n for r in found.groupBy("term").agg(F.count("*").alias("n")).collect()}
    n_docs = docs.count()
    idf = np.array([np.log((1 + n_docs) / (1 + frequency.get(i, 0))) + 1 for i in range(len(terms))])

    vectors = lambda: lambda texts: [[term_counts(t, terms) for t in texts]]
    rows = map_texts(examples, [F.col("doc_id"), F.col("toxic")], "text", vectors, "counts map<int,int>").collect()
    rows = sorted(rows, key=lambda r: r.doc_id)
    made = [unit_vector(r.counts, idf) if r.counts else {} for r in rows]
    return ToxicityModel(terms, idf, made, [int(r.toxic) for r in rows], [r.doc_id for r in rows])


def toxicity(docs: DataFrame, model: ToxicityModel, keep=("doc_id",), score_col: str = "score", evidence_col: str = "evidence") -> DataFrame:
    """Score every whole text: ``keep``, the score (0 to 1) and its evidence, the voting examples' ids as text.

    Null and empty texts are scored like examples without any telling term. No shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        fitted = shared.value

        def compute(texts: list[str]) -> list[list]:
            scored = [fitted.score(term_counts(t, fitted.terms)) for t in texts]
            return [[float(s) for s, _ in scored], [[str(i) for i in ids] for _, ids in scored]]

        return compute

    return map_texts(docs, [F.col(c) for c in keep], "text", make, f"`{score_col}` double, `{evidence_col}` array<string>")


def toxicity_digest(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score, prediction and evidence per document, and whether its label was held out."""
    scored = toxicity(docs, fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


@same_columns
def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below one half."""
    return toxicity(docs, fit(docs, labels), docs.columns, "_score", "_evidence").where("_score < 0.5").select(docs.columns)

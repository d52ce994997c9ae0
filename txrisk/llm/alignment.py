"""Which tokens of two tokenizers cover the same text, and how often each pair meets.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the
same byte, the text is cut into groups. The cuts are found by divide and conquer:
look for a common end near the middle of an interval, searching outwards, and go
on with both halves; an interval without one is a group. All intervals of a batch
of texts are treated at once, level by level.

Two tokens are linked where they share bytes. How often a pair of ids is linked in
the whole corpus is counted over blocks of texts: a block lists each of its pairs
once, Spark adds the lists up by pair and hands every block the totals of its own
pairs, so what is shuffled does not grow with the repetitions inside a block.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.bpe import byte_symbols
from txrisk.llm.frames import saved, text_groups, text_or_empty

#: Bytes of text whose pairs are listed together.
BLOCK_BYTES = 8 << 20
#: How the byte-level vocabulary splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space from this length on go to the slower of two equal encoders, which has no limit on them.
LONG_BLANK = re.compile(r"\s{1000}")
PAIR_BITS = 32


def shared_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sorted indices of the values of ``a`` that ``b`` holds too.

    Both arrays ascend. ``first`` and ``last`` are the index ranges of ``a`` to
    start from; the value at each ``last`` is known to be in ``b``.
    """
    found = [last]
    tries = np.zeros(len(first), last.dtype)
    while True:
        # With all of its inner ends tried, an interval is a group.
        open_ = np.flatnonzero(tries < last - first)
        first, last, tries = first[open_], last[open_], tries[open_]
        if not len(first):
            return np.sort(np.concatenate(found))
        step = (tries + 1) >> 1
        at = first + ((last - first) >> 1) + np.where(tries & 1, -step, step)
        value = a[at]
        hit = b[np.searchsorted(b, value)] == value
        cut, miss = at[hit], ~hit
        found.append(cut)
        tries = np.concatenate([np.zeros(2 * len(cut), last.dtype), tries[miss] + 1])
        first, last = np.concatenate([first[hit], cut + 1, first[miss]]), np.concatenate([cut, last[hit], last[miss]])


@dataclass
class Aligned:
    """Tokens, groups and links of several texts, each as one array for all and a count per text."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    #: Tokens per group on either side.
    group_a: np.ndarray
    group_b: np.ndarray
    n_groups: np.ndarray
    #: Linked token places on either side.
    link_a: np.ndarray
    link_b: np.ndarray
    n_links: np.ndarray


def align(a: np.ndarray, ends_a: np.ndarray, n_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray, n_b: np.ndarray) -> Aligned:
    """Align the tokens of texts laid end to end; none of them may be empty."""
    last = np.cumsum(n_a, dtype=np.int32) - 1
    stop_a = shared_ends(ends_a, ends_b, np.append(np.int32(0), last[:-1] + 1), last)
    stop_b = np.searchsorted(ends_b, ends_a[stop_a])
    group_a, group_b = np.diff(stop_a, prepend=-1), np.diff(stop_b, prepend=-1)
    # Every group links its last tokens; each other end within it closes one more link.
    inner_a, inner_b = np.ones(len(a), bool), np.ones(len(b), bool)
    inner_a[stop_a] = inner_b[stop_b] = False
    inner_a, inner_b = np.flatnonzero(inner_a), np.flatnonzero(inner_b)
    link_a = np.concatenate([stop_a, inner_a, np.searchsorted(ends_a, ends_b[inner_b])])
    link_b = np.concatenate([stop_b, np.searchsorted(ends_b, ends_a[inner_a]), inner_b])
    order = np.argsort(link_a + link_b, kind="stable")
    per_text = lambda places: np.diff(np.searchsorted(places, last, side="right"), prepend=0)
    link_a, link_b = link_a[order], link_b[order]
    return Aligned(a, b, n_a, n_b, group_a, group_b, per_text(stop_a), link_a, link_b, per_text(link_a))


class Aligner:
    """Two tokenizers, given as a byte-level JSON definition and a sentence-piece model."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        import tiktoken

        byte = {c: i for i, c in enumerate(byte_symbols())}
        vocab = json.loads(definition)["model"]["vocab"]
        special = {t["content"] for t in json.loads(definition)["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.definition = definition
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        bytes_a = [b""] * (max(vocab.values()) + 1)
        for token, i in ranks.items():
            bytes_a[i] = token
        own = self.pieces
        texts = [own.id_to_piece(i) for i in range(own.get_piece_size())]
        bytes_b = [bytes([int(t[3:-1], 16)]) if own.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]
        self.bytes_a, self.bytes_b = pa.array(bytes_a, pa.binary()), pa.array(bytes_b, pa.binary())
        self.size_a, self.size_b = (pc.binary_length(x).to_numpy().astype(np.int64) for x in (self.bytes_a, self.bytes_b))
        # An id as text with what follows it: a comma, the other side of its group, the next group, or the end.
        width = max(len(bytes_a), len(bytes_b))
        self.width, self.names = width, pa.array([f"{i}{after}" for after in (",", "|", ";", "") for i in range(width)])

    @cached_property
    def patient(self):
        """The slower encoder, which few texts need."""
        import tokenizers

        encoder = tokenizers.Tokenizer.from_str(self.definition)
        encoder.encode_special_tokens = True
        return encoder

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and their number per text for both tokenizers; the first gets a space before the text, as the second adds one."""
        first = [
            np.array(self.patient.encode(" " + t, add_special_tokens=False).ids, np.int64) if LONG_BLANK.search(t) else self.fast.encode_to_numpy(" " + t)
            for t in texts
        ]
        second = self.pieces.encode(texts, num_threads=1)
        n_b = np.fromiter(map(len, second), np.int64, len(second))
        b = np.fromiter(chain.from_iterable(second), np.int64, int(n_b.sum()))
        return np.concatenate(first).astype(np.int64), np.fromiter(map(len, first), np.int64, len(first)), b, n_b

    def align(self, texts: list[str]) -> tuple[np.ndarray, Aligned | None]:
        """(mask of the texts that have tokens, their alignment).

        A text has none when it is empty or when a tokenizer does not give back all of its bytes.
        """
        good = np.array([t != "" for t in texts])
        texts = [t for t in texts if t]
        if not texts:
            return good, None
        a, n_a, b, n_b = self.encode(texts)
        whole = pa.array([" " + t for t in texts]).cast(pa.binary())
        same = np.ones(len(texts), bool)
        for ids, n, pieces in ((a, n_a, self.bytes_a), (b, n_b, self.bytes_b)):
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pieces.take(pa.array(ids)))
            same &= pc.equal(pc.binary_join(lists, b""), whole).to_numpy(zero_copy_only=False)
        good[good] = same
        if not same.any():
            return good, None
        if not same.all():
            a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
            n_a, n_b = n_a[same], n_b[same]
        return good, align(a, np.cumsum(self.size_a[a], dtype=np.int32), n_a, b, np.cumsum(self.size_b[b], dtype=np.int32), n_b)

    def groups(self, found: Aligned) -> pa.Array:
        """Every text's groups as ``a1,a2|b1;a3|b2,b3``."""
        own, other = found.group_a, found.group_b
        before = np.cumsum(other) - other
        at_a = np.arange(len(found.a)) + np.repeat(before, own)
        at_b = np.arange(len(found.b)) + np.repeat(np.cumsum(own), other)
        names = np.empty(len(found.a) + len(found.b), np.int64)
        names[at_a], names[at_b] = found.a, found.b
        stop_a, stop_b = np.cumsum(own) - 1, np.cumsum(other) - 1
        names[at_a[stop_a]] += self.width
        names[at_b[stop_b]] += 2 * self.width
        sizes = np.cumsum(found.n_a + found.n_b)
        names[sizes - 1] += self.width
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, sizes), pa.int32()), self.names.take(pa.array(names))), "")


#: One text of a block; ``groups`` is the digest of its groups, empty without tokens.
TEXT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


class Block:
    """Aligned texts whose pairs are listed together."""

    def __init__(self):
        self.ids, self.texts, self.codes, self.size = [], [], [], 0

    def add(self, ids: pa.Array, good: np.ndarray, found: Aligned | None, groups: pa.Array | None) -> None:
        """Add texts; those outside the mask ``good`` have no tokens."""
        numbers = np.zeros((len(TEXT_COLUMNS), len(good)), np.int64)
        digests = np.full(len(good), "", object)
        if found is not None:
            numbers[:, good] = [getattr(found, name) for name in TEXT_COLUMNS]
            digests[good] = [hashlib.sha256(g.as_buffer()).hexdigest() for g in groups]
            self.codes.append(found.b[found.link_b] << PAIR_BITS | found.a[found.link_a])
        self.ids.append(ids)
        self.texts.append((numbers, digests))

    def row(self, number: int) -> list[pa.Array]:
        """The block as one row: number, texts, links as compressed places in the pair list, pairs and their counts."""
        ids = pa.concat_arrays(self.ids)
        numbers = np.concatenate([n for n, _ in self.texts], axis=1)
        digests = pa.array(np.concatenate([d for _, d in self.texts]), pa.string())
        texts = pa.StructArray.from_arrays([ids, *map(pa.array, numbers), digests], ["id", *TEXT_COLUMNS, "groups"])
        coded = pa.array(np.concatenate([*self.codes, np.empty(0, np.int64)])).dictionary_encode()
        places, pairs = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        # The order of a text's links does not matter; ascending, their differences take little space.
        links = numbers[-1]
        ordered = np.sort(np.repeat(np.arange(len(links)), links) << PAIR_BITS | places) & ((1 << PAIR_BITS) - 1)
        packed = pa.compress(np.diff(ordered, prepend=0).astype("<i4").tobytes(), codec="zstd", asbytes=True)
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        counts = pa.array(np.bincount(places, minlength=len(pairs)).astype(np.int64))
        return [pa.array([number]), one(texts), pa.array([packed], pa.binary()), one(pairs), one(counts)]


def _sums(blocks: pa.Table, pairs: pa.Table) -> pa.Table:
    """Per text of one block the sum of its links' counts and the links that are the best of their second id."""
    texts = blocks.column("texts").combine_chunks().flatten()
    links = texts.field("n_links").to_numpy()
    total, best = np.zeros((2, len(pairs)), np.int64)
    at = pairs.column("at").to_numpy()
    total[at], best[at] = pairs.column("total").to_numpy(), pairs.column("best").to_numpy(zero_copy_only=False)
    packed = blocks.column("links")[0].as_py()
    places = np.cumsum(np.frombuffer(pa.decompress(packed, 4 * int(links.sum()), codec="zstd"), "<i4"), dtype=np.int64)
    stops = np.append(0, np.cumsum(links))
    per_text = lambda values: np.diff(np.append(0, np.cumsum(values[places]))[stops])
    columns = {name: texts.field(name) for name in ("id", *TEXT_COLUMNS)}
    columns |= {"n_best": pa.array(per_text(best)), "count_sum": pa.array(per_text(total)), "groups_sha256": texts.field("groups")}
    return pa.table(columns)


def token_links(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_level: str | None = None, pieces: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over every whole text; returns (texts, pairs).

    ``texts`` has per row of ``docs``: ``id_col``; ``n_a`` and ``n_b``, its tokens;
    ``n_groups``, the groups between common ends; ``n_links``, the token places
    that share bytes; ``n_best``, those links whose pair is the most frequent one
    of its second id; ``count_sum``, the corpus counts summed over its links; and
    ``groups_sha256``, the digest of ``a1,a2|b1;a3|b2,b3``. ``pairs`` has ``a``,
    ``b`` and ``total``, how often the corpus links the two ids.

    ``byte_level`` and ``pieces`` are the tokenizers' files, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    Strings of special tokens are ordinary text. Null and empty texts, and those
    of which a tokenizer loses a byte, have zeros and an empty digest. Repeated
    rows count each; other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    files = docs.sparkSession.sparkContext.broadcast((definition, model))
    source = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    names = ["block", "texts", "links", "pairs", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, block = Aligner(*files.value), Block()
        number = TaskContext.get().partitionId() << PAIR_BITS
        for batch in batches:
            for group in text_groups(batch, "text"):
                good, found = aligner.align(group.column("text").to_pylist())
                block.add(group.column("id"), good, found, aligner.groups(found) if found else None)
                block.size += group.column("text").nbytes
                if block.size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_arrays(block.row(number), names)
                    block, number = Block(), number + 1
        if block.ids:
            yield pa.RecordBatch.from_arrays(block.row(number), names)

    id_type = source.schema["id"].dataType.simpleString()
    text = f"id: {id_type}, {', '.join(f'{c}: bigint' for c in TEXT_COLUMNS)}, groups: string"
    schema = f"block bigint, texts array<struct<{text}>>, links binary, pairs array<bigint>, counts array<bigint>"
    blocks = saved(source.mapInArrow(run, schema), "alignment-blocks")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "pair"))
    listed = listed.select("block", "at", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("n"))
    totals = saved(listed.groupBy("pair").agg(F.sum("n").alias("total")), "alignment-pairs")
    second = F.shiftright("pair", PAIR_BITS).alias("b")
    highest = totals.groupBy(second).agg(F.max("total").alias("highest"))
    judged = totals.select("*", second).join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = listed.select("block", "at", "pair").join(judged, "pair").select(F.col("block").alias("of"), "at", "total", "best")
    result = ", ".join(f"{c} bigint" for c in (*TEXT_COLUMNS, "n_best", "count_sum"))
    texts = blocks.select("block", "texts", "links").groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(_sums, f"id {id_type}, {result}, groups_sha256 string")
    first = F.col("pair").bitwiseAND(F.lit((1 << PAIR_BITS) - 1))
    return texts.withColumnRenamed("id", id_col), totals.select(first.alias("a"), second, "total")


def alignment_digest(docs: DataFrame) -> DataFrame:
    """Per document the counts of its aligned tokens and the digest of its groups."""
    return token_links(docs)[0]

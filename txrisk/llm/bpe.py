"""Byte-pair encoding and decoding with a public tokenizer's vocabulary file.

Words of a batch of texts are merged together: their symbols lie in one flat
array, every round finds the rank of each adjacent pair by binary search in the
sorted pair keys, and each word applies its lowest-ranked pair.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.frames import map_texts

NO_RANK = np.iinfo(np.int64).max
#: Distinct words whose tokens a task remembers; beyond it the memory starts anew.
CACHED_WORDS = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary whose tokens mark word ends.

    Reads the JSON text of a tokenizer file: special tokens are matched in the
    raw text, the rest is composed (NFC), lower-cased and split by the file's
    pattern, white space dropped.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
        end = parts["model"]["end_of_word_suffix"]
        self.tokens = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        chars = byte_symbols()
        self.inner = np.array([vocab[c] for c in chars])
        self.final = np.array([vocab[c + end] for c in chars])
        pairs = [(m if isinstance(m, list) else m.split(" ")) for m in merges]
        left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.width = max(self.tokens) + 1
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = made
        # A rule is final when no earlier rule takes its product: then all its places may merge at once.
        first_use = np.full(self.width, NO_RANK)
        np.minimum.at(first_use, left, np.arange(len(pairs)))
        np.minimum.at(first_use, right, np.arange(len(pairs)))
        self.at_once = first_use[made] > np.arange(len(pairs))
        self.known: dict[str, tuple[bytes, str]] = {}

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each non-empty word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[raw[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbols):
            keys = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.append(np.where((self.keys[at] == keys) & (word[:-1] == word[1:]), self.ranks[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            open_ = np.repeat(lowest != NO_RANK, lengths)
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            hits = np.flatnonzero(open_ & (rank == np.repeat(lowest, lengths)))
            if not len(hits):
                break
            # In a run such as a a a, every second place merges, from the left.
            run_start = np.append(True, np.diff(hits) != 1)
            run = np.maximum.accumulate(np.where(run_start, np.arange(len(hits)), 0))
            first = np.append(True, word[hits[1:]] != word[hits[:-1]])
            hits = hits[((np.arange(len(hits)) - run) % 2 == 0) & (self.at_once[rank[hits]] | first)]
            symbols[hits] = self.made[rank[hits]]
            open_[hits + 1] = False
            symbols, word = symbols[open_], word[open_]
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.split(symbols[order], np.cumsum(np.bincount(word, minlength=len(words)))[:-1])

    def words(self, text: str) -> list[str]:
        """The text's words and special tokens, in order."""
        out = []
        for piece in self.split_special.split(text) if self.split_special else [text]:
            if piece in self.special:
                out.append(piece)
            elif piece:
                # A capital sigma becomes the same letter everywhere, also at a word's end.
                out += self.pattern.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
        return out

    def encode_batch(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Per text its ids as little-endian 32-bit integers and the decoded text."""
        split = [self.words(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in self.known]
        plain = [w for w in new if w not in self.special]
        for w, ids in zip(plain, self.merge([w.encode() for w in plain]) if plain else [], strict=True):
            self.known[w] = (ids.astype("<u4").tobytes(), self.decode(ids.tolist()))
        for w in new:
            if w in self.special:
                self.known[w] = (np.array([self.special[w]], "<u4").tobytes(), w)
        return [(b"".join([self.known[w][0] for w in words]), " ".join([self.known[w][1] for w in words])) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings joined by spaces, as the file, which names no decoder, asks for."""
        return " ".join([self.tokens[i] for i in ids])


def bpe_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, values: bool = True
) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, and
    with ``values`` also ``ids`` and ``decoded``. ``tokenizer`` is the path of the
    vocabulary file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. Null
    counts as the empty text, which has no tokens. Other columns are ignored; no
    shuffle.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        coder = WordBpe(definition.value)

        def compute(texts: list[str]) -> list[list]:
            coded = coder.encode_batch(texts)
            columns = [
                [len(ids) // 4 for ids, _ in coded],
                [hashlib.sha256(ids).hexdigest() for ids, _ in coded],
                [hashlib.sha256(text.encode()).hexdigest() for _, text in coded],
            ]
            if values:
                columns += [[np.frombuffer(ids, "<u4").astype(np.int32) for ids, _ in coded], [text for _, text in coded]]
            return columns

        return compute

    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * values
    return map_texts(docs, [F.col(id_col)], text_col, make, columns)

"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.frames import map_texts

#: Kinds in the order that breaks ties between spans starting at the same place.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
BASE_KINDS = KINDS[:4]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where its run of digits does, so no run is read twice.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looks ahead only, so that a code is also found within the reach of the one before.
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Score of a match that passed its check.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.4}
#: Beginnings of words that raise the score of a kind, and of any that lower it, when they stand just before.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto"),
    "ssn": ("ssn", "social", "security"),
}
DOUBT = ("example", "sample", "dummy", "version", "release", "serial", "order", "part")
CONTEXT_CHARS, CONTEXT_BONUS, DOUBT_COST, LEAST_SCORE = 40, 0.2, 0.5, 0.5
_RAISE = {kind: re.compile(rf"\b(?:{'|'.join(words)})") for kind, words in CONTEXT.items()}
_LOWER = re.compile(rf"\b(?:{'|'.join(DOUBT)})")


def passes_luhn(digits: str) -> bool:
    """Whether a digit string has a valid Luhn check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_mod97(code: str) -> bool:
    """Whether an account code, without spaces, leaves 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str):
    """Leftmost addresses: each at-sign with a domain, extended back over its local part."""
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def _ibans(text: str):
    """Codes that pass mod-97, cut back to the longest group end that does."""
    done = 0
    for m in IBAN.finditer(text):
        if m.start() < done:
            continue
        code = m[1]
        for end in range(len(code), 14, -1):
            whole = end < len(code) and code[end] == " " or end == len(code) and not text[m.end(1) : m.end(1) + 1].isalnum()
            if whole and code[end - 1] != " " and passes_mod97(code[:end].replace(" ", "")):
                done = m.start() + end
                yield m.start(), done
                break


def _score(kind: str, near: str) -> float:
    """Score of a confirmed match after the lower-case text ``near``, between 0 and 1."""
    score = SCORES[kind] + CONTEXT_BONUS * bool(_RAISE[kind].search(near)) - DOUBT_COST * bool(_LOWER.search(near))
    return round(min(1.0, max(0.0, score)), 3)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All confirmed spans of a text as (kind, start, end, score), ends exclusive.

    Per kind the leftmost matches that do not overlap; a match that fails its
    check is dropped and not tried again at a shorter length. Nearby words change
    every score; the base kinds stay whatever theirs is, others from 0.5 on.
    """
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    found += [("iban", a, b) for a, b in _ibans(text)]
    found += [("ssn", *m.span()) for m in SSN.finditer(text)]
    spans = []
    for kind, start, end in found:
        score = _score(kind, text[max(0, start - CONTEXT_CHARS) : start].lower())
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            spans.append((kind, start, end, score))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def joined(spans) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{s[0]}:{s[1]}:{s[2]}" for s in spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data per row: ``id_col`` and ``spans`` (kind, start, end, score).

    Offsets count code points. Null and empty texts have no spans; repeated
    rows are answered each; other columns are ignored. No shuffle.
    """

    def make():
        return lambda texts: [[[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t)] for t in texts]]

    columns = "spans array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    return map_texts(docs, [F.col(id_col)], text_col, make, columns)


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the spans of the four base kinds, and all spans and their scores as text."""
    found = personal_data(docs)
    pick = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(pick([k])).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(text(pick(BASE_KINDS)), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
        *(F.size(pick([k])).cast("long").alias(f"n_{k}") for k in KINDS[4:]),
        F.array_join(F.transform("spans", lambda s: s["score"].cast("string")), ",").alias("scores"),
    )

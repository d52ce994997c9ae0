"""Secrets in texts: rules for known forms, and strings that look random.

Two character Markov models, one of secret values and one of ordinary
identifiers, are trained on labelled strings; a long string is reported when its
log-likelihood ratio favours the first. A string without a digit must also look less
ordinary than nearly all labelled identifiers. Everything is a column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.frames import saved, text_or_empty
from txrisk.operators.distribution import kth_smallest

#: Base rules in the order that breaks ties: pattern, the group whose length counts, and its least length.
RULES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
#: Whole strings that the models judge, and ordinary identifiers to learn from.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=-])"
IDENTIFIER = r"(?<![A-Za-z0-9_])[A-Za-z][A-Za-z0-9_]{5,}"
KINDS = (*RULES, "random")
CODES = 128
#: Share of the labelled identifiers without a digit that a string without one must exceed.
ORDINARY_SHARE = 0.9999


def _value(match: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(match, pattern, group) if group else match


def _rule_spans(kind: str) -> Column:
    """The spans of a base rule whose value is long enough."""
    pattern, group, least = RULES[kind]
    return F.filter(_spans("_text", f"_{kind}", pattern, kind), lambda s: F.char_length(_value(s["value"], pattern, group)) >= least)


def _rule_values(text: str, kind: str) -> Column:
    """The values that a base rule finds, without their positions."""
    pattern, group, least = RULES[kind]
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: _value(m, pattern, group))
    return F.filter(values, lambda v: F.char_length(v) >= least)


def _spans(text: str, found: str, pattern: str, kind: str) -> Column:
    """(start, order, end, kind, value) of every match, from the text between the matches."""
    between = F.split(F.col(text), pattern, -1)
    pairs = F.arrays_zip(F.transform(between, F.char_length).alias("gap"), F.col(found).alias("value"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + pair["gap"]
        end = start + F.coalesce(F.char_length(pair["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("end"), F.when(pair["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    start = F.struct(F.lit(0).alias("end"), empty.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(empty)


def _bigrams(value: Column) -> Column:
    """Numbers of the string's neighbouring character pairs."""
    code = lambda i: F.least(F.ascii(F.substring(value, i, F.lit(1))), F.lit(CODES - 1))
    return F.transform(F.sequence(F.lit(1), F.char_length(value) - 1), lambda i: code(i) * CODES + code(i + 1))


def _mean_ratio(value: Column, ratio: list[float]) -> Column:
    """Mean log-likelihood ratio of the string's character pairs; it has two characters or more."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratio)), ",").cast("array<double>")
    return F.aggregate(_bigrams(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / (F.char_length(value) - 1)


def ordinary_limit(samples: DataFrame, ratio: list[float]) -> float:
    """The mean ratio that nearly all labelled identifiers without a digit stay below; infinite without any.

    Every different identifier counts once. Between two of them the limit is interpolated.
    """
    plain = samples.where("is_secret = 0 AND char_length(value) > 1 AND NOT value RLIKE '[0-9]'")
    means = saved(plain.select("value").distinct().select(_mean_ratio(F.col("value"), ratio).alias("mean")), "identifier-ratios")
    n = means.count()
    if not n:
        return math.inf
    place = ORDINARY_SHARE * (n - 1)
    low = kth_smallest(means, "mean", math.floor(place) + 1)
    high = kth_smallest(means, "mean", math.ceil(place) + 1)
    return max(0.0, low + (high - low) * (place - math.floor(place)))


def train_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair from ``value``, ``is_secret`` and ``times``, one added to every count."""
    pairs = samples.where("char_length(value) > 1").select("is_secret", "times", F.explode(_bigrams(F.col("value"))).alias("pair"))
    counts = [[1.0] * CODES**2, [1.0] * CODES**2]
    for row in pairs.groupBy("is_secret", "pair").agg(F.sum("times").alias("times")).collect():
        counts[row.is_secret][row.pair] += row.times
    rows = [[sum(c[i : i + CODES]) for i in range(0, CODES**2, CODES)] for c in counts]
    return [math.log(s / rows[1][i // CODES] * rows[0][i // CODES] / o) for i, (o, s) in enumerate(zip(*counts, strict=True))]


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``value``, ``is_secret`` and ``times`` from all documents: values that a base rule finds, and identifiers that none does.

    Equal texts count once; ``times`` is how often the others hold the string.
    """
    texts = docs.select(text_or_empty(text_col).alias("text")).withColumn("key", F.xxhash64("text")).dropDuplicates(["key"])
    rest = F.col("text")
    for pattern, _, _ in RULES.values():
        rest = F.regexp_replace(rest, pattern, " ")
    labelled = lambda values, secret: F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(secret).alias("is_secret")))
    found = labelled(F.concat(*(_rule_values("text", k) for k in RULES)), 1)
    plain = labelled(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0)), 0)
    return texts.select(F.inline(F.concat(found, plain))).groupBy("value", "is_secret").agg(F.count("*").alias("times"))


def secrets(docs: DataFrame, ratio: list[float], limit: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets per row: ``id_col`` and ``spans`` (start, order, end, kind, value), sorted.

    Offsets count code points, ends exclusive. Matches of a base rule always stay;
    ``random`` spans are strings of 16 characters or more, outside them, whose mean
    log-likelihood ratio is above 0, or without a digit above ``limit``. Null and empty texts have no
    spans; repeated rows are answered each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col), text_or_empty(text_col).alias("_text"))
    patterns = {k: p for k, (p, _, _) in RULES.items()} | {"random": CANDIDATE}
    rows = rows.select("*", *(F.regexp_extract_all("_text", F.lit(p), F.lit(0)).alias(f"_{k}") for k, p in patterns.items()))
    rows = rows.select(id_col, F.concat(*map(_rule_spans, RULES)).alias("_base"), _spans("_text", "_random", CANDIDATE, "random").alias("_more"))

    def looks_random(span: Column) -> Column:
        covered = F.exists("_base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        least = F.when(F.regexp_like(span["value"], F.lit("[0-9]")), 0.0).otherwise(limit)
        return ~covered & (_mean_ratio(span["value"], ratio) > least)

    return rows.select(id_col, F.array_sort(F.concat("_base", F.filter("_more", looks_random))).alias("spans"))


def secrets_digest(docs: DataFrame) -> DataFrame:
    """Counts per base rule, a digest of their spans, and all spans as text."""
    samples = saved(labelled_strings(docs), "labelled-strings")
    ratio = train_ratio(samples)
    found = secrets(docs, ratio, ordinary_limit(samples, ratio))
    pick = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(pick([k])).cast("long").alias(f"n_{k}") for k in RULES),
        F.sha2(text(pick(RULES)), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
        F.size(pick(["random"])).cast("long").alias("n_random"),
    )

"""Holding records and tables to the feature contract.

Records are ``MAP<STRING,STRING>``; every check is a higher-order function
over the map or over a request's record array, so validation never explodes
or shuffles. Names compare exactly and case-sensitively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.scalars import DECIMAL_PATTERN
from txrisk.spec import NARROW_SQL_TYPES

_INT_RANGE = {
    "tinyint": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}


def _names(names: Sequence[str]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def numeric_value(raw: Column) -> Column:
    """The number a record value spells: JSON numbers and numeric strings, true/false as 1/0."""
    t = F.trim(raw)
    return (
        F.when(raw.isNull() | (raw == ""), F.lit(None).cast("double"))
        .when(raw == "true", F.lit(1.0))
        .when(raw == "false", F.lit(0.0))
        .when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    )


def numeric_bad(raw: Column) -> Column:
    """True when a non-empty value is not a number."""
    t = F.trim(raw)
    ok = raw.isNull() | (raw == "") | raw.isin("true", "false") | t.rlike(DECIMAL_PATTERN)
    return ~ok


def keep_contract_keys(record: Column, features: Sequence[str]) -> Column:
    """The record restricted to contract features, values unchanged."""
    names = _names(features)
    return F.map_filter(record, lambda k, v: F.array_contains(names, k))


def dropped_keys(record: Column, features: Sequence[str]) -> Column:
    """Keys outside the contract, in code-point order."""
    names = _names(features)
    return F.array_sort(F.filter(F.map_keys(record), lambda k: ~F.array_contains(names, k)))


def ordered_pairs(record: Column, features: Sequence[str]) -> Column:
    """(name, value) for each contract feature that is a key of the record, in contract order."""
    names = _names(features)
    pairs = F.transform(names, lambda f: F.struct(f.alias("name"), F.element_at(record, f).alias("value")))
    return F.filter(pairs, lambda p: F.map_contains_key(record, p["name"]))


def category_error(value: Column, allowed: Sequence[str]) -> Column:
    """NULL for an allowed value; 'null_category' or 'unknown_category' otherwise."""
    return F.when(value.isNull(), F.lit("null_category")).when(
        ~value.isin(*allowed), F.lit("unknown_category")
    )


def category_code(value: Column, allowed: Sequence[str]) -> Column:
    """0-based position of the value in the vocabulary; NULL when absent."""
    pos = F.array_position(_names(allowed), value)
    return F.when(pos > 0, (pos - 1).cast("int"))


def record_type(record: Column, category: str, allowed: Sequence[str]) -> Column:
    v = F.element_at(record, F.lit(category))
    return F.when(v.isin(*allowed), v)


def record_error(record: Column, category: str, allowed: Sequence[str], numeric: Sequence[str]) -> Column:
    """'bad_category', else 'bad_number', else NULL, for one record."""
    v = F.element_at(record, F.lit(category))
    bad_cat = v.isNull() | ~v.isin(*allowed)
    bad_num = F.exists(
        _names(numeric),
        lambda f: F.map_contains_key(record, f) & F.coalesce(numeric_bad(F.element_at(record, f)), F.lit(False)),
    )
    return F.when(bad_cat, F.lit("bad_category")).when(bad_num, F.lit("bad_number"))


def conform_record(record: Column, category: str, allowed: Sequence[str], numeric: Sequence[str]) -> list[Column]:
    """The contract's columns for one record: the category, then each numeric as a double."""
    cols = [record_type(record, category, allowed).alias(category)]
    cols += [numeric_value(F.element_at(record, F.lit(f))).alias(f) for f in numeric]
    return cols


def missing_from(records: Column, features: Sequence[str]) -> Column:
    """Contract features that no record of the request has as a key, in contract order."""
    received = received_keys(records)
    return F.filter(_names(features), lambda f: ~F.array_contains(received, f))


def received_keys(records: Column) -> Column:
    """Distinct keys over the request's records, in order of first appearance."""
    return F.array_distinct(F.flatten(F.transform(records, lambda r: F.map_keys(r))))


def any_record_error(records: Column, category: str, allowed: Sequence[str], numeric: Sequence[str]) -> Column:
    return F.exists(records, lambda r: record_error(r, category, allowed, numeric).isNotNull())


def strict_categories(df: DataFrame, col: str, allowed: Sequence[str], on_error: str = "quarantine") -> DataFrame:
    """Adds ``{col}_code`` and ``error``; with on_error='raise' fails naming the unknown values."""
    out = df.withColumn(f"{col}_code", category_code(F.col(col), allowed)).withColumn(
        "error", category_error(F.col(col), allowed)
    )
    if on_error == "raise":
        bad = [r[0] for r in out.filter(F.col("error").isNotNull()).select(col).distinct().collect()]
        if bad:
            raise ValueError(f"values outside the categories of {col}: {sorted(bad, key=lambda v: (v is None, v))}")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    return out


def narrow(df: DataFrame, training_types: dict, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns and each column of ``training_types`` cast to its narrow type.

    Floats round to the nearest single-precision value and NULLs stay NULL;
    an integer outside its narrow range fails the job rather than wrapping.
    """
    cols = []
    for f, training_type in training_types.items():
        sql_type = NARROW_SQL_TYPES[training_type]
        c = F.col(f)
        if sql_type in _INT_RANGE:
            lo, hi = _INT_RANGE[sql_type]
            c = F.when(
                c.isNotNull() & ((c < lo) | (c > hi)),
                F.raise_error(F.concat(F.lit(f"{f} out of {sql_type} range: "), c.cast("string"))),
            ).otherwise(c)
        cols.append(c.cast(sql_type).alias(f))
    return df.select(*keep, *cols)

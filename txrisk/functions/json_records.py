"""Tokenizing request bodies into records with values as written.

Python workers may not have this package installed, so the module is pickled
by value: the UDF carries its own code to the executors.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, MapType, StringType

RECORDS_TYPE = ArrayType(MapType(StringType(), StringType()))


class _Number(str):
    """A JSON number, kept as the text it was written with."""


def _compact(value) -> str:
    """JSON text of a nested value, numbers as written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if value is True:
        return "true"
    if value is False:
        return "false"
    if value is None:
        return "null"
    if isinstance(value, list):
        return "[" + ",".join(_compact(v) for v in value) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(v) for k, v in value.items()) + "}"


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _storable(text: str) -> str:
    """The text with each half of a broken surrogate pair replaced, which UTF-8 cannot hold."""
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _as_text(value):
    if value is None:
        return None
    return _storable(str(value) if isinstance(value, str) else _compact(value))


def records_of(body: str | None):
    """The body's records as lists of (key, text) maps, or None when the body is not valid.

    NaN and Infinity are not JSON, and a body nested too deeply to read is not valid either.
    """
    if body is None:
        return None
    try:
        return _records(json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_no_constant))
    except (ValueError, RecursionError):
        return None


def _records(doc):
    if not isinstance(doc, dict) or "records" not in doc:
        return None
    records = doc["records"]
    if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
        return None
    return [{_storable(k): _as_text(v) for k, v in r.items()} for r in records]


@pandas_udf(RECORDS_TYPE)
def parse_records(bodies: pd.Series) -> pd.Series:
    return pd.Series([records_of(b) for b in bodies], dtype=object)


cloudpickle.register_pickle_by_value(sys.modules[__name__])

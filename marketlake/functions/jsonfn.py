"""Canonical forms of JSON text, computed in Arrow-batched pandas UDFs.

Two forms are needed:

* ``json_value_key`` compares documents as JSON *values*: key order, white
  space and number spelling (``54``, ``54.0``, ``54e0``) do not matter, string
  contents do. Numbers are compared exactly as decimals.
* ``json_canonical_text`` is the text that configuration and schema
  fingerprints hash: keys sorted at every level, ``", "`` and ``": "``
  separators, ASCII escapes, integers as digits and other numbers as the
  shortest round-tripping double (so ``54`` and ``54.0`` differ).

Both return NULL for text that is not valid JSON (``NaN`` and ``Infinity``
are not JSON). Spark's own ``parse_json`` refuses repeated keys and keeps
number spelling apart, which is why these run in Python; the hashing itself
stays in the JVM (``sha2``).
"""

from __future__ import annotations

import json
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship these functions to Python workers by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _no_constants(name: str):
    raise ValueError(f"not JSON: {name}")


def _value_form(v) -> str:
    if isinstance(v, dict):
        items = sorted(v.items())
        return "{" + ",".join(json.dumps(k) + ":" + _value_form(x) for k, x in items) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_value_form(x) for x in v) + "]"
    if isinstance(v, Decimal):
        # From the digits themselves: arithmetic would round to the context's precision and range.
        sign, digits, exponent = v.as_tuple()
        text = "".join(map(str, digits)).lstrip("0")
        short = text.rstrip("0")
        return f"{'-' * sign}{short}e{exponent + len(text) - len(short)}" if short else "0"
    return json.dumps(v)


def value_key_of(text: str | None) -> str | None:
    """Canonical value form of one document, or None when it is not JSON."""
    if text is None:
        return None
    try:
        parsed = json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=_no_constants
        )
    except (ValueError, RecursionError):
        return None
    return _value_form(parsed)


def canonical_text_of(text: str | None) -> str | None:
    """Sorted-key text with the default separators and ASCII escapes."""
    if text is None:
        return None
    try:
        parsed = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return json.dumps(parsed, sort_keys=True)


@F.pandas_udf(T.StringType())
def _value_key_udf(s: pd.Series) -> pd.Series:
    return pd.Series([value_key_of(x) for x in s], dtype=object)


@F.pandas_udf(T.StringType())
def _canonical_udf(s: pd.Series) -> pd.Series:
    return pd.Series([canonical_text_of(x) for x in s], dtype=object)


def json_value_key(col: Column) -> Column:
    return _value_key_udf(col)


def json_canonical_text(col: Column) -> Column:
    return _canonical_udf(col)


def json_fingerprint(col: Column, digits: int = 64) -> Column:
    """Lower-case hex SHA-256 of the canonical text, cut to ``digits`` characters."""
    full = F.sha2(F.encode(json_canonical_text(col), "UTF-8"), 256)
    return full if digits >= 64 else F.substring(full, 1, digits)

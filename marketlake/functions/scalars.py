"""Scalar column expressions: decimal rounding, time chunks, derived ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_decimal(col: Column, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` places; NULL when the value does not fit.

    NaN, infinities and values whose rounded magnitude needs more than
    ``precision - scale`` integer digits become NULL, so a non-NULL input that
    comes out NULL breaks the column's type.
    """
    return col.try_cast(T.DecimalType(precision, scale))


def chunk_of(ts: Column, days: int) -> Column:
    """First day of the ``days``-wide chunk holding ``ts``, aligned to 1970-01-01 UTC."""
    day = F.unix_date(F.to_date(ts))
    return F.date_from_unix_date((F.floor(day / F.lit(days)) * F.lit(days)).cast("int"))


def chunk_start_ts(chunk: Column) -> Column:
    """The chunk's first instant as a timestamp (UTC midnight)."""
    return chunk.cast(T.TimestampType())


def ident_from(*cols: Column) -> Column:
    """A stable UUID-shaped id derived only from the given values.

    Equal tuples give equal ids; the values are serialised as a JSON array of
    strings, so NULLs and separators inside values cannot collide.
    """
    digest = F.sha2(F.to_json(F.array(*[c.cast("string") for c in cols])), 256)
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


def elapsed_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, halves away from zero; NULL while open."""
    micros = (F.unix_micros(end) - F.unix_micros(start)).cast(T.DecimalType(20, 0))
    return F.round(micros / F.lit(1000), 0).cast(T.LongType())


def sorted_flags(flags: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names whose condition is true (NULL conditions count as false)."""
    return F.array_sort(
        F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))
    )

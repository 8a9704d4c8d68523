"""Column expressions shared by the operators."""

from marketlake.functions.scalars import (
    chunk_of,
    chunk_start_ts,
    elapsed_ms,
    ident_from,
    round_decimal,
    sorted_flags,
)

__all__ = [
    "chunk_of",
    "chunk_start_ts",
    "elapsed_ms",
    "ident_from",
    "round_decimal",
    "sorted_flags",
]

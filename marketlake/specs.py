"""Table descriptors.

A ``TableSpec`` names a stored table's columns in order, its natural key,
the measures a keyed write replaces, its time column and the width of the
time chunks it is laid out in. Spark enforces no keys; the merge operators
keep them unique.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    measures: tuple[str, ...]
    time_col: str
    chunk_days: int
    # columns kept from the stored row when a key is matched
    kept_on_match: tuple[str, ...] = ("created_at",)
    # write only when a measure really changes (provider family)
    diff_aware: bool = False
    # days after which a chunk counts as cold and is compacted; None for never
    cold_days: int | None = 90

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def dtype(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


TS = T.TimestampType()
STR = T.StringType()
LONG = T.LongType()
DBL = T.DoubleType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


BARS = TableSpec(
    name="bars",
    columns=(
        ("ts", TS), ("tenant_id", STR), ("vendor", STR), ("symbol", STR), ("timeframe", STR),
        ("open_price", dec(20, 8)), ("high_price", dec(20, 8)), ("low_price", dec(20, 8)),
        ("close_price", dec(20, 8)), ("volume", LONG), ("id", STR),
        ("created_at", TS), ("updated_at", TS),
    ),
    key=("ts", "tenant_id", "vendor", "symbol", "timeframe"),
    measures=("open_price", "high_price", "low_price", "close_price", "volume"),
    time_col="ts",
    chunk_days=7,
    kept_on_match=("id", "created_at"),
)

OPTIONS = TableSpec(
    name="options_snap",
    columns=(
        ("ts", TS), ("tenant_id", STR), ("vendor", STR), ("symbol", STR), ("expiry", T.DateType()),
        ("option_type", STR), ("strike", dec(12, 2)), ("iv", dec(6, 4)), ("delta", dec(8, 6)),
        ("gamma", dec(10, 8)), ("oi", LONG), ("volume", LONG), ("spot", dec(12, 4)), ("id", STR),
        ("created_at", TS), ("updated_at", TS),
    ),
    key=("ts", "tenant_id", "vendor", "symbol", "expiry", "option_type", "strike"),
    measures=("iv", "delta", "gamma", "oi", "volume", "spot"),
    time_col="ts",
    chunk_days=7,
    kept_on_match=("id", "created_at"),
)

FUNDAMENTALS = TableSpec(
    name="fundamentals",
    columns=(
        ("asof", TS), ("tenant_id", STR), ("vendor", STR), ("symbol", STR),
        ("total_assets", dec(25, 2)), ("total_liabilities", dec(25, 2)),
        ("net_income", dec(25, 2)), ("eps", dec(10, 4)), ("id", STR),
        ("created_at", TS), ("updated_at", TS),
    ),
    key=("asof", "tenant_id", "vendor", "symbol"),
    measures=("total_assets", "total_liabilities", "net_income", "eps"),
    time_col="asof",
    chunk_days=90,
    cold_days=None,
    kept_on_match=("id", "created_at"),
)

NEWS = TableSpec(
    name="news",
    columns=(
        ("published_at", TS), ("tenant_id", STR), ("vendor", STR), ("id", STR), ("symbol", STR),
        ("title", STR), ("url", STR), ("sentiment_score", dec(5, 4)),
        ("created_at", TS), ("updated_at", TS),
    ),
    key=("published_at", "tenant_id", "vendor", "id"),
    measures=("symbol", "title", "url", "sentiment_score"),
    time_col="published_at",
    chunk_days=30,
    cold_days=30,
)

OHLCV = TableSpec(
    name="bars_ohlcv",
    columns=(
        ("provider", STR), ("symbol", STR), ("interval", STR), ("ts", TS),
        ("open", DBL), ("high", DBL), ("low", DBL), ("close", DBL), ("volume", DBL),
        ("created_at", TS), ("updated_at", TS),
    ),
    key=("provider", "symbol", "interval", "ts"),
    measures=("open", "high", "low", "close", "volume"),
    time_col="ts",
    chunk_days=7,
    diff_aware=True,
)

SIGNALS = TableSpec(
    name="signals",
    columns=(
        ("provider", STR), ("symbol", STR), ("ts", TS), ("name", STR),
        ("value", DBL), ("score", DBL), ("metadata", STR), ("created_at", TS),
    ),
    key=("provider", "symbol", "ts", "name"),
    measures=("value", "score", "metadata"),
    time_col="ts",
    chunk_days=7,
    cold_days=30,
    diff_aware=True,
)

TENANT_TABLES = (BARS, OPTIONS, FUNDAMENTALS, NEWS)
ALL_TABLES = {s.name: s for s in (BARS, OPTIONS, FUNDAMENTALS, NEWS, OHLCV, SIGNALS)}

# Column length limits of the tenant family.
MAX_VENDOR_LEN = 50
MAX_SYMBOL_LEN = 20
MAX_TIMEFRAME_LEN = 16

# Allowed values of the outbox enumerations and of option types.
OUTBOX_STATUSES = ("queued", "running", "completed", "failed", "deadletter")
OUTBOX_PRIORITIES = ("low", "medium", "high", "urgent")
OPTION_TYPES = ("C", "P")

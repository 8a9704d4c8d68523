"""Validation and normalisation of raw feed deliveries.

Each ``check_*`` function takes a feed as delivered and returns it typed and
normalised into its table's columns, plus

* ``_seq``: the delivery order (larger is later),
* ``received_at``: when it arrived,
* ``_broken``: the sorted names of the input columns that break a rule
  (empty for a valid row).

``split`` then separates valid rows from rejects. Nothing is dropped here, so
the same frame feeds the table, the dead-letter output and the data-quality
report.

Rules (the table's constraints):

* tenant family: ``tenant_id``, lower-cased, must be a known tenant; vendor at
  most 50, symbol (upper-cased, nothing trimmed) at most 20 and timeframe at
  most 16 characters; every non-NULL number must fit its decimal column
  after rounding half up, so NaN, infinities and overflow are refused;
* options: ``option_type`` exactly ``C`` or ``P``; strikes are rounded to
  cents before they act as a key;
* news: sentiment, rounded to 4 places, within [-1, 1]; id-less articles get
  an id derived from their content;
* provider bars: all five values present (NaN is a value);
* signals: value present, metadata NULL or valid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.functions.jsonfn import json_value_key
from marketlake.functions.scalars import ident_from, round_decimal, sorted_flags

# Reference tables are broadcast only below this many rows; above it the
# planner's own join choice applies.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when its row count is proven small, else leave it to the planner."""
    return F.broadcast(df) if df.count() <= max_rows else df


def known_tenant_ids(tenants: DataFrame) -> DataFrame:
    return bounded_broadcast(
        tenants.select(F.lower("id").alias("_known_tenant")).where("_known_tenant IS NOT NULL").distinct()
    )


def with_tenant_flag(df: DataFrame, tenants: DataFrame, col: str = "tenant_id") -> DataFrame:
    """Lower-case ``col`` and add ``_tenant_ok``: it names an existing tenant."""
    known = known_tenant_ids(tenants)
    out = df.withColumn(col, F.lower(F.col(col)))
    out = out.join(known, out[col] == known["_known_tenant"], "left")
    return out.withColumn("_tenant_ok", F.col("_known_tenant").isNotNull()).drop("_known_tenant")


def _fits(raw: str, rounded: Column) -> Column:
    """True when the raw number is NULL or survives rounding into its type."""
    return F.col(raw).isNull() | rounded.isNotNull()


def _tenant_family_flags(df: DataFrame, with_symbol: bool = True) -> list[tuple[str, Column]]:
    flags = [
        ("tenant_id", ~F.col("_tenant_ok")),
        ("vendor", F.length("vendor") > specs.MAX_VENDOR_LEN),
    ]
    if with_symbol:
        flags.append(("symbol", F.length("symbol") > specs.MAX_SYMBOL_LEN))
    return flags


def _decimal_columns(df: DataFrame, spec: specs.TableSpec, names: tuple[str, ...]):
    flags = []
    for c in names:
        t = spec.dtype(c)
        rounded = round_decimal(F.col(c), t.precision, t.scale)
        df = df.withColumn(f"_r_{c}", rounded)
        flags.append((c, ~_fits(c, F.col(f"_r_{c}"))))
    return df, flags


def _finish(df: DataFrame, spec: specs.TableSpec, flags, extra: tuple[str, ...] = ()) -> DataFrame:
    df = df.withColumn("_broken", sorted_flags(flags))
    cols = []
    for c in spec.names:
        if c in ("created_at", "updated_at"):
            continue
        if f"_r_{c}" in df.columns:
            cols.append(F.col(f"_r_{c}").alias(c))
        elif c in df.columns:
            cols.append(F.col(c).cast(spec.dtype(c)).alias(c))
    cols += [F.col(c) for c in extra]
    # columns describing where a row came from (file, line) pass through
    cols += [F.col(c) for c in df.columns if c.startswith("_src_")]
    cols += [F.col("seq").alias("_seq"), "received_at", "_broken"]
    return df.select(*cols)


def check_bars(feed: DataFrame, tenants: DataFrame) -> DataFrame:
    df = with_tenant_flag(feed, tenants).withColumn("symbol", F.upper("symbol"))
    df, price_flags = _decimal_columns(df, specs.BARS, specs.BARS.measures[:4])
    flags = _tenant_family_flags(df) + [
        ("timeframe", F.length("timeframe") > specs.MAX_TIMEFRAME_LEN)
    ] + price_flags
    if "id" not in df.columns:
        df = df.withColumn("id", F.lit(None).cast("string"))
    return _finish(df, specs.BARS, flags)


def check_options(feed: DataFrame, tenants: DataFrame) -> DataFrame:
    df = with_tenant_flag(feed, tenants).withColumn("symbol", F.upper("symbol"))
    df, num_flags = _decimal_columns(df, specs.OPTIONS, ("strike", "iv", "delta", "gamma", "spot"))
    flags = _tenant_family_flags(df) + [
        ("option_type", ~F.coalesce(F.col("option_type").isin(*specs.OPTION_TYPES), F.lit(False)))
    ] + num_flags
    if "id" not in df.columns:
        df = df.withColumn("id", F.lit(None).cast("string"))
    return _finish(df, specs.OPTIONS, flags)


def check_fundamentals(feed: DataFrame, tenants: DataFrame) -> DataFrame:
    df = with_tenant_flag(feed, tenants).withColumn("symbol", F.upper("symbol"))
    df, num_flags = _decimal_columns(df, specs.FUNDAMENTALS, specs.FUNDAMENTALS.measures)
    if "id" not in df.columns:
        df = df.withColumn("id", F.lit(None).cast("string"))
    return _finish(df, specs.FUNDAMENTALS, _tenant_family_flags(df) + num_flags)


def check_news(feed: DataFrame, tenants: DataFrame) -> DataFrame:
    df = with_tenant_flag(feed, tenants).withColumn("symbol", F.upper("symbol"))
    df = df.withColumn("_r_sentiment_score", round_decimal(F.col("sentiment_score"), 5, 4))
    sentiment_bad = F.col("sentiment_score").isNotNull() & (
        F.col("_r_sentiment_score").isNull() | (F.abs("_r_sentiment_score") > F.lit(1))
    )
    derived = ident_from(
        F.unix_micros("published_at"), F.col("tenant_id"), F.col("vendor"),
        F.col("symbol"), F.col("title"), F.col("url"),
    )
    if "id" not in df.columns:
        df = df.withColumn("id", F.lit(None).cast("string"))
    df = df.withColumn("id", F.coalesce(F.col("id"), derived))
    flags = _tenant_family_flags(df) + [("sentiment_score", sentiment_bad)]
    return _finish(df, specs.NEWS, flags)


def check_ohlcv(feed: DataFrame) -> DataFrame:
    df = feed.withColumn("symbol", F.upper("symbol"))
    flags = [(c, F.col(c).isNull()) for c in specs.OHLCV.measures]
    return _finish(df, specs.OHLCV, flags)


def check_signals(feed: DataFrame) -> DataFrame:
    df = feed.withColumn("symbol", F.upper("symbol")).withColumn(
        "_meta_key", json_value_key(F.col("metadata"))
    )
    flags = [
        ("value", F.col("value").isNull()),
        ("metadata", F.col("metadata").isNotNull() & F.col("_meta_key").isNull()),
    ]
    return _finish(df, specs.SIGNALS, flags, extra=("_meta_key",))


CHECKS = {
    "bar_feed": (specs.BARS, check_bars, True),
    "option_feed": (specs.OPTIONS, check_options, True),
    "fundamental_feed": (specs.FUNDAMENTALS, check_fundamentals, True),
    "news_feed": (specs.NEWS, check_news, True),
    "ohlcv_feed": (specs.OHLCV, check_ohlcv, False),
    "signal_feed": (specs.SIGNALS, check_signals, False),
}


def check_feed(feed_name: str, feed: DataFrame, tenants: DataFrame | None = None) -> DataFrame:
    """Validate ``feed`` by the rules of the table it feeds."""
    _, fn, needs_tenants = CHECKS[feed_name]
    return fn(feed, tenants) if needs_tenants else fn(feed)


def split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without ``_broken``, rejected rows with it)."""
    valid = checked.where(F.size("_broken") == 0).drop("_broken")
    rejects = checked.where(F.size("_broken") > 0)
    return valid, rejects

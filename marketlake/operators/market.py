"""Reads over the tenant tables: scopes, slices, latest values and roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.operators.keyed import latest_by
from marketlake.operators.validate import bounded_broadcast

BAR_PRESET = ["ts", "tenant_id", "vendor", "symbol", "timeframe",
              "open_price", "high_price", "low_price", "close_price", "volume"]


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def tenant_scope(table: DataFrame, tenants: DataFrame, tenant: str | None) -> DataFrame:
    """The rows one tenant sees. No tenant (NULL or empty) or an unknown one sees nothing.

    This is a scoping rule for queries, not a security boundary.
    """
    t = (tenant or "").strip().lower()
    if not t:
        return table.where(F.lit(False))
    known = bounded_broadcast(tenants.select(F.lower("id").alias("_tid")).where(F.col("_tid") == t).distinct())
    return table.where(F.col("tenant_id") == t).join(known, F.col("tenant_id") == known["_tid"], "left_semi")


def filtered_slice(
    table: DataFrame,
    spec: specs.TableSpec,
    start=None,
    end=None,
    vendor: str | None = None,
    symbol: str | None = None,
    timeframe: str | None = None,
    extra: dict | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Optional equality filters (ignored when empty or when the table lacks the
    column), a half-open ``[start, end)`` range on the time column, extra
    equalities, a column list, in time order."""
    df = table
    for name, value in (("vendor", vendor), ("symbol", symbol), ("timeframe", timeframe)):
        if value and name in spec.names:
            df = df.where(F.col(name) == (value.upper() if name == "symbol" else value))
    for name, value in (extra or {}).items():
        df = df.where(F.col(name) == F.lit(value))
    t = F.col(spec.time_col)
    if start is not None:
        df = df.where(t >= _ts(start))
    if end is not None:
        df = df.where(t < _ts(end))
    cols = columns or spec.names
    return df.select(*cols).orderBy(spec.time_col, *[k for k in spec.key if k != spec.time_col])


def bars_window(bars: DataFrame, symbol: str, timeframe: str, start, end, vendor: str) -> DataFrame:
    """One bar series over ``[start, end)``, ascending, with the ten preset columns."""
    return (
        bars.where(F.col("symbol") == symbol.upper())
        .where(F.col("timeframe") == timeframe)
        .where(F.col("vendor") == vendor)
        .where((F.col("ts") >= _ts(start)) & (F.col("ts") < _ts(end)))
        .select(*BAR_PRESET)
        .orderBy("ts")
    )


def latest_prices_view(bars: DataFrame) -> DataFrame:
    """Newest bar per (tenant, vendor, symbol) across all timeframes.

    Ties on ``ts`` go to the smallest timeframe in string order. ``price`` is
    that bar's close, even when NULL.
    """
    w = Window.partitionBy("tenant_id", "vendor", "symbol").orderBy(F.desc("ts"), F.asc("timeframe"))
    return (
        bars.select("tenant_id", "vendor", "symbol", "timeframe", "ts", "close_price")
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(
            "tenant_id", "vendor", "symbol",
            F.col("close_price").alias("price"),
            F.col("ts").alias("price_timestamp"),
        )
    )


def latest_prices(view: DataFrame, symbols: list[str], vendor: str) -> DataFrame:
    """The view's rows for a requested set of symbols (upper-cased, de-duplicated)."""
    wanted = sorted({s.upper() for s in symbols if s is not None})
    return (
        view.where(F.col("vendor") == vendor)
        .where(F.col("symbol").isin(wanted))
        .select("vendor", "symbol", "price", "price_timestamp")
    )


def data_freshness(bars: DataFrame, fundamentals: DataFrame, news: DataFrame) -> DataFrame:
    """Newest time in the bars, fundamentals and news tables (NULL when empty)."""
    parts = [
        bars.agg(F.max("ts").alias("latest_asof")).select(F.lit("bars").alias("table_name"), "latest_asof"),
        fundamentals.agg(F.max("asof").alias("latest_asof")).select(F.lit("fundamentals").alias("table_name"), "latest_asof"),
        news.agg(F.max("published_at").alias("latest_asof")).select(F.lit("news").alias("table_name"), "latest_asof"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bucket_col(ts: Column, width: str) -> Column:
    """Start of the bucket of ``width`` holding ``ts``.

    Days and hours start at 00:00 UTC, weeks on Monday (``date_trunc``, or a
    Monday-aligned window for widths in whole weeks of days); other widths are
    epoch-aligned windows.
    """
    units = {"1 day": "day", "1 week": "week", "1 hour": "hour", "1 minute": "minute", "1 month": "month"}
    if width in units:
        return F.date_trunc(units[width], ts)
    n, unit = width.split()
    if unit.startswith("day") and int(n) % 7 == 0:
        # whole weeks: 1970-01-01 was a Thursday, so shift the origin to Monday
        return F.window(ts, width, startTime="4 days").getField("start")
    return F.window(ts, width).getField("start")


def ohlcv_rollup(bars: DataFrame, timeframe: str = "1m", width: str = "1 day") -> DataFrame:
    """Roll one timeframe up per series and bucket: first open and last close by
    time (kept even when NULL), highest high, lowest low, summed volume.

    Hash aggregation with partial (map-side) aggregates; series are never
    mixed across vendors or timeframes.
    """
    series = ["tenant_id", "vendor", "symbol", "timeframe"]
    return (
        bars.where(F.col("timeframe") == timeframe)
        .withColumn("bucket", bucket_col(F.col("ts"), width))
        .groupBy(*series, "bucket")
        .agg(
            F.min_by("open_price", "ts").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "ts").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bar_count"),
        )
    )


def option_chain_latest(options: DataFrame) -> DataFrame:
    """Each contract's newest snapshot per tenant and vendor."""
    contract = ["tenant_id", "vendor", "symbol", "expiry", "option_type", "strike"]
    latest = latest_by(options.select(*contract, "ts", "iv", "delta", "gamma", "oi", "volume", "spot"), contract, order="ts")
    return latest.select(*contract, F.col("ts").alias("snapshot_ts"), "iv", "delta", "gamma", "oi", "volume", "spot")


def latest_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """Each company's most recent statement; older values never fill in NULLs."""
    company = ["tenant_id", "vendor", "symbol"]
    cols = company + ["asof", "total_assets", "total_liabilities", "net_income", "eps"]
    return latest_by(fundamentals.select(*cols), company, order="asof").select(*cols)


def tenant_table_counts(tenants: DataFrame, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per tenant and table: row count and time range, also for tenants with no rows.

    Each table is aggregated by tenant first (one small row per tenant), then
    joined to the tenants, so no pairs are enumerated.
    """
    labels = tenants.select(F.lower("id").alias("_tid"), F.col("tenant_id").alias("tenant_label"))
    out = None
    for name, (df, time_col) in tables.items():
        agg = df.groupBy(F.col("tenant_id").alias("_tid")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(time_col).alias("earliest"),
            F.max(time_col).alias("latest"),
        )
        part = labels.join(agg, "_tid", "left").select(
            "tenant_label",
            F.lit(name).alias("table_name"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            "earliest",
            "latest",
        )
        out = part if out is None else out.unionByName(part)
    return out

"""Jobs over the tenant tables: scoped reads, latest values, roll-ups, quality reports.

Each job takes the session and the folder of raw tables, builds the keyed
tables from their feeds (see ``sources.feeds.built_table``) and returns a lazy
DataFrame. Parameters default to the values used in the documentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.operators import market as ops
from marketlake.operators import quality
from marketlake.operators.validate import split
from marketlake.plans.common import DEFAULT_TENANT_LABEL, keyed_table, tenant_id_for, top_symbols
from marketlake.sources.feeds import FEED_OF, built_table, checked_feed, load
from marketlake.sources.feeds_sql import (
    BAR_ID_SQL,
    BARS_TABLE_CTE,
    FUNDAMENTALS_TABLE_CTE,
    KNOWN_TENANTS_CTE,
    NEWS_TABLE_CTE,
    OPTIONS_TABLE_CTE,
)


def _tenant(spark: SparkSession, data_dir: str, tenant: str | None, label: str = DEFAULT_TENANT_LABEL):
    tenants = load(spark, data_dir, "tenants")
    if tenant is None:
        tenant = tenant_id_for(tenants, label)
    return tenants, tenant


def bars_table(spark: SparkSession, data_dir: str, store: str | None = None, start=None, end=None) -> DataFrame:
    """The bars table: the stored one, or without a store the one the whole bar feed gives."""
    return keyed_table(spark, data_dir, "bars", store, start, end)


def tenant_scope(spark: SparkSession, data_dir: str, tenant: str | None = None, store: str | None = None) -> DataFrame:
    """The bars table as one tenant sees it; nothing without a (known) tenant."""
    tenants, tenant = _tenant(spark, data_dir, tenant)
    cols = [c for c in specs.BARS.names if c not in ("created_at", "updated_at")]
    return ops.tenant_scope(bars_table(spark, data_dir, store), tenants, tenant).select(*cols)


def tenant_write_check(spark: SparkSession, data_dir: str, tenant: str | None = None) -> DataFrame:
    """Bar deliveries a writer scoped to ``tenant`` must refuse."""
    _, tenant = _tenant(spark, data_dir, tenant)
    return quality.tenant_write_check(load(spark, data_dir, "bar_feed"), tenant)


def tenant_fk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and outbox requests naming a tenant that does not exist."""
    tenants = load(spark, data_dir, "tenants")
    sources = {f: (load(spark, data_dir, f), "seq") for f in ("bar_feed", "option_feed", "fundamental_feed", "news_feed")}
    sources["job_requests"] = (load(spark, data_dir, "job_requests"), "request_id")
    return quality.tenant_fk_check(sources, tenants)


def filtered_slice(
    spark: SparkSession,
    data_dir: str,
    tenant: str | None = None,
    vendor: str | None = "tessera",
    symbol: str | None = None,
    timeframe: str | None = "1h",
    start: str = "2025-04-01 00:00:00",
    end: str = "2025-04-15 00:00:00",
    store: str | None = None,
) -> DataFrame:
    """One tenant's bars over ``[start, end)`` with optional filters, in time order."""
    tenants, tenant = _tenant(spark, data_dir, tenant)
    scoped = ops.tenant_scope(bars_table(spark, data_dir, store, start, end), tenants, tenant)
    cols = [c for c in specs.BARS.names if c not in ("created_at", "updated_at")]
    return ops.filtered_slice(scoped, specs.BARS, start, end, vendor, symbol, timeframe, columns=cols)


def bars_window(
    spark: SparkSession,
    data_dir: str,
    tenant: str | None = None,
    symbol: str | None = None,
    timeframe: str = "1m",
    vendor: str = "tessera",
    start: str = "2025-03-03 00:00:00",
    end: str = "2025-06-02 00:00:00",
    store: str | None = None,
) -> DataFrame:
    """One series of one tenant over ``[start, end)``, ascending by time."""
    tenants, tenant = _tenant(spark, data_dir, tenant)
    if not tenant:
        raise ValueError("bars_window needs a tenant")
    if symbol is None:
        top = top_symbols(load(spark, data_dir, "bar_feed"), 1)
        symbol = top[0].lower() if top else ""
    scoped = ops.tenant_scope(bars_table(spark, data_dir, store, start, end), tenants, tenant)
    return ops.bars_window(scoped, symbol, timeframe, start, end, vendor)


def latest_prices_view(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Close and time of the newest bar per tenant, vendor and symbol."""
    return ops.latest_prices_view(bars_table(spark, data_dir, store))


def latest_prices(
    spark: SparkSession,
    data_dir: str,
    tenant: str | None = None,
    vendor: str = "tessera",
    symbols: list[str] | None = None,
    store: str | None = None,
) -> DataFrame:
    """Latest price of a set of symbols for one tenant and vendor."""
    tenants, tenant = _tenant(spark, data_dir, tenant)
    if not tenant:
        raise ValueError("latest_prices needs a tenant")
    if symbols is None:
        top = [s.lower() for s in top_symbols(load(spark, data_dir, "bar_feed"), 5)]
        symbols = top + ["zzzz9"] + top[:1]
    scoped = ops.tenant_scope(bars_table(spark, data_dir, store), tenants, tenant)
    return ops.latest_prices(ops.latest_prices_view(scoped), symbols, vendor)


def data_freshness(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Newest time held in the bars, fundamentals and news tables."""
    return ops.data_freshness(*[keyed_table(spark, data_dir, name, store) for name in ("bars", "fundamentals", "news")])


def ohlcv_rollup(spark: SparkSession, data_dir: str, timeframe: str = "1m", width: str = "1 day",
                 store: str | None = None) -> DataFrame:
    """Daily (or other width) OHLCV bars per series from one source timeframe."""
    return ops.ohlcv_rollup(bars_table(spark, data_dir, store), timeframe, width)


def option_chain_latest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The current option chain: each contract's newest snapshot."""
    return ops.option_chain_latest(keyed_table(spark, data_dir, "options_snap", store))


def option_chain_asof(spark: SparkSession, data_dir: str, as_of: str = "2025-04-15 15:00:00",
                      store: str | None = None) -> DataFrame:
    """The option chain as it stood at ``as_of``: each contract's newest snapshot up to then."""
    snapshots = keyed_table(spark, data_dir, "options_snap", store)
    return ops.option_chain_latest(snapshots.where(F.col("ts") <= F.lit(as_of).cast("timestamp")))


def latest_fundamentals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each company's most recent statement per tenant and vendor."""
    return ops.latest_fundamentals(keyed_table(spark, data_dir, "fundamentals", store))


def tenant_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and time range per tenant and tenant-owned table."""
    tables = {
        spec.name: (built_table(spark, data_dir, spec.name), spec.time_col) for spec in specs.TENANT_TABLES
    }
    return ops.tenant_table_counts(load(spark, data_dir, "tenants"), tables)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars loaded so that the first valid delivery of each key wins."""
    cols = list(specs.BARS.key) + list(specs.BARS.measures)
    return built_table(spark, data_dir, "bars", first=True).select(*cols)


def bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar keys delivered more than once with differing measures."""
    valid, _ = split(checked_feed(spark, data_dir, "bar_feed"))
    return quality.bar_corrections(valid)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused deliveries per feed and broken column, with their share of the feed."""
    checked = {feed: checked_feed(spark, data_dir, feed) for feed in FEED_OF.values()}
    return quality.reject_summary(checked)


def refused_deliveries(spark: SparkSession, data_dir: str, feeds=None) -> DataFrame:
    """Every refused delivery with the columns that broke a rule (tenant feeds by default)."""
    out = None
    for feed in feeds or ("bar_feed", "option_feed", "fundamental_feed", "news_feed"):
        part = quality.refused_columns(checked_feed(spark, data_dir, feed), feed)
        out = part if out is None else out.unionByName(part)
    return out


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table constraints applied to all six feeds: each refused delivery
    (distinct feed and seq) with the sorted input columns that break a rule."""
    return refused_deliveries(spark, data_dir, feeds=tuple(FEED_OF.values()))



# Reference SQL (DuckDB) for the jobs above whose whole result SQL can state.
_BARS = f"WITH {KNOWN_TENANTS_CTE}, {BARS_TABLE_CTE}"
_ACME = "(SELECT lower(id) FROM tenants WHERE tenant_id = 'acme-capital')"

LATEST_PRICES_VIEW_SQL = _BARS + """
SELECT tenant_id, vendor, symbol, close_price AS price, ts AS price_timestamp FROM bars
QUALIFY row_number() OVER (PARTITION BY tenant_id, vendor, symbol ORDER BY ts DESC, timeframe ASC) = 1
"""

LATEST_PRICES_SQL = _BARS + f""",
top AS (SELECT upper(symbol) AS s FROM bar_feed WHERE symbol IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5),
wanted AS (SELECT s FROM top UNION SELECT 'ZZZZ9'),
scoped AS (SELECT * FROM bars WHERE tenant_id = {_ACME}
           QUALIFY row_number() OVER (PARTITION BY tenant_id, vendor, symbol ORDER BY ts DESC, timeframe ASC) = 1)
SELECT vendor, symbol, close_price AS price, ts AS price_timestamp FROM scoped
WHERE vendor = 'tessera' AND symbol IN (SELECT s FROM wanted)
"""

DATA_FRESHNESS_SQL = f"WITH {KNOWN_TENANTS_CTE}, {BARS_TABLE_CTE}, {FUNDAMENTALS_TABLE_CTE}, {NEWS_TABLE_CTE}" + """
SELECT 'bars' AS table_name, (SELECT max(ts) FROM bars) AS latest_asof
UNION ALL SELECT 'fundamentals', (SELECT max("asof") FROM fundamentals)
UNION ALL SELECT 'news', (SELECT max(published_at) FROM news)
"""

OHLCV_ROLLUP_SQL = _BARS + """
SELECT tenant_id, vendor, symbol, timeframe, date_trunc('day', ts) AS bucket,
       (arg_min({'v': open_price}, ts)).v AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       (arg_max({'v': close_price}, ts)).v AS close_price, sum(volume) AS volume, count(*) AS bar_count
FROM bars WHERE timeframe = '1m'
GROUP BY tenant_id, vendor, symbol, timeframe, date_trunc('day', ts)
"""

OPTION_CHAIN_LATEST_SQL = f"WITH {KNOWN_TENANTS_CTE}, {OPTIONS_TABLE_CTE}" + """
SELECT tenant_id, vendor, symbol, expiry, option_type, strike, ts AS snapshot_ts, iv, delta, gamma, oi, volume, spot
FROM options_snap
QUALIFY row_number() OVER (PARTITION BY tenant_id, vendor, symbol, expiry, option_type, strike ORDER BY ts DESC) = 1
"""

OPTION_CHAIN_ASOF_SQL = OPTION_CHAIN_LATEST_SQL.replace(
    "FROM options_snap\nQUALIFY", "FROM options_snap WHERE ts <= TIMESTAMP '2025-04-15 15:00:00'\nQUALIFY")

LATEST_FUNDAMENTALS_SQL = f"WITH {KNOWN_TENANTS_CTE}, {FUNDAMENTALS_TABLE_CTE}" + """
SELECT tenant_id, vendor, symbol, "asof", total_assets, total_liabilities, net_income, eps FROM fundamentals
QUALIFY row_number() OVER (PARTITION BY tenant_id, vendor, symbol ORDER BY "asof" DESC) = 1
"""

TENANT_TABLE_COUNTS_SQL = (
    f"WITH {KNOWN_TENANTS_CTE}, {BARS_TABLE_CTE}, {OPTIONS_TABLE_CTE}, {FUNDAMENTALS_TABLE_CTE}, {NEWS_TABLE_CTE}"
    + """,
counts AS (
  SELECT 'bars' AS table_name, tenant_id, count(*) AS n, min(ts) AS lo, max(ts) AS hi FROM bars GROUP BY tenant_id
  UNION ALL SELECT 'options_snap', tenant_id, count(*), min(ts), max(ts) FROM options_snap GROUP BY tenant_id
  UNION ALL SELECT 'fundamentals', tenant_id, count(*), min("asof"), max("asof") FROM fundamentals GROUP BY tenant_id
  UNION ALL SELECT 'news', tenant_id, count(*), min(published_at), max(published_at) FROM news GROUP BY tenant_id),
names AS (SELECT * FROM (VALUES ('bars'), ('options_snap'), ('fundamentals'), ('news')) v(table_name))
SELECT t.tenant_id AS tenant_label, n.table_name, coalesce(c.n, 0) AS rows, c.lo AS earliest, c.hi AS latest
FROM tenants t CROSS JOIN names n
LEFT JOIN counts c ON c.tenant_id = lower(t.id) AND c.table_name = n.table_name
""")

INSERT_IF_ABSENT_SQL = _BARS + """
SELECT ts, tenant_id, vendor, symbol, timeframe, open_price, high_price, low_price, close_price, volume
FROM bars_valid
QUALIFY row_number() OVER (PARTITION BY ts, tenant_id, vendor, symbol, timeframe ORDER BY seq ASC) = 1
"""

BAR_CORRECTIONS_SQL = _BARS + """,
d AS (SELECT DISTINCT seq, ts, tenant_id, vendor, symbol, timeframe, open_price, high_price, low_price,
                      close_price, volume FROM bars_valid),
v AS (SELECT ts, tenant_id, vendor, symbol, timeframe, count(*) AS versions FROM (
        SELECT DISTINCT ts, tenant_id, vendor, symbol, timeframe, open_price, high_price, low_price, close_price, volume
        FROM d) GROUP BY ALL),
k AS (SELECT ts, tenant_id, vendor, symbol, timeframe, count(*) AS deliveries, min(seq) AS first_seq,
             max(seq) AS last_seq,
             (arg_min({'v': close_price}, seq)).v IS DISTINCT FROM (arg_max({'v': close_price}, seq)).v AS close_changed
      FROM d GROUP BY ALL)
SELECT k.ts, k.tenant_id, k.vendor, k.symbol, k.timeframe, deliveries, versions, first_seq, last_seq, close_changed
FROM k JOIN v USING (ts, tenant_id, vendor, symbol, timeframe) WHERE versions >= 2
"""

TENANT_WRITE_CHECK_SQL = f"""
SELECT DISTINCT seq, tenant_id FROM bar_feed
WHERE tenant_id IS NULL OR lower(tenant_id) <> {_ACME}
"""

TENANT_FK_CHECK_SQL = f"WITH {KNOWN_TENANTS_CTE}" + """
SELECT 'bar_feed' AS source, lower(tenant_id) AS tenant_id, count(DISTINCT seq) AS rows FROM bar_feed
WHERE tenant_id IS NOT NULL AND lower(tenant_id) NOT IN (SELECT tid FROM known) GROUP BY 2
UNION ALL SELECT 'option_feed', lower(tenant_id), count(DISTINCT seq) FROM option_feed
WHERE tenant_id IS NOT NULL AND lower(tenant_id) NOT IN (SELECT tid FROM known) GROUP BY 2
UNION ALL SELECT 'fundamental_feed', lower(tenant_id), count(DISTINCT seq) FROM fundamental_feed
WHERE tenant_id IS NOT NULL AND lower(tenant_id) NOT IN (SELECT tid FROM known) GROUP BY 2
UNION ALL SELECT 'news_feed', lower(tenant_id), count(DISTINCT seq) FROM news_feed
WHERE tenant_id IS NOT NULL AND lower(tenant_id) NOT IN (SELECT tid FROM known) GROUP BY 2
UNION ALL SELECT 'job_requests', lower(tenant_id), count(DISTINCT request_id) FROM job_requests
WHERE tenant_id IS NOT NULL AND lower(tenant_id) NOT IN (SELECT tid FROM known) GROUP BY 2
"""


def _flag(cond: str, name: str) -> str:
    return f"CASE WHEN {cond} THEN '{name}' END"


def _ok(raw: str, rounded: str) -> str:
    return f"NOT ({raw} IS NULL OR {rounded} IS NOT NULL)"


_TENANT_BAD = "NOT ((tenant_id IN (SELECT tid FROM known)) IS TRUE)"

REJECT_SUMMARY_SQL = (
    f"WITH {KNOWN_TENANTS_CTE}, {BARS_TABLE_CTE}, {OPTIONS_TABLE_CTE}, {FUNDAMENTALS_TABLE_CTE}, {NEWS_TABLE_CTE}, "
    "ohlcv_typed0 AS (SELECT * FROM ohlcv_feed), sig_typed0 AS (SELECT * FROM signal_feed),"
    + f"""
flags AS (
  SELECT 'bar_feed' AS feed, seq, unnest(list_filter([
    {_flag(_TENANT_BAD, 'tenant_id')}, {_flag('length(vendor) > 50', 'vendor')},
    {_flag('length(symbol) > 20', 'symbol')}, {_flag('length(timeframe) > 16', 'timeframe')},
    {_flag(_ok('raw_open', 'open_price'), 'open_price')}, {_flag(_ok('raw_high', 'high_price'), 'high_price')},
    {_flag(_ok('raw_low', 'low_price'), 'low_price')}, {_flag(_ok('raw_close', 'close_price'), 'close_price')}
  ], lambda x: x IS NOT NULL)) AS column_name FROM bars_typed
  UNION ALL
  SELECT 'option_feed', seq, unnest(list_filter([
    {_flag(_TENANT_BAD, 'tenant_id')}, {_flag('length(vendor) > 50', 'vendor')},
    {_flag('length(symbol) > 20', 'symbol')}, {_flag("option_type IS NULL OR option_type NOT IN ('C', 'P')", 'option_type')},
    {_flag(_ok('raw_strike', 'strike'), 'strike')}, {_flag(_ok('raw_iv', 'iv'), 'iv')},
    {_flag(_ok('raw_delta', 'delta'), 'delta')}, {_flag(_ok('raw_gamma', 'gamma'), 'gamma')},
    {_flag(_ok('raw_spot', 'spot'), 'spot')}
  ], lambda x: x IS NOT NULL)) FROM opt_typed
  UNION ALL
  SELECT 'fundamental_feed', seq, unnest(list_filter([
    {_flag(_TENANT_BAD, 'tenant_id')}, {_flag('length(vendor) > 50', 'vendor')},
    {_flag('length(symbol) > 20', 'symbol')},
    {_flag(_ok('raw_ta', 'total_assets'), 'total_assets')}, {_flag(_ok('raw_tl', 'total_liabilities'), 'total_liabilities')},
    {_flag(_ok('raw_ni', 'net_income'), 'net_income')}, {_flag(_ok('raw_eps', 'eps'), 'eps')}
  ], lambda x: x IS NOT NULL)) FROM fund_typed
  UNION ALL
  SELECT 'news_feed', seq, unnest(list_filter([
    {_flag(_TENANT_BAD, 'tenant_id')}, {_flag('length(vendor) > 50', 'vendor')},
    {_flag('length(symbol) > 20', 'symbol')},
    {_flag('raw_sent IS NOT NULL AND (sentiment_score IS NULL OR abs(sentiment_score) > 1)', 'sentiment_score')}
  ], lambda x: x IS NOT NULL)) FROM news_typed
  UNION ALL
  SELECT 'ohlcv_feed', seq, unnest(list_filter([
    {_flag('open IS NULL', 'open')}, {_flag('high IS NULL', 'high')}, {_flag('low IS NULL', 'low')},
    {_flag('close IS NULL', 'close')}, {_flag('volume IS NULL', 'volume')}
  ], lambda x: x IS NOT NULL)) FROM ohlcv_typed0
  UNION ALL
  SELECT 'signal_feed', seq, unnest(list_filter([
    {_flag('value IS NULL', 'value')}, {_flag('metadata IS NOT NULL AND NOT json_valid(metadata)', 'metadata')}
  ], lambda x: x IS NOT NULL)) FROM sig_typed0),
totals AS (
  SELECT 'bar_feed' AS feed, count(DISTINCT seq) AS n FROM bar_feed
  UNION ALL SELECT 'option_feed', count(DISTINCT seq) FROM option_feed
  UNION ALL SELECT 'fundamental_feed', count(DISTINCT seq) FROM fundamental_feed
  UNION ALL SELECT 'news_feed', count(DISTINCT seq) FROM news_feed
  UNION ALL SELECT 'ohlcv_feed', count(DISTINCT seq) FROM ohlcv_feed
  UNION ALL SELECT 'signal_feed', count(DISTINCT seq) FROM signal_feed)
SELECT f.feed, f.column_name, count(DISTINCT f.seq) AS rejected, count(DISTINCT f.seq) / t.n AS share
FROM flags f JOIN totals t USING (feed) GROUP BY f.feed, f.column_name, t.n
""")

BARS_WINDOW_SQL = _BARS + f""",
top AS (SELECT upper(symbol) AS s FROM bar_feed WHERE symbol IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT ts, tenant_id, vendor, symbol, timeframe, open_price, high_price, low_price, close_price, volume FROM bars
WHERE tenant_id = {_ACME} AND symbol = (SELECT s FROM top) AND timeframe = '1m' AND vendor = 'tessera'
  AND ts >= TIMESTAMP '2025-03-03 00:00:00' AND ts < TIMESTAMP '2025-06-02 00:00:00'
"""

# The refusal flags of the reject report: one row per delivery and broken column.
REJECT_FLAGS_SQL_PREFIX = REJECT_SUMMARY_SQL[: REJECT_SUMMARY_SQL.index("totals AS (")].rstrip().rstrip(",")

CHECK_CONSTRAINTS_SQL = REJECT_FLAGS_SQL_PREFIX + """
SELECT feed, seq, list_sort(list_distinct(list(column_name))) AS columns FROM flags GROUP BY feed, seq
"""

_BAR_COLS = "ts, tenant_id, vendor, symbol, timeframe, open_price, high_price, low_price, close_price, volume"

TENANT_SCOPE_SQL = _BARS + f"""
SELECT {_BAR_COLS}, {BAR_ID_SQL} AS id FROM bars WHERE tenant_id = {_ACME}
"""

FILTERED_SLICE_SQL = _BARS + f"""
SELECT {_BAR_COLS}, {BAR_ID_SQL} AS id FROM bars
WHERE tenant_id = {_ACME} AND vendor = 'tessera' AND timeframe = '1h'
  AND ts >= TIMESTAMP '2025-04-01 00:00:00' AND ts < TIMESTAMP '2025-04-15 00:00:00'
"""

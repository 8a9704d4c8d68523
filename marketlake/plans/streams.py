"""Streaming jobs: each reads its feed as a stream with a checkpoint under a
store folder, runs until the available input is processed, and returns the
table it maintains.

The same functions serve a continuous deployment: pass a store folder that
persists between runs and a processing-time trigger to keep them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.operators.monitoring import LATENCY_BOUNDS
from marketlake.plans import layout
from marketlake.session import run_dir
from marketlake.sources.feeds import TABLE_OF, load
from marketlake.plans.market import OHLCV_ROLLUP_SQL, REJECT_FLAGS_SQL_PREFIX
from marketlake.plans.runs import RUNS_CTE
from marketlake.sources.feeds_sql import (
    BAR_ID_SQL,
    BARS_TABLE_CTE,
    FUNDAMENTAL_ID_SQL,
    NEWS_ID_SQL,
    OPTION_ID_SQL,
    FUNDAMENTALS_TABLE_CTE,
    KNOWN_TENANTS_CTE,
    NEWS_TABLE_CTE,
    OPTIONS_TABLE_CTE,
    SIGNALS_TABLE_CTE,
)
from marketlake.streaming import derived
from marketlake.streaming.ingest import (
    KIND_OF_FEED,
    StoreLayout,
    batch_reports,
    read_feed_stream,
    refusals,
    run_feed_stream,
    run_mixed_stream,
    tag_feeds,
)

TENANT_FEEDS = ("bar_feed", "option_feed", "fundamental_feed", "news_feed")


def _source(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    schema = load(spark, data_dir, feed).schema
    return read_feed_stream(spark, data_dir, feed, schema, glob=f"{feed}.parquet*")


def _store(spark: SparkSession, store: str | None, job: str) -> StoreLayout:
    return StoreLayout(store or run_dir(spark, job))


def ingest_feed(spark: SparkSession, data_dir: str, feed: str, store: str | None = None) -> DataFrame:
    """Stream ``feed`` into its keyed table and return the table."""
    st = _store(spark, store, f"stream-{feed}")
    spec = specs.ALL_TABLES[TABLE_OF[feed]]
    tenants = (lambda: load(spark, data_dir, "tenants")) if spec in specs.TENANT_TABLES else None
    run_feed_stream(spark, _source(spark, data_dir, feed), feed, st, tenants).awaitTermination()
    return layout.public(layout.read_table(spark, spec, st.table(spec.name)), spec)


def bars_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the tenant bar feed into the bars table."""
    return ingest_feed(spark, data_dir, "bar_feed", store)


def options_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream option snapshots into the options table."""
    return ingest_feed(spark, data_dir, "option_feed", store)


def fundamentals_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream company statements into the fundamentals table (restatements replace)."""
    return ingest_feed(spark, data_dir, "fundamental_feed", store)


def news_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream headlines into the news table (content ids for id-less articles)."""
    return ingest_feed(spark, data_dir, "news_feed", store)


def ohlcv_diff_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream provider bars into the provider bar table, writing only real changes."""
    return ingest_feed(spark, data_dir, "ohlcv_feed", store)


def signals_diff_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream model signals into the signals table, writing only real changes."""
    return ingest_feed(spark, data_dir, "signal_feed", store)


def _run_mixed(spark: SparkSession, data_dir: str, store: str | None) -> StoreLayout:
    st = _store(spark, store, "stream-mixed")
    source = tag_feeds({f: _source(spark, data_dir, f) for f in TENANT_FEEDS})
    run_mixed_stream(spark, source, st, lambda: load(spark, data_dir, "tenants")).awaitTermination()
    return st


def mixed_stream_route(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fan one mixed stream of tenant records out to the four tables; counts per kind."""
    st = _run_mixed(spark, data_dir, store)
    out = None
    for feed in TENANT_FEEDS:
        spec = specs.ALL_TABLES[TABLE_OF[feed]]
        rep = batch_reports(spark, st, feed).agg(
            F.coalesce(F.sum("received"), F.lit(0)).cast("long").alias("received"),
            F.coalesce(F.sum("rejected"), F.lit(0)).cast("long").alias("rejected"),
        )
        stored = layout.read_table(spark, spec, st.table(spec.name)).agg(F.count(F.lit(1)).alias("stored"))
        part = rep.join(stored).select(F.lit(KIND_OF_FEED[feed]).alias("kind"), "received", "rejected", "stored")
        out = part if out is None else out.unionByName(part)
    return out


def stream_dead_letter(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every tenant-feed delivery the ingest refuses, with its broken columns."""
    st = _run_mixed(spark, data_dir, store)
    out = None
    for feed in TENANT_FEEDS:
        part = refusals(spark, st, feed)
        out = part if out is None else out.unionByName(part)
    return out.dropDuplicates(["feed", "seq"])


def rollup_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Keep the daily roll-up of 1-minute bars current while bars stream in."""
    st = _store(spark, store, "stream-rollup")
    derived.run_rollup_stream(spark, _source(spark, data_dir, "bar_feed"), st, lambda: load(spark, data_dir, "tenants")).awaitTermination()
    return layout.public(layout.read_table(spark, derived.ROLLUP, st.table(derived.ROLLUP.name)), derived.ROLLUP)


def latest_prices_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The latest price of every series, kept current while bars stream in."""
    st = _store(spark, store, "stream-latest-prices")
    derived.run_latest_prices_stream(spark, _source(spark, data_dir, "bar_feed"), st, lambda: load(spark, data_dir, "tenants")).awaitTermination()
    return derived.latest_price_state(spark, st).select("tenant_id", "vendor", "symbol", "price", F.col("ts").alias("price_timestamp"))


def stream_write_stats(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per-minute write statistics per sink maintained from the streaming coordinator log."""
    st = _store(spark, store, "stream-write-stats")
    derived.run_write_stats_stream(spark, _source(spark, data_dir, "coordinator_log"), st).awaitTermination()
    return layout.public(layout.read_table(spark, derived.WRITE_STATS, st.table(derived.WRITE_STATS.name)), derived.WRITE_STATS)


def coordinator_dashboard(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Queue depth, write rates and latency percentiles of each coordinator at every minute, kept current from its live log."""
    st = _store(spark, store, "stream-dashboard")
    derived.run_dashboard_stream(spark, _source(spark, data_dir, "coordinator_log"), st).awaitTermination()
    return layout.public(layout.read_table(spark, derived.DASHBOARD, st.table(derived.DASHBOARD.name)), derived.DASHBOARD)


def stream_backlog_transitions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Back-pressure events emitted live from the streaming coordinator log."""
    st = _store(spark, store, "stream-backlog")
    derived.run_backlog_stream(spark, _source(spark, data_dir, "coordinator_log"), st).awaitTermination()
    return spark.read.schema(derived.EVENT_SCHEMA).parquet(st.table("backlog_events"))


def stream_job_run_state(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The run-tracking table kept current from the streaming run event log."""
    st = _store(spark, store, "stream-job-runs")
    derived.run_job_state_stream(spark, _source(spark, data_dir, "run_events"), st).awaitTermination()
    return derived.job_runs(spark, st).select(
        "id", "job_name", "status", "rows_written", "rows_failed", "symbols", "min_ts", "max_ts",
        "error_message", "started_at", "completed_at", "elapsed_ms",
    )


# Reference SQL (DuckDB) for the streams whose final state SQL can state.
ROLLUP_REFRESH_SQL = OHLCV_ROLLUP_SQL

STREAM_DEAD_LETTER_SQL = REJECT_FLAGS_SQL_PREFIX + """
SELECT feed, seq, list_sort(list_distinct(list(column_name))) AS columns FROM flags
WHERE feed IN ('bar_feed', 'option_feed', 'fundamental_feed', 'news_feed') GROUP BY feed, seq
"""

MIXED_STREAM_ROUTE_SQL = (
    f"WITH {KNOWN_TENANTS_CTE}, {BARS_TABLE_CTE}, {OPTIONS_TABLE_CTE}, {FUNDAMENTALS_TABLE_CTE}, {NEWS_TABLE_CTE}"
    + """
SELECT 'bars' AS kind, (SELECT count(*) FROM bar_feed) AS received,
       (SELECT count(*) FROM bar_feed) - (SELECT count(*) FROM bars_valid) AS rejected, (SELECT count(*) FROM bars) AS stored
UNION ALL SELECT 'options', (SELECT count(*) FROM option_feed),
       (SELECT count(*) FROM option_feed) - (SELECT count(*) FROM opt_valid), (SELECT count(*) FROM options_snap)
UNION ALL SELECT 'fundamentals', (SELECT count(*) FROM fundamental_feed),
       (SELECT count(*) FROM fundamental_feed) - (SELECT count(*) FROM fund_valid), (SELECT count(*) FROM fundamentals)
UNION ALL SELECT 'news', (SELECT count(*) FROM news_feed),
       (SELECT count(*) FROM news_feed) - (SELECT count(*) FROM news_valid), (SELECT count(*) FROM news)
""")

STREAM_WRITE_STATS_SQL = """
WITH a AS (SELECT DISTINCT entry_id, sink, timezone('UTC', ts) AS ts, status, "rows" FROM coordinator_log)
SELECT sink, date_trunc('minute', ts) AS bucket, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'failure') AS failures,
       coalesce(sum("rows") FILTER (WHERE status = 'success'), 0) AS rows_written
FROM a GROUP BY sink, date_trunc('minute', ts)
"""

# Reference SQL (DuckDB): every minute looks back at the attempts themselves, not at histograms per minute.
_QUANTILE_SQL = f"""CASE WHEN len(l) = 0 THEN NULL ELSE (
  WITH c AS (SELECT list_transform({[*LATENCY_BOUNDS, float("1e308")]}, lambda b: len(list_filter(l, lambda x: x <= b))) AS n),
  i AS (SELECT n, list_position(list_transform(n, lambda v: v >= len(l) * {{q}}), true) AS i FROM c)
  SELECT CASE WHEN i > {len(LATENCY_BOUNDS)} THEN {LATENCY_BOUNDS[-1]}
         ELSE ([0.0] || {LATENCY_BOUNDS})[i] + ({LATENCY_BOUNDS}[i] - ([0.0] || {LATENCY_BOUNDS})[i])
              * (len(l) * {{q}} - ([0] || n)[i]) / (n[i] - ([0] || n)[i]) END FROM i) END"""
COORDINATOR_DASHBOARD_SQL = f"""
WITH a AS (SELECT DISTINCT entry_id, coordinator_id, timezone('UTC', ts) AS ts, status, queue_size, latency_s FROM coordinator_log),
m AS (SELECT DISTINCT coordinator_id, date_trunc('minute', ts) + k * INTERVAL 1 MINUTE AS minute FROM a, range(1, 6) r(k)),
w AS (SELECT m.coordinator_id, m.minute, arg_max(queue_size, (ts, entry_id)) AS depth,
             count(*) FILTER (WHERE status = 'success' AND ts >= minute - INTERVAL 1 MINUTE) / 60.0 AS written,
             count(*) FILTER (WHERE status = 'failure' AND ts >= minute - INTERVAL 1 MINUTE) / 60.0 AS failed,
             coalesce(list(latency_s) FILTER (WHERE latency_s IS NOT NULL), []) AS l
      FROM m JOIN a ON a.coordinator_id = m.coordinator_id AND ts < minute AND ts >= minute - INTERVAL 5 MINUTE
      GROUP BY m.coordinator_id, m.minute)
SELECT coordinator_id, minute, depth, written, failed, {_QUANTILE_SQL.format(q=0.5)}, {_QUANTILE_SQL.format(q=0.95)}, {_QUANTILE_SQL.format(q=0.99)} FROM w
"""

STREAM_JOB_RUN_STATE_SQL = f"""WITH {RUNS_CTE}
SELECT id, job_name, status, rows_written, rows_failed, symbols, min_ts, max_ts, error_message,
       started_at, completed_at, elapsed_ms FROM runs
"""

# The write-on-change streams after one pass over their feed: stamps are the
# arrival time of the delivery written.
OHLCV_DIFF_INGEST_SQL = """
WITH t AS (SELECT seq, provider, upper(symbol) AS symbol, "interval", timezone('UTC', ts) AS ts,
                  open, high, low, close, volume, timezone('UTC', received_at) AS received_at
           FROM ohlcv_feed
           WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL)
SELECT provider, symbol, "interval", ts, open, high, low, close, volume, received_at AS created_at,
       received_at AS updated_at
FROM t QUALIFY row_number() OVER (PARTITION BY provider, symbol, "interval", ts ORDER BY seq DESC) = 1
"""

SIGNALS_DIFF_INGEST_SQL = f"WITH {SIGNALS_TABLE_CTE}" + """
SELECT provider, symbol, ts, name, value, score, metadata, created_at FROM signals
"""


# The tenant tables after one pass over their feed; ids as derived above and
# stamps the arrival time of the delivery written.
BARS_INGEST_SQL = f"WITH {KNOWN_TENANTS_CTE}, {BARS_TABLE_CTE}" + f"""
SELECT ts, tenant_id, vendor, symbol, timeframe, open_price, high_price, low_price, close_price, volume,
       {BAR_ID_SQL} AS id, received_at AS created_at, received_at AS updated_at FROM bars
"""

OPTIONS_INGEST_SQL = f"WITH {KNOWN_TENANTS_CTE}, {OPTIONS_TABLE_CTE}" + f"""
SELECT ts, tenant_id, vendor, symbol, expiry, option_type, strike, iv, delta, gamma, oi, volume, spot,
       {OPTION_ID_SQL} AS id, received_at AS created_at, received_at AS updated_at FROM options_snap
"""

FUNDAMENTALS_INGEST_SQL = f"WITH {KNOWN_TENANTS_CTE}, {FUNDAMENTALS_TABLE_CTE}" + f"""
SELECT "asof", tenant_id, vendor, symbol, total_assets, total_liabilities, net_income, eps,
       {FUNDAMENTAL_ID_SQL} AS id, received_at AS created_at, received_at AS updated_at FROM fundamentals
"""

NEWS_INGEST_SQL = f"WITH {KNOWN_TENANTS_CTE}, {NEWS_TABLE_CTE}" + f"""
SELECT published_at, tenant_id, vendor, {NEWS_ID_SQL} AS id, symbol, title, url, sentiment_score,
       received_at AS created_at, received_at AS updated_at FROM news
"""

"""Backfills of provider bars under tracked runs.

A backfill deals its deliveries into runs. Each run's start is logged before
anything is written, and its progress and completion once its bars are stored,
or once it has failed. So a backfill that breaks off leaves failed runs, not none.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.operators import runs as run_ops
from marketlake.operators.keyed import latest_by
from marketlake.operators.validate import check_ohlcv
from marketlake.plans import layout
from marketlake.session import run_dir, stored
from marketlake.sources.feeds import load
from marketlake.streaming.ingest import StoreLayout

DATASET = "ohlcv"

EVENT_COLUMNS = {
    "job_name": "string", "dataset_name": "string", "provider": "string", "mode": "string", "config": "string", "pipeline_version": "string",
    "rows_written": "long", "rows_failed": "long", "symbols": "array<string>", "min_ts": "timestamp", "max_ts": "timestamp", "heartbeat": "boolean",
    "status": "string", "error_message": "string",
}


def log_calls(runs: DataFrame, kind: str, path: str, **values: Column) -> None:
    """Append one event of ``kind`` per row of ``runs`` (run_id) to the run event log, stamped with the present time."""
    now = time.time_ns() // 1000
    event = {c: values.get(c, F.lit(None)).cast(t).alias(c) for c, t in EVENT_COLUMNS.items()}
    runs.select(
        F.lit(now).cast("long").alias("event_id"), "run_id", F.lit(kind).alias("kind"), F.timestamp_micros(F.lit(now)).alias("ts"), *event.values(),
    ).write.mode("append").parquet(path)


def backfill(spark: SparkSession, feed: DataFrame, store: StoreLayout, job_name: str, by: Sequence[str] = (), whole: bool = False,
             provider: str | None = None, **config: str | None) -> DataFrame:
    """Write provider bars with the write-on-change rule, as one tracked run for each value of the ``by`` columns.

    With ``whole`` a run is all or nothing: one bar that can't be stored fails it, and
    none of its bars are written. Otherwise such bars are left out and counted. All runs
    are written by one distributed merge. Returns the ``by`` columns and ``run_id`` of
    each run; the runs themselves are in the store's ``run_events`` and ``job_runs``.
    """
    events, by, began = store.table("run_events"), list(by), time.time_ns() // 1000
    feed = feed.withColumn("symbol", F.upper("symbol"))
    number = F.xxhash64(F.lit(began), *by).bitwiseAND(F.lit(2**63 - 1)) if by else F.lit(began)
    runs = stored(feed.groupBy(*by).agg(F.count(F.lit(1)).alias("deliveries")).select(*by, number.cast("long").alias("run_id")), "backfill-runs")
    settings = F.to_json(F.struct(*[F.lit(v).cast("string").alias(k) for k, v in {"provider": provider, **config}.items() if k not in by], *by))
    named = F.col("provider") if "provider" in by else F.lit(provider)
    log_calls(runs, "start", events, job_name=F.lit(job_name), dataset_name=F.lit(DATASET), provider=named, mode=F.lit("backfill"), config=settings)
    checked = check_ohlcv(feed).dropDuplicates(["_seq"]).persist()
    try:
        ok = F.size("_broken") == 0
        # Sets of symbols and columns merge map-side and are bounded by the distinct names.
        outcome = checked.groupBy(*by).agg(
            F.count_if(ok).alias("good"), F.count_if(~ok).alias("bad"), F.array_sort(F.collect_set(F.when(ok, F.col("symbol")))).alias("names"),
            F.min(F.when(ok, F.col("ts"))).alias("low"), F.max(F.when(ok, F.col("ts"))).alias("high"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("_broken")))).alias("broken"),
        )
        keyed = runs.join(outcome, by) if by else runs.crossJoin(outcome)  # without ``by`` both are one row
        outcome = stored(keyed.withColumn("failed", F.lit(whole) & (F.col("bad") > 0)), "backfill-runs")
        failed = outcome.where("failed")
        message = F.concat(F.col("bad").cast("string"), F.lit(" bars can't be stored; missing: "), F.concat_ws(", ", "broken"))
        log_calls(failed, "progress", events, rows_written=F.lit(0), rows_failed=F.col("bad"), heartbeat=F.lit(True))
        log_calls(failed, "complete", events, status=F.lit("failure"), error_message=message)
        valid = checked.where(ok).drop("_broken")
        if whole and by:
            valid = valid.join(failed.select(*by), by, "left_anti")
        going = outcome.where("not failed")
        try:
            layout.merge_into(spark, specs.OHLCV, store.table(specs.OHLCV.name), latest_by(valid, specs.OHLCV.key), mode="diff")
        except Exception as error:
            log_calls(going, "complete", events, status=F.lit("failure"), error_message=F.lit(f"{type(error).__name__}: {error}"[:1000]))
            raise
        log_calls(going, "progress", events, rows_written=F.col("good"), rows_failed=F.col("bad"), symbols=F.col("names"), min_ts=F.col("low"), max_ts=F.col("high"), heartbeat=F.lit(True))
        log_calls(going, "complete", events, status=F.lit("success"))
    finally:
        checked.unpersist()
        # The tracking table is a fold of the log; the log alone decides.
        run_ops.fold_runs(spark.read.parquet(events)).write.mode("overwrite").parquet(store.table("job_runs"))
    return runs


def _runs(spark: SparkSession, store: StoreLayout, runs: DataFrame) -> DataFrame:
    table = spark.read.parquet(store.table("job_runs")).withColumnRenamed("id", "run_id")
    return table.drop(*[c for c in runs.columns if c != "run_id"]).join(runs, "run_id")


def tracked_backfill(spark: SparkSession, data_dir: str, job_name: str = "ohlcv_backfill", provider: str | None = None,
                     start: str = "2025-04-01 00:00:00", end: str = "2025-04-08 00:00:00", store: str | None = None) -> DataFrame:
    """Backfill a time range of provider bars as one tracked run; bars that can't be stored are counted and left out."""
    place, feed = StoreLayout(store or run_dir(spark, "backfill")), load(spark, data_dir, "ohlcv_feed")
    if provider:
        feed = feed.where(F.col("provider") == provider)
    feed = feed.where((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp")))
    runs = backfill(spark, feed, place, job_name, provider=provider, start=start, end=end)
    return _runs(spark, place, runs).select("job_name", "mode", "status", "rows_written", "rows_failed", "symbols", "min_ts", "max_ts")


def backfill_all_symbols(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Backfill all provider bars, one tracked run per provider and symbol; a bar that can't be stored fails its run only."""
    place, by = StoreLayout(store or run_dir(spark, "backfill")), ["provider", "symbol"]
    runs = backfill(spark, load(spark, data_dir, "ohlcv_feed"), place, "ohlcv_backfill_series", by=by, whole=True)
    kept = layout.read_table(spark, specs.OHLCV, place.table(specs.OHLCV.name)).groupBy(*by).agg(F.count(F.lit(1)).alias("rows_stored"))
    return _runs(spark, place, runs).join(kept, by, "left").select(
        *by, "status", "rows_written", "rows_failed", F.coalesce("rows_stored", F.lit(0)).cast("long").alias("rows_stored"), "min_ts", "max_ts", "error_message",
    )


# Reference SQL (DuckDB) for what the runs report; a failed run's message and all times of day are left out.
_DELIVERIES = """
  SELECT DISTINCT seq, provider, upper(symbol) AS symbol, "interval", timezone('UTC', ts) AS ts,
         (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL) AS ok
  FROM ohlcv_feed"""

TRACKED_BACKFILL_SQL = f"""
WITH d AS ({_DELIVERIES}
  WHERE timezone('UTC', ts) >= TIMESTAMP '2025-04-01 00:00:00' AND timezone('UTC', ts) < TIMESTAMP '2025-04-08 00:00:00')
SELECT 'ohlcv_backfill' AS job_name, 'backfill' AS mode, 'success' AS status,
       count(*) FILTER (WHERE ok) AS rows_written, count(*) FILTER (WHERE NOT ok) AS rows_failed,
       list_sort(list_distinct(list(symbol) FILTER (WHERE ok))) AS symbols,
       min(ts) FILTER (WHERE ok) AS min_ts, max(ts) FILTER (WHERE ok) AS max_ts
FROM d
"""

BACKFILL_ALL_SYMBOLS_SQL = f"""
WITH d AS ({_DELIVERIES}),
r AS (SELECT provider, symbol, bool_and(ok) AS good, count(*) AS n, count(*) FILTER (WHERE NOT ok) AS bad,
             count(DISTINCT ("interval", ts)) AS keys, min(ts) AS low, max(ts) AS high FROM d GROUP BY provider, symbol)
SELECT provider, symbol, CASE WHEN good THEN 'success' ELSE 'failure' END AS status, CASE WHEN good THEN n ELSE 0 END AS rows_written,
       bad AS rows_failed, CASE WHEN good THEN keys ELSE 0 END AS rows_stored,
       CASE WHEN good THEN low END AS min_ts, CASE WHEN good THEN high END AS max_ts
FROM r
"""

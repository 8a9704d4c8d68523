"""Streams that maintain derived tables: roll-ups, write statistics, run state,
and back-pressure events.

All but the back-pressure stream recompute the parts of their output a
batch touches from stored, de-duplicated inputs instead of adding batch
partials to running totals, so corrections and repeated log rows are never
counted twice and a replayed batch rewrites the same values.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from marketlake import specs
from marketlake.functions.scalars import chunk_of
from marketlake.operators import market as market_ops
from marketlake.operators import monitoring, runs
from marketlake.operators.validate import check_feed, split
from marketlake.plans import layout
from marketlake.session import list_dirs, path_exists, remove_path
from marketlake.streaming.ingest import StoreLayout, Tenants, apply_feed_batch, current

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROLLUP = specs.TableSpec(
    name="bars_1d",
    columns=(
        ("tenant_id", specs.STR), ("vendor", specs.STR), ("symbol", specs.STR), ("timeframe", specs.STR),
        ("bucket", specs.TS), ("open_price", specs.dec(20, 8)), ("high_price", specs.dec(20, 8)),
        ("low_price", specs.dec(20, 8)), ("close_price", specs.dec(20, 8)), ("volume", specs.LONG),
        ("bar_count", specs.LONG),
    ),
    key=("tenant_id", "vendor", "symbol", "timeframe", "bucket"),
    measures=("open_price", "high_price", "low_price", "close_price", "volume", "bar_count"),
    time_col="bucket",
    chunk_days=7,
)

ATTEMPTS = specs.TableSpec(
    name="write_attempts",
    columns=(
        ("entry_id", specs.LONG), ("ts", specs.TS), ("coordinator_id", specs.STR), ("sink", specs.STR), ("status", specs.STR),
        ("rows", specs.LONG), ("queue_size", specs.LONG), ("latency_s", specs.DBL), ("created_at", specs.TS),
    ),
    key=("entry_id", "ts"),
    measures=("coordinator_id", "sink", "status", "rows", "queue_size", "latency_s"),
    time_col="ts",
    chunk_days=1,
)

WRITE_STATS = specs.TableSpec(
    name="write_stats_1m",
    columns=(("sink", specs.STR), ("bucket", specs.TS), ("attempts", specs.LONG), ("failures", specs.LONG), ("rows_written", specs.LONG)),
    key=("sink", "bucket"),
    measures=("attempts", "failures", "rows_written"),
    time_col="bucket",
    chunk_days=1,
)

DASHBOARD = specs.TableSpec(
    name="coordinator_dashboard",
    columns=(
        ("coordinator_id", specs.STR), ("minute", specs.TS), ("queue_depth", specs.LONG), ("written_per_s", specs.DBL),
        ("failed_per_s", specs.DBL), ("p50", specs.DBL), ("p95", specs.DBL), ("p99", specs.DBL),
    ),
    key=("coordinator_id", "minute"),
    measures=("queue_depth", "written_per_s", "failed_per_s", "p50", "p95", "p99"),
    time_col="minute",
    chunk_days=1,
)


def run_rollup_stream(spark: SparkSession, source: DataFrame, store: StoreLayout, tenants: Tenants,
                      timeframe: str = "1m", width: str = "1 day", trigger: dict | None = None):
    """Apply bar deliveries as the bars ingest does, then refresh the roll-up buckets they touch.

    Touched buckets are the (series, bucket) pairs of the batch's valid bars;
    their stored bars are re-aggregated (the chunks holding them are read,
    and a semi-join keeps the touched series) and merged into the roll-up.
    """
    bars_path = store.table("bars")
    rollup_path = store.table(ROLLUP.name)

    def handle(batch, batch_id):
        batch, known = batch.persist(), current(tenants)
        try:
            apply_feed_batch(batch, batch_id, "bar_feed", store, known)
            valid, _ = split(check_feed("bar_feed", batch, known))
            touched = (
                valid.where(F.col("timeframe") == timeframe)
                .select("tenant_id", "vendor", "symbol", "timeframe",
                        market_ops.bucket_col(F.col("ts"), width).alias("bucket"))
                .distinct()
                .persist()
            )
            span = touched.agg(
                F.min("bucket").alias("lo"), F.max(F.col("bucket") + F.expr(f"interval {width}")).alias("hi")
            ).first()
            if span["lo"] is not None:
                # A late bar touches an old chunk; those between it and the newest ones stay unread.
                ends = [chunk_of(t, specs.BARS.chunk_days) for t in (F.col("bucket"), F.col("bucket") + F.expr(f"interval {width}") - F.expr("interval 1 microsecond"))]
                days = F.explode(F.sequence(*ends, F.expr(f"interval {specs.BARS.chunk_days} days")))
                chunks = [r[0] for r in touched.select(days).distinct().collect()]
                stored = layout.read_table(spark, specs.BARS, bars_path, start=span["lo"], end=span["hi"]).where(F.col("chunk").isin(chunks))
                stored = stored.withColumn("bucket", market_ops.bucket_col(F.col("ts"), width))
                stored = stored.join(touched, ["tenant_id", "vendor", "symbol", "timeframe", "bucket"], "left_semi")
                fresh = market_ops.ohlcv_rollup(stored.drop("bucket"), timeframe, width)
                fresh = fresh.withColumn("_seq", F.lit(int(batch_id) + 1).cast("long")).withColumn(
                    "received_at", F.current_timestamp())
                layout.merge_into(spark, ROLLUP, rollup_path, fresh, mode="replace")
            touched.unpersist()
        finally:
            batch.unpersist()

    w = source.writeStream.foreachBatch(handle).option("checkpointLocation", store.checkpoint("rollup"))
    return w.trigger(**(trigger or {"availableNow": True})).start()


def run_latest_prices_stream(spark: SparkSession, source: DataFrame, store: StoreLayout, tenants: Tenants, trigger: dict | None = None):
    """Keep the newest bar of each series in a small table of its own, without reading stored bars.

    The table holds each series' newest bar with its delivery number, so a batch is folded in by
    comparing (time, timeframe, delivery). Every batch writes a new version from the one before it:
    run again it gives the same version, and a crash leaves the version before it in place.
    """
    series, written = ["tenant_id", "vendor", "symbol"], []

    def handle(batch, batch_id):
        valid, _ = split(check_feed("bar_feed", batch, current(tenants)))
        rows = valid.select(*series, "ts", "timeframe", "_seq", F.col("close_price").alias("price"))
        before = latest_price_state(spark, store, before=batch_id)
        order = Window.partitionBy(*series).orderBy(F.desc("ts"), "timeframe", F.desc("_seq"))
        newest = (rows if before is None else rows.unionByName(before)).withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")
        path = f"{store.table('latest_prices')}/version={batch_id}"
        newest.write.mode("overwrite").parquet(path)
        written.append(path)
        if len(written) > 2:
            remove_path(spark, written.pop(0))

    w = source.writeStream.foreachBatch(handle).option("checkpointLocation", store.checkpoint("latest_prices"))
    return w.trigger(**(trigger or {"availableNow": True})).start()


def latest_price_state(spark: SparkSession, store: StoreLayout, before: int | None = None) -> DataFrame | None:
    """The newest version of the latest-price table (older than batch ``before``), or None."""
    versions = [int(n.split("=")[1]) for n in list_dirs(spark, store.table("latest_prices")) if n.startswith("version=")]
    versions = [v for v in versions if before is None or v < before]
    return spark.read.parquet(f"{store.table('latest_prices')}/version={max(versions)}") if versions else None


def write_stats_for(attempts: DataFrame) -> DataFrame:
    failed = F.col("status") == "failure"
    return attempts.groupBy("sink", F.date_trunc("minute", "ts").alias("bucket")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failures"),
        F.coalesce(F.sum(F.when(F.col("status") == "success", F.col("rows"))), F.lit(0)).cast("long").alias("rows_written"),
    )


def _run_minutes_stream(source: DataFrame, store: StoreLayout, name: str, spec: specs.TableSpec, compute, reach: int, trigger: dict | None):
    """Keep ``compute(attempts)``, with a row per group and minute, current from the streaming log.

    ``spec.key`` names the group and the minute. A row depends on the attempts of its own minute,
    or with a ``reach`` on those of so many minutes before it. Attempts are kept once, by entry id,
    in a day-chunked table; each batch adds its own and recomputes the minutes they belong to.
    """
    group, minute = spec.key
    attempts_path = f"{store.table(ATTEMPTS.name)}-of-{name}"
    after = lambda t, k: t + F.make_dt_interval(mins=F.lit(k))

    def handle(batch, batch_id):
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["entry_id"]).select(
            *[c for c in ATTEMPTS.names if c != "created_at"], F.col("entry_id").alias("_seq"), F.col("ts").alias("received_at"))
        layout.merge_into(spark, ATTEMPTS, attempts_path, rows, mode="first")
        given = batch.select(group, F.date_trunc("minute", "ts").alias("_at")).distinct()
        offsets = lambda lo, hi: F.explode(F.array(*[after(F.col("_at"), k) for k in range(lo, hi + 1)]))
        due = given.select(group, offsets(min(reach, 1), reach).alias(minute)).distinct().persist()
        try:
            needed = given.select(group, offsets(-max(reach - 1, 0), max(reach - 1, 0)).alias("_at")).distinct()
            days = [r[0] for r in needed.select(F.to_date("_at")).distinct().collect()]
            if days:
                kept = layout.read_table(spark, ATTEMPTS, attempts_path).where(F.col("chunk").isin(days))
                kept = kept.withColumn("_at", F.date_trunc("minute", "ts")).join(needed, [group, "_at"], "left_semi")
                fresh = compute(kept).join(due, [group, minute], "left_semi")
                fresh = fresh.withColumn("_seq", F.lit(int(batch_id) + 1).cast("long")).withColumn("received_at", F.current_timestamp())
                layout.merge_into(spark, spec, store.table(spec.name), fresh, mode="diff")
        finally:
            due.unpersist()

    w = source.writeStream.foreachBatch(handle).option("checkpointLocation", store.checkpoint(name))
    return w.trigger(**(trigger or {"availableNow": True})).start()


def run_write_stats_stream(spark: SparkSession, source: DataFrame, store: StoreLayout, trigger: dict | None = None):
    """Per-minute write statistics per sink; each logged attempt counts once."""
    return _run_minutes_stream(source, store, "write_stats", WRITE_STATS, write_stats_for, 0, trigger)


def run_dashboard_stream(spark: SparkSession, source: DataFrame, store: StoreLayout, trigger: dict | None = None):
    """The coordinators' dashboard, minute by minute; a late attempt updates every minute it counts for."""
    return _run_minutes_stream(source, store, "dashboard", DASHBOARD, monitoring.coordinator_dashboard, monitoring.DASHBOARD_MINUTES, trigger)


def job_runs(spark: SparkSession, store: StoreLayout, before: int | None = None) -> DataFrame | None:
    """The last complete version of the run-tracking table (before a batch), or None."""
    path = store.table("job_runs")
    versions = sorted((int(name.removeprefix("version=")) for name in list_dirs(spark, path)), reverse=True)
    for version in versions:
        if (before is None or version < before) and path_exists(spark, f"{path}/version={version}/_SUCCESS"):
            return spark.read.parquet(f"{path}/version={version}")
    return None


def run_job_state_stream(spark: SparkSession, source: DataFrame, store: StoreLayout, trigger: dict | None = None):
    """Keep the run-tracking table current: each batch's events fold onto the stored runs.

    Every batch writes a new version of the table, named by its id, from the
    version before it. So a batch that is run again gives the same version, and
    a crash while writing leaves the version before it in place.
    """
    written = []

    def handle(batch, batch_id):
        folded = runs.fold_runs(batch, job_runs(spark, store, before=batch_id))
        path = f"{store.table('job_runs')}/version={batch_id}"
        folded.write.mode("overwrite").parquet(path)
        written.append(path)
        if len(written) > 2:
            remove_path(spark, written.pop(0))

    w = source.writeStream.foreachBatch(handle).option("checkpointLocation", store.checkpoint("job_runs"))
    return w.trigger(**(trigger or {"availableNow": True})).start()


EVENT_SCHEMA = T.StructType([
    T.StructField("coordinator_id", T.StringType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("queue_size", T.LongType()),
    T.StructField("capacity", T.LongType()),
    T.StructField("utilization", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])
LEVEL_STATE = T.StructType([T.StructField("level", T.IntegerType())])


def _event(level: int, size: int, capacity: int) -> tuple[str | None, int]:
    """The event that a sample causes, if any, and the level after it (0, 1 soft, 2 hard)."""
    high, low = max(1, int(capacity * 0.8)), int(capacity * 0.5)
    if level < 2 and size >= high:
        return "hard", 2
    if level < 1 and low < size < high:
        return "soft", 1
    if level > 0 and size <= low:
        return "ok", 0
    return None, level


def _hysteresis(key, batches, state):
    """One coordinator's samples of this batch, in (ts, entry_id) order, against its stored level."""
    level = state.get[0] if state.exists else 0
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    pdf = pd.concat(frames).sort_values(["ts", "entry_id"])
    out = []
    for row in pdf.itertuples(index=False):
        event, level = _event(level, int(row.queue_size), int(row.capacity))
        if event:
            util = 0.0 if row.capacity == 0 else float(row.queue_size) / float(row.capacity)
            out.append((key[0], int(row.entry_id), row.ts, event, int(row.queue_size), int(row.capacity), util,
                        "queue_recovered" if event == "ok" else None))
    state.update((level,))
    if out:
        yield pd.DataFrame(out, columns=[f.name for f in EVENT_SCHEMA.fields])


def run_backlog_stream(spark: SparkSession, source: DataFrame, store: StoreLayout, trigger: dict | None = None):
    """Back-pressure events per coordinator, live; one level per coordinator kept in state.

    A sample that arrives late is judged against the level at its arrival; a
    repeated one is dropped by its entry id, in this batch or a later one.
    Events go to a Parquet sink whose commits are tied to the checkpoint,
    so a restart neither loses nor repeats events.
    """
    samples = source.select("coordinator_id", "entry_id", "ts", "queue_size", "capacity").dropDuplicates(["entry_id"])
    events = samples.groupBy("coordinator_id").applyInPandasWithState(
        _hysteresis, EVENT_SCHEMA, LEVEL_STATE, "append", GroupStateTimeout.NoTimeout
    )
    w = (events.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", store.checkpoint("backlog"))
         .option("path", store.table("backlog_events")))
    return w.trigger(**(trigger or {"availableNow": True})).start()

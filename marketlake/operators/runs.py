"""Run tracking: fold the log of start, progress and complete calls into one row per run.

The fold is associative, so the same code folds a whole log or one stream
batch onto the runs stored so far:

* a start creates the run (status ``running``, counters 0); events of a run
  that has not started yet (smaller ``event_id`` than its start, or no start)
  are ignored;
* progress adds ``rows_written``/``rows_failed`` (NULL adds 0), replaces
  ``symbols`` with the last non-NULL list, widens ``min_ts``/``max_ts``
  (NULLs ignored) and, with ``heartbeat``, records ``last_heartbeat`` in the
  run's metadata; progress after completion still applies;
* the last completion sets status, error and ``completed_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.jsonfn import json_fingerprint
from marketlake.functions.scalars import elapsed_ms

RUN_COLUMNS = [
    "id", "job_name", "dataset_name", "provider", "mode", "status", "config_fingerprint",
    "pipeline_version", "rows_written", "rows_failed", "symbols", "min_ts", "max_ts",
    "error_message", "metadata", "started_at", "completed_at", "elapsed_ms",
]

# Columns of the stored run state beyond the public ones: the event ids that
# order "last" values across batches.
STATE_COLUMNS = ["_start_event", "_symbols_event", "last_heartbeat", "_complete_event"]

# Upper bounds (seconds) of the run-duration buckets; a final bucket holds all runs.
DURATION_BOUNDS = [1, 5, 10, 30, 60, 300, 600, 1800, 3600]


def _ts_text(col):
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def _starts(events: DataFrame) -> DataFrame:
    s = events.where(F.col("kind") == "start")
    first = F.min_by(
        F.struct("event_id", "ts", "job_name", "dataset_name", "provider", "mode", "config", "pipeline_version"),
        "event_id",
    )
    return s.groupBy(F.col("run_id").alias("id")).agg(first.alias("s")).select(
        "id",
        F.col("s.event_id").alias("_start_event"),
        F.col("s.ts").alias("started_at"),
        *[F.col(f"s.{c}").alias(c) for c in ("job_name", "dataset_name", "provider", "mode", "pipeline_version")],
        json_fingerprint(F.col("s.config"), 16).alias("config_fingerprint"),
    )


def _effects(events: DataFrame) -> DataFrame:
    """Per run: the combined effect of its progress and completion events."""
    prog = F.col("kind") == "progress"
    comp = F.col("kind") == "complete"
    return events.groupBy(F.col("run_id").alias("id")).agg(
        F.sum(F.when(prog, F.coalesce("rows_written", F.lit(0)))).alias("_rw"),
        F.sum(F.when(prog, F.coalesce("rows_failed", F.lit(0)))).alias("_rf"),
        F.max_by("symbols", F.when(prog & F.col("symbols").isNotNull(), F.col("event_id"))).alias("_symbols"),
        F.max(F.when(prog & F.col("symbols").isNotNull(), F.col("event_id"))).alias("_e_symbols_event"),
        F.min(F.when(prog, F.col("min_ts"))).alias("_min_ts"),
        F.max(F.when(prog, F.col("max_ts"))).alias("_max_ts"),
        F.max_by("ts", F.when(prog & F.col("heartbeat"), F.col("event_id"))).alias("_hb"),
        F.max_by(F.struct("status", "error_message", "ts"), F.when(comp, F.col("event_id"))).alias("_c"),
        F.max(F.when(comp, F.col("event_id"))).alias("_e_complete_event"),
    )


def _finish(df: DataFrame) -> DataFrame:
    meta = F.when(
        F.col("last_heartbeat").isNotNull(),
        F.concat(F.lit('{"last_heartbeat": "'), _ts_text(F.col("last_heartbeat")), F.lit('"}')),
    ).otherwise(F.lit("{}"))
    return df.withColumn("metadata", meta).withColumn("elapsed_ms", elapsed_ms(F.col("started_at"), F.col("completed_at")))


def fold_runs(events: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Apply ``events`` to ``prior`` run state (None for an empty store).

    Returns the public run columns plus ``STATE_COLUMNS``. Events are joined
    to their run's start (a shuffle on run id; a run with very many events
    is split by adaptive skew handling) and aggregated with map-side partial
    aggregation.
    """
    new_starts = _starts(events)
    if prior is not None:
        known = prior.select("id", "_start_event").unionByName(
            new_starts.join(prior.select("id"), "id", "left_anti").select("id", "_start_event")
        )
    else:
        known = new_starts.select("id", "_start_event")
    applicable = events.join(known.withColumnRenamed("id", "run_id"), "run_id").where(
        F.col("event_id") > F.col("_start_event")
    )
    eff = _effects(applicable)

    if prior is None:
        base = new_starts.select(
            "id", "job_name", "dataset_name", "provider", "mode", "config_fingerprint", "pipeline_version",
            "started_at", "_start_event",
            F.lit(0).cast("long").alias("rows_written"), F.lit(0).cast("long").alias("rows_failed"),
            F.lit(None).cast("array<string>").alias("symbols"), F.lit(None).cast("long").alias("_symbols_event"),
            F.lit(None).cast("timestamp").alias("min_ts"), F.lit(None).cast("timestamp").alias("max_ts"),
            F.lit(None).cast("timestamp").alias("last_heartbeat"),
            F.lit("running").alias("status"), F.lit(None).cast("string").alias("error_message"),
            F.lit(None).cast("timestamp").alias("completed_at"), F.lit(None).cast("long").alias("_complete_event"),
        )
    else:
        fresh = new_starts.join(prior.select("id"), "id", "left_anti")
        base = prior.select(*[c for c in prior.columns if c not in ("metadata", "elapsed_ms")]).unionByName(
            fresh.select(
                "id", "job_name", "dataset_name", "provider", "mode", "config_fingerprint", "pipeline_version",
                "started_at", "_start_event",
                F.lit(0).cast("long").alias("rows_written"), F.lit(0).cast("long").alias("rows_failed"),
                F.lit(None).cast("array<string>").alias("symbols"), F.lit(None).cast("long").alias("_symbols_event"),
                F.lit(None).cast("timestamp").alias("min_ts"), F.lit(None).cast("timestamp").alias("max_ts"),
                F.lit(None).cast("timestamp").alias("last_heartbeat"),
                F.lit("running").alias("status"), F.lit(None).cast("string").alias("error_message"),
                F.lit(None).cast("timestamp").alias("completed_at"), F.lit(None).cast("long").alias("_complete_event"),
            ),
            allowMissingColumns=False,
        )

    j = base.join(eff, "id", "left")
    newer_symbols = F.col("_symbols").isNotNull() & (
        F.col("_symbols_event").isNull() | (F.col("_e_symbols_event") > F.col("_symbols_event"))
    )
    newer_complete = F.col("_c").isNotNull() & (
        F.col("_complete_event").isNull() | (F.col("_e_complete_event") > F.col("_complete_event"))
    )
    out = j.select(
        "id", "job_name", "dataset_name", "provider", "mode",
        F.when(newer_complete, F.col("_c.status")).otherwise(F.col("status")).alias("status"),
        "config_fingerprint", "pipeline_version",
        (F.col("rows_written") + F.coalesce("_rw", F.lit(0))).cast("long").alias("rows_written"),
        (F.col("rows_failed") + F.coalesce("_rf", F.lit(0))).cast("long").alias("rows_failed"),
        F.when(newer_symbols, F.col("_symbols")).otherwise(F.col("symbols")).alias("symbols"),
        F.least("min_ts", "_min_ts").alias("min_ts"),
        F.greatest("max_ts", "_max_ts").alias("max_ts"),
        F.when(newer_complete, F.col("_c.error_message")).otherwise(F.col("error_message")).alias("error_message"),
        "started_at",
        F.when(newer_complete, F.col("_c.ts")).otherwise(F.col("completed_at")).alias("completed_at"),
        "_start_event",
        F.when(newer_symbols, F.col("_e_symbols_event")).otherwise(F.col("_symbols_event")).alias("_symbols_event"),
        F.coalesce("_hb", "last_heartbeat").alias("last_heartbeat"),
        F.when(newer_complete, F.col("_e_complete_event")).otherwise(F.col("_complete_event")).alias("_complete_event"),
    )
    return _finish(out).select(*RUN_COLUMNS, *STATE_COLUMNS)


def run_elapsed(runs: DataFrame) -> DataFrame:
    return runs.select("id", "elapsed_ms")


def get_run(runs: DataFrame, run_id: int) -> DataFrame:
    return runs.where(F.col("id") == F.lit(run_id))


def _cut(as_of, **delta) -> Column:
    t = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return F.lit((t - dt.timedelta(**delta)).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def stuck_runs(runs: DataFrame, as_of, heartbeat_timeout_minutes: float = 15) -> DataFrame:
    """Running jobs whose last heartbeat is missing or strictly older than the timeout."""
    cut = _cut(as_of, minutes=heartbeat_timeout_minutes)
    return (
        runs.where(F.col("status") == "running")
        .where(F.col("last_heartbeat").isNull() | (F.col("last_heartbeat") < cut))
        .select("id", "job_name", "started_at", "last_heartbeat")
        .orderBy(F.desc("started_at"), F.desc("id"))
    )


def recent_runs(runs: DataFrame, limit: int = 50, job_name: str | None = None) -> DataFrame:
    df = runs if not job_name else runs.where(F.col("job_name") == job_name)
    return df.orderBy(F.desc("started_at"), F.desc("id")).limit(limit).select(
        "id", "job_name", "status", "started_at", "completed_at", "rows_written"
    )


def job_runs_summary(runs: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Per (job, provider, status) over runs started strictly after ``as_of - hours``."""
    return (
        runs.where(F.col("started_at") > _cut(as_of, hours=hours))
        .groupBy("job_name", "provider", "status")
        .agg(
            F.count(F.lit(1)).alias("run_count"),
            F.avg("elapsed_ms").alias("avg_duration_ms"),
            F.sum("rows_written").cast("long").alias("total_rows"),
            F.max("started_at").alias("last_run_at"),
            F.count_if(F.col("status") == "failure").alias("failure_count"),
        )
        .orderBy(F.desc("last_run_at"), "job_name", "provider", "status")
    )


def expired_runs(runs: DataFrame, as_of, days: float = 90) -> Column:
    """Condition for runs completed strictly before the cutoff; unfinished runs never match."""
    return F.col("completed_at").isNotNull() & (F.col("completed_at") < _cut(as_of, days=days))


def run_metrics(events: DataFrame) -> DataFrame:
    """Completions, their summed duration and cumulative duration buckets per job,
    provider, mode and status.

    Every completion counts, described by its run's latest earlier start; one without
    such a start is ignored. Progress calls, which may be many, are left out before the
    shuffle, so a run brings only a few rows.
    """
    earlier = Window.partitionBy("run_id").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.col("kind") == "start", F.struct("ts", "job_name", "provider", "mode"))
    ended = (
        events.where(F.col("kind").isin("start", "complete"))
        .withColumn("_start", F.last(start, ignorenulls=True).over(earlier))
        .where((F.col("kind") == "complete") & F.col("status").isin("success", "failure", "cancelled"))
        .where(F.col("_start").isNotNull())
    )
    provider = F.when(F.col("_start.provider") != "", F.col("_start.provider")).otherwise("unknown")
    ms = F.col("_ms")
    return (
        ended.select(F.col("_start.job_name").alias("job_name"), provider.alias("provider"), F.col("_start.mode").alias("mode"),
                     "status", elapsed_ms(F.col("_start.ts"), F.col("ts")).alias("_ms"))
        .groupBy("job_name", "provider", "mode", "status")
        .agg(
            F.count(F.lit(1)).alias("completions"),
            F.sum(ms).alias("total_ms"),
            F.array(*[F.count_if(ms <= b * 1000) for b in DURATION_BOUNDS], F.count(F.lit(1))).alias("counts"),
        )
    )

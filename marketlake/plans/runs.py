"""Jobs over the run-tracking table folded from the run event log.

Reads take ``table``, the path of a stored run-tracking table; their filters then
reach its scan. Without it the whole event log is folded first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import runs as ops
from marketlake.session import path_exists, prepare, remove_path, run_dir
from marketlake.sources.feeds import load

AS_OF = "2025-06-02 00:00:00"


def runs_state(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Run state (public and ordering columns) as stored, or after applying the whole event log."""
    if table is not None:
        return prepare(spark).read.parquet(table)
    return ops.fold_runs(load(spark, data_dir, "run_events"))


def job_run_state(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Fold the run event log into the run-tracking table and return it.

    The table is written to ``table_path`` (a fresh folder by default);
    folding the same log again gives the same table.
    """
    path = table_path or f"{run_dir(spark, 'job_runs')}/job_runs"
    runs_state(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ops.RUN_COLUMNS)


def run_elapsed_ms(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Each run's duration in whole milliseconds, NULL while it runs."""
    return ops.run_elapsed(runs_state(spark, data_dir, table))


def get_run(spark: SparkSession, data_dir: str, run_id: int | None = None, table: str | None = None) -> DataFrame:
    """One run by id (default: the smallest run id of any start event), or nothing."""
    if run_id is None:
        events = load(spark, data_dir, "run_events")
        row = events.where(F.col("kind") == "start").agg(F.min("run_id").alias("r")).first()
        run_id = row["r"] if row and row["r"] is not None else -1
    return ops.get_run(runs_state(spark, data_dir, table), run_id).select(
        "id", "job_name", "status", "rows_written", "rows_failed", "started_at", "completed_at", "elapsed_ms"
    )


def stuck_runs(spark: SparkSession, data_dir: str, as_of: str = AS_OF, heartbeat_timeout_minutes: float = 15, table: str | None = None) -> DataFrame:
    """Running jobs with a missing or stale heartbeat, newest first."""
    return ops.stuck_runs(runs_state(spark, data_dir, table), as_of, heartbeat_timeout_minutes)


def recent_runs(spark: SparkSession, data_dir: str, limit: int = 50, job_name: str | None = None, table: str | None = None) -> DataFrame:
    """The newest tracked runs, optionally of one job."""
    return ops.recent_runs(runs_state(spark, data_dir, table), limit, job_name)


def job_runs_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF, hours: float = 24, table: str | None = None) -> DataFrame:
    """Recent runs per job, provider and status."""
    return ops.job_runs_summary(runs_state(spark, data_dir, table), as_of, hours)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completions and their duration buckets per job, provider, mode and status."""
    return ops.run_metrics(load(spark, data_dir, "run_events"))


def cleanup_old_runs(spark: SparkSession, data_dir: str, as_of: str = AS_OF, days: float = 90,
                     table_path: str | None = None) -> DataFrame:
    """Delete runs completed before the cutoff from the run-tracking table.

    Rewrites the table (staged, then swapped in) and returns one row with the
    number of runs deleted and kept.
    """
    path = table_path or f"{run_dir(spark, 'job_runs')}/job_runs"
    if not path_exists(spark, path):
        runs_state(spark, data_dir).write.mode("overwrite").parquet(path)
    current = spark.read.parquet(path)
    expired = ops.expired_runs(current, as_of, days)
    counts = current.agg(F.count_if(expired).alias("deleted"), F.count_if(~expired).alias("remaining")).first()
    staging = f"{path}.staging"
    current.where(~expired).write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)
    remove_path(spark, staging)
    return spark.createDataFrame([(int(counts["deleted"]), int(counts["remaining"]))], "deleted bigint, remaining bigint")


# Reference SQL (DuckDB) for the run reads: the fold written as aggregates.
RUNS_CTE = """
starts AS (
  SELECT run_id AS id, arg_min({'e': event_id, 'ts': timezone('UTC', ts), 'job_name': job_name,
                                'provider': provider}, event_id) AS s
  FROM run_events WHERE kind = 'start' GROUP BY run_id),
ev AS (SELECT e.*, timezone('UTC', e.ts) AS uts FROM run_events e JOIN starts s ON e.run_id = s.id
       WHERE e.event_id > s.s.e),
eff AS (
  SELECT run_id,
         coalesce(sum(coalesce(rows_written, 0)) FILTER (WHERE kind = 'progress'), 0) AS rw,
         coalesce(sum(coalesce(rows_failed, 0)) FILTER (WHERE kind = 'progress'), 0) AS rf,
         max(uts) FILTER (WHERE kind = 'progress' AND heartbeat) AS hb,
         arg_max(symbols, event_id) FILTER (WHERE kind = 'progress' AND symbols IS NOT NULL) AS syms,
         min(timezone('UTC', min_ts)) FILTER (WHERE kind = 'progress') AS mn,
         max(timezone('UTC', max_ts)) FILTER (WHERE kind = 'progress') AS mx,
         arg_max({'status': status, 'err': error_message, 'ts': uts}, event_id) FILTER (WHERE kind = 'complete') AS c
  FROM ev GROUP BY run_id),
runs AS (
  SELECT s.id, s.s.job_name AS job_name, s.s.provider AS provider, coalesce(eff.c.status, 'running') AS status,
         coalesce(eff.rw, 0) AS rows_written, coalesce(eff.rf, 0) AS rows_failed,
         s.s.ts AS started_at, eff.c.ts AS completed_at, eff.hb AS last_heartbeat,
         eff.syms AS symbols, eff.mn AS min_ts, eff.mx AS max_ts, eff.c.err AS error_message,
         CAST(round((epoch_us(eff.c.ts) - epoch_us(s.s.ts)) / 1000.0) AS BIGINT) AS elapsed_ms
  FROM starts s LEFT JOIN eff ON eff.run_id = s.id)
"""

RUN_ELAPSED_MS_SQL = f"WITH {RUNS_CTE} SELECT id, elapsed_ms FROM runs"

GET_RUN_SQL = f"""WITH {RUNS_CTE}
SELECT id, job_name, status, rows_written, rows_failed, started_at, completed_at, elapsed_ms FROM runs
WHERE id = (SELECT min(run_id) FROM run_events WHERE kind = 'start')
"""

STUCK_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT id, job_name, started_at, last_heartbeat FROM runs
WHERE status = 'running' AND (last_heartbeat IS NULL OR last_heartbeat < TIMESTAMP '2025-06-01 23:45:00')
"""

RECENT_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT id, job_name, status, started_at, completed_at, rows_written FROM runs
ORDER BY started_at DESC, id DESC LIMIT 50
"""

JOB_RUNS_SUMMARY_SQL = f"""WITH {RUNS_CTE}
SELECT job_name, provider, status, count(*) AS run_count, avg(elapsed_ms) AS avg_duration_ms,
       sum(rows_written) AS total_rows, max(started_at) AS last_run_at,
       count(*) FILTER (WHERE status = 'failure') AS failure_count
FROM runs WHERE started_at > TIMESTAMP '2025-06-01 00:00:00' GROUP BY job_name, provider, status
"""

CLEANUP_OLD_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT count(*) FILTER (WHERE completed_at < TIMESTAMP '2025-03-04 00:00:00') AS deleted,
       count(*) FILTER (WHERE completed_at IS NULL OR completed_at >= TIMESTAMP '2025-03-04 00:00:00') AS remaining
FROM runs
"""

# Reference SQL (DuckDB): each completion with the newest start before it.
RUN_METRICS_SQL = f"""
WITH s AS (SELECT run_id, event_id, ts, job_name, provider, mode FROM run_events WHERE kind = 'start'),
c AS (SELECT run_id, event_id, ts, status FROM run_events
      WHERE kind = 'complete' AND status IN ('success', 'failure', 'cancelled')),
d AS (SELECT s.job_name, CASE WHEN s.provider <> '' THEN s.provider ELSE 'unknown' END AS provider, s.mode, c.status,
             CAST(round((epoch_us(c.ts) - epoch_us(s.ts)) / 1000.0) AS BIGINT) AS ms
      FROM c ASOF JOIN s ON c.run_id = s.run_id AND c.event_id > s.event_id)
SELECT job_name, provider, mode, status, count(*) AS completions, sum(ms) AS total_ms,
       [{", ".join(f"count(*) FILTER (WHERE ms <= {b * 1000})" for b in ops.DURATION_BOUNDS)}, count(*)] AS counts
FROM d GROUP BY job_name, 2, mode, status
"""

"""Jobs over the coordinator write log and the schema snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.jsonfn import json_fingerprint as fingerprint_col
from marketlake.operators import monitoring as ops
from marketlake.sources.feeds import load


def write_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write attempts, failures, rows, success ratio and rate per sink and hour."""
    return ops.write_stats(load(spark, data_dir, "coordinator_log"), "hour")


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative latency histogram per sink with interpolated p50, p95, p99."""
    return ops.latency_histogram(load(spark, data_dir, "coordinator_log"))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles per sink and day."""
    return ops.latency_quantiles_approx(load(spark, data_dir, "coordinator_log"))


def backlog_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-pressure hysteresis events from each coordinator's queue depths."""
    return ops.backlog_transitions(load(spark, data_dir, "coordinator_log"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local schema documents against the registry's: synced, drift or missing."""
    return ops.schema_drift(load(spark, data_dir, "schema_snapshots")).drop("registry_fetched_at")


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track: schemas checked, synced, drifted, missing and the last drift time."""
    return ops.drift_summary(ops.schema_drift(load(spark, data_dir, "schema_snapshots")))


def schema_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local schema: comparisons with registry copies, drifts and the last drift's time."""
    return ops.schema_drift_history(load(spark, data_dir, "schema_snapshots"))


def json_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical fingerprints of run configurations (16 digits) and schema documents (64)."""
    ev = load(spark, data_dir, "run_events")
    configs = ev.where((F.col("kind") == "start") & F.col("config").isNotNull()).select(
        F.lit("run_events").alias("source"), F.col("event_id").alias("id"),
        fingerprint_col(F.col("config"), 16).alias("fingerprint"),
    )
    docs = load(spark, data_dir, "schema_snapshots").select(
        F.lit("schema_snapshots").alias("source"), F.col("snapshot_id").alias("id"),
        fingerprint_col(F.col("document"), 64).alias("fingerprint"),
    )
    return configs.unionByName(docs)


# Reference SQL (DuckDB) for the write statistics.
WRITE_STATS_SQL = """
WITH a AS (SELECT DISTINCT entry_id, sink, timezone('UTC', ts) AS ts, status, "rows" FROM coordinator_log)
SELECT sink, date_trunc('hour', ts) AS bucket, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'failure') AS failures,
       coalesce(sum("rows") FILTER (WHERE status = 'success'), 0) AS rows_written,
       (count(*) - count(*) FILTER (WHERE status = 'failure')) / count(*) AS success_ratio,
       count(*) / 3600.0 AS rate_per_s
FROM a GROUP BY sink, date_trunc('hour', ts)
"""

# Reference SQL (DuckDB) for the latency histogram and its interpolated percentiles.
_BOUNDS = "[" + ", ".join(repr(b) for b in ops.LATENCY_BOUNDS) + "]"
LATENCY_HISTOGRAM_SQL = f"""
WITH a AS (SELECT DISTINCT entry_id, sink, latency_s FROM coordinator_log WHERE latency_s IS NOT NULL),
h AS (SELECT sink, [{", ".join(f"count(*) FILTER (WHERE latency_s <= {b!r})" for b in ops.LATENCY_BOUNDS)}, count(*)] AS counts
      FROM a GROUP BY sink),
q AS (SELECT * FROM (VALUES (0.5, 'p50'), (0.95, 'p95'), (0.99, 'p99')) v(q, name)),
r AS (SELECT h.sink, h.counts, q.name, h.counts[{len(ops.LATENCY_BOUNDS) + 1}] * q.q AS rank FROM h CROSS JOIN q),
i AS (SELECT *, list_position(list_transform(counts, lambda c: c >= rank), true) AS idx FROM r),
v AS (
  SELECT sink, counts, name,
         CASE WHEN idx > {len(ops.LATENCY_BOUNDS)} THEN {ops.LATENCY_BOUNDS[-1]!r}
              ELSE (CASE WHEN idx = 1 THEN 0.0 ELSE {_BOUNDS}[idx - 1] END)
                   + ({_BOUNDS}[idx] - (CASE WHEN idx = 1 THEN 0.0 ELSE {_BOUNDS}[idx - 1] END))
                   * (rank - (CASE WHEN idx = 1 THEN 0 ELSE counts[idx - 1] END))
                   / (counts[idx] - (CASE WHEN idx = 1 THEN 0 ELSE counts[idx - 1] END))
         END AS value
  FROM i)
SELECT sink, counts,
       max(value) FILTER (WHERE name = 'p50') AS p50,
       max(value) FILTER (WHERE name = 'p95') AS p95,
       max(value) FILTER (WHERE name = 'p99') AS p99
FROM v GROUP BY sink, counts
"""

# Reference SQL (DuckDB): the hysteresis walked sample by sample with a recursive query.
BACKLOG_TRANSITIONS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT entry_id, coordinator_id, timezone('UTC', ts) AS ts, queue_size, capacity
                     FROM coordinator_log),
z AS (SELECT *, row_number() OVER (PARTITION BY coordinator_id ORDER BY ts, entry_id) AS rn,
             CASE WHEN queue_size >= greatest(1, floor(capacity * 0.8)) THEN 2
                  WHEN queue_size > floor(capacity * 0.5) THEN 1 ELSE 0 END AS zone
      FROM s),
walk AS (
  SELECT coordinator_id, rn, zone AS level,
         CASE WHEN zone = 2 THEN 'hard' WHEN zone = 1 THEN 'soft' END AS event
  FROM z WHERE rn = 1
  UNION ALL
  SELECT z.coordinator_id, z.rn,
         CASE WHEN z.zone = 0 THEN 0 WHEN z.zone > w.level THEN z.zone ELSE w.level END,
         CASE WHEN z.zone = 0 AND w.level > 0 THEN 'ok'
              WHEN z.zone > w.level THEN CASE WHEN z.zone = 2 THEN 'hard' ELSE 'soft' END END
  FROM walk w JOIN z ON z.coordinator_id = w.coordinator_id AND z.rn = w.rn + 1)
SELECT z.coordinator_id, z.entry_id, z.ts, w.event AS level, z.queue_size, z.capacity,
       CASE WHEN z.capacity = 0 THEN 0.0 ELSE z.queue_size / z.capacity END AS utilization,
       CASE WHEN w.event = 'ok' THEN 'queue_recovered' END AS reason
FROM walk w JOIN z USING (coordinator_id, rn) WHERE w.event IS NOT NULL
"""

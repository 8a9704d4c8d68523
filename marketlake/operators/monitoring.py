"""Coordinator write statistics, latency histograms, back-pressure events, schema drift.

Inputs are logs: one row per batch write attempt of a write coordinator
(``entry_id`` identifies an attempt; a repeated log row is a copy), and
snapshots of JSON Schema documents from the local tree and the registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.jsonfn import json_fingerprint

# Upper bounds (seconds) of the write-latency histogram buckets; a final
# +Inf bucket holds the rest.
LATENCY_BOUNDS = [0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0]


def attempts(log: DataFrame) -> DataFrame:
    """One row per attempt: log copies collapse (hash aggregation on entry_id)."""
    return log.dropDuplicates(["entry_id"])


def write_stats(log: DataFrame, width: str = "hour") -> DataFrame:
    """Attempts, failures, rows written, success ratio and rate per sink and bucket."""
    seconds = {"hour": 3600, "minute": 60, "day": 86400}[width]
    failed = F.col("status") == "failure"
    return (
        attempts(log)
        .groupBy("sink", F.date_trunc(width, "ts").alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(failed).alias("failures"),
            F.coalesce(F.sum(F.when(F.col("status") == "success", F.col("rows"))), F.lit(0)).cast("long").alias("rows_written"),
        )
        .withColumn("success_ratio", ((F.col("attempts") - F.col("failures")) / F.col("attempts")).cast("double"))
        .withColumn("rate_per_s", (F.col("attempts") / F.lit(float(seconds))).cast("double"))
    )


def _quantile(counts: Column, q: float) -> Column:
    """Linear interpolation inside the histogram bucket holding rank ``q * total``."""
    bounds = F.array(*[F.lit(b) for b in LATENCY_BOUNDS])
    total = F.element_at(counts, -1)
    rank = total * F.lit(q)
    idx = F.array_position(F.transform(counts, lambda c: c >= rank), True).cast("int")
    below = F.when(idx == 1, F.lit(0)).otherwise(F.element_at(counts, idx - 1))
    lower = F.when(idx == 1, F.lit(0.0)).otherwise(F.element_at(bounds, idx - 1))
    upper = F.element_at(bounds, F.least(idx, F.lit(len(LATENCY_BOUNDS))))
    in_bucket = F.element_at(counts, idx) - below
    value = lower + (upper - lower) * (rank - below) / in_bucket
    return F.when(total == 0, F.lit(None)).when(idx > len(LATENCY_BOUNDS), F.lit(LATENCY_BOUNDS[-1])).otherwise(value).cast("double")


def _bucket_counts() -> list[Column]:
    """Aggregates: the cumulative histogram counts, the last one of all attempts with a latency."""
    bounds = [F.count_if(F.col("latency_s") <= F.lit(b)).alias(f"_le{i}") for i, b in enumerate(LATENCY_BOUNDS)]
    return [*bounds, F.count("latency_s").alias(f"_le{len(LATENCY_BOUNDS)}")]


_COUNTS = [f"_le{i}" for i in range(len(LATENCY_BOUNDS) + 1)]
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def latency_histogram(log: DataFrame) -> DataFrame:
    """Cumulative bucket counts per sink and p50/p95/p99 read from them."""
    h = attempts(log.where(F.col("latency_s").isNotNull())).groupBy("sink").agg(*_bucket_counts())
    h = h.select("sink", F.array(*_COUNTS).cast("array<bigint>").alias("counts"))
    return h.select("sink", "counts", *[_quantile(F.col("counts"), q).alias(name) for name, q in _PERCENTILES.items()])


#: Minutes over which the dashboard's latency percentiles are taken.
DASHBOARD_MINUTES = 5


def coordinator_dashboard(attempts: DataFrame) -> DataFrame:
    """Queue depth, write rates and latency percentiles per coordinator at each full minute.

    ``attempts`` holds each attempt once. A minute has a row if an attempt was made in the
    five minutes before it. The depth is that of the newest attempt, the rates are those of
    the last minute, and the percentiles those of the last five, null without any latency.

    Attempts are first reduced to one histogram per minute, and only these are
    copied to the five minutes they count for.
    """
    by_minute = attempts.groupBy("coordinator_id", F.date_trunc("minute", "ts").alias("_at")).agg(
        F.max(F.struct("ts", "entry_id", "queue_size")).alias("_newest"),
        F.count_if(F.col("status") == "success").alias("_written"), F.count_if(F.col("status") == "failure").alias("_failed"),
        *_bucket_counts(),
    )
    later = by_minute.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(DASHBOARD_MINUTES))))
    last = lambda c: (F.sum(F.when(F.col("_k") == 1, F.col(c)).otherwise(0)) / F.lit(60.0)).cast("double")
    windows = later.groupBy("coordinator_id", (F.col("_at") + F.make_dt_interval(mins=F.col("_k"))).alias("minute")).agg(
        F.max("_newest").alias("_newest"), last("_written").alias("written_per_s"), last("_failed").alias("failed_per_s"),
        *[F.sum(c).alias(c) for c in _COUNTS],
    )
    counts = windows.withColumn("_counts", F.array(*_COUNTS))
    return counts.select(
        "coordinator_id", "minute", F.col("_newest.queue_size").cast("long").alias("queue_depth"), "written_per_s", "failed_per_s",
        *[_quantile(F.col("_counts"), q).alias(name) for name, q in _PERCENTILES.items()],
    )


def latency_quantiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sink and UTC day: exact attempt count and approximate p50, p95, p99.

    ``percentile_approx`` keeps a bounded-size sketch per group, merged
    across partitions; its rank error is at most 1/accuracy and it returns
    observed values.
    """
    a = attempts(log.where(F.col("latency_s").isNotNull()))
    return (
        a.groupBy("sink", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        )
        .select("sink", "day", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])
    )


def zone_of(size: Column, capacity: Column) -> Column:
    """0 at or below the low watermark, 1 between the marks, 2 at or above the high one.

    In a queue of capacity 2 the marks meet, and one waiting item is both: zone 3.
    """
    high = F.greatest(F.lit(1), F.floor(capacity * F.lit(0.8)))
    low = F.floor(capacity * F.lit(0.5))
    return F.when((size >= high) & (size <= low), F.lit(3)).when(size >= high, F.lit(2)).when(size > low, F.lit(1)).otherwise(F.lit(0))


def _settled(samples: DataFrame, order: list[str]) -> DataFrame:
    """Samples with zone 3 turned into 2 or 0: such a sample fires the hard event, or ends it if it was fired.

    So it depends on whether an odd number of them, or of samples in zone 2, came since the last
    one that is surely low or high. Blocks of time are counted first, as for the levels.
    """
    sure, fires = F.col("zone").isin(0, 2), F.col("zone").isin(2, 3).cast("int")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    in_block = Window.partitionBy("coordinator_id", "_block").orderBy(*order).rowsBetween(*so_far)
    since = Window.partitionBy("coordinator_id", "_block", "_sure").orderBy(*order).rowsBetween(*so_far)
    s = samples.withColumn("_sure", F.sum(sure.cast("int")).over(in_block)).withColumn("_fired", F.sum(fires).over(since))
    blocks = s.groupBy("coordinator_id", "_block").agg(F.max((F.col("_sure") > 0).cast("int")).alias("_any"), F.max_by("_fired", F.struct(*order)).alias("_last"))
    by_block = Window.partitionBy("coordinator_id").orderBy("_block")
    blocks = blocks.withColumn("_run", F.sum("_any").over(by_block.rowsBetween(*so_far)))
    blocks = blocks.withColumn("_sum", F.sum("_last").over(Window.partitionBy("coordinator_id", "_run").orderBy("_block").rowsBetween(*so_far)))
    before = blocks.select("coordinator_id", "_block", F.coalesce(F.lag("_sum").over(by_block), F.lit(0)).alias("_before"))
    fired = F.col("_fired") + F.when(F.col("_sure") == 0, F.col("_before")).otherwise(0)
    zone = F.when(F.col("zone") != 3, F.col("zone")).when(fired % 2 == 1, F.lit(2)).otherwise(F.lit(0))
    return s.join(before, ["coordinator_id", "_block"]).withColumn("zone", zone).drop("_sure", "_fired", "_before")


def backlog_transitions(log: DataFrame, block: str = "hour") -> DataFrame:
    """Back-pressure events with hysteresis from sampled queue depths.

    Per coordinator, in (ts, entry_id) order, the level is the highest zone
    since the last sample at or below the low watermark: a rise to 1 emits
    ``soft``, a rise to 2 emits ``hard`` (never back to soft), and a sample at
    or below the low mark after a non-zero level emits ``ok``.

    The running maximum is computed in two passes so that no coordinator's
    whole history sits in one task: samples are cut into time blocks, each
    block is summarised, the carried-in level of every block comes from a
    scan over the (few) block summaries, and the samples are then scanned
    within their block only.
    """
    s = attempts(log).select(
        "coordinator_id", "entry_id", "ts", "queue_size", "capacity",
        zone_of(F.col("queue_size"), F.col("capacity")).alias("zone"),
        F.date_trunc(block, "ts").alias("_block"),
    )
    order = ["ts", "entry_id"]
    # Hardly any log has queues of capacity 2; the scan for them reads two columns.
    if not log.where((F.col("capacity") == 2) & (F.col("queue_size") == 1)).isEmpty():
        s = _settled(s, order)
    in_block = Window.partitionBy("coordinator_id", "_block").orderBy(*order)
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("_ep", F.sum(F.when(F.col("zone") == 0, 1).otherwise(0)).over(running))
    in_ep = Window.partitionBy("coordinator_id", "_block", "_ep").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    s = s.withColumn("_local", F.max("zone").over(in_ep))

    blocks = s.groupBy("coordinator_id", "_block").agg(
        F.max(F.when(F.col("zone") == 0, 1).otherwise(0)).alias("_reset"),
        F.max_by("_local", F.struct(*order)).alias("_tail"),
    )
    bw = Window.partitionBy("coordinator_id").orderBy("_block")
    blocks = blocks.withColumn("_seg", F.sum("_reset").over(bw.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocks = blocks.withColumn(
        "_out",
        F.max("_tail").over(Window.partitionBy("coordinator_id", "_seg").orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    blocks = blocks.withColumn("_carry", F.coalesce(F.lag("_out").over(bw), F.lit(0))).select("coordinator_id", "_block", "_carry")

    s = s.join(blocks, ["coordinator_id", "_block"])
    level = F.when(F.col("_ep") == 0, F.greatest("_carry", "_local")).otherwise(F.col("_local"))
    s = s.withColumn("_level", level)
    s = s.withColumn("_prev", F.coalesce(F.lag("_level").over(in_block), F.col("_carry")))
    event = (
        F.when((F.col("zone") == 0) & (F.col("_prev") > 0), F.lit("ok"))
        .when((F.col("_level") == 2) & (F.col("_prev") < 2), F.lit("hard"))
        .when((F.col("_level") == 1) & (F.col("_prev") < 1), F.lit("soft"))
    )
    return (
        s.withColumn("level", event)
        .where(F.col("level").isNotNull())
        .select(
            "coordinator_id", "entry_id", "ts", "level", "queue_size", "capacity",
            F.when(F.col("capacity") == 0, F.lit(0.0)).otherwise(F.col("queue_size") / F.col("capacity")).cast("double").alias("utilization"),
            F.when(F.col("level") == "ok", F.lit("queue_recovered")).alias("reason"),
        )
    )


def schema_drift(snapshots: DataFrame) -> DataFrame:
    """Local schemas against the registry's by (track, name): synced, drift or missing_in_registry."""
    fp = snapshots.withColumn("sha", json_fingerprint(F.col("document"), 64))
    # A document that is no JSON has no fingerprint; such texts are compared as they stand.
    fp = fp.withColumn("_text", F.coalesce("sha", F.sha2(F.encode("document", "UTF-8"), 256)))
    w = Window.partitionBy("side", "track", "name").orderBy(F.desc("fetched_at"), F.desc("snapshot_id"))
    latest = fp.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    local = latest.where(F.col("side") == "local").select(
        "track", "name", F.col("sha").alias("local_sha"), F.col("version").alias("local_version"), F.col("_text").alias("_local_text")
    )
    reg = latest.where(F.col("side") == "registry").select(
        "track", "name", F.col("sha").alias("registry_sha"), F.col("version").alias("registry_version"),
        F.col("fetched_at").alias("registry_fetched_at"), F.col("_text").alias("_registry_text"), F.lit(True).alias("_found"),
    )
    j = local.join(reg, ["track", "name"], "left")
    status = (
        F.when(F.col("_found").isNull(), F.lit("missing_in_registry"))
        .when(F.col("_local_text").eqNullSafe(F.col("_registry_text")), F.lit("synced"))
        .otherwise(F.lit("drift"))
    )
    return j.select(
        "track", "name", status.alias("status"), "local_sha", "registry_sha", "local_version", "registry_version",
        "registry_fetched_at",
    )


def drift_summary(drift: DataFrame) -> DataFrame:
    return drift.groupBy("track").agg(
        F.count(F.lit(1)).alias("total_schemas"),
        F.count_if(F.col("status") == "synced").alias("synced"),
        F.count_if(F.col("status") == "drift").alias("drifted"),
        F.count_if(F.col("status") == "missing_in_registry").alias("missing"),
        F.timestamp_seconds(F.max(F.when(F.col("status") == "drift", F.col("registry_fetched_at")))).alias("last_drift_at"),
    )


def schema_drift_history(snapshots: DataFrame) -> DataFrame:
    """How often, and when last, each local schema differed from a registry copy.

    Every registry copy is compared with the newest local document of its time; one
    older than all local documents is no check. Text that is not JSON is compared as it
    stands. Only fingerprints are shuffled, not documents.
    """
    text = F.sha2(F.encode("document", "UTF-8"), 256)
    is_local = F.col("side") == "local"
    rows = snapshots.where(F.col("side").isin("local", "registry")).select(
        "track", "name", "fetched_at", "snapshot_id", is_local.alias("_local"),
        F.coalesce(json_fingerprint(F.col("document"), 64), text).alias("_sha"))
    until_now = Window.partitionBy("track", "name").orderBy("fetched_at", F.desc("_local"), "snapshot_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local_sha", F.last(F.when(F.col("_local"), F.col("_sha")), ignorenulls=True).over(until_now))
    drifts = ~F.col("_local") & (F.col("_sha") != F.col("_local_sha"))
    return (
        rows.groupBy("track", "name").agg(
            F.count_if(~F.col("_local") & F.col("_local_sha").isNotNull()).alias("checks"),
            F.count_if(drifts).alias("drifts"),
            F.max(F.when(drifts, F.col("fetched_at"))).alias("last_drift_at"),
            F.bool_or("_local").alias("_known"),
        )
        .where("_known").drop("_known")
    )

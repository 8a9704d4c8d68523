import datetime as dt
import datetime as dt
import os
import time

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.operators import monitoring, runs
from marketlake.plans import layout, streams
from marketlake.sources.feeds import built_table, load
from marketlake.streaming import derived
from marketlake.streaming.ingest import StoreLayout, read_feed_stream, run_feed_stream


def write_parts(df, folder, order, parts):
    """Write ``df`` as ``parts`` files, one write each, in ``order`` (later files newer)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/p{i:03d}")
        time.sleep(0.05)


def public_rows(df, spec, cols=None):
    cols = cols or list(spec.key) + list(spec.measures)
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_bar_stream_equals_batch_across_restart(spark, small_dir, scratch):
    feed = load(spark, small_dir, "bar_feed")
    tenants = load(spark, small_dir, "tenants")
    src_dir = f"{scratch}/src"
    write_parts(feed, src_dir, ["seq"], 4)
    store = StoreLayout(f"{scratch}/store")
    parts = sorted(os.listdir(src_dir))
    # first run sees two parts, the restart picks up the rest from the checkpoint
    stage = f"{scratch}/stage"
    os.makedirs(stage)
    for p in parts[:2]:
        os.symlink(f"{src_dir}/{p}", f"{stage}/{p}")
    schema = feed.schema

    def run():
        src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{stage}/*")
        run_feed_stream(spark, src, "bar_feed", store, tenants).awaitTermination()

    run()
    for p in parts[2:]:
        os.symlink(f"{src_dir}/{p}", f"{stage}/{p}")
    run()
    streamed = layout.read_table(spark, specs.BARS, store.table("bars"))
    expected = built_table(spark, small_dir, "bars")
    assert public_rows(streamed, specs.BARS) == public_rows(expected, specs.BARS)
    reports = spark.read.parquet(store.reports("bar_feed"))
    assert reports.agg(F.sum("received")).first()[0] == feed.count()


def test_diff_stream_replay_keeps_updated_at(spark, small_dir, scratch):
    feed = load(spark, small_dir, "ohlcv_feed")
    store = StoreLayout(f"{scratch}/store")
    src = read_feed_stream(spark, small_dir, "ohlcv_feed", feed.schema, glob="ohlcv_feed.parquet")
    run_feed_stream(spark, src, "ohlcv_feed", store, query_name="a").awaitTermination()
    first = public_rows(layout.read_table(spark, specs.OHLCV, store.table("bars_ohlcv")), specs.OHLCV,
                        list(specs.OHLCV.key) + ["updated_at"])
    src = read_feed_stream(spark, small_dir, "ohlcv_feed", feed.schema, glob="ohlcv_feed.parquet")
    run_feed_stream(spark, src, "ohlcv_feed", store, query_name="b").awaitTermination()
    again = public_rows(layout.read_table(spark, specs.OHLCV, store.table("bars_ohlcv")), specs.OHLCV,
                        list(specs.OHLCV.key) + ["updated_at"])
    assert first == again
    expected = built_table(spark, small_dir, "bars_ohlcv")
    assert len(first) == expected.count()


def test_backlog_stream_equals_batch(spark, small_dir, scratch):
    log = load(spark, small_dir, "coordinator_log")
    src_dir = f"{scratch}/src"
    write_parts(log, src_dir, ["ts", "entry_id"], 3)
    store = StoreLayout(f"{scratch}/store")
    src = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{src_dir}/*")
    derived.run_backlog_stream(spark, src, store).awaitTermination()
    streamed = spark.read.schema(derived.EVENT_SCHEMA).parquet(store.table("backlog_events"))
    cols = ["coordinator_id", "entry_id", "level", "queue_size", "capacity"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(
        map(tuple, monitoring.backlog_transitions(log).select(*cols).collect()))


def test_run_state_stream_equals_batch(spark, small_dir, scratch):
    events = load(spark, small_dir, "run_events")
    src_dir = f"{scratch}/src"
    write_parts(events, src_dir, ["event_id"], 3)
    store = StoreLayout(f"{scratch}/store")
    src = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(f"{src_dir}/*")
    derived.run_job_state_stream(spark, src, store).awaitTermination()
    got = derived.job_runs(spark, store).select(*runs.RUN_COLUMNS)
    want = runs.fold_runs(events).select(*runs.RUN_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("width", ["1 day", "7 days"])
def test_rollup_stream_equals_batch_rollup(spark, small_dir, scratch, width):
    from marketlake.operators.market import ohlcv_rollup

    feed = load(spark, small_dir, "bar_feed")
    src_dir = f"{scratch}/src"
    write_parts(feed, src_dir, ["received_at", "seq"], 3)
    store = StoreLayout(f"{scratch}/store")
    src = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{src_dir}/*")
    derived.run_rollup_stream(spark, src, store, load(spark, small_dir, "tenants"), width=width).awaitTermination()
    got = layout.read_table(spark, derived.ROLLUP, store.table(derived.ROLLUP.name)).select(*derived.ROLLUP.names)
    want = ohlcv_rollup(built_table(spark, small_dir, "bars"), width=width).select(*derived.ROLLUP.names)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    if width == "7 days":
        assert all(r["bucket"].weekday() == 0 for r in got.select("bucket").collect())


def test_retried_batch_duplicates_nothing(spark, small_dir, scratch):
    from marketlake.sources import deadletter
    from marketlake.streaming.ingest import apply_feed_batch

    feed = load(spark, small_dir, "bar_feed")
    tenants = load(spark, small_dir, "tenants")
    store = StoreLayout(f"{scratch}/store")
    first = apply_feed_batch(feed, 3, "bar_feed", store, tenants)
    table = public_rows(layout.read_table(spark, specs.BARS, store.table("bars")), specs.BARS,
                        list(specs.BARS.key) + list(specs.BARS.measures) + ["updated_at"])
    letters = deadletter.read_dead_letters(spark, store.deadletters("bar_feed")).count()
    refused = spark.read.parquet(store.refusals("bar_feed")).count()
    again = apply_feed_batch(feed, 3, "bar_feed", store, tenants)
    assert again["written"] == 0 and again["received"] == first["received"]
    assert deadletter.read_dead_letters(spark, store.deadletters("bar_feed")).count() == letters
    assert spark.read.parquet(store.refusals("bar_feed")).count() == refused > 0
    assert public_rows(layout.read_table(spark, specs.BARS, store.table("bars")), specs.BARS,
                       list(specs.BARS.key) + list(specs.BARS.measures) + ["updated_at"]) == table
    reports = spark.read.parquet(store.reports("bar_feed"))
    assert reports.count() == 1


def test_stream_reads_a_folder_of_part_files(spark, small_dir, scratch):
    for name in ("bar_feed", "tenants"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/in/{name}.parquet")
    parts = streams.bars_ingest(spark, f"{scratch}/in", f"{scratch}/a").drop("created_at", "updated_at")
    single = streams.bars_ingest(spark, small_dir, f"{scratch}/b").drop("created_at", "updated_at")
    assert parts.count() == single.count() > 0
    assert parts.exceptAll(single).isEmpty()


def test_a_run_event_batch_applied_twice_counts_once(spark, small_dir, scratch):
    events = spark.read.parquet(f"{small_dir}/run_events.parquet")
    once = derived.runs.fold_runs(events, None).agg(F.sum("rows_written")).first()[0]
    store = StoreLayout(scratch)
    for checkpoint in ("first", "again"):  # a lost checkpoint runs batch 0 again
        source = read_feed_stream(spark, small_dir, "run_events", events.schema)
        fresh = StoreLayout(scratch)
        object.__setattr__(fresh, "checkpoint", lambda name, c=checkpoint: f"{scratch}/_checkpoints/{c}")
        derived.run_job_state_stream(spark, source, fresh).awaitTermination()
    assert derived.job_runs(spark, store).agg(F.sum("rows_written")).first()[0] == once


def test_a_late_sample_is_judged_and_a_repeat_is_not(spark, scratch):
    schema = "coordinator_id string, entry_id long, ts timestamp, queue_size long, capacity long"
    at = lambda minute: dt.datetime(2025, 3, 3, 10, minute)
    source = f"{scratch}/in"
    store = StoreLayout(f"{scratch}/store")
    for rows in ([("c", 2, at(5), 10, 100)], [("c", 1, at(1), 95, 100)], [("c", 1, at(1), 95, 100), ("c", 3, at(6), 10, 100), ("c", 1, at(1), 95, 100)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{source}/log.parquet")
        stream = read_feed_stream(spark, source, "log", spark.createDataFrame([], schema).schema)
        derived.run_backlog_stream(spark, stream, store).awaitTermination()
    events = spark.read.schema(derived.EVENT_SCHEMA).parquet(store.table("backlog_events"))
    assert sorted((r.entry_id, r.level) for r in events.collect()) == [(1, "hard"), (3, "ok")]


def test_dashboard_does_not_depend_on_how_the_log_is_split(spark, small_dir, scratch):
    log = load(spark, small_dir, "coordinator_log")
    # rows come in no order of time, and some come again in a later batch
    shuffled = log.withColumn("_at", F.xxhash64("entry_id", "ts"))
    write_parts(shuffled.unionByName(shuffled.where("entry_id % 5 = 0").withColumn("_at", F.xxhash64("_at"))), f"{scratch}/src", ["_at"], 3)
    store = StoreLayout(f"{scratch}/store")
    source = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src/*")
    derived.run_dashboard_stream(spark, source, store).awaitTermination()
    got = layout.read_table(spark, derived.DASHBOARD, store.table(derived.DASHBOARD.name)).select(*derived.DASHBOARD.names)
    want = monitoring.coordinator_dashboard(monitoring.attempts(log)).select(*derived.DASHBOARD.names)
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()

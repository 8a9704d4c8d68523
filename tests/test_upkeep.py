"""Stored tables under upkeep, interrupted writes, backfills and restores. All bars are made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.operators.keyed import build_table
from marketlake.operators.validate import check_bars, split
from marketlake.plans import backfill, files, layout, store
from marketlake.session import list_dirs, move_path
from marketlake.sources import deadletter
from marketlake.streaming.ingest import StoreLayout, apply_feed_batch
from tests.helpers import TENANT_A, bar, bars_df, tenants_df, ts

DAYS = [f"2025-03-{d:02d} 10:00:00" for d in (3, 4, 11, 12, 20, 28)]


def bars_table(spark, path, rows=None):
    rows = rows or [bar(k, t=t, c=float(k)) for k, t in enumerate(DAYS, 1)]
    valid, _ = split(check_bars(bars_df(spark, rows), tenants_df(spark)))
    layout.write_table(build_table(valid, specs.BARS), specs.BARS, path)


def closes(spark, path):
    return {str(r.ts): float(r.close_price) for r in layout.read_table(spark, specs.BARS, path).collect()}


def test_compacted_chunks_are_skipped_until_written_again(spark, scratch):
    path = f"{scratch}/bars"
    bars_table(spark, path)
    before, keep = closes(spark, path), lambda: store.upkeep(spark, specs.BARS, path, dt.datetime(2025, 6, 15), dt.datetime(2025, 3, 6))
    states, rewritten = keep()
    assert list(states.values()) == ["dropped", "compacted", "kept", "kept"] and len(rewritten) == 1
    assert closes(spark, path) == {t: c for t, c in before.items() if t >= "2025-03-06"}
    assert keep()[1] == []
    place = StoreLayout(scratch)
    apply_feed_batch(bars_df(spark, [bar(50, t="2025-03-11 11:00:00")]), 1, "bar_feed", place, tenants_df(spark))  # a new bar is appended
    assert keep()[1] == rewritten and keep()[1] == []
    apply_feed_batch(bars_df(spark, [bar(51, t="2025-03-11 11:00:00", c=1.9)]), 2, "bar_feed", place, tenants_df(spark))  # a correction replaces the chunk
    assert keep()[1] == rewritten


@pytest.mark.parametrize("new_ready", [True, False])
def test_an_interrupted_replacement_loses_nothing(spark, scratch, new_ready):
    path = f"{scratch}/bars"
    bars_table(spark, path)
    before, chunk = closes(spark, path), next(c for c in list_dirs(spark, path) if c.startswith("chunk="))
    # The write stopped after it had moved the old chunk out.
    if new_ready:
        spark.read.parquet(f"{path}/{chunk}").write.parquet(f"{path}/_swap-1/new/{chunk}")
    move_path(spark, f"{path}/{chunk}", f"{path}/_swap-1/old/{chunk}")
    assert closes(spark, path) != before
    assert layout.finish_replacements(spark, path) == [chunk]
    assert closes(spark, path) == before
    assert layout.finish_replacements(spark, path) == []


def provider_bars(spark, bad=True):
    when = lambda k: ts("2025-03-03 10:00:00") + dt.timedelta(minutes=k)
    rows = [(k, when(k), "p", s, "1m", when(k), 1.0, 2.0, 0.5, None if bad and s == "bad" and k == 7 else 1.5, 3.0) for k, s in enumerate(["aaa", "AAA", "bad", "bbb"] * 3)]
    return spark.createDataFrame(rows, "seq long, received_at timestamp, provider string, symbol string, interval string, ts timestamp, open double, high double, low double, close double, volume double")


def test_one_bad_bar_fails_its_run_only(spark, scratch):
    place = StoreLayout(scratch)
    feed = provider_bars(spark).withColumn("close", F.when((F.col("symbol") == "bad") & (F.col("seq") == 6), None).otherwise(F.col("close")))
    runs = backfill.backfill(spark, feed, place, "series", by=["provider", "symbol"], whole=True)
    table = spark.read.parquet(place.table("job_runs")).withColumnRenamed("id", "run_id").join(runs.select("run_id", "symbol"), "run_id")
    found = {r.symbol: r for r in table.collect()}
    assert {s: (r.status, r.rows_written, r.rows_failed) for s, r in found.items()} == {"AAA": ("success", 6, 0), "BAD": ("failure", 0, 1), "BBB": ("success", 3, 0)}
    assert "close" in found["BAD"].error_message and all(r.elapsed_ms > 0 and r["mode"] == "backfill" for r in found.values())
    stored = layout.read_table(spark, specs.OHLCV, place.table("bars_ohlcv"))
    assert {r.symbol: r["count"] for r in stored.groupBy("symbol").count().collect()} == {"AAA": 6, "BBB": 3}


def test_a_backfill_that_breaks_off_leaves_a_failed_run(spark, scratch, monkeypatch):
    def broken(*args, **kwargs):
        raise OSError("disk full")

    monkeypatch.setattr(layout, "merge_into", broken)
    with pytest.raises(OSError):
        backfill.backfill(spark, provider_bars(spark, bad=False), StoreLayout(scratch), "range")
    run = spark.read.parquet(StoreLayout(scratch).table("job_runs")).collect()
    assert [(r.status, r.rows_written) for r in run] == [("failure", 0)] and "disk full" in run[0].error_message


def test_restored_bars_still_take_later_deliveries(spark, scratch):
    bars_table(spark, f"{scratch}/bars", [bar(1, c=1.1), bar(9, t=DAYS[1], c=1.2)])
    record = dict(ts="2025-03-03T10:00:00Z", tenant_id=TENANT_A, vendor="v1", symbol="AAA", timeframe="1m", open_price=None, high_price=2, low_price=0.5, close_price=0.7, volume=None)
    backup = f"{scratch}/backup.old"
    with gzip.open(backup, "wt") as file:
        file.write(json.dumps(record) + "\n")
    files.ingest_files(spark, backup, "bars", tenants_df(spark), scratch, any_name=True)
    assert closes(spark, f"{scratch}/bars") == {DAYS[0]: 0.7, DAYS[1]: 1.2}
    assert spark.read.parquet(f"{scratch}/reports/bars").agg(F.sum("ingested")).first()[0] == 1
    apply_feed_batch(bars_df(spark, [bar(10, c=1.7)]), 1, "bar_feed", StoreLayout(scratch), tenants_df(spark))
    assert closes(spark, f"{scratch}/bars")[DAYS[0]] == 1.7


def test_dead_letter_metadata_keeps_its_numbers(spark):
    line = '{"ts": 1.5, "metadata": {"n": 123456789012.12345678, "s": "a"}, "items": ["", "# x"]}'
    found = deadletter.decode_records(spark.createDataFrame([(1, line), (2, "{}")], "line_id long, line string")).orderBy("line_id").collect()
    assert found[0].metadata == '{"n":123456789012.12345678,"s":"a"}' and found[0]["items"] == ["", "# x"] and found[1].metadata == "{}"


def test_latest_prices_follow_late_bars_and_corrections(spark, scratch):
    from marketlake.streaming.derived import latest_price_state, run_latest_prices_stream

    batches = [
        [bar(3, t=DAYS[1], c=1.1), bar(4, t=DAYS[1], timeframe="5m", c=1.2)],
        [bar(2, t=DAYS[1], c=1.9), bar(5, t=DAYS[0], c=1.3)],  # an earlier delivery of the newest bar, and an older bar
        [bar(6, t=DAYS[1], c=None)],  # a correction without a price
        [bar(7, t=DAYS[2], tenant="unknown", c=1.5)],  # refused
    ]
    prices, store_ = [], StoreLayout(f"{scratch}/s")
    for rows in batches:  # each run resumes from the checkpoint
        bars_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        source = spark.readStream.schema(bars_df(spark, []).schema).parquet(f"{scratch}/feed")
        run_latest_prices_stream(spark, source, store_, tenants_df(spark)).awaitTermination()
        prices.append([(str(r.ts), r.price and float(r.price)) for r in latest_price_state(spark, store_).collect()])
    assert prices == [[(DAYS[1], 1.1)], [(DAYS[1], 1.1)], [(DAYS[1], None)], [(DAYS[1], None)]]

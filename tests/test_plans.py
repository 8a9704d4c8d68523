"""Physical-plan checks: chunk pruning, pushed filters, map-side reduction, no Python in hot paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake import specs
from marketlake.plans import layout, market, runs
from marketlake.sources.feeds import built_table


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_ranged_read_prunes_chunks_and_pushes_filters(spark, small_dir, scratch):
    path = f"{scratch}/bars"
    layout.write_table(built_table(spark, small_dir, "bars"), specs.BARS, path)
    def scanned(df):
        return {r[0] for r in df.select(F.col("_metadata.file_path")).distinct().collect()}

    all_files = scanned(spark.read.parquet(path))
    sl = layout.read_table(spark, specs.BARS, path, start="2025-04-01 00:00:00", end="2025-04-15 00:00:00")
    files = {r[0] for r in spark.read.schema(layout.stored_schema(specs.BARS)).parquet(path)
             .where(F.col("chunk").between("2025-03-27", "2025-04-10")).select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and files < all_files
    assert sl.count() == sl.where(F.col("_metadata.file_path").isin(list(files))).count()
    assert all("chunk=2025-03-27" in f or "chunk=2025-04-03" in f or "chunk=2025-04-10" in f for f in files)
    plan = plan_of(sl.where("vendor = 'tessera'"))
    assert "PartitionFilters: [isnotnull(chunk" in plan
    assert "PushedFilters:" in plan and "EqualTo(vendor,tessera)" in plan


def test_latest_values_reduce_before_the_shuffle(spark, small_dir):
    plan = plan_of(market.latest_prices_view(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan


def test_no_python_in_market_reads(spark, small_dir):
    for job in (market.latest_prices_view, market.ohlcv_rollup, market.tenant_table_counts, market.bar_corrections):
        plan = plan_of(job(spark, small_dir))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_rollup_is_a_partial_hash_aggregate(spark, small_dir):
    plan = plan_of(market.ohlcv_rollup(spark, small_dir))
    assert "HashAggregate" in plan and "partial_min_by" in plan and "SortAggregate" not in plan


def test_run_reads_filter_the_stored_table(spark, small_dir, scratch):
    table = f"{scratch}/job_runs"
    runs.job_run_state(spark, small_dir, table)
    reads = [(runs.run_elapsed_ms, {}, None), (runs.get_run, {"run_id": 3}, "EqualTo(id,3)"), (runs.stuck_runs, {}, "EqualTo(status,running)"),
             (runs.recent_runs, {"job_name": "x"}, "EqualTo(job_name,x)"), (runs.job_runs_summary, {}, "GreaterThan(started_at")]
    for read, options, pushed in reads:
        stored = read(spark, small_dir, table=table, **options)
        plan = plan_of(stored)
        assert "Python" not in plan and (pushed is None or pushed in plan), read.__name__
        assert sorted(map(str, stored.collect())) == sorted(map(str, read(spark, small_dir, **options).collect())), read.__name__

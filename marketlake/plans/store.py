"""Jobs that lay tables out on disk and keep them up: chunked writes, merges,
compaction of cold chunks, retention, chunk statistics and tenant removal.

Tables live under a store root (a fresh folder under the shared root unless
one is given); each table is a folder partitioned by time chunk, as
described in ``plans.layout``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.operators.keyed import build_table, latest_by
from marketlake.operators.validate import split
from marketlake.plans import layout
from marketlake.plans.common import filled_store, kth_smallest, tenant_id_for
from marketlake.plans.outbox import outbox_table
from marketlake.session import path_exists, remove_path, run_dir
from marketlake.sources.feeds import built_table, checked_feed, load
from marketlake.plans.outbox import OUTBOX_CTE
from marketlake.sources.feeds_sql import (
    BARS_TABLE_CTE,
    FUNDAMENTALS_TABLE_CTE,
    KNOWN_TENANTS_CTE,
    NEWS_TABLE_CTE,
    OPTIONS_TABLE_CTE,
)


def _store(spark: SparkSession, store: str | None) -> str:
    return store or run_dir(spark, "store")


def _chunk_start(c: dt.date) -> dt.datetime:
    return dt.datetime(c.year, c.month, c.day)


def chunked_write(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write the bars table in 7-day chunks and read it back with each row's chunk start."""
    path = f"{_store(spark, store)}/bars"
    layout.write_table(built_table(spark, data_dir, "bars"), specs.BARS, path)
    df = layout.read_table(spark, specs.BARS, path)
    return df.select("ts", "tenant_id", "vendor", "symbol", "timeframe", "close_price",
                     layout.chunk_start_col().alias("chunk_start"))


def _chunk_counts(spark: SparkSession, spec: specs.TableSpec, path: str) -> dict[dt.date, int]:
    rows = layout.read_table(spark, spec, path).groupBy("chunk").count().collect()
    return {r["chunk"]: int(r["count"]) for r in rows}


def compact_cold_chunks(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-06-30 00:00:00",
    cold_days: int = 90,
    store: str | None = None,
) -> DataFrame:
    """Rewrite chunks that ended at least ``cold_days`` before ``as_of``, sorted by series and time.

    Rows do not change; warm chunks, and cold ones unchanged since their last
    compaction, are not touched. Returns one row per cold chunk with its row count.
    """
    spec = specs.BARS
    path = f"{_store(spark, store)}/bars"
    if not path_exists(spark, path):
        layout.write_table(built_table(spark, data_dir, "bars"), spec, path)
    limit = dt.datetime.fromisoformat(as_of) - dt.timedelta(days=cold_days)
    cold = [c for c in layout.chunk_dirs(spark, path) if _chunk_start(c) + dt.timedelta(days=spec.chunk_days) <= limit]
    counts = _chunk_counts(spark, spec, path)
    layout.compact_chunks(spark, spec, path, cold)
    rows = [(_chunk_start(c), counts.get(c, 0)) for c in cold]
    return spark.createDataFrame(rows, "chunk_start timestamp, rows bigint")


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-04-01 00:00:00",
    store: str | None = None,
) -> DataFrame:
    """Drop whole chunks that end at or before ``cutoff``; a straddling chunk stays whole."""
    spec = specs.BARS
    path = f"{_store(spark, store)}/bars"
    if not path_exists(spark, path):
        layout.write_table(built_table(spark, data_dir, "bars"), spec, path)
    limit = dt.datetime.fromisoformat(cutoff)
    before = _chunk_counts(spark, spec, path)
    dropped = [c for c in before if _chunk_start(c) + dt.timedelta(days=spec.chunk_days) <= limit]
    layout.drop_chunks(spark, path, dropped)
    after = _chunk_counts(spark, spec, path)
    rows = [(_chunk_start(c), n, after.get(c, 0)) for c, n in sorted(before.items())]
    return spark.createDataFrame(rows, "chunk_start timestamp, rows_before bigint, rows_after bigint")


UPKEEP_STATES = ("dropped", "compacted", "kept")


def upkeep(spark: SparkSession, spec: specs.TableSpec, path: str, as_of: dt.datetime, cutoff: dt.datetime) -> tuple[dict[dt.date, str], list[dt.date]]:
    """Drop a stored table's expired chunks and compact its cold ones.

    Returns each chunk's state (``UPKEEP_STATES``) and the chunks that were rewritten.
    A chunk expires when it ends at or before ``cutoff``, and is cold when it ends at
    least ``spec.cold_days`` before ``as_of``.
    """
    states = {}
    for c in layout.chunk_dirs(spark, path):
        end = _chunk_start(c) + dt.timedelta(days=spec.chunk_days)
        cold = spec.cold_days is not None and end <= as_of - dt.timedelta(days=spec.cold_days)
        states[c] = "dropped" if end <= cutoff else "compacted" if cold else "kept"
    layout.drop_chunks(spark, path, [c for c, state in states.items() if state == "dropped"])
    return states, layout.compact_chunks(spark, spec, path, [c for c, state in states.items() if state == "compacted"])


def table_upkeep(spark: SparkSession, data_dir: str, as_of: str = "2025-06-30 00:00:00", cutoff: str = "2025-03-20 00:00:00",
                 store: str | None = None) -> DataFrame:
    """Retention and compaction of all six time-series tables, each with its own chunk width and cold age.

    Tables that ``store`` lacks are built from their feeds first. Returns one row per
    table and chunk that held rows before: its rows then, and whether it was dropped,
    compacted or kept. A second run rewrites nothing.
    """
    root, rows = filled_store(spark, data_dir, list(specs.ALL_TABLES), store), []
    for name, spec in specs.ALL_TABLES.items():
        path = f"{root}/{name}"
        counts = _chunk_counts(spark, spec, path)
        states, _ = upkeep(spark, spec, path, dt.datetime.fromisoformat(as_of), dt.datetime.fromisoformat(cutoff))
        rows += [(name, _chunk_start(c), n, states[c]) for c, n in sorted(counts.items())]
    return spark.createDataFrame(rows, "table_name string, chunk_start timestamp, rows bigint, state string")


def chunk_stats(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rows, time range, data files and bytes per chunk of the stored bars table."""
    spec = specs.BARS
    path = f"{_store(spark, store)}/bars"
    if not path_exists(spark, path):
        layout.write_table(built_table(spark, data_dir, "bars"), spec, path)
    df = spark.read.schema(layout.stored_schema(spec)).parquet(path).select(
        "chunk", "ts", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")
    )
    per_file = df.groupBy("chunk", "_file").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_min"), F.max("ts").alias("_max"), F.max("_size").alias("_size")
    )
    return per_file.groupBy("chunk").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.min("_min").alias("min_ts"),
        F.max("_max").alias("max_ts"),
        F.count(F.lit(1)).alias("files"),
        F.sum("_size").cast("long").alias("bytes"),
    ).select(layout.chunk_start_col().alias("chunk_start"), "rows", "min_ts", "max_ts", "files", "bytes")


def merge_by_key(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the later half of the bar deliveries into a table built from the earlier half.

    The split point is the lower median of the distinct delivery numbers.
    Only chunks holding an inserted or updated key are rewritten.
    """
    spec = specs.BARS
    path = f"{_store(spark, store)}/bars"
    feed = load(spark, data_dir, "bar_feed")
    n = feed.select("seq").distinct().count()
    split_seq = kth_smallest(feed, "seq", (n + 1) // 2) if n else None
    valid, _ = split(checked_feed(spark, data_dir, "bar_feed"))
    valid = valid.persist()
    try:
        early = valid.where(F.col("_seq") <= F.lit(split_seq)) if split_seq is not None else valid.where(F.lit(False))
        late = valid.where(F.col("_seq") > F.lit(split_seq)) if split_seq is not None else valid
        layout.write_table(build_table(early, spec), spec, path)
        layout.merge_into(spark, spec, path, latest_by(late, spec.key), mode="replace")
    finally:
        valid.unpersist()
    return layout.public(layout.read_table(spark, spec, path), spec)


def tenant_cascade_delete(
    spark: SparkSession,
    data_dir: str,
    tenant: str | None = None,
    label: str = "birch-quant",
    store: str | None = None,
) -> DataFrame:
    """Remove a tenant and every row it owns from the six tenant-owned tables.

    Chunked tables rewrite only the chunks holding the tenant's rows and drop
    chunks left empty; the small unchunked tables are rewritten through a
    staging folder. Returns rows before and after per table.
    """
    root = _store(spark, store)
    tenants = load(spark, data_dir, "tenants")
    if tenant is None:
        tenant = tenant_id_for(tenants, label)
    t = (tenant or "").lower()

    tenants_path, outbox_path = f"{root}/tenants", f"{root}/jobs_outbox"
    if not path_exists(spark, tenants_path):
        tenants.write.mode("overwrite").parquet(tenants_path)
    if not path_exists(spark, outbox_path):
        outbox_table(spark, data_dir).write.mode("overwrite").parquet(outbox_path)
    for spec in specs.TENANT_TABLES:
        p = f"{root}/{spec.name}"
        if not path_exists(spark, p):
            layout.write_table(built_table(spark, data_dir, spec.name), spec, p)

    def count_plain(p):
        return spark.read.parquet(p).count()

    before = {"tenants": count_plain(tenants_path), "jobs_outbox": count_plain(outbox_path)}
    for spec in specs.TENANT_TABLES:
        before[spec.name] = layout.read_table(spark, spec, f"{root}/{spec.name}").count()

    for p, col in ((tenants_path, "id"), (outbox_path, "tenant_id")):
        staging = f"{p}.staging"
        spark.read.parquet(p).where(~F.lower(F.col(col)).eqNullSafe(F.lit(t))).write.mode("overwrite").parquet(staging)
        spark.read.parquet(staging).write.mode("overwrite").parquet(p)
        remove_path(spark, staging)
    for spec in specs.TENANT_TABLES:
        p = f"{root}/{spec.name}"
        owned = layout.read_table(spark, spec, p).where(F.col("tenant_id") == F.lit(t))
        chunks = sorted(r[0] for r in owned.select("chunk").distinct().collect())
        layout.rewrite_chunks(spark, spec, p, chunks, lambda df: df.where(~F.col("tenant_id").eqNullSafe(F.lit(t))))

    after = {"tenants": count_plain(tenants_path), "jobs_outbox": count_plain(outbox_path)}
    for spec in specs.TENANT_TABLES:
        after[spec.name] = layout.read_table(spark, spec, f"{root}/{spec.name}").count()
    order = ["tenants", "bars", "options_snap", "fundamentals", "news", "jobs_outbox"]
    return spark.createDataFrame([(n, before[n], after[n]) for n in order],
                                 "table_name string, rows_before bigint, rows_after bigint")



# Reference SQL (DuckDB) for the layout jobs: 7-day chunks counted from 1970-01-01.
_CHUNK = "(TIMESTAMP '1970-01-01 00:00:00' + to_days(CAST(floor(datediff('day', DATE '1970-01-01', CAST(ts AS DATE)) / 7) * 7 AS INTEGER)))"
_BARS_SQL = f"WITH {KNOWN_TENANTS_CTE}, {BARS_TABLE_CTE}"

CHUNKED_WRITE_SQL = _BARS_SQL + f"""
SELECT ts, tenant_id, vendor, symbol, timeframe, close_price, {_CHUNK} AS chunk_start FROM bars
"""

COMPACT_COLD_CHUNKS_SQL = _BARS_SQL + f""",
c AS (SELECT {_CHUNK} AS chunk_start FROM bars)
SELECT chunk_start, count(*) AS rows FROM c
WHERE chunk_start + INTERVAL 7 DAY <= TIMESTAMP '2025-06-30 00:00:00' - INTERVAL 90 DAY
GROUP BY chunk_start
"""

APPLY_RETENTION_SQL = _BARS_SQL + f""",
c AS (SELECT {_CHUNK} AS chunk_start FROM bars)
SELECT chunk_start, count(*) AS rows_before,
       CASE WHEN chunk_start + INTERVAL 7 DAY <= TIMESTAMP '2025-04-01 00:00:00' THEN 0 ELSE count(*) END AS rows_after
FROM c GROUP BY chunk_start
"""

_BIRCH = "(SELECT lower(id) FROM tenants WHERE tenant_id = 'birch-quant')"
TENANT_CASCADE_DELETE_SQL = (
    f"WITH {KNOWN_TENANTS_CTE}, {BARS_TABLE_CTE}, {OPTIONS_TABLE_CTE}, {FUNDAMENTALS_TABLE_CTE}, {NEWS_TABLE_CTE}, "
    f"{OUTBOX_CTE}"
    + f"""
SELECT 'tenants' AS table_name, (SELECT count(*) FROM tenants) AS rows_before,
       (SELECT count(*) FROM tenants WHERE lower(id) IS DISTINCT FROM {_BIRCH}) AS rows_after
UNION ALL SELECT 'bars', (SELECT count(*) FROM bars), (SELECT count(*) FROM bars WHERE tenant_id IS DISTINCT FROM {_BIRCH})
UNION ALL SELECT 'options_snap', (SELECT count(*) FROM options_snap),
       (SELECT count(*) FROM options_snap WHERE tenant_id IS DISTINCT FROM {_BIRCH})
UNION ALL SELECT 'fundamentals', (SELECT count(*) FROM fundamentals),
       (SELECT count(*) FROM fundamentals WHERE tenant_id IS DISTINCT FROM {_BIRCH})
UNION ALL SELECT 'news', (SELECT count(*) FROM news), (SELECT count(*) FROM news WHERE tenant_id IS DISTINCT FROM {_BIRCH})
UNION ALL SELECT 'jobs_outbox', (SELECT count(*) FROM outbox),
       (SELECT count(*) FROM outbox WHERE tenant_id IS DISTINCT FROM {_BIRCH})
""")

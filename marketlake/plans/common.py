"""Parameters and tables shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.plans import layout
from marketlake.session import path_exists, run_dir
from marketlake.sources.feeds import built_table

DEFAULT_TENANT_LABEL = "acme-capital"


def tenant_id_for(tenants: DataFrame, label: str) -> str | None:
    """The ``tenants.id`` carrying ``label``, or None when no tenant has it."""
    row = tenants.where(F.col("tenant_id") == label).select(F.lower("id").alias("id")).first()
    return row["id"] if row else None


def top_symbols(feed: DataFrame, n: int) -> list[str]:
    """The ``n`` upper-cased symbols with the most deliveries (ties by name)."""
    rows = (
        feed.groupBy(F.upper("symbol").alias("s"))
        .count()
        .where(F.col("s").isNotNull())
        .orderBy(F.desc("count"), "s")
        .limit(n)
        .collect()
    )
    return [r["s"] for r in rows]


def keyed_table(spark: SparkSession, data_dir: str, name: str, store: str | None = None, start=None, end=None) -> DataFrame:
    """A table's public columns: as stored under ``store``, reading only the chunks that
    ``start`` and ``end`` leave, or without a store as its whole feed gives it."""
    spec = specs.ALL_TABLES[name]
    if store is None:
        return built_table(spark, data_dir, name).select(*spec.names)
    return layout.public(layout.read_table(spark, spec, f"{store}/{name}", start, end), spec)


def filled_store(spark: SparkSession, data_dir: str, names: list[str], store: str | None = None) -> str:
    """A store folder that holds the named tables; those it lacks are built from their feeds."""
    store = store or run_dir(spark, "store")
    for name in names:
        path = f"{store}/{name}"
        if not path_exists(spark, path):
            layout.write_table(built_table(spark, data_dir, name), specs.ALL_TABLES[name], path)
    return store


def kth_smallest(df: DataFrame, col: str, k: int):
    """The ``k``-th smallest (1-based) distinct value of ``col``, exactly.

    Values are range-partitioned and sorted; per-partition counts (one small
    row per partition) locate the partition holding rank ``k``, and only that
    partition is searched. No value list passes through one task or the driver.
    """
    s = df.select(col).where(F.col(col).isNotNull()).distinct().repartitionByRange(col)
    s = s.withColumn("_p", F.spark_partition_id()).persist()
    try:
        counts = sorted(
            (r["_p"], int(r["n"])) for r in s.groupBy("_p").agg(F.count(F.lit(1)).alias("n")).collect()
        )
        seen = 0
        for p, n in counts:
            if seen + n >= k:
                j = k - seen
                return s.where(F.col("_p") == p).orderBy(col).limit(j).agg(F.max(col)).first()[0]
            seen += n
        return None
    finally:
        s.unpersist()

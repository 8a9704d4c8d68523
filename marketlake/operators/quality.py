"""Data-quality reports over feed deliveries: corrections, rejects, tenancy faults.

A *delivery* is a distinct ``seq`` of a feed: a redelivered row repeats its
``seq`` with identical content, so copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.operators.validate import known_tenant_ids


def bar_corrections(valid_bars: DataFrame) -> DataFrame:
    """Keys delivered more than once with differing measures.

    Two aggregations, both hash-based with map-side partials: first per
    (key, measure tuple), which collapses copies and identical re-sends, then
    per key. A NULL measure equals NULL and differs from any value.
    """
    key = list(specs.BARS.key)
    measures = list(specs.BARS.measures)
    per_version = valid_bars.groupBy(*key, *measures).agg(
        F.countDistinct("_seq").alias("_n"),
        F.min("_seq").alias("_first"),
        F.max("_seq").alias("_last"),
    )
    per_key = per_version.groupBy(*key).agg(
        F.sum("_n").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_seq"),
        F.max("_last").alias("last_seq"),
        F.min_by("close_price", "_first").alias("_first_close"),
        F.max_by("close_price", "_last").alias("_last_close"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        *key,
        F.col("deliveries").cast("long").alias("deliveries"),
        "versions",
        "first_seq",
        "last_seq",
        (~F.col("_first_close").eqNullSafe(F.col("_last_close"))).alias("close_changed"),
    )


def refused_columns(checked: DataFrame, feed: str) -> DataFrame:
    """One row per refused delivery: (feed, seq, columns that broke a rule)."""
    return (
        checked.where(F.size("_broken") > 0)
        .select(F.lit(feed).alias("feed"), F.col("_seq").alias("seq"), F.col("_broken").alias("columns"))
        .dropDuplicates(["feed", "seq"])
    )


def reject_summary(checked_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per feed and broken column: refused deliveries and their share of the feed."""
    out = None
    for feed, checked in checked_by_feed.items():
        totals = checked.agg(F.countDistinct("_seq").alias("_total")).withColumn("feed", F.lit(feed))
        per_col = (
            checked.where(F.size("_broken") > 0)
            .select(F.col("_seq"), F.explode("_broken").alias("column_name"))
            .groupBy("column_name")
            .agg(F.countDistinct("_seq").alias("rejected"))
            .withColumn("feed", F.lit(feed))
        )
        part = per_col.join(totals, "feed").select(
            "feed", "column_name", "rejected", (F.col("rejected") / F.col("_total")).cast("double").alias("share")
        )
        out = part if out is None else out.unionByName(part)
    return out


def tenant_write_check(bar_feed: DataFrame, tenant: str) -> DataFrame:
    """Deliveries a writer scoped to ``tenant`` may not write: another tenant's or none."""
    t = (tenant or "").lower()
    refused = F.lower("tenant_id").isNull() | (F.lower("tenant_id") != F.lit(t))
    return bar_feed.where(refused).select("seq", "tenant_id").dropDuplicates(["seq"])


def tenant_fk_check(sources: dict[str, tuple[DataFrame, str]], tenants: DataFrame) -> DataFrame:
    """Per source and lower-cased tenant_id that names no tenant: distinct deliveries carrying it."""
    known = known_tenant_ids(tenants)
    out = None
    for name, (df, id_col) in sources.items():
        orphans = (
            df.select(F.lower("tenant_id").alias("tenant_id"), F.col(id_col).alias("_id"))
            .where(F.col("tenant_id").isNotNull())
            .join(known, F.col("tenant_id") == known["_known_tenant"], "left_anti")
            .groupBy("tenant_id")
            .agg(F.countDistinct("_id").alias("rows"))
            .select(F.lit(name).alias("source"), "tenant_id", "rows")
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out

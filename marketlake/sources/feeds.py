"""Reading the raw tables and building the keyed tables from their feeds.

Raw inputs are Parquet tables named after what they hold (``bar_feed``,
``tenants``, ``run_events`` ...) in one folder. ``built_table`` gives the
keyed table an empty store would hold after ingesting the whole feed: the
same validation, normalisation and last-delivery-wins rule the streaming
ingest applies batch by batch, expressed as one lazy plan so that queries
over it let Catalyst prune the columns and filters they do not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import specs
from marketlake.operators.keyed import build_table
from marketlake.operators.validate import check_feed, split
from marketlake.session import prepare

FEED_OF = {
    "bars": "bar_feed",
    "options_snap": "option_feed",
    "fundamentals": "fundamental_feed",
    "news": "news_feed",
    "bars_ohlcv": "ohlcv_feed",
    "signals": "signal_feed",
}
TABLE_OF = {v: k for k, v in FEED_OF.items()}


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read in fewer splits than the cluster has cores.

    A large table arrives in many splits and is left alone; a table stored
    as a few big row groups would otherwise be validated by a few tasks.
    """
    sc = df.sparkSession.sparkContext
    if df.rdd.getNumPartitions() < sc.defaultParallelism:
        return df.repartition(sc.defaultParallelism)
    return df


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df if name == "tenants" else spread(df)


def checked_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The feed typed, normalised and flagged (see ``operators.validate``)."""
    raw = load(spark, data_dir, feed)
    tenants = load(spark, data_dir, "tenants") if specs.ALL_TABLES[TABLE_OF[feed]] in specs.TENANT_TABLES else None
    return check_feed(feed, raw, tenants)


def built_table(spark: SparkSession, data_dir: str, table: str, first: bool = False) -> DataFrame:
    """The keyed table after ingesting its whole feed (public and hidden columns)."""
    spec = specs.ALL_TABLES[table]
    valid, _ = split(checked_feed(spark, data_dir, FEED_OF[table]))
    return build_table(valid, spec, first=first)

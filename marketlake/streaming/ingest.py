"""Continuous ingest of the feeds with Structured Streaming.

Each micro-batch of raw deliveries is handled in ``foreachBatch``:

1. validate and normalise (``operators.validate``);
2. refused rows go to dead-letter records and a refusal log, both written
   under the batch id, so a retried batch replaces its own output;
3. the valid rows are reduced to the latest delivery per key and merged
   into the stored table, rewriting only the chunks that change;
4. one report row per batch (received, written, rejected) is written
   under the batch id.

The merge compares delivery numbers with the stored ones, so a replayed
batch changes nothing and late deliveries never overwrite newer ones. With
the query's checkpoint this gives resume-after-stop with no loss and no
double effect. No watermark is set: a late row is an ordinary upsert.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake import specs
from marketlake.operators.keyed import latest_by
from marketlake.operators.validate import check_feed, split
from marketlake.plans import layout
from marketlake.session import path_exists
from marketlake.sources import deadletter
from marketlake.sources.feeds import TABLE_OF, spread

KIND_OF_FEED = {"bar_feed": "bars", "option_feed": "options", "fundamental_feed": "fundamentals", "news_feed": "news"}


#: The tenant table, or a function that reads it; a running stream calls it for every batch and so knows new tenants.
Tenants = DataFrame | Callable[[], DataFrame]


def current(tenants: Tenants | None) -> DataFrame | None:
    return tenants() if callable(tenants) and not isinstance(tenants, DataFrame) else tenants


@dataclass(frozen=True)
class StoreLayout:
    """Where a store keeps its tables, logs and stream checkpoints."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def deadletters(self, feed: str) -> str:
        return f"{self.root}/_deadletter/{feed}"

    def refusals(self, feed: str) -> str:
        return f"{self.root}/_refused/{feed}"

    def reports(self, name: str) -> str:
        return f"{self.root}/_reports/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def read_feed_stream(spark: SparkSession, folder: str, feed: str, schema, max_bytes_per_trigger: int = 64 << 30,
                     glob: str | None = None) -> DataFrame:
    """A streaming DataFrame over ``feed`` in ``folder``: single Parquet files, or folders of part files.

    A batch takes as many new files as ``max_bytes_per_trigger`` allows.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    name = glob or f"{feed}*.parquet*"
    return reader.parquet(f"{folder.rstrip('/')}/{name if '*' in name else name + '*'}")


def apply_feed_batch(
    batch: DataFrame,
    batch_id: int,
    feed: str,
    store: StoreLayout,
    tenants: DataFrame | None,
) -> dict:
    """Validate, dead-letter and merge one batch of ``feed`` deliveries; returns its counts."""
    spark = batch.sparkSession
    spec = specs.ALL_TABLES[TABLE_OF[feed]]
    checked = check_feed(feed, spread(batch), tenants).persist()
    try:
        obs = Observation(f"{feed}-{batch_id}-{uuid.uuid4().hex[:8]}")
        observed = checked.observe(
            obs, F.count(F.lit(1)).alias("received"), F.count_if(F.size("_broken") > 0).alias("rejected")
        )
        valid, _ = split(checked)
        refused = observed.where(F.size("_broken") > 0).dropDuplicates(["_seq"])
        refused.select(F.lit(feed).alias("feed"), F.col("_seq").alias("seq"), F.col("_broken").alias("columns")).write.mode(
            "overwrite"
        ).parquet(f"{store.refusals(feed)}/batch_id={batch_id}")
        counts = obs.get
        if counts["rejected"]:
            items = [c for c in spec.names if c not in ("created_at", "updated_at")] + ["_seq"]
            records = deadletter.dead_letter_records(refused, items, spec.name, batch_id, n_rejects=int(counts["rejected"]))
            deadletter.write_dead_letters(records, store.deadletters(feed), batch_id)
        mode = "diff" if spec.diff_aware else "replace"
        res = layout.merge_into(spark, spec, store.table(spec.name), latest_by(valid, spec.key), mode=mode)
        report = {
            "feed": feed,
            "batch_id": int(batch_id),
            "received": int(counts["received"]),
            "rejected": int(counts["rejected"]),
            "written": res.inserted + res.updated,
            "inserted": res.inserted,
            "updated": res.updated,
            "unchanged": res.unchanged,
        }
        spark.createDataFrame([report]).write.mode("overwrite").parquet(f"{store.reports(feed)}/batch_id={batch_id}")
        return report
    finally:
        checked.unpersist()


def run_feed_stream(
    spark: SparkSession,
    source: DataFrame,
    feed: str,
    store: StoreLayout,
    tenants: Tenants | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
):
    """Start the ingest of ``feed`` from the streaming ``source``; returns the StreamingQuery.

    ``trigger`` defaults to ``availableNow`` (process what is there, then
    stop); pass ``{"processingTime": "5 seconds"}`` for a continuous ingest.
    """
    def handle(batch, batch_id):
        apply_feed_batch(batch, batch_id, feed, store, current(tenants))

    w = source.writeStream.foreachBatch(handle).option("checkpointLocation", store.checkpoint(query_name or feed))
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def run_mixed_stream(
    spark: SparkSession,
    source: DataFrame,
    store: StoreLayout,
    tenants: Tenants,
    trigger: dict | None = None,
    query_name: str = "mixed",
):
    """One stream of tagged records from the four tenant feeds, fanned out to their tables.

    ``source`` has a ``kind`` column (bars, options, fundamentals, news) and
    the union of the feeds' columns. Each batch is persisted once and split
    by kind.
    """
    feeds = {v: k for k, v in KIND_OF_FEED.items()}

    def handle(batch, batch_id):
        batch, known = batch.persist(), current(tenants)
        try:
            for kind, feed in feeds.items():
                cols = _feed_columns(feed, batch)
                part = batch.where(F.col("kind") == kind).select(*cols)
                apply_feed_batch(part, batch_id, feed, store, known)
        finally:
            batch.unpersist()

    w = source.writeStream.foreachBatch(handle).option("checkpointLocation", store.checkpoint(query_name))
    return w.trigger(**(trigger or {"availableNow": True})).start()


FEED_COLUMNS = {
    "bar_feed": ["seq", "received_at", "tenant_id", "vendor", "symbol", "timeframe", "ts", "open_price",
                 "high_price", "low_price", "close_price", "volume", "id"],
    "option_feed": ["seq", "received_at", "tenant_id", "vendor", "symbol", "expiry", "option_type", "strike",
                    "ts", "iv", "delta", "gamma", "oi", "volume", "spot", "id"],
    "fundamental_feed": ["seq", "received_at", "tenant_id", "vendor", "symbol", "asof", "total_assets",
                         "total_liabilities", "net_income", "eps", "id"],
    "news_feed": ["seq", "received_at", "tenant_id", "vendor", "published_at", "title", "id", "symbol", "url",
                  "sentiment_score"],
}


def _feed_columns(feed: str, df: DataFrame) -> list[str]:
    return [c for c in FEED_COLUMNS[feed] if c in df.columns]


def tag_feeds(streams: dict[str, DataFrame]) -> DataFrame:
    """Union the tenant feed streams into one tagged stream (missing columns NULL)."""
    out = None
    for feed, df in streams.items():
        tagged = df.select(F.lit(KIND_OF_FEED[feed]).alias("kind"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def batch_reports(spark: SparkSession, store: StoreLayout, feed: str) -> DataFrame:
    return spark.read.parquet(store.reports(feed))


REFUSAL_SCHEMA = "feed string, seq bigint, columns array<string>, batch_id bigint"


def refusals(spark: SparkSession, store: StoreLayout, feed: str) -> DataFrame:
    """Refused deliveries of ``feed`` logged by all batches (none when nothing was refused)."""
    if not path_exists(spark, store.refusals(feed)):
        return spark.createDataFrame([], REFUSAL_SCHEMA).select("feed", "seq", "columns")
    return spark.read.parquet(store.refusals(feed)).select("feed", "seq", "columns")

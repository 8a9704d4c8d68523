"""Dead-letter records: refused items kept with their error, for inspection and replay.

A record is ``{ts, error, metadata, items}``: ``ts`` in epoch seconds,
``metadata`` a JSON object, ``items`` the refused rows as JSON texts. Records
of one batch are written under that batch's id, so a retried batch replaces
its own records instead of duplicating them. Items are spread over
records by a hash of their delivery number so no record grows without
bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources.ndjson import object_keys, skipped

RECORD_SCHEMA = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def dead_letter_records(
    rejects: DataFrame,
    item_columns: list[str],
    sink: str,
    batch_id: int,
    max_items: int = 500,
    n_rejects: int | None = None,
) -> DataFrame:
    """Group refused rows (with ``_seq`` and ``_broken``) into dead-letter records.

    One record per distinct error (the broken columns) and hash bucket; a
    bucket holds about ``max_items`` items.
    """
    n = rejects.count() if n_rejects is None else n_rejects
    buckets = max(1, -(-n // max_items))
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    item = F.to_json(F.struct(*[F.col(c) for c in item_columns]), opts)
    grouped = (
        rejects.withColumn("error", F.concat(F.lit("invalid columns: "), F.concat_ws(",", "_broken")))
        .withColumn("_bucket", F.pmod(F.xxhash64("_seq"), F.lit(buckets)))
        .groupBy("error", "_bucket")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_seq"), item.alias("j")))).alias("_items"))
    )
    meta = F.to_json(F.struct(F.lit(sink).alias("sink"), F.lit(batch_id).alias("batch_id")))
    return grouped.select(
        (F.unix_micros(F.current_timestamp()) / F.lit(1e6)).alias("ts"),
        "error",
        meta.alias("metadata"),
        F.transform("_items", lambda x: x["j"]).alias("items"),
    )


def write_dead_letters(records: DataFrame, root: str, batch_id: int) -> str:
    """Write a batch's records as NDJSON under ``root/batch_id=<id>``, replacing a retry's."""
    path = f"{root}/batch_id={batch_id}"
    records.write.mode("overwrite").json(path)
    return path


def decode_records(lines: DataFrame) -> DataFrame:
    """Decodable dead-letter lines with missing fields defaulted.

    A line is decodable when it is one JSON object. Defaults: ts 0.0, error
    empty, metadata ``{}``, items empty.
    """
    df = lines.where(~skipped(F.col("line"))).where(object_keys(F.col("line")).isNotNull())
    rec = F.from_json(F.col("line"), RECORD_SCHEMA)
    # Read as text, metadata keeps the order of its keys, but decimals become doubles. As a
    # variant it keeps those of up to 38 digits, which is taken where the two values differ.
    plain = F.col("_r.metadata")
    exact = F.to_json(F.try_variant_get(F.try_parse_json("line"), "$.metadata", "variant"))
    metadata = F.when(exact.startswith("{") & (exact != F.to_json(F.try_parse_json(plain))), exact).otherwise(plain)
    return df.withColumn("_r", rec).select(
        *[c for c in lines.columns if c != "line"],
        F.coalesce(F.col("_r.ts").try_cast("double"), F.lit(0.0)).alias("ts"),
        F.coalesce(F.col("_r.error"), F.lit("")).alias("error"),
        F.when(plain.isNull(), F.lit("{}")).otherwise(metadata).alias("metadata"),
        F.coalesce(F.col("_r.items"), F.array().cast("array<string>")).alias("items"),
    )


def read_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Records written by ``write_dead_letters`` (all batches)."""
    lines = spark.read.text(root).select(F.col("value").alias("line"))
    return decode_records(lines)


def oldest(records: DataFrame, max_records: int = 100, tie: Column | str = "line_id") -> DataFrame:
    """The ``max_records`` records with the smallest ts (top-k, ties by ``tie``)."""
    return records.orderBy(F.col("ts").asc(), F.col(tie) if isinstance(tie, str) else tie).limit(max_records)

"""Prepare a document table for training: filter, deduplicate, redact, mix and encode.

``run`` applies the stages to ``documents`` one after the other. Each stage's
result is written to the shared folder and read again, so a lost executor never
sends work back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import byte_pairs, personal_data
from marketlake.llm.poisson_mix import mix_sources
from marketlake.llm.quality_ranker import CUT_SCORE, fit_quality
from marketlake.llm.super_minhash import near_duplicates
from marketlake.llm.text_arrays import bound_batches
from marketlake.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model, trained on the folder's labels, rejects."""
    bound_batches(spark)
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= CUT_SCORE)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Different texts under one id are documents of their own.
    """
    bound_batches(spark)
    number = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    numbered = docs.select(number.alias("number"), "doc_id", "text", F.struct("*").alias("doc"))
    found = near_duplicates(numbered, id_col="number").where("number is not null").select("number", "component_id").distinct()
    named = numbered.where("number is not null").groupBy("number").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    groups = stored(found.join(named, "number"), "groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "number")).alias("first")).select("first.number")
    dropped = stored(groups.join(first, "number", "left_anti").select("number"), "dropped")
    repeated = stored(groups.where("copies > 1").join(first, "number", "left_semi").select("number"), "repeated")
    once = numbered.join(dropped.union(repeated), "number", "left_anti")
    return once.unionByName(numbered.join(repeated, "number", "left_semi").dropDuplicates(["number"])).select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    bound_batches(spark)
    text = personal_data.find_and_redact(F.col("text"), personal_data.train())
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every source the same share, in random order."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token numbers of each text (little-endian, four bytes each), and whether they decode to the same text."""
    bound_batches(spark)
    path = byte_pairs.vocabulary_path()
    encoded = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn("coded", byte_pairs.encode_and_decode(F.col("text"), path))
    return encoded.select(
        "doc_id", "lang", "source", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), F.col("coded.ids").alias("token_ids"),
        (F.col("coded.decoded") == F.col("text")).alias("round_trip"),
    )


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs

"""Jobs that apply the corpus operators to the tables of a folder.

Each takes the session and a folder with ``documents``, ``labels`` and
``embeddings`` tables and returns one row per document or vector, with digests
of long results so that two runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import byte_pairs, personal_data
from marketlake.llm.license_scan import NOTICES, license_notices
from marketlake.llm.ngram_model import train_ngrams
from marketlake.llm.poisson_mix import mix_sources
from marketlake.llm.quality_ranker import CUT_SCORE, fit_quality
from marketlake.llm.suffix_repeats import remove_repeats
from marketlake.llm.super_minhash import near_duplicates
from marketlake.llm.text_arrays import bound_batches
from marketlake.llm.vector_graph import near_vectors
from marketlake.llm.window_sketch import remove_repeated_runs

#: Phrases whose exact places are reported besides the labels of all notices.
PHRASES = ("CC BY", "General Public License", "All rights reserved")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(kept: Column) -> Column:
    return F.sha2(kept.cast("binary"), 256)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, and the places of the base phrases."""
    docs = _table(spark, folder, "documents")
    base = [k for k, t in enumerate(NOTICES) if t.text in PHRASES]
    scanned = docs.select("doc_id", license_notices(docs).alias("found")).select("doc_id", "found.n_words", "found.notices")
    phrases = F.filter("notices", lambda x: x["in_order"] & x["template"].isin(base))
    labels = lambda found: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))))
    places = F.transform("phrases", lambda x: x["first_word"])
    return scanned.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["containment"])), F.lit(0.0)).alias("score"),
    )


def encode_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of the token numbers and of the text decoded from them."""
    path = vocabulary or byte_pairs.vocabulary_path()
    coded = _table(spark, folder, "documents").select("doc_id", byte_pairs.encode_and_decode(F.col("text").cast("string"), path).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded"), 256).alias("decoded_sha256"),
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids is held out of training for measuring."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int"))


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_vectors(_table(spark, folder, "embeddings"), least=0.93)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def cut_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 400-byte strings that occur anywhere else."""
    cut = remove_repeats(_table(spark, folder, "documents"), length=400, returned=_digest)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.col("kept").alias("kept_sha256"))


def cut_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of 20 words that occur earlier."""
    cut = remove_repeated_runs(_table(spark, folder, "documents"), length=20, returned=_digest)
    return cut.select("doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per pattern kind, and the places of all spans."""
    docs = _table(spark, folder, "documents")
    spans = docs.select("doc_id", personal_data.personal_spans(F.col("text"), personal_data.train()).alias("found"))
    base = spans.withColumn("base", F.filter("found", lambda s: ~s["learned"]))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return base.select("doc_id", *[count(k) for k in personal_data.PATTERN_KINDS], F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that every source has the same share, in random order."""
    return mix_sources(_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is for a language model trained on six sevenths of them, and for plain word counts."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train_ngrams(docs.where(~held_out))
    return model.scores(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("unigram_score").alias("base_score"), "score",
    )

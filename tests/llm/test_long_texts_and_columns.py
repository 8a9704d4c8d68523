"""Very long texts, rare sources and tables with clashing columns. All texts and numbers are made up for the tests."""

from __future__ import annotations

import tracemalloc

from pyspark.sql import functions as F

from corpus_pipeline import hide_personal_data, keep_distinct
from marketlake.llm import personal_data
from marketlake.llm.poisson_mix import mix_sources


def test_long_rows_of_numbers_take_little_memory(spark):
    tagger = personal_data.train()
    find = personal_data.personal_spans(F.col("text"), tagger)
    phones = " ".join(f"call 555-{k % 900 + 100}-{k + 1000}" for k in range(900))
    long = f"{'7 ' * 20_000}end of it. {'word word word word word word word 12 ' * 4_000}{phones}"
    found = spark.createDataFrame([(long,), (phones,), ("é " + phones,)], "text string").select(find.alias("spans")).collect()
    places = [[(s.kind, s.start, s.end) for s in r.spans] for r in found]
    assert len(places[1]) >= 890  # nearly all of them, whatever section they are in
    assert places[2] == [(k, a + 2, b + 2) for k, a, b in places[1]]
    shift = len(long) - len(phones)
    assert {(k, a - shift, b - shift) for k, a, b in places[0]} >= set(places[1][5:])
    tracemalloc.start()
    tagger.spans([["7"] * 20_000, *[["word", "12"]] * 4_000])
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_a_rare_source_gets_its_share(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, "rare").otherwise("common").alias("source"), F.lit("x").alias("part"), F.lit(1).alias("_source"))
    mixed = mix_sources(docs)
    assert mixed.columns == ["doc_id", "source", "part", "_source", "copy_no"]
    counts = {r.source: (r.n, r.copies) for r in mixed.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("doc_id", "copy_no").alias("copies")).collect()}
    assert all(abs(n - 10_000) < 500 and n == copies for n, copies in counts.values())
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_extra_columns_come_through(spark):
    rows = [(1, "one two three four five six", 10, "a"), (2, "one two three four five six", 20, "b"), (3, "else", 30, "c"), (None, None, 40, "d")]
    kept = keep_distinct(spark, spark.createDataFrame(rows, "doc_id long, text string, number int, doc string"), "")
    assert kept.columns == ["doc_id", "text", "number", "doc"]
    assert sorted((r.number, r.doc) for r in kept.collect()) == [(10, "a"), (30, "c"), (40, "d")]


def test_personal_data_is_hidden_by_one_worker_a_task(spark):
    texts = ["mail a.b@example.org or call 555-123-4567, é", "card 4111 1111 1111 1111 from 10.0.0.1", "nothing here", "", None]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    hidden = hide_personal_data(spark, docs, "")
    assert hidden._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    spans = docs.withColumn("spans", personal_data.personal_spans(F.col("text"), personal_data.train()))
    expected = {r.doc_id: r.clean for r in spans.select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert {r.doc_id: r.text for r in hidden.collect()} == expected
    assert expected[0].startswith("mail [email] or call ") and expected[1] == "card [card] from [ip]" and expected[4] is None

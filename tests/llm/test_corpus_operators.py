"""The corpus operators against brute force, round trips and held-out data, on small rows with odd cases.

All texts, ids and personal data here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import keep_distinct
from marketlake.llm import byte_pairs, personal_data, quality_ranker, vector_graph
from marketlake.llm.components import components
from marketlake.llm.license_scan import NOTICES, license_notices
from marketlake.llm.poisson_mix import mix_sources
from marketlake.llm.simhash import likeness, simhash, within_radius
from marketlake.llm.suffix_repeats import remove_repeats
from marketlake.llm.super_minhash import near_duplicates, signature
from marketlake.llm.vector_graph import near_vectors
from marketlake.llm.window_groups import repeated_windows, starts_of
from marketlake.llm.window_sketch import remove_repeated_runs

SCHEMA = "doc_id long, text string, key_a string, kept string"


def corpus(seed=1, size=60):
    """Random documents with shared passages, copies, a long text, and null, empty and repeated rows."""
    draw = random.Random(seed)
    words = lambda n: " ".join(draw.choice(["ab", "été", "c", "dd\n", "漢字", "Efg", "h1"]) + str(draw.randint(0, 60)) for _ in range(n))
    shared = [words(30) for _ in range(3)]
    texts = [" ".join([words(draw.randint(0, 40)), draw.choice([*shared, ""]), words(draw.randint(0, 20))]) for _ in range(size)]
    texts += [texts[3], texts[3] + " end", None, "", " \n", "one", "é" * 300, words(3000)]
    return [(k * 7 % 101, t, "x", None) for k, t in enumerate(texts)] + [(5000, texts[0], "x", None), (5000, texts[0], "x", None), (None, texts[1], None, "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("length", [20, 60])
def test_repeated_strings_match_brute_force(docs, length):
    rows = [(i, (t or "").encode()) for i, t, *_ in corpus()]
    seen = {}
    for _, data in rows:
        for p in range(len(data) - length + 1):
            seen[data[p : p + length]] = seen.get(data[p : p + length], 0) + 1
    expected = []
    for i, data in rows:
        gone = {q for p in range(len(data) - length + 1) if seen[data[p : p + length]] > 1 for q in range(p, p + length)}
        expected.append((i, len(data), bytes(b for q, b in enumerate(data) if q not in gone)))
    found = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in remove_repeats(docs, length).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_repeated_runs_match_brute_force(docs):
    rows, length, seen, expected = corpus(), 8, {}, []
    order = sorted({(i if i is not None else 2**63, t or "") for i, t, *_ in rows})
    words = lambda t: t.encode().split()
    for i, t in order:
        for p in range(len(words(t)) - length + 1):
            seen.setdefault(tuple(words(t)[p : p + length]), (i, t, p))
    for i, t, *_ in rows:
        own, place = words(t or ""), (i if i is not None else 2**63, t or "")
        gone = {q for p in range(len(own) - length + 1) if seen[tuple(own[p : p + length])] != (*place, p) for q in range(p, p + length)}
        expected.append((i, len(own), b" ".join(w for q, w in enumerate(own) if q not in gone).decode()))
    found = [(r.doc_id, r.n_words, r.kept) for r in remove_repeated_runs(docs, length).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("later", [False, True])
def test_windows_with_equal_keys_in_different_ranges_are_different(spark, later):
    # Made-up windows: text 2 shares its key with text 1 and its key and range with text 3, which another task holds.
    ranges = {1: 0, 2: 1, 3: 1}

    def windows(batch):
        texts = batch.column("key_a").to_pylist()
        for k, text in enumerate(texts):
            yield np.array([k]), np.array([10 * text]), np.array([77], np.uint32), np.array([ranges[text]], np.uint64)

    frame = lambda *texts: spark.createDataFrame([(k, k, k) for k in texts], "key_a long, key_b long, first_id long").coalesce(1)
    found = repeated_windows(frame(1, 2).union(frame(3)), windows, later).collect()
    assert {r.key_a: starts_of(r.starts).tolist() for r in found} == ({3: [30]} if later else {2: [20], 3: [30]})


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(4)
    base = [[f"w{draw.randint(0, 9999)}" for _ in range(120)] for _ in range(12)]
    texts = []
    for words in base:
        for changes in (0, 1, 2, 6, 15):
            own = list(words)
            for _ in range(changes):
                own[draw.randrange(len(own))] = f"n{draw.randint(0, 9999)}"
            texts.append(" ".join(own))
    rows = [*enumerate(texts), (900, texts[0].upper()), (901, None), (902, "  "), (903, "one two"), (904, "One  two"), (None, texts[0])]
    sets = {i: ({tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set()) for i, t in rows if i is not None}
    top = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((top[a], top[b]))
            top = {k: low if v == high else v for k, v in top.items()}
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {i: (len(s), top[i], top[i] == i) for i, s in sets.items()}
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_pairs_at_the_limit_are_compared(spark):
    word = itertools.count()
    take = lambda n: [f"w{next(word)}" for _ in range(n)]
    rows = []
    for k in range(0, 3000, 2):
        shared = take(40)
        rows += [(k, " ".join(shared + take(5))), (k + 1, " ".join(shared + take(5)))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80)
    assert found.where("component_id <> doc_id - doc_id % 2").count() == 0


def test_different_texts_under_one_id_stay(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(80)) for x in "abc")
    rows = [(1, a), (1, b), (2, a + " end"), (3, c), (3, c), (None, c), (4, None)]
    kept = keep_distinct(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (3, c), (None, c), (4, None)], key=str)


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(1)
    a = draw.integers(0, 2**63, 400).astype(np.uint64)
    b = np.append(a[:300], draw.integers(0, 2**63, 100).astype(np.uint64))
    equal = np.mean([(signature(a + np.uint64(k)) == signature(b + np.uint64(k))).mean() for k in range(20)])
    assert abs(equal - 300 / 500) < 0.03


@pytest.mark.parametrize("at_once", [0, 500_000])
def test_components_of_chains_and_stars(spark, monkeypatch, at_once):
    monkeypatch.setattr("marketlake.llm.components.LINKS_AT_ONCE", at_once)
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)} | {200: 200, 201: 200}


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    tight = centres[0] + 0.05 * draw.normal(size=(300, 16))  # more than one block of near copies
    values = [*centres.tolist(), *tight.tolist(), *(centres[1:9] * 3).tolist(), [0.0] * 16, None, [1.0, None] + [0.0] * 14, [float("nan")] * 16]
    rows = [(k, v, None if k == 5 else k % 2 if k < 30 else 0) for k, v in enumerate(values)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [(k, np.array(v) / np.linalg.norm(v), x) for k, v, x in rows if v and None not in v and np.isfinite(v).all() and any(v) and x is not None]
    true = {k: {j for j, w, y in good if j != k and x == y and v @ w >= 0.93} for k, v, x in good}
    assert len(found) == len(rows)
    assert all(found[k].n_links <= len(true.get(k, ())) for k in found)
    assert sum(r.n_links for r in found.values()) >= 0.9 * sum(map(len, true.values()))
    assert found[0].recall >= 0.9
    assert all((found[k].component_id == k) == found[k].kept for k in found)


def vector_pairs(spark, size):
    """Random pairs (2k, 2k + 1) with a cosine of 0.94."""
    draw = np.random.default_rng(size)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(draw.normal(size=(size // 2, 64)))
    aside = draw.normal(size=first.shape)
    second = 0.94 * first + np.sqrt(1 - 0.94**2) * unit(aside - (aside * first).sum(1, keepdims=True) * first)
    return spark.createDataFrame([(2 * k + j, v.tolist(), 0) for k, pair in enumerate(zip(first, second, strict=True)) for j, v in enumerate(pair)], "vec_id long, embedding array<double>, label int")


def test_links_of_vectors_count_for_both_ends(spark):
    # With few neighbours in the graphs, a search from one end often misses the other.
    found = {r.vec_id: r for r in near_vectors(vector_pairs(spark, 600), degree=3).collect()}
    assert all(found[k].n_links == found[k + 1].n_links for k in range(0, 600, 2))
    assert all((found[k + 1].component_id == k) == (found[k].n_links == 1) for k in range(0, 600, 2))
    assert sum(r.n_links for r in found.values()) >= 0.95 * 600


def test_vectors_are_linked_across_many_shards(spark, monkeypatch):
    # As many shards as a table of 32,000 vectors has, with pivots fitted on a part of them.
    monkeypatch.setattr(vector_graph, "BLOCK", 16)
    found = near_vectors(vector_pairs(spark, 4000), sample=1000).collect()
    assert sum(r.n_links for r in found) >= 0.99 * 4000


def test_license_places_match_brute_force(spark):
    texts = ["Cc-By 4.0 and cc by", "a GENERAL public\nlicense " * 20, "All rights, reserved.", "rights all reserved", None, "", "x " * 500 + "all rights reserved", "éall rights reserved"]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    rows = frame.select("doc_id", license_notices(frame).alias("f")).orderBy("doc_id").collect()
    base = {t.text: k for k, t in enumerate(NOTICES)}
    places = lambda row, text: sorted(x.first_word for x in row.f.notices if x.in_order and x.template == base[text])
    assert places(rows[0], "CC BY") == [0, 5]
    assert places(rows[1], "General Public License") == [4 * k + 1 for k in range(20)]
    assert [places(r, "All rights reserved") for r in rows] == [[], [], [0], [], [], [], [500], []]
    assert [r.f.n_words for r in rows[4:7]] == [0, 0, 503]


def test_token_round_trip_and_lookahead(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = byte_pairs.vocabulary_path()
    draw, codec, library = random.Random(5), byte_pairs.BytePairs(path), tokenizers.Tokenizer.from_file(path)
    texts = ["".join(draw.choice("ab  \n'sltvm01²é漢\u0085\u001c😀<|endoftext|>") for _ in range(draw.randint(0, 50))) for _ in range(500)]
    texts += ["", "the" * 3000, "".join(draw.choice("etaoinshr") for _ in range(9000)), "a <|endoftext|> b", " " * 200 + "x"]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None])], "k int, text string").withColumn("ids", byte_pairs.encode(F.col("text"), path))
    rows = frame.withColumn("back", byte_pairs.decode(F.col("ids"), path)).orderBy("k").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [library.encode(t, add_special_tokens=False).ids for t in [*texts, ""]]
    assert [r.back for r in rows] == [*texts, ""]
    assert 0 < codec.lookahead < 1000


def test_quality_ranks_held_out_documents(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    model = quality_ranker.fit_quality(docs, labels.where(~held))
    rows = docs.where(held).join(labels, "doc_id").select("quality", model.score(F.col("text")).alias("score")).toPandas()
    good, bad = (rows.score[rows.quality == k].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad[None]).mean() > 0.95
    assert (good >= quality_ranker.CUT_SCORE).mean() > 0.95


def test_quality_is_learned_from_every_labelled_document(spark):
    count = 24_000
    docs = spark.range(count).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("word "), (F.col("id") % 7).cast("int")), F.repeat(F.lit("#"), (F.col("id") % 5 + F.col("id") / 4000).cast("int")), F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 5 < 4).cast("int").alias("quality"))
    model = quality_ranker.fit_quality(docs, labels)
    values = quality_ranker.features(pa.array([r.text for r in docs.collect()]))
    assert np.allclose(model.centre, values.mean(0), rtol=1e-9, atol=1e-12)
    assert (model.scores(values) < quality_ranker.CUT_SCORE).sum() == count // 5
    for label in (0, 1):  # without pairs
        alike = quality_ranker.fit_quality(docs.limit(5), labels.withColumn("quality", F.lit(label)))
        assert len(set(alike.scores(values[:5]) >= quality_ranker.CUT_SCORE)) == 1 and (alike.scores(values[:1])[0] >= quality_ranker.CUT_SCORE) == label


def test_encoding_and_decoding_share_a_worker(spark):
    path, texts = byte_pairs.vocabulary_path(), ["the é <|endoftext|> 漢", "", None]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string").withColumns({"lang": F.lit("a"), "source": F.lit("b")})
    found = corpus_pipeline.encode(spark, frame, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    rows = found.orderBy("doc_id").collect()
    assert all(r.round_trip and r.n_tokens * 4 == len(r.token_ids) for r in rows) and rows[0].n_tokens > 0 == rows[1].n_tokens
    assert [r.ids for r in frame.select("doc_id", byte_pairs.encode(F.col("text"), path).alias("ids")).orderBy("doc_id").collect()] == [r.token_ids for r in rows]


def test_personal_data_is_found_and_hidden(spark):
    tagger = personal_data.train(steps=60)
    texts = ["é mail a.b@c.example.com now", "ip 1.2.3.4 or 1.2.3.999", "card 4539 1488 0343 6467 ok", "call +1 (555) 010-9999 me", "phone 555-010-9999 now", "year 2024, 12 pages", None, "", "9" * 5000]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").withColumn("spans", personal_data.personal_spans(F.col("text"), tagger))
    rows = frame.withColumn("clean", personal_data.redact(F.col("text"), F.col("spans"))).orderBy("k").collect()
    assert [[(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in rows] == [
        [("email", "a.b@c.example.com")], [("ip", "1.2.3.4")], [("card", "4539 1488 0343 6467")], [("phone", "+1 (555) 010-9999")], [("phone", "555-010-9999")], [], [], [], []]
    assert [r.clean for r in rows[:2]] == ["é mail [email] now", "ip [ip] or 1.2.3.999"] and rows[6].clean is None


def test_fingerprints_and_their_neighbours(spark, docs):
    rows = simhash(docs).collect()
    assert len(rows) == len(corpus())
    assert len({r.fingerprint for r in rows if r.doc_id in (5000, 0)}) == 1
    draw = random.Random(3)
    values = [draw.getrandbits(64) for _ in range(40)]
    values += [v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in values] + [values[0]]
    signed = [v - 2**64 if v >> 63 else v for v in values]
    frame = spark.createDataFrame([*enumerate(signed), (None, 1), (99, None)], "id long, fingerprint long")
    found = {(r.query_id, r.id, r.distance) for r in within_radius(frame, frame).collect()}
    assert found == {(a, b, d) for a, v in enumerate(values) for b, w in enumerate(values) if a != b and (d := (v ^ w).bit_count()) <= 3}
    assert spark.range(1).select(likeness(F.lit(5), F.lit(5))).first()[0] == 1


def test_sources_reach_their_shares(spark, empty):
    frame = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 < 2, "big").when(F.col("id") % 30 > 3, "small").alias("source"))
    counts = {r.source: r["count"] for r in mix_sources(frame, {"big": 1, "small": 2, "": 1}).groupBy("source").count().collect()}
    assert all(abs(counts[s] / 6000 - share) < 0.05 for s, share in (("big", 0.25), ("small", 0.5), (None, 0.25)))
    assert mix_sources(frame).exceptAll(mix_sources(frame)).isEmpty()
    assert mix_sources(empty.withColumn("source", F.lit("a"))).count() == 0


def test_empty_tables(spark, empty):
    for frame in (remove_repeats(empty), remove_repeated_runs(empty), near_duplicates(empty), simhash(empty), empty.select(license_notices(empty)),
                  near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert frame.count() == 0

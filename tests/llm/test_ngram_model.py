"""The n-gram model against plain dictionaries, and on held-out texts. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import ngram_model
from marketlake.llm.ngram_model import LEVEL_BASE, PRIOR, levels_of, train_ngrams

SCHEMA = "doc_id long, text string, found string, keep_0 string"


def texts(count, seed):
    """Each word is mostly followed by one of two others."""
    draw = random.Random(seed)
    out = []
    for _ in range(count):
        word, words = draw.randrange(300), []
        for _ in range(draw.randint(1, 60)):
            word = (word * 7 + draw.randrange(2)) % 300 if draw.random() < 0.9 else draw.randrange(300)
            words.append(f"W{word}é")
        out.append(" ".join(words))
    return out


ODD = [None, "", " \n", "never seen before", "W1é " * 3000, "ab" * 2000]


def frame(spark, rows):
    return spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(rows)], SCHEMA)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("part", [96 << 20, 1])
def test_word_counts_are_exact_and_levels_near(spark, monkeypatch, part):
    monkeypatch.setattr(ngram_model, "PART_BYTES", part)
    train, asked = texts(200, 1) + ["", None], texts(40, 2) + ODD
    model = train_ngrams(frame(spark, train))
    seen = Counter(w for t in train for w in tokens(t))
    assert (model.tokens, model.types) == (seen.total(), len(seen))
    pairs = Counter(p for t in train for p in zip([None, *tokens(t)], tokens(t)))
    total, close = model.tokens + model.types + 1, []
    middle = lambda c: 0 if c == 0 else 1 if levels_of(np.array([c]))[0] == 1 else LEVEL_BASE ** (levels_of(np.array([c]))[0] - 0.5)
    for r in model.scores(frame(spark, asked), keep=("doc_id", "keep_0")).collect():
        own = tokens(asked[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in seen for w in own))
        assert r.unigram_score == pytest.approx(sum(log10((seen[w] + 1) / total) for w in own))
        score = 0.0
        for a, b in zip([None, *own], own):
            first = (middle(seen[b]) + 1) / total
            score += log10((min(middle(pairs[a, b]), middle(seen[a])) + PRIOR * first) / (middle(seen[a]) + PRIOR))
        close.append(abs(r.score - score) <= 1e-6 + 0.02 * abs(score))
    assert np.mean(close) > 0.9  # false positives of the filter are rare


def test_context_makes_held_out_texts_likelier(spark):
    model = train_ngrams(frame(spark, texts(600, 3)), order=3)
    means = model.scores(frame(spark, texts(100, 4))).agg(F.sum("score") / F.sum("n_tokens"), F.sum("unigram_score") / F.sum("n_tokens")).first()
    assert means[0] > means[1] + 0.5


def test_without_training_texts_every_text_is_as_likely(spark):
    found = train_ngrams(frame(spark, [])).scores(frame(spark, ["a b", None])).collect()
    assert [(r.n_tokens, r.n_known, r.unigram_score, r.score) for r in found] == [(3, 0, 0.0, 0.0), (1, 0, 0.0, 0.0)]


def test_filter_stays_on_the_cluster(spark, monkeypatch, tmp_path):
    """Nothing of the model passes through the driver, and scores don't depend on how texts are dealt into parts."""
    rows = texts(300, 5) + ODD + [None, "W1é W2é"] * 20
    asked = spark.createDataFrame([(k % 320, t, datetime(2025, 1, 1)) for k, t in enumerate(rows)], "doc_id long, text string, at timestamp")
    asked.write.parquet(str(tmp_path / "asked"))  # files have a known size
    asked, model = spark.read.parquet(str(tmp_path / "asked")), train_ngrams(frame(spark, texts(200, 1)))
    whole = model.scores(asked, keep=("doc_id", "at"))

    def refused(*args, **more):
        raise AssertionError("sent through the driver")

    monkeypatch.setattr(ngram_model, "PART_BYTES", 200)
    with monkeypatch.context() as driver:
        driver.setattr(type(spark.sparkContext), "broadcast", refused)
        driver.setattr(type(asked), "collect", refused)
        parts = model.scores(asked, keep=("doc_id", "at"))
        parts.write.parquet(str(tmp_path / "scored"))
    found = spark.read.parquet(str(tmp_path / "scored")).collect()
    assert len(found) == len(rows)
    assert sorted(map(str, found)) == sorted(map(str, whole.collect()))

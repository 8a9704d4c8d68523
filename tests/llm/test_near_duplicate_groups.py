"""How much is sent around for large groups of near duplicates. All texts are made up for the tests."""

from __future__ import annotations

import random

from marketlake.llm import super_minhash
from marketlake.llm.super_minhash import near_duplicates


def test_large_groups_send_each_set_once(spark, monkeypatch):
    draw, sent = random.Random(3), []
    base = [f"w{draw.randint(0, 9999)}" for _ in range(200)]
    texts = [" ".join(base)]
    for k in range(300):
        own = list(base)
        own[draw.randrange(200)] = f"n{k}"
        texts.append(" ".join(own))
    counted = super_minhash.blocks_to_compare
    monkeypatch.setattr(super_minhash, "blocks_to_compare", lambda *frames: sent.append(counted(*frames)) or sent[-1])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85).collect()
    assert {r.component_id for r in found} == {0}
    assert sent[0].count() == 0  # the leaders have settled the group


def test_long_regular_words_differ(spark):
    # Two sequences of a and b that a polynomial modulo a power of two can't tell apart.
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    found = near_duplicates(spark.createDataFrame([(1, word), (2, other), (3, word[:1024]), (4, other[:1024])], "doc_id long, text string"), 3, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: k for k in range(1, 5)}

"""Hard negatives against a plain search, and the integer product against numpy's. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import hard_negatives
from marketlake.llm.hard_negatives import mine_hard_negatives, product

SCHEMA = "vec_id long, embedding array<double>, label int, id string, tile int, rank int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 41), (129, 64, 200), (5, 0, 7)])
def test_products_are_exact(shape):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-(2**40), 2**40, shape[:2]), draw.integers(-(2**40), 2**40, shape[1:])
    assert (product(a, b) == a @ b).all()  # equal even where 64 bits wrap around


def vectors(count=260):
    """Groups of near vectors, exact copies under two labels, negative directions, and rows that take no part."""
    draw = random.Random(2)
    centres = [[draw.gauss(0, 1) for _ in range(9)] for _ in range(8)]
    rows = []
    for k in range(count):
        centre = draw.choice(centres)
        rows.append((k, [x + draw.gauss(0, 0.5) for x in centre], draw.randrange(4)))
    rows += [(k + 1000, rows[k // 2][1], k % 3) for k in range(40)]
    rows += [(5000, None, 1), (5001, [1.0, None], 1), (5002, [math.nan] * 9, 1), (5003, [math.inf] * 9, 2), (5004, [1.0] * 9, None), (None, [1.0] * 9, 1), (5005, [2.0, 1.0], 1), (5010, [], 1), (5020, [0.0] * 9, 2), (5030, [1e300] * 9, 2)]
    return rows


def expected(rows, positives=5, negatives=3):
    good = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows if i is not None and v is not None and c is not None and all(x is not None and abs(x) < 1e9 for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    out = []
    for i, v, c in good:
        if i % 10 == 0:
            ranked = sorted((-score(v, w), j, d) for j, w, d in good if j != i)
            for top, j, _ in [r for r in ranked if r[2] == c][:positives]:
                fit = [(-s, k) for s, k, d in ranked if d != c and 50 * -top <= 100 * -s <= 95 * -top]
                out += [(i, j, rank, k, -top, s) for rank, (s, k) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(2048, 1024, 16384), (7, 5, 40)])
def test_negatives_match_a_plain_search(spark, monkeypatch, sizes):
    for name, size in zip(("TILE_ANCHORS", "TILE_CANDIDATES", "CANDIDATES_AT_ONCE"), sizes, strict=True):
        monkeypatch.setattr(hard_negatives, name, size)
    rows = vectors()
    frame = spark.createDataFrame([(*r, "x", 1, None) for r in [*rows, rows[0]]], SCHEMA)
    found = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0

"""Rank documents by quality with a Bradley-Terry model over text features.

The model learns from pairs of a good and a bad document: the chance that the
good one wins is the logistic function of the difference of their scores, and a
score is linear in features of the whole text. The cut between good and bad is
the score quantile that matches the share of bad documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text_arrays import pieces
from marketlake.session import stored

#: The score at the cut between bad and good documents.
CUT_SCORE = 0.3

#: Where there are fewer documents, each is in several pairs, to have about as many pairs as this.
LEAST_PAIRS = 40_000

_MARKS = np.array([c for c in range(0x21, 0x7F) if not chr(c).isalnum()])
N_FEATURES = len(_MARKS) + 9


def features(column: pa.Array) -> np.ndarray:
    """One row per text: shares of byte classes and of each ASCII mark, size, and repetition of lines."""
    out = []
    for _, bounds, data in pieces(column):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            text = data[a:b]
            counts, size = np.bincount(text, minlength=256), max(b - a, 1)
            lines = text.tobytes().split(b"\n")
            classes = [counts[0x41:0x5B].sum(), counts[0x61:0x7B].sum(), counts[0x30:0x3A].sum(), counts[0x80:].sum(), counts[0x20], counts[0x0A], counts[:0x20].sum()]
            out.append([*np.sqrt(np.append(classes, counts[_MARKS]) / size), np.log1p(b - a) / 10, 1 - len(set(lines)) / len(lines)])
    return np.array(out, float).reshape(-1, N_FEATURES)


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        """From 0 to 1, ``CUT_SCORE`` at the cut."""
        worth = (values - self.centre) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(worth, -500, 500)) * (1 - CUT_SCORE) / CUT_SCORE)

    def score(self, text: Column) -> Column:
        """The quality of a text column; null counts as the empty text."""

        @F.arrow_udf("double")
        def scored(column: pa.Array) -> pa.Array:
            return pa.array(self.scores(features(column)), pa.float64())

        return scored(text)


def _summed(frame: DataFrame, column: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """What ``measure`` gives for a matrix of feature rows, summed over all rows of ``frame``."""

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [measure(batch.column(0).flatten().to_numpy().reshape(-1, N_FEATURES)) for batch in batches if len(batch)]
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(sums, 0, float)], pa.list_(pa.float64()))], ["sums"])

    parts = frame.select(column).mapInArrow(partly, "sums array<double>").select(F.posexplode("sums").alias("place", "part"))
    return np.array([r.total for r in parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()])


def _numbered(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` with a ``number``, from 0 without gaps. Only one count per partition is gathered."""
    counts = {r.part: r["count"] for r in rows.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    before = [0, *accumulate(counts.get(k, 0) for k in range(max(counts) + 1))]
    place = F.monotonically_increasing_id()  # the partition in the upper bits, the row within it in the lower 33
    return rows.withColumn("number", F.get(F.lit(before), F.shiftright(place, 33).cast("int")) + place.bitwiseAND(F.lit((1 << 33) - 1)))


def _pairs(rows: DataFrame, good: int, bad: int) -> DataFrame:
    """The feature differences (``gap``) of good and bad documents. Each document is in a pair,
    and in several where it is of the rarer kind or there are few documents."""
    fewer, most = min(good, bad), max(good, bad)
    sides = {name: _numbered(rows.where(F.col("label") == k)).select(F.col("number").alias("pair"), F.col("values").alias(name)) for k, name in ((1, "good"), (0, "bad"))}
    larger = "good" if good == most else "bad"
    turns = sides[larger].select("pair", larger, F.explode(F.sequence(F.lit(0), F.lit(LEAST_PAIRS // most))).alias("turn"))
    sides[larger] = turns.select(((F.col("pair") + F.col("turn")) % fewer).alias("pair"), larger)
    return sides["good"].join(sides["bad"], "pair").select(F.zip_with("good", "bad", lambda x, y: x - y).alias("gap"))


def _cut(rows: DataFrame, centre: np.ndarray, weights: np.ndarray, bad: int) -> float:
    """A value that ``bad`` documents lie below, as far as equal scores allow it."""
    high = 3 * float(np.abs(weights).sum()) + 1e-9  # no feature is above 3
    low, least = -high, 1e-12 * high
    while True:
        cuts = np.linspace(low, high, 1001)
        below = _summed(rows, "values", lambda x: np.searchsorted(np.sort((x - centre) @ weights), cuts))
        first, last = int(np.searchsorted(below, bad)), int(np.searchsorted(below, bad, "right")) - 1
        if last >= first:
            return float(cuts[first] + cuts[last]) / 2
        low, high = cuts[first - 1], cuts[first]
        if high - low <= least:
            return float(high)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", penalty: float = 1e-3, steps: int = 12) -> QualityModel:
    """Learn from the texts of all labelled documents, by Newton's method on pairs of a good and a bad one.

    ``labels`` has the id and a label of 1 (good) or 0 (bad). Rows with a null id or
    label and ids labelled both ways are left out. Without any pair all weights are 0
    and every document is as good as the next.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).alias("_low"), F.max(label_col).alias("_label"))
    known = known.where("_low = _label").select(id_col, F.col("_label").cast("int").alias("label"))

    @F.arrow_udf("array<double>")
    def measured(column: pa.Array) -> pa.Array:
        return pa.array(list(features(column)), pa.list_(pa.float64()))

    # Texts are measured before the join, so only their features are shuffled.
    rows = stored(docs.select(id_col, measured(F.col(text_col).cast("string")).alias("values")).join(known, id_col).select("label", "values"), "quality")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return QualityModel(np.zeros(N_FEATURES), np.zeros(N_FEATURES), 1.0 if bad else -1.0)
    centre, squares = _summed(rows, "values", lambda x: np.append(x.sum(0), (x * x).sum(0))).reshape(2, -1) / (good + bad)
    spread = np.sqrt(np.maximum(squares - centre**2, 0)) + 1e-6
    pairs, weights = stored(_pairs(rows, good, bad), "quality-pairs"), np.zeros(N_FEATURES)
    n_pairs = pairs.count()

    def slope_and_bend(gaps: np.ndarray) -> np.ndarray:
        gaps = gaps / spread
        lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -500, 500)))
        return np.append(gaps.T @ lost, (gaps * (lost * (1 - lost))[:, None]).T @ gaps)

    for _ in range(steps):
        sums = _summed(pairs, "gap", slope_and_bend) / n_pairs
        step = np.linalg.solve(sums[N_FEATURES:].reshape(N_FEATURES, -1) + penalty * np.eye(N_FEATURES), sums[:N_FEATURES] - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-5:
            break
    return QualityModel(centre, weights / spread, _cut(rows, centre, weights / spread, bad))

"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Scores are exact integer inner products. Anchors and candidates meet in tiles, which
are multiplied by Strassen's recursion: seven products of half the size instead of
eight, for a few more additions. Of each tile only the best rows are kept, in small
heaps that merge: within a task from tile to tile, and between tasks by a top-k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import stored

#: Tiles are at most this many anchors high and candidates wide.
TILE_ANCHORS, TILE_CANDIDATES = 2048, 1024

#: Candidates that one task compares with one tile's anchors.
CANDIDATES_AT_ONCE = 16_384

#: Tiles with a side no longer than this are multiplied directly.
LEAF = 32

#: Components are rounded down to this fraction.
SCALE = 256

_LOW, _HIGH = np.iinfo(np.int64).min, np.iinfo(np.int64).max

FOUND = "anchor_id long, slot int, score long, id long"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices, by Strassen's method; odd sides are padded with zeros."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a = np.pad(a, ((0, rows % 2), (0, a.shape[1] % 2)))
    b = np.pad(b, ((0, b.shape[0] % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.empty((2 * m, 2 * n), np.int64)
    c11, c12, c21, c22 = out[:m, :n], out[:m, n:], out[m:, :n], out[m:, n:]
    c11[:] = c22[:] = product(a11 + a22, b11 + b22)
    c21[:] = part = product(a21 + a22, b11)
    c22 -= part
    c12[:] = part = product(a11, b12 - b22)
    c22 += part
    part = product(a22, b21 - b11)
    c11 += part
    c21 += part
    part = product(a11 + a12, b22)
    c11 -= part
    c12 += part
    c22 += product(a21 - a11, b11 + b12)
    c11 += product(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def _matrix(column: pa.Array, fill: int = 0) -> np.ndarray:
    """Lists as rows; shorter ones end in ``fill``."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(column), sizes.max(initial=0)), fill, np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(heap: tuple[np.ndarray, ...], most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` highest scores of each anchor and slot, ties by smaller id."""
    anchor, slot, score, ids = heap
    order = np.lexsort((ids, ~score, slot, anchor))
    anchor, slot = anchor[order], slot[order]
    first = np.append(True, (anchor[1:] != anchor[:-1]) | (slot[1:] != slot[:-1]))[: len(order)]
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return tuple(x[order[rank < most]] for x in heap)


def _joined(parts: tuple[np.ndarray, ...], fill: int) -> np.ndarray:
    width = max(x.shape[1] for x in parts)
    return np.concatenate([np.pad(x, ((0, 0), (0, width - x.shape[1])), constant_values=fill) for x in parts])


def _percent(scores: np.ndarray, percent: int, more: int = 0) -> np.ndarray:
    """A percentage, rounded down (or up with 99 ``more``), without leaving 64 bits."""
    return scores // 100 * percent + (scores % 100 * percent + more) // 100


class _Tile:
    """Anchors of one tile and their heaps: without a window one each for rows of the anchor's
    own label, else one for each of its positives, with rows of other labels."""

    def __init__(self, most: int, window: tuple[int, int] | None) -> None:
        self.most, self.window, self.held, self.ready = most, window, [], False
        self.heap = tuple(np.zeros(0, np.int64) for _ in range(4))

    def _gather(self) -> None:
        vectors, positives, ids, labels = zip(*self.held, strict=True)
        self.vectors, self.ids, self.labels, self.ready = _joined(vectors, 0), np.concatenate(ids), np.concatenate(labels), True
        if self.window is None:
            self.lows, self.highs = np.full((len(self.ids), 1), _LOW), np.full((len(self.ids), 1), _HIGH)
        else:
            scores = _joined(positives, _LOW)  # no score is as low, so missing positives have an empty window
            self.lows, self.highs = _percent(scores, self.window[0], 99), _percent(scores, self.window[1])
        self.floor = np.full(self.lows.shape, _LOW)

    def compare(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        if not self.ready:
            self._gather()
        width = max(vectors.shape[1], self.vectors.shape[1])
        own, other = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (self.vectors, vectors))
        everyone = np.arange(len(self.ids)), np.arange(len(ids))
        shared = [(np.flatnonzero(self.labels == x), np.flatnonzero(labels == x)) for x in np.intersect1d(self.labels, labels)] if self.window is None else [everyone]
        found = [self.heap]
        for rows, columns in shared:
            scores = product(own[rows], other[columns].T.copy())
            barred = self.ids[rows, None] == ids[columns]
            if self.window is not None:
                barred |= self.labels[rows, None] == labels[columns]
            for slot in range(self.lows.shape[1]):
                low, high = np.maximum(self.lows[rows, slot], self.floor[rows, slot]), self.highs[rows, slot]
                fit = (scores >= low[:, None]) & (scores <= high[:, None]) & ~barred
                if self.most < len(columns):
                    least = np.partition(np.where(fit, scores, _LOW), -self.most, axis=1)[:, -self.most]
                    fit &= scores >= least[:, None]
                a, c = np.nonzero(fit)
                found.append((rows[a], np.full(len(a), slot), scores[a, c], ids[columns[c]]))
        self.heap = _best(tuple(map(np.concatenate, zip(*found, strict=True))), self.most)
        # A full heap's last score is the least that can still enter it.
        anchor, slot, score, _ = self.heap
        last = np.flatnonzero(np.bincount(anchor * self.lows.shape[1] + slot, minlength=self.lows.size) == self.most)
        ends = np.searchsorted(anchor * self.lows.shape[1] + slot, last, "right") - 1
        self.floor.flat[last] = score[ends]

    def rows(self) -> pa.RecordBatch:
        anchor, slot, score, ids = self.heap
        names = self.ids[anchor] if self.ready else anchor
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(slot.astype(np.int32)), pa.array(score), pa.array(ids)], ["anchor_id", "slot", "score", "id"])


def _compared(batches: Iterator[pa.RecordBatch], most: int, window: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    """A stream sorted by tile and group, anchors first, so that a task holds one tile's anchors at a time."""
    now, tile = None, None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "part", "candidate")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            if a == b:
                continue
            if now != tuple(keys[a, :2]):
                if tile is not None:
                    yield tile.rows()
                now, tile = tuple(keys[a, :2]), _Tile(most, window)
            for at in range(a, b, TILE_CANDIDATES):
                some = batch.slice(at, min(TILE_CANDIDATES, b - at))
                vectors, ids, labels = _matrix(some.column("vector")), some.column("id").to_numpy(), some.column("label").to_numpy()
                if not keys[a, 2]:
                    tile.held.append((vectors, _matrix(some.column("positives"), _LOW), ids, labels))
                elif tile.held:
                    tile.compare(vectors, ids, labels)
    if tile is not None:
        yield tile.rows()


def _top(anchors: DataFrame, rows: DataFrame, most: int, window: tuple[int, int] | None, tiles: int, parts: int) -> DataFrame:
    """The ``most`` best rows in each heap of the anchors, with their ``rank``."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = anchors.select(place(tiles).alias("tile"), every(parts).alias("part"), F.lit(0).alias("candidate"), "id", "label", "vector", "positives")
    given = rows.select(every(tiles).alias("tile"), place(parts).alias("part"), F.lit(1).alias("candidate"), "id", "label", "vector", F.array().cast("array<long>").alias("positives"))
    met = asked.unionByName(given).repartition("tile", "part").sortWithinPartitions("tile", "part", "candidate", "id")
    found = met.mapInArrow(lambda batches: _compared(batches, most, window), FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window of scores.

    ``anchor`` is a condition on the input that picks the anchors; they are compared with all rows. A
    score is the inner product of vectors whose components are multiplied by ``SCALE``
    and rounded down. Positives are the ``positives`` highest-scoring other rows of
    the anchor's label. Negatives score from ``window[0]`` to ``window[1]`` percent
    of the positive. Higher scores come first, ties by smaller id.

    Returns anchor_id, positive_id, rank (of the negative, from 1), negative_id,
    positive_score and negative_score. Rows without an id, label or vector, those with
    null or non-finite components, and vectors too long for scores to fit 64 bits take
    no part. Of rows that repeat an id, the first by label and vector counts. Shorter
    vectors are padded with zeros. Extra columns are ignored.
    """
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("name"), numbers.alias("raw"), anchor.alias("anchor"))
    size = F.aggregate("raw", F.lit(0.0), lambda a, x: a + x * x * SCALE**2)
    finite = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = rows.where(F.col("id").isNotNull() & F.col("name").isNotNull() & finite & (size < 2.0**62))
    whole = F.transform("raw", lambda x: F.floor(x * SCALE))
    first = fit.select("id", F.struct("name", whole.alias("vector"), F.coalesce("anchor", F.lit(False)).alias("anchor")).alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    rows = stored(first.select("id", F.xxhash64("row.name").alias("label"), "row.vector", "row.anchor"), "scaled-vectors")
    count, asked = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    tiles, parts = -(-asked // TILE_ANCHORS) or 1, -(-count // CANDIDATES_AT_ONCE) or 1
    anchors = rows.where("anchor").drop("anchor")
    best = stored(_top(anchors.withColumn("positives", F.array().cast("array<long>")), rows, positives, None, tiles, parts), "positives")
    scores = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score")))["score"].alias("positives"))
    found = _top(anchors.join(scores, F.col("id") == F.col("anchor_id")), rows, negatives, window, tiles, parts)
    named = best.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "slot"]).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

"""Whole text columns as numpy arrays: word bounds and keys of equal windows.

The functions run inside Arrow tasks. They look at every byte of every text;
a long text is never cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Rows go to Python in batches of about this many bytes. With Spark's default of 64 MB,
#: buffers on both sides take much of an executor's memory outside the heap.
BATCH_BYTES = 4 << 20

#: Texts are worked on in runs of about this many bytes, which bounds memory.
PIECE_BYTES = 1 << 18

#: Marks, for each byte value, whether it belongs to a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Longer words, in bytes, are hashed as a whole.
LONG_WORD = 1024
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def bound_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches small; a row is never split, however long its text."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def key_ranges(frame: DataFrame, each: int = 8 << 20) -> int:
    """Into how many key ranges to deal what is gathered from ``frame``: one for every ``each`` bytes that
    the planner expects of it, and no fewer than shuffle partitions. So a range stays as small when the input grows."""
    least = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(least, size // each) if size < 1 << 60 else least  # beyond: rows of unknown size, as in tests


def give_back() -> None:
    """Return unused Arrow memory to the system. Python workers outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()


def pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, text bounds, bytes) for runs of rows; null is an empty text."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PIECE_BYTES, "right")) - 1)
        yield row, bounds[row : end + 1] - bounds[row], data[bounds[row] : bounds[end]]
        row = end
    give_back()


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more than texts)."""
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def scramble(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finaliser of splitmix64)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


class WindowKeys:
    """Polynomial keys modulo 2^64: equal windows of a sequence have equal keys wherever they start."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Weighted running sums of ``values``, from which ``of`` takes the keys."""
        if len(self.up) <= len(values):
            n = max(len(values) + 1, PIECE_BYTES + 1)
            powers = [np.full(n, x, np.uint64) for x in (self.base, self.inverse)]
            for x in powers:
                x[0] = 1
            self.up, self.down = (np.multiply.accumulate(x) for x in powers)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((sums[ends] - sums[starts]) * self.down[starts])


#: Two independent families of keys.
FIRST, SECOND = WindowKeys(0x9E3779B97F4A7C15), WindowKeys(0xC2B2AE3D27D4EB4F)


def byte_sums(data: np.ndarray, family: WindowKeys = FIRST) -> np.ndarray:
    return family.sums(data.astype(np.uint64) + np.uint64(1))


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: WindowKeys = FIRST) -> np.ndarray:
    """A 64-bit key for each word; equal words have equal keys.

    Eight bytes at a time are mixed in, which unlike a polynomial tells regular long
    words apart. Words beyond ``LONG_WORD`` bytes get a cryptographic digest.
    """
    sizes = ends - starts
    keys = scramble(sizes.astype(np.uint64) * np.uint64(8) + family.base)
    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    some = np.flatnonzero(sizes <= LONG_WORD)
    at, left = starts[some], sizes[some]
    while len(some):
        keys[some] = scramble((keys[some] ^ (eights[at] & _FIRST_BYTES[np.minimum(left, 8)])) * family.base)
        more = left > 8
        some, at, left = some[more], at[more] + 8, left[more] - 8
    for k in np.flatnonzero(sizes > LONG_WORD):
        digest = hashlib.blake2b(data[starts[k] : ends[k]], digest_size=8, salt=family.base.tobytes())
        keys[k] = int.from_bytes(digest.digest(), "little")
    return keys


def run_starts(first_word: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each run of ``length`` words within one text: the text's index and the run's first word."""
    counts = np.maximum(np.diff(first_word) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return text, np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + first_word[text]

"""Score texts with a smoothed n-gram model whose counts lie in a log-frequency Bloom filter.

Counts are kept as logarithmic levels. An n-gram of level 3 is put into the filter
three times, as its first, second and third event; to read a level back, events are
probed until one is missing. So a count is never read too low, and rarely too high.

The filter grows with the number of distinct n-grams of the corpus, so it's built in key
ranges that stay on the cluster. To score texts, they are dealt into parts; each part asks
every range once for the n-grams that it has there, and gets their levels back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.text_arrays import NOT_SPACE, key_ranges, lower, pieces, scramble, word_bounds, word_keys
from marketlake.session import stored

#: Each level stands for counts this many times larger than the one below.
LEVEL_BASE = 2.0

#: Filter bits for each event, and how many of them it sets (all in one 64-bit word).
EVENT_BITS, BITS_SET = 16, 5

#: How many observations the shorter context counts for when an n-gram's probability is smoothed.
PRIOR = 4.0

#: N-grams that a task gathers before it counts and sends them.
GRAMS_AT_ONCE = 2_000_000

#: Texts are scored in parts of about this many bytes, as the planner expects them.
PART_BYTES = 4 << 20

#: The token that ends each text, and stands before its first word.
END = np.uint64(0x5851F42D4C957F2D)

_EVENT, _JOIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

COUNTED = "bucket long, words binary, word_counts binary, grams binary, gram_counts binary"
ASKED = "bucket long, part long, words binary, grams binary"
ANSWERED = "bucket long, part long, word_counts binary, word_levels binary, gram_levels binary"
SCORED = T.StructType().add("n_tokens", "long").add("n_known", "long").add("log_counts", "double").add("score", "double")
RANGE = "bucket long, tokens long, words binary, word_counts binary, filter binary"


def _tokens(columns: Iterable[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, bounds) for runs of rows: each text's words between two END tokens."""
    for _, bounds, data in (piece for column in columns for piece in pieces(column)):
        data = lower(data)
        starts, ends, first = word_bounds(data, bounds, NOT_SPACE)
        cuts = first + 2 * np.arange(len(first))
        keys = np.full(cuts[-1], END)
        inside = np.ones(cuts[-1], bool)
        inside[cuts[:-1]] = inside[cuts[1:] - 1] = False
        keys[inside] = word_keys(data, starts, ends)
        yield keys, cuts


def _grams(keys: np.ndarray, cuts: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length the key of the n-gram that ends at each token; 0 where the text is too short before it."""
    grams, place = [keys], np.arange(len(keys)) - np.repeat(cuts[:-1], np.diff(cuts))
    for n in range(1, order):
        longer = scramble(np.append(np.uint64(0), grams[-1][:-1]) * _JOIN + keys)
        grams.append(np.where(place >= n, longer | np.uint64(1), np.uint64(0)))
    return grams


def _longer(keys: np.ndarray, cuts: np.ndarray, order: int) -> np.ndarray:
    """The keys of all n-grams of two tokens and more."""
    grams = np.concatenate([np.zeros(0, np.uint64), *_grams(keys, cuts, order)[1:]])
    return grams[grams > 0]


def _range_cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range starts and ends among sorted ``keys``."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys with their first 16 bits side by side, where neighbours are alike and compress well."""
    return keys.view(np.uint16).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint16).reshape(4, -1).T.copy().view(np.uint64).ravel()


def _rows(rows: list[tuple], columns: str) -> pa.Table:
    """A table with ``columns``, given as DDL of long and binary columns."""
    fields = [field.split() for field in columns.split(", ")]
    return pa.table([pa.array([row[k] for row in rows], pa.int64() if kind == "long" else pa.binary()) for k, (_, kind) in enumerate(fields)], names=[name for name, _ in fields])


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counted(batches: Iterator[pa.RecordBatch], order: int, ranges: int) -> Iterator[pa.RecordBatch]:
    def send(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found = [_summed(np.concatenate(x)) for x in zip(*held, strict=True)]
        cuts = [_range_cuts(keys, ranges) for keys, _ in found]
        rows = [
            (k, *(x for (keys, counts), c in zip(found, cuts, strict=True) for x in (_packed(keys[c[k] : c[k + 1]]), counts[c[k] : c[k + 1]].astype(np.uint32).tobytes())))
            for k in np.flatnonzero(np.diff(cuts[0]) + np.diff(cuts[1]))
        ]
        return _rows(rows, COUNTED).to_batches()[0]

    held, size = [], 0
    for batch in batches:
        for keys, cuts in _tokens([batch.column(0)]):
            words = np.ones(len(keys), bool)
            words[cuts[:-1]] = False
            held.append((keys[words], _longer(keys, cuts, order)))
            size += order * len(keys)
            if size >= GRAMS_AT_ONCE:
                yield send(held)
                held, size = [], 0
    if held:
        yield send(held)


def levels_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _counts_of(levels: np.ndarray) -> np.ndarray:
    """The middle of each level's counts."""
    return np.where(levels > 0, np.maximum(1, LEVEL_BASE ** (levels - 0.5)) * (levels > 1) + (levels == 1), 0.0)


def _event(keys: np.ndarray, level: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where an event lies in its range (a share of 2^32), and the bits it sets there."""
    drawn = scramble(keys + np.asarray(level, np.uint64) * _EVENT)
    mask = np.zeros(len(keys), np.uint64)
    for k in range(BITS_SET):
        mask |= np.uint64(1) << (drawn >> np.uint64(6 * k) & np.uint64(63))
    return drawn >> np.uint64(32), mask


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _range(table: pa.Table) -> pa.Table:
    """The exact word counts of a key range, in order, and its piece of the filter."""
    keys = lambda name: np.concatenate([_unpacked(x.as_py()) for x in table.column(name)])
    counts = lambda name: _joined(table, name, np.uint32).astype(np.int64)
    (words, word_counts), (grams, gram_counts) = _summed(keys("words"), counts("word_counts")), _summed(keys("grams"), counts("gram_counts"))
    keys, levels = np.append(words, grams), levels_of(np.append(word_counts, gram_counts))
    bits = np.zeros(max(1, int(levels.sum()) * EVENT_BITS // 64), np.uint64)
    level = 1
    while len(keys):
        place, mask = _event(keys, level)
        np.bitwise_or.at(bits, (place * np.uint64(len(bits)) >> np.uint64(32)).astype(np.int64), mask)
        keys, levels, level = keys[levels > level], levels[levels > level], level + 1
    return _rows([(table.column("bucket")[0].as_py(), int(word_counts.sum()), words.tobytes(), word_counts.tobytes(), bits.tobytes())], RANGE)


def _levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Levels by repeated probes of a range's piece of the filter; 0 for what isn't in it."""
    levels, some, level = np.zeros(len(keys), np.uint8), np.arange(len(keys) if len(bits) else 0), 1
    while len(some) and level < 256:
        place, mask = _event(keys[some], level)
        some = some[bits[(place * np.uint64(len(bits)) >> np.uint64(32)).astype(np.int64)] & mask == mask]
        levels[some] = level
        level += 1
    return levels


def _once(keys: np.ndarray) -> np.ndarray:
    """Each key once, in order. Sorting is much faster here than the hash table of ``np.unique``, as most keys differ."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def _places(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each of ``keys`` stands in the sorted ``held``; looked up in order, which keeps memory accesses close."""
    order, places = np.argsort(keys), np.empty(len(keys), np.int64)
    places[order] = np.searchsorted(held, keys[order])
    return places


def _distinct(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words and of all longer n-grams of a part, each once and in order."""
    found = [(_once(keys), _longer(keys, cuts, order)) for keys, cuts in _tokens(texts.chunks)]
    words, grams = (_once(np.concatenate(x)) for x in zip(*found, strict=True))
    return words, grams


def _asked(part: pa.Table, order: int, ranges: int) -> pa.Table:
    """What a part of the texts has to ask each range."""
    (words, grams), number = _distinct(part.column("text"), order), part.column("part")[0].as_py()
    a, b = _range_cuts(words, ranges), _range_cuts(grams, ranges)
    return _rows([(k, number, _packed(words[a[k] : a[k + 1]]), _packed(grams[b[k] : b[k + 1]])) for k in np.flatnonzero(np.diff(a) + np.diff(b))], ASKED)


def _answered(asked: pa.Table, held: pa.Table) -> pa.Table:
    """Exact word counts and the levels of all n-grams asked for, from the range that has them (or none has)."""
    known, known_counts, bits = _joined(held, "words", np.uint64), _joined(held, "word_counts", np.int64), _joined(held, "filter", np.uint64)
    rows = []
    for bucket, part, words, grams in zip(*(asked.column(name) for name in ("bucket", "part", "words", "grams")), strict=True):
        words = _unpacked(words.as_py())
        counts = np.zeros(len(words), np.int64)
        if len(known):
            place = np.minimum(np.searchsorted(known, words), len(known) - 1)
            counts = np.where(known[place] == words, known_counts[place], 0)
        rows.append((bucket.as_py(), part.as_py(), counts.tobytes(), _levels(bits, words).tobytes(), _levels(bits, _unpacked(grams.as_py())).tobytes()))
    return _rows(rows, ANSWERED)


def _scored(part: pa.Table, answers: pa.Table, order: int, total: float) -> pa.Table:
    """The part's rows with their scores. Answers follow the order of ranges, so they are in the order of keys."""
    (words, grams), answers = _distinct(part.column("text"), order), answers.sort_by("bucket")
    word_counts, word_levels = _joined(answers, "word_counts", np.int64), _joined(answers, "word_levels", np.uint8)
    grams, gram_levels = np.append(np.uint64(0), grams), np.append(np.uint8(0), _joined(answers, "gram_levels", np.uint8))
    out = []
    for keys, cuts in _tokens(part.column("text").chunks):
        place = _places(words, keys)
        counts = word_counts[place]
        counts[cuts[:-1]] = 0
        levels = np.stack([word_levels[place], *(gram_levels[_places(grams, x)] for x in _grams(keys, cuts, order)[1:])])
        known, logs = np.append(0, np.cumsum(counts > 0)), np.log10(counts + 1)
        out += [(int(b - a - 1), int(known[b] - known[a]), float(logs[a:b].sum()), text_score(levels[:, a:b], total)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    for name, values in zip(SCORED.names, zip(*out, strict=True), strict=True):
        part = part.append_column(name, pa.array(values))
    part = part.drop_columns(["text", "part"])
    # Spark hands timestamps over in the session's time zone, and takes them back in UTC.
    return part.cast(pa.schema([(f.name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) and f.type.tz else f.type) for f in part.schema]))


def _unknown(batches: Iterator[pa.RecordBatch], order: int, total: float) -> Iterator[pa.RecordBatch]:
    """Scores by a model without any n-grams, which has no range to ask."""
    for batch in batches:
        if batch.num_rows:
            part = pa.Table.from_batches([batch])
            yield from _scored(part, _answered(_asked(part, order, 1), _rows([], RANGE)), order, total).combine_chunks().to_batches()


@dataclass(frozen=True)
class NgramModel:
    """Counts of a corpus. ``tokens`` and ``types`` are its size with and without repetitions, text ends included."""

    order: int
    tokens: int
    types: int
    ranges: int
    table: DataFrame

    def scores(self, docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """One row per document: the ``keep`` columns, ``n_tokens``, ``n_known`` (tokens that the corpus has),
        ``unigram_score`` (from exact word counts plus one) and ``score``, both as log10 probabilities of the whole text.

        Words are separated by ASCII white space, A-Z in lower case; the end of the
        text is a token too. Null counts as the empty text. Extra columns are ignored.
        """
        order, ranges, total = self.order, self.ranges, float(self.tokens + self.types + 1)
        rows = docs.select(*[F.col(c).alias(f"keep_{k}") for k, c in enumerate(keep)], F.col(text_col).cast("string").alias("text"))
        parts = key_ranges(rows, PART_BYTES)
        # By the whole row, as many rows may have the same text.
        rows = rows.withColumn("part", F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in rows.columns]), F.lit(parts)))
        schema = T.StructType([*rows.drop("text", "part").schema.fields, *SCORED.fields])
        if self.tokens:
            # Where more is scored than was counted, several copies of each range share the work.
            copies = -(-parts // (4 * ranges))
            held = self.table.withColumn("copy", F.explode(F.sequence(*[F.lit(k).cast("long") for k in (0, copies - 1)])))
            asked = rows.groupBy("part").applyInArrow(lambda part: _asked(part, order, ranges), ASKED).withColumn("copy", F.col("part") % copies)
            answers = asked.groupBy("bucket", "copy").cogroup(held.groupBy("bucket", "copy")).applyInArrow(_answered, ANSWERED)
            scored = rows.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(lambda part, answers: _scored(part, answers, order, total), schema)
        else:
            scored = rows.mapInArrow(lambda batches: _unknown(batches, order, total), schema)
        return scored.select(
            *[F.col(f"keep_{k}").alias(c) for k, c in enumerate(keep)], "n_tokens", "n_known",
            (F.col("log_counts") - F.col("n_tokens") * float(np.log10(total))).alias("unigram_score"), "score",
        )


def text_score(levels: np.ndarray, total: float) -> float:
    """The log10 probability of a text from its n-grams' levels, one row per length.

    Each n-gram's share of its context's count is smoothed towards the probability with a context one token shorter.
    """
    counts = _counts_of(levels.astype(np.int64))
    chance = (counts[0] + 1) / total
    for n in range(1, len(counts)):
        before = np.append(0, counts[n - 1][:-1])
        chance = (np.minimum(counts[n], before) + PRIOR * chance) / (before + PRIOR)
    return float(np.log10(chance[1:]).sum())


def train_ngrams(docs: DataFrame, order: int = 2, text_col: str = "text") -> NgramModel:
    """Count the n-grams of up to ``order`` tokens in all of ``docs``, without a limit on how many there are."""
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    ranges = key_ranges(texts)
    counted = texts.mapInArrow(lambda batches: _counted(batches, order, ranges), COUNTED)
    table = stored(counted.groupBy("bucket").applyInArrow(_range, RANGE), "ngrams", drop_shuffles=True)
    size = table.agg(F.sum("tokens").alias("tokens"), F.sum(F.octet_length("words")).alias("words")).first()
    return NgramModel(order, size.tokens or 0, (size.words or 0) // 8, ranges, table)

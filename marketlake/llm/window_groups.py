"""Find windows of text that occur more than once in a corpus.

Tasks turn their texts into (text, position, key) entries and pack those of a
key range into one row, so that Spark shuffles a few compact rows per task and
range instead of a row per window. A window that one task meets many times is
sent on once, which keeps frequent passages from filling one range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text_arrays import key_ranges

#: Entries that a task gathers before it packs and sends them.
ENTRIES_AT_ONCE = 1_500_000

PACKED = "bucket int, texts binary, counts binary, gaps binary, keys binary"
PACKED_NAMES = ["bucket", "texts", "counts", "gaps", "keys"]
MARKS = "key_a long, key_b long, starts binary"

#: (batch, row offset of the piece) -> text row, position in the text, key, key for the range.
Windows = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]


def text_keys(text: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes that together identify a text; null counts as the empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.xxhash64(text), F.xxhash64(F.lit("second"), text)


def distinct_texts(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Each text once, with its smallest document id and whether other documents hold it too.

    Copies are merged before the shuffle, so a text held by a large part of all
    documents costs no more than one row per task. Documents without an id come last.
    """
    a, b = text_keys(F.col(text_col))
    rows = docs.select(a.alias("key_a"), b.alias("key_b"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"))
    return rows.groupBy("key_a", "key_b").agg(F.first("text").alias("text"), F.min("id").alias("first_id"), (F.count(F.lit(1)) > 1).alias("copied"))


def _planes(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: small numbers then compress well in a shuffle."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def _numbers(planes: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def _row(bucket: int, texts: np.ndarray, text: np.ndarray, at: np.ndarray, keys: np.ndarray) -> tuple:
    first = np.flatnonzero(np.diff(text, prepend=text.dtype.type(-1)))
    gaps = np.diff(at, prepend=at.dtype.type(0))
    gaps[first] = at[first]
    counts = np.diff(np.append(first, len(text)))
    return bucket, _planes(texts[text[first]].ravel()), _planes(counts.astype(np.uint32)), _planes(gaps.astype(np.uint32)), keys.tobytes()


def _columns(rows: list[tuple]) -> list[pa.Array]:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    return [pa.array(columns[0], pa.int32()), *(pa.array(x, pa.binary()) for x in columns[1:])]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Packed rows one at a time, so that a range's batches needn't be held together."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k].as_py() for name in PACKED_NAMES}


def _entries(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts (key_a, key_b, first_id), the text of each entry and its position."""
    texts, counts = _numbers(row["texts"], np.int64).reshape(-1, 3), _numbers(row["counts"], np.uint32).astype(np.int64)
    gaps = _numbers(row["gaps"], np.uint32).astype(np.int64)
    total, first = np.cumsum(gaps), np.cumsum(counts) - counts
    return texts, np.repeat(np.arange(len(counts), dtype=np.int32), counts), (total - np.repeat(total[first] - gaps[first], counts)).astype(np.int32)


def _pack(batches: Iterator[pa.RecordBatch], windows: Windows, buckets: int, later: bool) -> Iterator[pa.RecordBatch]:
    def send(texts: list[np.ndarray], held: list[tuple]) -> pa.RecordBatch:
        ids = np.concatenate(texts)
        text, at, keys, bucket = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        order = np.arange(len(keys))
        if later:  # the first in document order stands for the others
            rank = np.empty(len(ids), np.int64)
            rank[np.lexsort((ids[:, 1], ids[:, 0], ids[:, 2]))] = np.arange(len(ids))
            order = np.argsort(rank[text], kind="stable")
        # Only a window of the same range can stand for another: partners in other tasks look for it there.
        order = order[np.argsort(bucket[order], kind="stable")]
        order = order[np.argsort(keys[order], kind="stable")]
        again = np.zeros(len(keys), bool)
        again[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (bucket[order[1:]] == bucket[order[:-1]])
        known = again.copy()
        if not later:
            known[order[:-1]] |= again[order[1:]]
        rows = []
        known, sent = np.flatnonzero(known), np.flatnonzero(~again)
        if len(known):
            for part in np.split(known, np.flatnonzero(np.diff(text[known] // 64)) + 1):
                rows.append(_row(int(ids[text[part[0]], 0] % buckets), ids, text[part], at[part], keys[:0]))
        bucket = bucket[sent]
        order = sent[np.argsort(bucket, kind="stable")]
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))
        for k in np.flatnonzero(np.diff(ends, prepend=0)):
            part = order[ends[k - 1] if k else 0 : ends[k]]
            rows.append(_row(int(k), ids, text[part], at[part], keys[part]))
        return pa.RecordBatch.from_arrays(_columns(rows), PACKED_NAMES)

    texts, held, rows, entries = [], [], 0, 0
    for batch in batches:
        own = np.stack([batch.column(x).to_numpy(zero_copy_only=False) for x in ("key_a", "key_b", "first_id")], axis=1).astype(np.int64)
        texts.append(own)
        for text, at, keys, ranges in windows(batch):
            if len(text):
                held.append(((text + rows).astype(np.int32), at.astype(np.int32), keys, (ranges % np.uint64(buckets)).astype(np.uint16 if buckets < 65536 else np.uint32)))
                entries += len(text)
            if entries >= ENTRIES_AT_ONCE:
                yield send(texts, held)
                texts, rows, entries = [own], 0, 0
        rows += batch.num_rows
    if held:
        yield send(texts, held)


def _repeated(batches: Iterator[pa.RecordBatch], buckets: int, later: bool) -> pa.RecordBatch:
    """Marks of one key range: windows whose key occurs again, or (later) earlier in document order.

    The marks of texts that belong together are packed into one row again.
    """
    ids, text, at, keys, known, n = [], [], [], [], [], 0
    for row in _rows(batches):
        own_ids, own_text, own_at = _entries(row)
        ids.append(own_ids), text.append(own_text + np.int32(n)), at.append(own_at), keys.append(row["keys"])
        known.append(np.full(len(own_at), not row["keys"]))
        n += len(own_ids)
    keys = b"".join(keys)
    ids, text, at, known = (np.concatenate(x) for x in (ids, text, at, known))
    sent, found = np.flatnonzero(~known), known
    if len(sent):
        keys = np.frombuffer(keys, np.uint32 if len(keys) == 4 * len(sent) else np.uint64)
        order = np.argsort(keys)
        ordered = keys[order]
        again = ordered[1:] == ordered[:-1]
        del ordered
        twice = np.zeros(len(keys), bool)
        twice[order[1:]] |= again
        twice[order[:-1]] |= again
        del order, again
        if later:
            some = np.flatnonzero(twice)
            who = ids[text[sent[some]]]
            some = some[np.lexsort((at[sent[some]], who[:, 1], who[:, 0], who[:, 2], keys[some]))]
            first = np.ones(len(some), bool)
            first[1:] = keys[some[1:]] != keys[some[:-1]]
            twice[some[first]] = False
        found[sent[twice]] = True
    del keys, sent
    found = np.flatnonzero(found)
    part = (ids[:, 0] % buckets).astype(np.int32)[text[found]]
    found, part = found[order := np.argsort(part, kind="stable")], part[order]
    rows = [_row(int(part[k[0]]), ids, text[found[k]], at[found[k]], at[:0]) for k in np.split(np.arange(len(found)), np.flatnonzero(np.diff(part)) + 1) if len(k)]
    return pa.RecordBatch.from_arrays(_columns(rows), PACKED_NAMES)


def _united(table: pa.Table) -> pa.Table:
    """The marks of each text from all key ranges, in one row."""
    ids, text, at, n = [], [], [], 0
    for row in table.select(["texts", "counts", "gaps"]).to_pylist():
        own_ids, own_text, own_at = _entries(row)
        ids.append(own_ids), text.append(own_text + np.int32(n)), at.append(own_at)
        n += len(own_ids)
    ids, text, at = (np.concatenate(x) for x in (ids, text, at))
    names, text_of = np.unique(ids[:, :2], axis=0, return_inverse=True)
    text = text_of.ravel()[text]
    order = np.lexsort((at, text))
    text, at = text[order], at[order]
    starts = [np.diff(np.unique(x), prepend=np.int32(0)).tobytes() for x in np.split(at, np.flatnonzero(np.diff(text)) + 1)]
    return pa.table([pa.array(names[:, 0]), pa.array(names[:, 1]), pa.array(starts, pa.binary())], names=["key_a", "key_b", "starts"])


def repeated_windows(texts: DataFrame, windows: Windows, later: bool = False, ranges: int | None = None) -> DataFrame:
    """Per text (key_a, key_b), the packed starts of its windows that recur.

    ``texts`` has the columns of ``distinct_texts``. With ``later``, the first
    occurrence in order of (first_id, text, position) isn't marked. ``ranges``
    is the number of key ranges, by default as many as suit the size of ``texts``;
    fewer suit sparse windows, as each range names the texts again.
    """
    buckets = ranges or key_ranges(texts)
    packed = texts.mapInArrow(lambda batches: _pack(batches, windows, buckets, later), PACKED)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _repeated(batches, buckets, later)

    marks = packed.groupBy("bucket").applyInArrow(marked, PACKED)
    return marks.groupBy("bucket").applyInArrow(_united, MARKS)


def starts_of(packed: bytes | None) -> np.ndarray:
    """The sorted starts that ``repeated_windows`` gives for a text."""
    return np.cumsum(np.frombuffer(packed or b"", np.int32), dtype=np.int64)


def covered_spans(starts: np.ndarray, length: int) -> np.ndarray:
    """Maximal (start, end) runs covered by windows of ``length`` at the sorted ``starts``."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    cut = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)] + length], axis=1)

"""Remove byte strings that recur anywhere in a corpus, by difference-cover suffix sorting.

The order of suffixes matters only up to ``length`` bytes, so two levels do:

1. Suffixes at positions of a difference cover are sorted by a name for their
   first bytes. For any two equal strings of ``length`` bytes the cover holds
   positions at one and the same distance from both starts, so their samples
   get equal names.
2. Only suffixes just before a name that recurs can repeat. They are merged
   into one order by a name for their first ``length`` bytes, and neighbours
   with equal prefixes are repeats.

Names are 64-bit keys within key ranges taken from a second, independent key,
so the chance of a false match stays tiny at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text_arrays import FIRST, SECOND, byte_sums, key_ranges, pieces
from marketlake.llm.window_groups import covered_spans, distinct_texts, repeated_windows, starts_of, text_keys

#: Two perfect difference sets: every distance modulo the period occurs between two members.
COVERS = {
    133: (1, 11, 16, 40, 41, 43, 52, 60, 74, 78, 121, 128),
    13: (0, 1, 3, 9),
}


def _cover(length: int) -> tuple[int, np.ndarray]:
    period = max((p for p in COVERS if p + p // 4 <= length), default=1)
    return period, np.isin(np.arange(period), COVERS.get(period, (0,)))


def _sampled(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    period, member = _cover(length)
    depth = length - period + 1
    for row, bounds, data in pieces(batch.column("text")):
        sizes = np.diff(bounds)
        text = np.repeat(np.arange(len(sizes)), np.where(sizes >= length, sizes - depth + 1, 0))
        counts = np.bincount(text, minlength=len(sizes))
        at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        chosen = member[at % period]
        text, at = text[chosen], at[chosen]
        start = bounds[text] + at
        keys = FIRST.of(byte_sums(data), start, start + depth)
        yield text + row, at, (keys >> np.uint64(32)).astype(np.uint32), keys & np.uint64(0xFFFFFFFF)


def _merged(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    period, _ = _cover(length)
    marks = batch.column("starts")
    for row, bounds, data in pieces(batch.column("text")):
        text, at = [], []
        for k, size in enumerate(np.diff(bounds)):
            found = starts_of(marks[row + k].as_py())
            edges = np.zeros(size + 2, np.int32)
            low, high = np.maximum(found - period + 1, 0), np.minimum(found, size - length) + 1
            np.add.at(edges, low[low < high], 1)
            np.add.at(edges, high[low < high], -1)
            at.append(np.flatnonzero(np.cumsum(edges)))
            text.append(np.full(len(at[-1]), k))
        text, at = np.concatenate(text), np.concatenate(at)
        start = bounds[text] + at
        yield text + row, at, FIRST.of(byte_sums(data), start, start + length), SECOND.of(byte_sums(data, SECOND), start, start + length)


def remove_repeats(docs: DataFrame, length: int = 400, text_col: str = "text", id_col: str = "doc_id",
                   returned: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes starting at two or more places.

    Returns one row per document: the id, ``n_bytes``, ``spans`` (the removed
    runs as [start, end) byte offsets) and ``kept`` (the remaining bytes;
    binary, as a cut may fall within a character). ``returned`` can turn these into
    something smaller, such as a digest, before they are moved to their documents. Places in the same document
    and overlapping places count. Null and short texts are kept as they are,
    rows that repeat an id are documents of their own, other columns are ignored.
    """
    # The order of documents doesn't matter here. With the same columns in every use, the texts are shuffled once.
    texts = distinct_texts(docs, text_col, id_col).withColumn("first_id", F.lit(0).cast("long"))
    ranges = key_ranges(docs.select(text_col))
    names = repeated_windows(texts, lambda batch: _sampled(batch, length), ranges=-(-ranges // 2))
    near = texts.join(names, ["key_a", "key_b"])
    repeats = repeated_windows(near, lambda batch: _merged(batch, length), ranges=ranges)

    @F.pandas_udf("array<struct<start:long,end:long>>")
    def spans(starts: pd.Series, size: pd.Series, copied: pd.Series) -> pd.Series:
        return pd.Series([
            [{"start": 0, "end": n}] if twice and n >= length else [{"start": int(a), "end": int(b)} for a, b in covered_spans(starts_of(s), length)]
            for s, n, twice in zip(starts, size, copied, strict=True)
        ])

    @F.pandas_udf("binary")
    def rest(text: pd.Series, starts: pd.Series, copied: pd.Series) -> pd.Series:
        def cut(data: bytes, starts: bytes | None, twice: bool) -> bytes:
            if twice and len(data) >= length:
                return b""
            cuts = covered_spans(starts_of(starts), length)
            return b"".join(data[a:b] for a, b in zip([0, *cuts[:, 1]], [*cuts[:, 0], len(data)], strict=True))

        return pd.Series([cut(t.encode(), s, c) for t, s, c in zip(text, starts, copied, strict=True)])

    cut = texts.join(repeats, ["key_a", "key_b"], "left").select(
        "key_a", "key_b", F.octet_length("text").cast("long").alias("n_bytes"),
        spans("starts", F.octet_length("text"), "copied").alias("spans"), returned(rest("text", "starts", "copied")).alias("kept"),
    )
    a, b = text_keys(F.col(text_col))
    return docs.select(F.col(id_col), a.alias("key_a"), b.alias("key_b")).join(cut, ["key_a", "key_b"]).drop("key_a", "key_b")

"""Remove runs of words that occur earlier in a corpus, with a count-min prefilter.

Each task sketches its word windows: it maps them to 32-bit cells of key
ranges and sends the cells it has filled. Merging the sketches range by range
gives a count for each cell that is never below the count of any window in it.
Windows in cells counted once are unique and go no further; a second pass
groups the others by their full key, which drops what the sketch overestimated.
The ranges grow in number with the texts, so the sketch stays sparse at any
corpus size, and a range as small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text_arrays import FIRST, NOT_SPACE, SECOND, key_ranges, pieces, run_starts, word_bounds, word_keys
from marketlake.llm.window_groups import covered_spans, distinct_texts, repeated_windows, starts_of, text_keys


def _cells(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    for row, bounds, data in pieces(batch.column("text")):
        starts, ends, first = word_bounds(data, bounds, NOT_SPACE)
        text, run = run_starts(first, length)
        keys = FIRST.of(FIRST.sums(word_keys(data, starts, ends)), run, run + length)
        yield text + row, run - first[text], (keys >> np.uint64(32)).astype(np.uint32), keys & np.uint64(0xFFFFFFFF)


def _exact(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    marks = batch.column("starts")
    for row, bounds, data in pieces(batch.column("text")):
        starts, ends, first = word_bounds(data, bounds, NOT_SPACE)
        at = [starts_of(marks[row + k].as_py()) for k in range(len(bounds) - 1)]
        text, at = np.repeat(np.arange(len(at)), [len(x) for x in at]), np.concatenate(at)
        run = first[text] + at
        keys = [family.of(family.sums(word_keys(data, starts, ends, family)), run, run + length) for family in (FIRST, SECOND)]
        yield text + row, at, *keys


def remove_repeated_runs(docs: DataFrame, length: int = 20, text_col: str = "text", id_col: str = "doc_id",
                         returned: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """Cut every word that lies in a run of ``length`` words which also starts earlier.

    Earlier means a smaller id, or the same document and an earlier word. Words
    are separated by ASCII white space and compared byte by byte. Returns one row
    per document: the id, ``n_words``, ``n_removed``, ``spans`` (removed runs as
    [start, end) word numbers) and ``kept`` (the other words joined by one
    space). ``returned`` can turn these into something smaller, such as a digest,
    before they are moved to their documents. Null texts have no words, documents without an id come last, rows
    equal in id and text are one document given twice and get equal results,
    other columns are ignored.
    """
    texts = distinct_texts(docs, text_col, id_col).drop("copied")
    ranges = key_ranges(docs.select(text_col))
    estimated = repeated_windows(texts, lambda batch: _cells(batch, length), ranges=ranges)
    repeats = repeated_windows(texts.join(estimated, ["key_a", "key_b"]), lambda batch: _exact(batch, length), later=True, ranges=ranges)

    @F.pandas_udf("n_words long, n_removed long, spans array<struct<start:long,end:long>>, kept string")
    def cut(text: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for t, s in zip(text, starts, strict=True):
            words = t.encode().split()
            spans = covered_spans(starts_of(s), length)
            kept = [w for a, b in zip([0, *spans[:, 1]], [*spans[:, 0], len(words)], strict=True) for w in words[a:b]]
            rows.append((len(words), len(words) - len(kept), [{"start": int(a), "end": int(b)} for a, b in spans], b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "spans", "kept"])

    first = texts.join(repeats, ["key_a", "key_b"], "left").select("key_a", "key_b", "first_id", cut("text", "starts").alias("cut"))
    first = first.select("key_a", "key_b", "first_id", "cut.n_words", "cut.n_removed", "cut.spans", returned(F.col("cut.kept")).alias("kept"))
    a, b = text_keys(F.col(text_col))
    rows = docs.select(F.col(id_col), a.alias("key_a"), b.alias("key_b")).join(first, ["key_a", "key_b"])
    # In a later copy of a text every full run has an earlier start.
    copy = (F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)) > F.col("first_id")) & (F.col("n_words") >= length)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    return rows.select(
        id_col, "n_words", F.when(copy, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copy, whole).otherwise(F.col("spans")).alias("spans"), F.when(copy, returned(F.lit(""))).otherwise(F.col("kept")).alias("kept"),
    )

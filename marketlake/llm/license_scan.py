"""Find license notices by an exact set-similarity join of text blocks and templates.

The words of every template are ordered from the corpus's rarest to its most
frequent. To hold enough of a template's words, a block must hold one of the
first few in this order (the prefix filter), have enough words (the length
filter), and have enough template words left after each match (the positional
filter). Only blocks that pass are compared in full, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text_arrays import ALPHANUMERIC, lower, pieces, word_bounds, word_keys


@dataclass(frozen=True)
class Template:
    label: str
    text: str


#: Common license notices.
NOTICES = (
    Template("agpl", "licensed under the GNU Affero General Public License"),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("cc-by", "CC BY"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    Template("gpl", "General Public License"),
    Template("gpl", "This work is licensed under the GNU General Public License, version 3"),
    Template("mit", "Released under the MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("mpl", "subject to the terms of the Mozilla Public License"),
    Template("reserved", "All rights reserved"),
)

FOUND = "array<struct<label:string,template:int,first_word:long,containment:double,in_order:boolean>>"


def _keys(text: str) -> np.ndarray:
    data = lower(np.frombuffer(text.encode(), np.uint8))
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]), ALPHANUMERIC)
    return word_keys(data, starts, ends)


def _word_frequencies(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each template word occurs in the whole corpus."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, bounds, data in pieces(batch.column(0)):
                data = lower(data)
                starts, ends, _ = word_bounds(data, bounds, ALPHANUMERIC)
                keys = word_keys(data, starts, ends)
                place = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
                total += np.bincount(place[vocabulary[place] == keys], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "n"])

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = np.zeros(len(vocabulary), np.int64)
    for row in rows.collect():  # one row per template word
        found[row.word] = row.n
    return found


def license_notices(docs: DataFrame, templates: Sequence[Template] = NOTICES, containment: float = 0.8, text_col: str = "text") -> Column:
    """A column with every template that some block of the text holds to at least ``containment``.

    Words are runs of ASCII letters (in any case), digits and non-ASCII
    characters. A match gives the template's label and number, the share of its
    distinct words in the block, and ``first_word``: where the template's words
    stand consecutively (``in_order``), else where the block starts. Of templates
    with nearly the same words, those that the block holds best count. Blocks
    overlap, so that every consecutive occurrence lies within one. Null and empty
    texts match nothing. Word frequencies are counted over all of ``docs`` first.
    """
    phrases = [_keys(t.text) for t in templates]
    vocabulary = np.unique(np.concatenate(phrases))
    frequency = _word_frequencies(docs, text_col, vocabulary)
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.lexsort((vocabulary, frequency))] = np.arange(len(vocabulary))
    phrases = [rank[np.searchsorted(vocabulary, p)] for p in phrases]
    needed = [ceil(containment * len(set(p)) - 1e-9) for p in phrases]
    prefixes: dict[int, list[tuple[int, int]]] = {}
    for t, phrase in enumerate(phrases):
        ordered = sorted(set(phrase.tolist()))
        for place, word in enumerate(ordered[: len(ordered) - needed[t] + 1]):
            prefixes.setdefault(word, []).append((t, len(ordered) - place))
    sets = [set(p.tolist()) for p in phrases]
    alike = [{u for u, other in enumerate(sets) if u != t and len(own & other) >= containment * len(own)} for t, own in enumerate(sets)]
    rare = np.isin(np.arange(len(vocabulary)), list(prefixes))
    longest = max(map(len, phrases))
    width, stride = 2 * longest, longest + 1

    def matches(words: np.ndarray) -> list[dict]:
        """``words``: the rank of each word of a text, -1 if no template has it."""
        found = {}
        hits = np.flatnonzero((words >= 0) & rare[words])
        last = max(0, -(-(len(words) - width) // stride))
        blocks = {b for h in hits for b in range(max(0, -(-(h - width + 1) // stride)), min(h // stride, last) + 1)}
        for start in sorted(b * stride for b in blocks):
            block = words[start : start + width]
            held = np.unique(block[block >= 0]).tolist()
            near = {t for place, word in enumerate(held) for t, left in prefixes.get(word, ()) if min(left, len(held) - place) >= needed[t]}
            shares = {t: len(sets[t].intersection(held)) / len(sets[t]) for t in near}
            for t, share in shares.items():
                if share >= containment - 1e-9 and all(shares.get(u, 0) <= share for u in alike[t]):
                    phrase = phrases[t]
                    runs = np.flatnonzero(block[: len(block) - len(phrase) + 1] == phrase[0]) if len(block) >= len(phrase) else []
                    runs = [int(r) for r in runs if (block[r : r + len(phrase)] == phrase).all()]
                    for at in runs or [0]:
                        found[t, start + at, bool(runs)] = share
        return [{"label": templates[t].label, "template": t, "first_word": int(at), "containment": share, "in_order": run} for (t, at, run), share in sorted(found.items())]

    @F.arrow_udf(f"struct<n_words:long,notices:{FOUND}>")
    def scanned(column: pa.Array) -> pa.Array:
        out = []
        for _, bounds, data in pieces(column):
            data = lower(data)
            starts, ends, first = word_bounds(data, bounds, ALPHANUMERIC)
            keys = word_keys(data, starts, ends)
            place = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
            words = np.where(vocabulary[place] == keys, rank[place], -1)
            held = np.add.reduceat(np.append((words >= 0) & rare[words], False).astype(np.int64), np.minimum(first[:-1], len(words))) if len(first) > 1 else []
            for a, b, some in zip(first[:-1], first[1:], held, strict=True):
                out.append({"n_words": int(b - a), "notices": matches(words[a:b]) if some and b > a else []})
        kind = pa.struct([("n_words", pa.int64()), ("notices", pa.list_(pa.struct([("label", pa.string()), ("template", pa.int32()), ("first_word", pa.int64()), ("containment", pa.float64()), ("in_order", pa.bool_())])))])
        return pa.array(out, kind)

    return scanned(F.col(text_col).cast("string"))


"""Byte-pair encoding as a streaming transducer with bounded lookahead, and decoding.

A merge at the end of what has been read may still be prevented by text that
follows, but only through a chain of merges of ever higher priority. The longest
such chain bounds how far ahead one has to look: a token is final once that many
bytes follow it. So a word of any length is encoded with constant memory.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.text_arrays import give_back

#: How texts are cut into words before merging: contractions, letters, digits, other marks, white space.
_CONTRACTIONS = "'(?:[sdmt]|ll|ve|re)"
_ANY = regex.compile(rf"{_CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+")
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
#: The same cut for texts of Latin-1 characters, for the faster standard module.
_LATIN = re.compile(rf"{_CONTRACTIONS}| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")

#: Encoded words kept by each task: the newest half, and those used or met before it.
CACHED_WORDS = 320_000


#: Texts of up to this many characters are cut into words at once.
SHORT_TEXT = 1 << 16


class KnownWords:
    """Words that a task has encoded. Of more than ``CACHED_WORDS`` the longest unused half goes."""

    def __init__(self) -> None:
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def add(self, word: str, packed: bytes) -> None:
        if 2 * len(self.new) >= CACHED_WORDS:
            self.old, self.new = self.new, {}
        self.new[word] = packed


def _visible_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder for a byte-level BPE vocabulary file (JSON with vocab, merges and added tokens)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        table, vocab = _visible_bytes(), data["model"]["vocab"]
        as_bytes = lambda token: bytes(table[c] for c in token)
        self.bytes = {number: as_bytes(token) for token, number in vocab.items()}
        self.first = [0] * 256
        for number, token in self.bytes.items():
            if len(token) == 1:
                self.first[token[0]] = number
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in data["model"]["merges"]]
        self.made = [vocab[a + b] for a, b in pairs]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.bytes |= {number: text.encode() for text, number in self.special.items()}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """The number of following bytes that can decide about a token.

        A merge is prevented only by an earlier merge across its right edge: one that
        takes a token on the right spine of its right part before that part is
        complete. ``reach`` gives, per merge, how far such chains go.
        """
        ranks: dict[int, list[int]] = {}
        reaches: dict[int, list[int]] = {}  # running maxima beside ranks
        spine: dict[int, int] = {}

        def before(token: int, rank: int) -> int:
            k = bisect_left(ranks.get(token, []), rank)
            return reaches[token][k - 1] if k else 0

        for (a, b), rank in self.ranks.items():
            made = self.made[rank]
            reach = max(spine.get(b, 0), before(b, rank)) + len(self.bytes[b])
            spine[made] = max(spine.get(made, 0), spine.get(b, 0), before(b, rank))
            ranks.setdefault(a, []).append(rank)
            reaches.setdefault(a, []).append(max(reach, before(a, rank)))
        return max([1, *spine.values(), *(x[-1] for x in reaches.values())])

    def _merged(self, data: bytes) -> list[int]:
        """All merges within ``data``, best rank first."""
        tokens = [self.first[b] for b in data]
        rank, made, none = self.ranks.get, self.made, len(self.made)
        ranks = [rank(pair, none) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < none:
            k = ranks.index(best)
            tokens[k : k + 2] = [made[best]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank((tokens[k - 1], tokens[k]), none)
            if k < len(ranks):
                ranks[k] = rank((tokens[k], tokens[k + 1]), none)
        return tokens

    def word(self, data: bytes) -> Iterator[int]:
        """The tokens of a word. Those of a long one are given out as soon as they are final."""
        at, window = 0, 2 * self.lookahead + 256
        while at < len(data):
            tokens = self._merged(data[at : at + window])
            final = len(data) if at + window >= len(data) else at + window - self.lookahead
            for token in tokens:
                if at + len(self.bytes[token]) > final:
                    break
                at += len(self.bytes[token])
                yield token

    def encode(self, text: str, known: KnownWords | None = None) -> Iterator[bytes]:
        """Token numbers of a text, word by word, packed as little-endian unsigned 32-bit integers."""
        known = KnownWords() if known is None else known
        for k, part in enumerate(self._special.split(text) if self._special else [text]):
            if k % 2:
                yield self.special[part].to_bytes(4, "little")
                continue
            try:
                part.encode("latin-1")
                words = _LATIN
            except UnicodeEncodeError:
                words = _ANY
            # A list of words is faster to walk, but a long text's would take many times its size.
            for word in words.findall(part) if len(part) <= SHORT_TEXT else (x[0] for x in words.finditer(part)):
                packed = known.new.get(word)
                if packed is None:
                    packed = known.old.get(word)
                    if packed is None:
                        packed = np.fromiter(self.word(word.encode()), "<u4").tobytes()
                    if len(word) < 64:
                        known.add(word, packed)
                yield packed

    def decode(self, numbers: Iterable[int]) -> Iterator[str]:
        """Text as soon as its bytes are complete; bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for some in batched(numbers, 4096):
            yield state.decode(b"".join(map(self.bytes.__getitem__, some)))
        yield state.decode(b"", True)


@cache
def _loaded(path: str) -> BytePairs:
    return BytePairs(path)


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(text: Column, path: str) -> Column:
    """Token numbers of whole texts, packed as little-endian unsigned 32-bit integers; null counts as empty.

    A text of any length is encoded word by word, and a long word piece by piece; only its token numbers are held.
    """

    @F.arrow_udf("binary")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec, known = _loaded(path), KnownWords()  # the words go when the task ends, the worker stays
        for column in columns:
            yield pa.array([b"".join(codec.encode(x.as_py() or "", known)) for x in column], pa.binary())

    return encoded(text)


def encode_and_decode(text: Column, path: str) -> Column:
    """Token numbers as ``encode`` gives them (``ids``), and the text that they decode to (``decoded``).

    One worker does both, so a task needs the memory of one vocabulary and one worker only.
    """

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def coded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec, known = _loaded(path), KnownWords()
        for column in columns:
            ids = [b"".join(codec.encode(x.as_py() or "", known)) for x in column]
            decoded = ["".join(codec.decode(np.frombuffer(x, "<u4").tolist())) for x in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])
            del column, ids, decoded
            give_back()

    return coded(text)


def decode(numbers: Column, path: str) -> Column:
    """The text of packed token numbers, as ``encode`` gives them; null counts as no tokens."""

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        codec = _loaded(path)
        return pa.array(["".join(codec.decode(np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in column], pa.string())

    return decoded(numbers)

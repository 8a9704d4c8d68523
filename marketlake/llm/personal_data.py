"""Find personal data with patterns and a linear-chain conditional random field (CRF).

Patterns find what has a fixed form. The CRF reads word shapes, and the shapes
and cue words beside them, and adds phone numbers, identity numbers and secrets
written in other ways. It's trained from a small labelled table in seconds and
decoded by Viterbi for many word runs at a time.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.text_arrays import NOT_SPACE, pieces, word_bounds

#: Kinds in the order of results: those with patterns first.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "id", "secret")
LEARNED = ("phone", "id", "secret")

SPANS = "array<struct<kind:string,start:long,end:long,learned:boolean>>"

_LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: bytes) -> bool:
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that long words without one cost nothing."""
    end, at = 0, text.find(b"@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find(b"@", max(at + 1, end))


def pattern_spans(text: bytes) -> list[tuple[str, int, int]]:
    """Leftmost matches of each kind that don't overlap, as byte offsets."""
    found = [("email", *span) for span in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for match in pattern.finditer(text):
            digits = re.sub(rb"[^0-9]", b"", match[0])
            if (
                all(int(part[-9:]) <= 255 and not part[:-9].strip(b"0") for part in match[0].split(b".")) if kind == "ip"
                else 16 <= len(digits) <= 19 and _luhn(digits) if kind == "card"
                else 8 <= len(digits) <= 15
            ):
                found.append((kind, *match.span()))
    return found


def shape(word: str) -> str:
    """A word's form: letters as x, digits as 9, with the length of each run up to 9; mixes of hex digits as h."""
    core = word.strip("\"',;:.!?()#$%&*|")
    if len(core) >= 16 and re.fullmatch(r"[0-9A-Za-z_\-/+=]+", core) and re.search("[0-9]", core) and re.search("[A-Za-z]", core):
        return "h"
    runs = re.findall(r"[^\W\d_]+|[0-9]+|.", core)
    return "".join("x" if r[0].isalpha() else f"9{min(len(r), 9)}" if r[0].isdigit() else r for r in runs)[:24]


_CUES = frozenset("api call card fax id iban key mobile no number passport password phone reference secret social ssn tel token = :".split())


def _features(words: Sequence[str]) -> list[list[str]]:
    """Per word: its shape, the shapes beside it, and the cue words up to two places before."""
    shapes = ["^", *(shape(w) for w in words), "$"]
    cues = [w.lower().strip("\"',;.") for w in words]
    cues = [c if c in _CUES else c.rstrip(":") if c.rstrip(":") in _CUES else "-" for c in cues]
    return [[f"0{shapes[k + 1]}", f"-{shapes[k]}|{shapes[k + 1]}", f"+{shapes[k + 1]}|{shapes[k + 2]}", f"c{cues[k - 1] if k else '-'}|{shapes[k + 1]}", f"d{cues[k - 2] if k > 1 else '-'}|{shapes[k + 1]}"] for k in range(len(words))]


def example_table(rows: int = 500, seed: int = 3) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Made-up labelled texts: (text, [(kind, first word, end word)]), a third of them without personal data."""
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    letters = lambda n: "".join(draw.choice("abcdefghilmnoprstu") for _ in range(n))
    hexes = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n - 2)) + "a7"
    forms = [
        ("phone", lambda: draw.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"{digits(3)}.{digits(3)}.{digits(4)}"]), ("call", "phone", "tel", "mobile", "fax", "")),
        ("id", lambda: f"{digits(3)}-{digits(2)}-{digits(4)}", ("ssn", "social", "id", "")),
        ("secret", lambda: draw.choice(['"{}"', "{}"]).format(hexes(draw.choice((20, 32, 40, 64)))), ("token =", "secret =", "password =", "key =", "api key :")),
    ]
    plain = [lambda: digits(draw.randint(1, 12)), lambda: digits(16), lambda: f"{digits(2)}.{digits(2)}", lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}:{digits(2)}", lambda: f"{digits(1)},{digits(3)}", lambda: f"v{digits(1)}.{digits(1)}.{digits(1)}", lambda: hexes(40), lambda: f"{letters(4)}{digits(2)}", lambda: f"{digits(3)}-{digits(3)}"]
    table = []
    for _ in range(rows):
        words, spans = [letters(draw.randint(1, 9)) for _ in range(draw.randint(0, 4))], []
        for _ in range(draw.randint(1, 2)):
            if draw.random() < 0.6:
                kind, form, cues = draw.choice(forms)
                words += draw.choice(cues).split()
                value = (form() + draw.choice(["", "", ".", ","])).split()
                spans.append((kind, len(words), len(words) + len(value)))
                words += value
            else:
                words.append(draw.choice(plain)() + draw.choice(["", "", ".", ","]))
            words += [letters(draw.randint(1, 9)) for _ in range(draw.randint(1, 4))]
        table.append((" ".join(words), spans))
    return table


@dataclass(frozen=True)
class ShapeTagger:
    """A trained CRF. States: 0 outside, then for each learned kind its first word and its further words."""

    numbers: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def spans(self, runs: Sequence[Sequence[str]]) -> list[list[tuple[str, int, int]]]:
        """For each run of words the most likely (kind, first word, end word), by Viterbi over all runs at once."""
        sizes = np.array([len(r) for r in runs], np.int64)
        if len(runs) * sizes.max(initial=0) > CELLS_AT_ONCE and len(runs) > 1:
            # Runs of similar length together, so that one long run doesn't widen the table of all others.
            order, out, at = np.argsort(sizes, kind="stable"), [[] for _ in runs], 0
            while at < len(runs):
                size = np.searchsorted(np.arange(1, len(runs) - at + 1) * sizes[order[at:]], CELLS_AT_ONCE, "right")
                some = order[at : at + max(1, size)]
                for k, found in zip(some, self.spans([runs[k] for k in some]), strict=True):
                    out[k] = found
                at += len(some)
            return out
        if not runs:
            return []
        scores = np.zeros((len(runs), sizes.max(), len(self.moves)))
        for n, run in enumerate(runs):
            for t, names in enumerate(_features(run)):
                scores[n, t] = self.weights[[self.numbers[x] for x in names if x in self.numbers]].sum(0)
        best, back = scores[:, 0] + self.moves[0], np.zeros(scores.shape, np.int64)
        back[:, :] = np.arange(len(self.moves))
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.moves
            going = (t < sizes)[:, None]
            back[:, t] = np.where(going, paths.argmax(1), back[:, t])
            best = np.where(going, paths.max(1) + scores[:, t], best)
        state = best.argmax(1)
        states = np.zeros(back.shape[:2], np.int64)
        for t in range(scores.shape[1] - 1, -1, -1):
            states[:, t] = state
            state = back[np.arange(len(runs)), t, state]
        out = []
        for row, size in zip(states, sizes, strict=True):
            found = []
            for t in np.flatnonzero(row[:size] % 2 == 1):
                end = t + 1
                while end < size and row[end] == row[t] + 1:
                    end += 1
                found.append((LEARNED[row[t] // 2], int(t), int(end)))
            out.append(found)
        return out


def train(table: Sequence[tuple[str, Sequence[tuple[str, int, int]]]] | None = None, steps: int = 120, penalty: float = 0.002) -> ShapeTagger:
    """Maximise the labelled table's likelihood (Adam on gradients from the forward-backward algorithm)."""
    table = example_table() if table is None else table
    runs = [text.split() for text, _ in table]
    numbers: dict[str, int] = {}
    states, longest = 1 + 2 * len(LEARNED), max(map(len, runs))
    ids, truth = np.full((len(runs), longest, 5), -1), np.zeros((len(runs), longest), np.int64)
    for n, (run, (_, spans)) in enumerate(zip(runs, table, strict=True)):
        ids[n, : len(run)] = [[numbers.setdefault(x, len(numbers)) for x in names] for names in _features(run)]
        for kind, a, b in spans:
            truth[n, a:b] = 2 * LEARNED.index(kind) + 2
            truth[n, a] -= 1
    inside = ids[:, :, 0] >= 0
    # Further words follow words of their own kind only; the start is like being outside.
    banned = np.array([[b > 0 and b % 2 == 0 and a not in (b, b - 1) for b in range(states)] for a in range(states)])
    both = inside[:, 1:, None, None]
    seen_moves = np.zeros((states, states))
    np.add.at(seen_moves, (np.append(np.zeros(len(runs), int), truth[:, :-1][inside[:, 1:]]), np.append(truth[:, 0], truth[:, 1:][inside[:, 1:]])), 1)
    size = len(numbers) * states + states * states
    values, mean, spread = np.zeros(size), np.zeros(size), np.zeros(size)
    log_sum = lambda x, axis: np.log(np.exp(x - (top := x.max(axis, keepdims=True))).sum(axis)) + top.squeeze(axis)
    for step in range(1, steps + 1):
        weights = np.vstack([values[: len(numbers) * states].reshape(-1, states), np.zeros(states)])
        moves = np.where(banned, -1e4, values[len(numbers) * states :].reshape(states, states))
        scores = weights[ids].sum(2)
        ahead, behind = np.zeros(scores.shape), np.zeros(scores.shape)
        ahead[:, 0] = scores[:, 0] + moves[0]
        for t in range(1, longest):
            ahead[:, t] = np.where(inside[:, t, None], log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(inside[:, t + 1, None], log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2), 0)
        total = log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None]) * inside[:, :, None]
        pairs = np.exp(np.minimum(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None] - total[:, None, None, None], 0)) * both
        slope = np.zeros((len(numbers) + 1, states))
        gap = np.eye(states)[truth] * inside[:, :, None] - chance
        for k in range(5):
            np.add.at(slope, ids[:, :, k], gap)
        move_slope = seen_moves - pairs.sum((0, 1))
        move_slope[0] -= chance[:, 0].sum(0)
        slope = np.append(slope[:-1].ravel(), np.where(banned, 0, move_slope).ravel()) / len(runs) - penalty * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ShapeTagger(numbers, values[: len(numbers) * states].reshape(-1, states), np.where(banned, -1e4, values[len(numbers) * states :].reshape(states, states)))


_TELLING = np.zeros(256, bool)
_TELLING[[*range(0x30, 0x3A)]] = True

#: Words read on each side of a word with digits.
CONTEXT = 3

#: Long runs are read in sections of this many words, each with some words of its neighbours, as what
#: a word is depends on few around it.
SECTION, NEIGHBOURS = 256, 16

#: Words that are tagged at once, counting those that pad short runs.
CELLS_AT_ONCE = 100_000


class _Overlaps:
    """Tells whether a span overlaps one of those given."""

    def __init__(self, spans: Sequence[tuple]) -> None:
        edges = np.array(sorted((s, e) for _, s, e, _ in spans), np.int64).reshape(-1, 2)
        self.starts, self.ends = edges[:, 0].tolist(), np.maximum.accumulate(edges[:, 1]).tolist()

    def any(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def _tagged(sections: list[tuple], data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tagger: ShapeTagger) -> Iterator[tuple]:
    """(text, first word, and the bounds of its own words), words and spans of each section, a bounded number at once."""
    at = 0
    while at < len(sections):
        some, size = [], 0
        while at < len(sections) and size < CELLS_AT_ONCE:
            some.append(sections[at])
            size += some[-1][2] - some[-1][1]
            at += 1
        words = [[data[starts[w] : ends[w]].tobytes().decode() for w in range(a, b)] for _, a, b, _, _ in some]
        for (k, a, _, low, high), run, spans in zip(some, words, tagger.spans(words), strict=True):
            yield (k, a, low, high), run, spans


def _found(column: pa.Array, tagger: ShapeTagger) -> pa.Array:
    """The spans of each text, as ``personal_spans`` gives them."""
    out: list[list[dict]] = []
    for _, bounds, data in pieces(column):
        starts, ends, first = word_bounds(data, bounds, NOT_SPACE)
        telling = np.flatnonzero(np.logical_or.reduceat(_TELLING[data], starts)) if len(starts) else starts
        # Where all characters are one byte long, offsets are code points already.
        points = np.append(np.int32(0), np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)) if (data > 0x7F).any() else None
        texts = [data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        spans = [[(*s, False) for s in pattern_spans(t)] for t in texts]
        owner = np.searchsorted(first, telling, "right") - 1
        low, high = np.maximum(telling - CONTEXT, first[owner]), np.minimum(telling + CONTEXT + 1, first[owner + 1])
        cut = np.ones(len(telling), bool)
        cut[1:] = (low[1:] > high[:-1]) | (owner[1:] != owner[:-1])
        runs = [(int(k), int(a), int(b)) for k, a, b in zip(owner[cut], low[cut], high[np.append(cut[1:], True)] if len(cut) else [], strict=True)]
        sections = [(k, max(a, s - NEIGHBOURS), min(b, s + SECTION + NEIGHBOURS), s, min(b, s + SECTION)) for k, a, b in runs for s in range(a, b, SECTION)]
        known = [_Overlaps(own) for own in spans]
        for (k, a, low, high), run, tagged in _tagged(sections, data, starts, ends, tagger):
            for kind, i, j in tagged:
                if not low <= a + i < high:  # found by the section that it starts in
                    continue
                # Quotes and marks around the value don't belong to it, brackets within a phone number do.
                head, tail = run[i], run[j - 1]
                start = int(starts[a + i] - bounds[k]) + len(head.encode()) - len(head.lstrip("\"'#$%&*|,;:").encode())
                end = int(ends[a + j - 1] - bounds[k]) - len(tail.encode()) + len(tail.rstrip("\"'#$%&*|,;:.!?").encode())
                if start < end and not known[k].any(start, end):
                    spans[k].append((kind, start, end, True))
        for k, own in enumerate(spans):
            at = lambda x, k=k: int(x if points is None else points[bounds[k] + x] - points[bounds[k]])
            out.append([{"kind": kind, "start": at(a), "end": at(b), "learned": new} for kind, a, b, new in sorted(own, key=lambda s: (KINDS.index(s[0]), s[1]))])
    return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("learned", pa.bool_())])))


def _replaced(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts as ``redact`` gives them."""
    out = []
    for value, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if value and found:
            parts, at = [], 0
            for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    parts += [value[at : span["start"]], f"[{span['kind']}]"]
                at = max(at, span["end"])
            value = "".join([*parts, value[at:]])
        out.append(value)
    return pa.array(out, pa.string())


def personal_spans(text: Column, tagger: ShapeTagger) -> Column:
    """All personal data in a text column as (kind, start, end, learned), in code points, sorted by kind and start.

    The spans that patterns find stay whatever the CRF says; it adds spans that
    overlap none of them. Every learned kind holds digits, so the CRF reads the
    runs of words around those with digits. Null and empty texts have no spans; texts of
    any length are read whole, in sections.
    """

    @F.arrow_udf(SPANS)
    def found(column: pa.Array) -> pa.Array:
        return _found(column, tagger)

    return found(F.coalesce(text.cast("string"), F.lit("")))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, as in [email]; of overlapping spans the first counts."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _replaced(texts, spans)

    return replaced(text, spans)


def find_and_redact(text: Column, tagger: ShapeTagger) -> Column:
    """The text without its personal data: what ``redact`` makes of the spans that ``personal_spans`` finds.

    One worker does both, so a task needs the memory of one worker only.
    """

    @F.arrow_udf("string")
    def redacted(column: pa.Array) -> pa.Array:
        return _replaced(column, _found(column, tagger))

    return redacted(text.cast("string"))

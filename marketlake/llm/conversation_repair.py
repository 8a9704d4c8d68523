"""Repair the turn order of conversations with the cheapest edits, in one sorted stream.

Each conversation is read turn by turn. A shortest-path state (what the repaired
turns may end with, and at which cost) is carried from turn to turn and from one
Arrow batch to the next. Every turn leaves one small number behind that names the
step taken into each state; following these numbers back from the end gives the
edits. Few conversations outgrow a batch. What such a one leaves behind is spilled
to the task's own temporary files, so memory doesn't depend on a conversation's length.
"""

from __future__ import annotations

import hashlib
import pickle
from array import array
from collections.abc import Iterator
from functools import cache
from tempfile import SpooledTemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits. A turn that is cut short and stays costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: Bytes of an unfinished conversation that stay in memory.
SPILL_BYTES = 8 << 20

#: What the repaired turns end with: nothing, a system turn, a user turn, an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)

_INITIALS, _FAULTS = ("s", "u", "a"), ("blank", "duplicate", "truncated")

# Ids and turn numbers pass through Python as text, which keeps large ones with nulls among them exact.
EDITS = "conv_id string, place long, edit string, fault string, turn string, given_role string, role string, text string"
SUMMARY = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _added(state: int) -> tuple[int, str]:
    """The state after a further turn, and that turn's role: users and assistants alternate."""
    return (_ASSISTANT, "assistant") if state == _USER else (_USER, "user")


def _turns_before(state: int) -> Iterator[tuple[int, tuple]]:
    """No, one or two inserted turns; more only lead back to a state at a higher cost."""
    steps = ()
    yield state, steps
    for _ in range(2):
        state, role = _added(state)
        steps += (("I", role),)
        yield state, steps


class EditSteps:
    """All steps of the shortest-path search, worked out once each.

    A front has for every state its cost above the cheapest one and its rank in
    the alphabetical order of the edits so far, or None. Fronts are few, so a turn
    only looks up its step: (front, kind of turn) -> number.
    """

    def __init__(self) -> None:
        self.fronts: dict[tuple, int] = {}
        self.start = self._number(((0, 0), None, None, None))
        self.steps: dict[tuple[int, int], int] = {}
        self.after: list[int] = []
        self.back: list[list] = []
        self.ends: dict[int, tuple[int, tuple]] = {}

    def _number(self, front: tuple) -> int:
        return self.fronts.setdefault(front, len(self.fronts))

    def step(self, front: int, kind: int) -> int:
        """``kind``: the role's initial (s, u, a, other), plus 4 if cut short, or 8 if the turn must go."""
        number = self.steps.get((front, kind))
        if number is None:
            number = self.steps[front, kind] = len(self.back)
            best: list = [None] * 4
            for state, entry in enumerate(list(self.fronts)[front]):
                for now, steps in _turns_before(state) if entry else ():
                    cost = entry[0] + INSERT * len(steps)
                    options = [(now, "D", None, DELETE)]
                    if kind < 8:
                        more = TRUNCATED if kind >= 4 else 0
                        to, role = _added(now)
                        options.append((to, "R", role, REROLE + more))
                        if kind % 4 == 0 and now == _NOTHING:
                            options.append((_SYSTEM, "K", None, KEEP + more))
                        elif kind % 4 < 3 and _INITIALS[kind % 4] == role[0]:
                            options.append((to, "K", None, KEEP + more))
                    for to, letter, role, price in options:
                        path = (*steps, (letter, role))
                        found = (cost + price, entry[1], "".join(x for x, _ in path), state, path)
                        if best[to] is None or found[:3] < best[to][:3]:
                            best[to] = found
            low = min(x[0] for x in best if x)
            # Two insertions and a deletion make any state as good as any other, so a dearer one can't win.
            best = [x if x and x[0] <= low + 2 * INSERT + DELETE else None for x in best]
            # Edits up to the same turn end with that turn's own, so none is the start of another.
            order = sorted(x[1:3] for x in best if x)
            self.after.append(self._number(tuple((x[0] - low, order.index(x[1:3])) if x else None for x in best)))
            self.back.append([x[3:] if x else None for x in best])
        return number

    def end(self, front: int) -> tuple[int, tuple]:
        """The state before the turns inserted at the end, and those turns."""
        if front not in self.ends:
            found = []
            for state, entry in enumerate(list(self.fronts)[front]):
                for now, steps in _turns_before(state) if entry else ():
                    if now in (_NOTHING, _ASSISTANT):
                        found.append((entry[0] + INSERT * len(steps), entry[1], len(steps), state, steps))
            self.ends[front] = min(found)[3:]
        return self.ends[front]

    def walk(self, front: int, kinds: np.ndarray) -> tuple[int, array]:
        numbers = array("H")
        for kind in kinds.tolist():
            number = self.steps.get((front, kind))
            if number is None:
                number = self.step(front, kind)
            numbers.append(number)
            front = self.after[number]
        return front, numbers

    def edits(self, numbers: array, state: int) -> tuple[int, list[tuple]]:
        """The edits of consecutive turns that lead to ``state``, and the state before them."""
        out = []
        for number in reversed(numbers):
            state, path = self.back[number][state]
            out.append(path)
        return state, out[::-1]


@cache
def _steps() -> EditSteps:
    return EditSteps()


class _Edited:
    """Rows of one frame with their edits, gathered for many conversations at once."""

    def __init__(self, frame: pd.DataFrame) -> None:
        self.frame, self.rows, self.edits, self.roles, self.places = frame, [], [], [], []

    def add(self, first: int, edits: list[tuple], place: int = 0) -> int:
        for row, path in enumerate(edits, first):
            for letter, role in path:
                place += 1
                self.rows.append(row)
                self.edits.append(letter)
                self.roles.append(role)
                self.places.append(place)
        return place

    def table(self) -> pd.DataFrame:
        rows, edits = self.frame.take(self.rows).reset_index(drop=True), np.array(self.edits, object)
        new, changed = edits == "I", np.array([r is not None for r in self.roles], bool)
        out = pd.DataFrame({
            "conv_id": rows["conv_id"], "place": np.array(self.places, np.int64), "edit": edits, "fault": rows["fault"].mask(new, None), "turn": rows["turn"].mask(new),
            "given_role": rows["role"].mask(new, None), "role": rows["role"].mask(changed, pd.Series(self.roles, dtype=object)), "text": rows["text"].mask(new, ""),
        })
        return out


class _Long:
    """A conversation that goes on in the next batch: its rows and step numbers, in files beyond ``SPILL_BYTES``."""

    def __init__(self, front: int) -> None:
        self.front, self.rows, self.numbers, self.parts = front, SpooledTemporaryFile(SPILL_BYTES), SpooledTemporaryFile(SPILL_BYTES), []

    def add(self, frame: pd.DataFrame) -> None:
        self.front, numbers = _steps().walk(self.front, frame["kind"].to_numpy())
        self.parts.append((self.rows.tell(), self.numbers.tell(), len(numbers)))
        pickle.dump(frame, self.rows)
        self.numbers.write(numbers.tobytes())

    def _numbers(self, part: tuple) -> array:
        self.numbers.seek(part[1])
        return array("H", self.numbers.read(2 * part[2]))

    def close(self) -> Iterator[pd.DataFrame]:
        state, last = _steps().end(self.front)
        ends = [state]
        for part in reversed(self.parts):
            ends.append(_steps().edits(self._numbers(part), ends[-1])[0])
        place = 0
        for k, (part, end) in enumerate(zip(self.parts, reversed(ends[:-1]), strict=True)):
            self.rows.seek(part[0])
            out = _Edited(pickle.load(self.rows))
            edits = _steps().edits(self._numbers(part), end)[1]
            if k == len(self.parts) - 1:
                edits[-1] += last
            place = out.add(0, edits, place)
            yield out.table()
        self.rows.close()
        self.numbers.close()


def _bounds(frame: pd.DataFrame) -> np.ndarray:
    """Where conversations start in a sorted frame, and its end."""
    ids = frame["conv_id"]
    same = (ids == ids.shift()) | (ids.isna() & ids.shift().isna())
    starts = np.flatnonzero(~same.to_numpy(bool, na_value=False))
    return np.unique([0, *starts, len(frame)])


def _continues(before: pd.DataFrame | None, frame: pd.DataFrame) -> bool:
    if before is None:
        return False
    a, b = before["conv_id"].iloc[-1], frame["conv_id"].iloc[0]
    return (pd.isna(a) and pd.isna(b)) or bool(a == b)


def _repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    steps, open_, before = _steps(), None, None
    for frame in frames:
        if not len(frame):
            continue
        bounds = _bounds(frame)
        if open_ is not None:
            if _continues(before, frame):
                open_.add(frame.iloc[: bounds[1]])
                bounds = bounds[1:]
            if len(bounds) > 1:
                yield from open_.close()
                open_ = None
        before, kinds, out = frame.tail(1), frame["kind"].to_numpy(), _Edited(frame)
        # The last conversation may go on in the next batch.
        for a, b in zip(bounds[:-2], bounds[1:-1], strict=True):
            front, numbers = steps.walk(steps.start, kinds[a:b])
            state, last = steps.end(front)
            edits = steps.edits(numbers, state)[1]
            edits[-1] += last
            out.add(int(a), edits)
        if out.rows:
            yield out.table()
        if len(bounds) > 1:
            open_ = _Long(steps.start)
            open_.add(frame.iloc[bounds[-2] :])
    if open_ is not None:
        yield from open_.close()


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Edit each conversation into an optional system turn and then pairs of a user and an assistant turn.

    Keeping a turn is free, giving it the role of user or assistant costs 1,
    deleting it 2 and inserting an empty one 5; a turn cut short costs 5 more
    unless it is deleted. Blank turns, and those whose role and text stood earlier
    in the conversation, are always deleted. Of equally cheap edits the
    alphabetically first are taken.

    Returns one row per edit, each conversation's in order within one partition:
    ``conv_id``, ``place`` (from 1), ``edit`` (K, R, D or I), ``fault`` (blank,
    duplicate, truncated or null), ``turn``, ``given_role``, ``role`` (the repaired
    one) and ``text``. The repaired conversation is what isn't deleted.

    Turns go by number, null ones first; equal numbers by role and text. A null role
    is an unknown one, a null text is blank, and turns without a conversation id are
    one conversation. Other columns are ignored. A conversation is read by one task,
    since each edit depends on all turns before it, in memory that doesn't grow with it.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).cast("string").alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    white = "\t\n\x0b\f\r "
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    last = F.right(F.rtrim("text", F.lit(white)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("seen") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, _INITIALS)), F.left("role", F.lit(1))), F.lit(0))
    # One shuffle: rows of a conversation are together before earlier copies are looked for.
    rows = rows.repartition("conv_id").withColumn("seen", seen).withColumn("fault", fault)
    kind = F.when(initial == 0, 3).otherwise(initial - 1) + F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    rows = rows.withColumn("kind", kind.cast("int")).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen").drop("seen")
    types = dict(rows.dtypes)
    edits = rows.withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")}).mapInPandas(_repaired, EDITS)
    return edits.withColumns({c: F.col(c).cast(types[c]) for c in ("conv_id", "turn")})


def _summarised(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    costs = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}

    def opened(conv_id):
        return {"conv_id": conv_id, "turns": [None, None, 0], "counts": dict.fromkeys(_FAULTS, 0), "illegal": 0, "cost": 0, "audit": [], "role": None, "hash": hashlib.sha256(), "size": 0}

    def closed(one):
        low, high, distinct = one["turns"]
        gaps = high - low + 1 - distinct if distinct else 0
        return (one["conv_id"], gaps, *one["counts"].values(), one["illegal"], one["cost"], "".join(one["audit"]), one["hash"].hexdigest())

    names = ["conv_id", "gaps", *_FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    one, before = None, None
    for frame in frames:
        if not len(frame):
            continue
        done, bounds, ids = [], _bounds(frame), frame["conv_id"]
        columns = [frame[c].astype(object).where(frame[c].notna(), None).tolist() for c in ("edit", "fault", "turn", "given_role", "role", "text")]
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if one is None or k or not _continues(before, frame):
                if one is not None:
                    done.append(closed(one))
                one = opened(ids.iloc[a])
            for edit, fault, turn, given, role, text in zip(*(c[a:b] for c in columns), strict=True):
                one["audit"].append(edit)
                one["cost"] += costs[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                if edit != "I":
                    if fault:
                        one["counts"][fault] += 1
                    if turn is not None:
                        turn = int(turn)
                        low, high, distinct = one["turns"]
                        one["turns"] = [turn if low is None else low, turn, distinct + (turn != high)]
                    pair = (given or "")[:1]
                    one["illegal"] += one["role"] is not None and one["role"] + pair not in ("su", "ua", "au")
                    one["role"] = pair
                if edit != "D":
                    one["hash"].update(f"{chr(10) if one['size'] else ''}{role}:{text}".encode())
                    one["size"] += 1
            if len(one["audit"]) > 1024:
                one["audit"] = ["".join(one["audit"])]
        before = frame.tail(1)
        yield pd.DataFrame(done, columns=names)
    if one is not None:
        yield pd.DataFrame([closed(one)], columns=names)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair_conversations`` returns, to be called on its result as it is.

    ``gaps`` (missing turn numbers), the number of ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` (neighbours that may not follow each other before
    the repair), ``cost`` and ``audit`` (all edits), and ``repaired_sha256``, a digest of
    the repaired ``role:text`` lines. Whole-number turns only.
    """
    found = edits.withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")}).mapInPandas(_summarised, SUMMARY)
    return found.withColumn("conv_id", F.col("conv_id").cast(dict(edits.dtypes)["conv_id"]))

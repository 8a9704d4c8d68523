"""The conversation repair against an exhaustive search for the cheapest edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from marketlake.llm import conversation_repair
from marketlake.llm.conversation_repair import EditSteps, repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string, kind string"


def cheapest(rows):
    """(cost, edits, repaired turns): the best of all ways to edit the (role, text, fault) rows."""
    queue, limit = [(0, "", 0, "", ())], 2 * len(rows)  # deleting all turns costs that much

    def go(cost, audit, at, roles, *out):
        pairs = roles[1:] if roles[:1] == "s" else roles
        if cost <= limit and pairs == ("ua" * len(roles))[: len(pairs)]:
            heapq.heappush(queue, (cost, audit, at, roles, out))

    while queue:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and (not roles or roles[-1] == "a"):
            return cost, audit, out
        for role in ("user", "assistant"):
            go(cost + 5, audit + "I", at, roles + role[0], *out, f"{role}:")
        if at < len(rows):
            role, text, fault = rows[at]
            go(cost + 2, audit + "D", at + 1, roles, *out)
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                go(cost + more, audit + "K", at + 1, roles + ((role or "")[:1] or "-"), *out, f"{role}:{text}")
                for new in ("user", "assistant"):
                    go(cost + more + 1, audit + "R", at + 1, roles + new[0], *out, f"{new}:{text}")


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] or ""))
    seen, marked = set(), []
    for _, _, role, text, *_ in rows:
        body = (text or "").strip("\t\n\x0b\f\r ")
        marked.append((role, text or "", "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    cost, audit, out = cheapest(marked)
    turns = [r[1] for r in rows if r[1] is not None]
    pairs = zip(rows, rows[1:], strict=False)
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")],
        sum((a[2] or "")[:1] + (b[2] or "")[:1] not in ("su", "ua", "au") for a, b in pairs), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


def conversations(count=150, seed=5):
    draw = random.Random(seed)
    rows = []
    for conv in [*range(count), None]:
        for _ in range(draw.randint(1, 6)):
            role = draw.choice(["user", "user", "assistant", "assistant", "system", "tool", None, ""])
            rows.append((conv, draw.choice([None, *range(12)]), role, draw.choice(["A b.", "c d!", "no end", " \n", "", None, "é? \t", f"x{draw.random()}."]), "x", None))
        if draw.random() < 0.2:
            rows.append(rows[-1])
    return rows


def collected(frame):
    return {r.conv_id: tuple(r)[1:] for r in frame.collect()}


def test_repairs_match_an_exhaustive_search(spark):
    rows = conversations()
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    found = collected(summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))))
    assert found == {k: expected(v) for k, v in groups.items()}


@pytest.mark.parametrize("spill", [0, 8 << 20])
def test_conversations_may_span_batches(spark, monkeypatch, spill):
    rows = conversations(20, seed=6) + [(1000, k, ("user", "assistant", "user")[k % 3], f"text {k}.", None, None) for k in range(500)] + [(2**60 + 1, 2**60 + 3, "user", "Far.", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    whole = collected(summarise_repairs(repair_conversations(frame)))
    assert 2**60 + 1 in whole
    monkeypatch.setattr(conversation_repair, "SPILL_BYTES", spill)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert collected(summarise_repairs(repair_conversations(frame))) == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_edits_hold_the_repaired_turns(spark):
    rows = [(7, 1, "user", "Hi.", None, None), (7, 2, "user", "Cut", None, None), (7, 3, "user", "So?", None, None)]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r.place, r.edit, r.fault, r.turn, r.given_role, r.role, r.text) for r in found] == [
        (1, "K", None, 1, "user", "user", "Hi."), (2, "D", "truncated", 2, "user", "user", "Cut"), (3, "R", None, 3, "user", "assistant", "So?"),
    ]


def test_no_turns(spark):
    assert summarise_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_steps_are_few_enough_for_their_numbers():
    steps, known = EditSteps(), 0
    while known < len(steps.fronts):
        known, before = len(steps.fronts), known
        for front in range(before, known):
            for kind in range(12):
                steps.step(front, kind)
    assert len(steps.back) < 2**16

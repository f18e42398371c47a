"""Repaired conversations, against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from snaplake.llm.conversation_repair import find_edits, repair_report, repaired

NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def faults(rows: list[tuple]) -> list[str]:
    seen, found = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen
                     else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple]) -> tuple:
    """Cost, edits and result by uniform-cost search; the least audit of the cheapest comes first."""
    wrong, queue, done = faults(rows), [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit, out
        role = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", at, role[0], (*out, (role, ""))))
        if at == len(rows):
            continue
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, out))
        if wrong[at] in ("", "truncated"):
            more, old, text = 5 * (wrong[at] != ""), rows[at][1], rows[at][2]
            heapq.heappush(queue, (cost + 1 + more, audit + "R", at + 1, role[0], (*out, (role, text))))
            if (last, old[:1]) in NEXT:
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, old[0], (*out, (old, text))))


def expected(rows: list[tuple]) -> tuple:
    turns = {t for t, _, _ in rows if t is not None}
    found, initials = faults(rows), [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") or not a or not b for a, b in zip(initials, initials[1:]))
    cost, audit, out = cheapest(rows)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, found.count("blank"), found.count("duplicate"),
            found.count("truncated"), illegal, cost, audit, digest)


@pytest.mark.parametrize("block", [3, 1 << 15])
def test_equals_a_search_over_all_edits(spark, block):
    rng = random.Random(block)
    # Made-up turns; texts are few, so that they repeat, and some are null, blank or cut off.
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "usher"]
    texts = ["Yes.", "No!", "Why?", "and then", "Well. ", " ", "", None, "é.\n", "Off it goes."]
    rows = [(conv, rng.choice([None, *range(6)]) if conv and conv % 2 else turn, rng.choice(roles),
             rng.choice(texts) if rng.random() < 0.5 else f"Sentence {turn}.")
            for conv in [*range(150), None] for turn in range(rng.choice([1, 2, 5, 9, 40]))]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    keyed = frame.fillna(" ", ["role", "text"]).select("*", F.xxhash64("text").alias("a"), F.hash("text").alias("b"))
    ordered: dict = {}
    for r in sorted(keyed.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role.encode(), r.a, r.b)):
        ordered.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(frame.repartition(5), block).collect()}
    assert got == {conv: expected(rows) for conv, rows in ordered.items()}


def test_long_conversation_in_blocks(spark):
    # Made-up turns: every fifth row has the wrong role, and one row is repeated very often.
    rows = [(1, t, "user" if t % 2 == 0 or t % 5 == 0 else "assistant", f"Row {t}.") for t in range(1000)]
    frame = spark.createDataFrame(rows + [(1, 500, "system", "Again.")] * 300, "conv_id int, turn int, role string, text string")
    edits = find_edits(frame, block_rows=64)
    out = sorted((r.place, r.role) for r in repaired(frame, edits).collect())
    assert [p for p, _ in out] == list(range(len(out)))
    assert [r for _, r in out] == ["user", "assistant"] * (len(out) // 2)
    assert edits.first().duplicate == 299


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(empty).collect() == []

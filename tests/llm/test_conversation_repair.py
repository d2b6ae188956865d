"""Repairs of conversations against a search through all of them, with one part and with many."""

import hashlib
import heapq
import random

import pytest

from tickframe.llm.conversation_repair import repair_conversations, repair_report

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Cost, first of the cheapest lists of edits and repaired turns."""
    seen, heap, done = set(), [(0, "", 0, "", ())], set()
    faults = []
    for role, text in rows:
        faults.append("B" if not text.strip() else "D" if (role, text) in seen else "T" if text.strip()[-1] not in ".!?" else "")
        seen.add((role, text))
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(out)
        if i < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
        for initial in NEXT[last]:
            name = {"u": "user", "a": "assistant"}.get(initial)
            if name:
                heapq.heappush(heap, (cost + 3, audit + "I", i, initial, (*out, f"{name}:")))
            if i < len(rows) and faults[i] not in ("B", "D"):
                role, text = rows[i]
                left = cost + 3 * (faults[i] == "T")
                if role[:1] == initial:
                    heapq.heappush(heap, (left, audit + "K", i + 1, initial, (*out, f"{role}:{text}")))
                if name:
                    heapq.heappush(heap, (left + 3, audit + "R", i + 1, initial, (*out, f"{name}:{text}")))


@pytest.fixture(scope="module")
def conversations(spark):
    # made-up turns: right ones, blank, repeated and cut ones, unknown roles
    rng, rows = random.Random(4), []
    for conv in range(60):
        for turn in range(rng.choice((1, 3, 6, 25))):
            role = rng.choice(("user", "assistant", "user", "assistant", "system", "tool", "user" if conv % 3 else "assistant"))
            rows.append((conv, turn, role, rng.choice(("Yes.", "", "No", f"Turn {turn}.", f"Turn {turn}.", f"Turn {turn}")), "x"))
    rows += [(100, None, None, "No role.", "x"), (100, None, "user", None, "x"), (None, 5, "user", "Lost?", "x"), (None, 9, "assistant", "Found!", "x")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").cache()


@pytest.mark.parametrize("part_bits", [17, 2, 0])
def test_repairs_are_the_cheapest(conversations, part_bits):
    by_conv = {}
    for r in conversations.collect():
        by_conv.setdefault(r.conv_id, []).append((r.turn if r.turn is not None else -1, r.role or " ", r.text or " "))
    found = repair_report(conversations, part_bits=part_bits).collect()
    assert len(found) == len(by_conv)
    for r in found:
        cost, audit, repaired = cheapest([x[1:] for x in sorted(by_conv[r.conv_id])])
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(repaired.encode()).hexdigest())


def test_faults_gaps_and_lost_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "user", "Hi."), (1, 5, "assistant", "Well"), (1, 5, "assistant", " ")]
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    report = repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ids)
    empty = hashlib.sha256(b"").hexdigest()
    assert {tuple(r)[:-1] for r in report.collect()} == {(1, 3, 1, 1, 1, 2, 11, "KDDK"), (2, 0, 0, 0, 0, 0, 0, "")}
    assert [r.repaired_sha256 for r in report.collect() if r.conv_id == 2] == [empty]


def test_edits_carry_the_repaired_turns(spark, conversations):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hello."), (1, 1, "user", "Bye.")], "conv_id long, turn long, role string, text string")
    assert [(r.edit, r.role, r.text) for r in repair_conversations(turns).collect()] == [
        ("I", "user", ""), ("K", "assistant", "Hello."), ("K", "user", "Bye."), ("I", "assistant", "")]
    assert repair_conversations(conversations.limit(0)).count() == 0

"""Cheapest repair of the turns of conversations, by a Viterbi search that runs on all parts at once.

A repaired conversation is empty or an optional system turn followed by pairs of a user and an
assistant turn.  Keeping a turn is free, giving it another role costs 3, deleting it 4, putting in
an empty one 3, and leaving a truncated turn in 3 more.

All turns are sorted into one order and cut into parts, so a long conversation is spread over many
tasks.  Each part works backwards from the costs of finishing the conversation after it.  These are
unknown at first: the part starts from a guess.  Then fix-up passes rerun it with the costs that its
neighbours hand over, as far as they differ by more than a constant, which soon stops being so
(rank convergence).  A part is tried with every vector that came up in its conversation, so the
number of passes depends on the few different vectors and not on the number of parts.  The costs,
stitched together, then guide the search for the first of the cheapest lists of edits.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import work_dir

#: Turns in a part: two to this power.
PART_BITS = 17
DELETE, INSERT, RENAME, TRUNCATED = 4, 3, 3, 3
# Where a conversation stands: nothing yet, after a system turn, after a user turn, after an assistant turn.
_MOVES = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_NEXT = (2, 2, 3, 2)
_ROLES = {2: "user", 3: "assistant"}
#: Costs of finishing from each of these once all turns are read.
END = (0, 6, 3, 0)
GUESS = (0, 0, 0, 0)
_COSTS = "array<int>"

# A turn's kind: B blank, D duplicate, else the initial of its role (o: another), in upper case if truncated.


@functools.cache
def costs_before(kind: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing from before a turn, given those from after it."""
    cost = [DELETE + c for c in after]
    if kind not in "BD":
        extra = TRUNCATED * kind.isupper()
        for q, moves in enumerate(_MOVES):
            cost[q] = min(cost[q], RENAME + extra + after[_NEXT[q]])
            if kind.lower() in moves:
                cost[q] = min(cost[q], extra + after[moves[kind.lower()]])
    for _ in _MOVES:
        cost = [min(c, INSERT + cost[q]) for c, q in zip(cost, _NEXT)]
    return tuple(cost)


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The same costs but for a constant."""
    least = min(costs)
    return tuple(c - least for c in costs)


@functools.cache
def edits_of_turn(state: int, kind: str, after: tuple[int, ...]) -> tuple[str, int]:
    """The first of the cheapest edits at a turn, and where they lead."""
    cost, done = costs_before(kind, after), ""
    extra = TRUNCATED * kind.isupper()
    while True:
        if cost[state] == DELETE + after[state]:
            return done + "D", state
        if cost[state] == INSERT + cost[_NEXT[state]]:
            done, state = done + "I", _NEXT[state]
            continue
        to = _MOVES[state].get(kind.lower())
        if to is not None and cost[state] == extra + after[to]:
            return done + "K", to
        return done + "R", _NEXT[state]


def costs_after_turns(kinds: str, right: tuple[int, ...]) -> tuple[list[tuple[int, ...]], tuple[int, ...]]:
    """Costs after each turn of a part, and those before the part, each but for a constant."""
    after = [right]
    for kind in reversed(kinds):
        after.append(_level(costs_before(kind, after[-1])))
    return after[-2::-1], after[-1]


def trace(kinds: str, right: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """Edits at each turn of a part and where they lead."""
    edits = []
    for kind, after in zip(kinds, costs_after_turns(kinds, right)[0]):
        edit, state = edits_of_turn(state, kind, after)
        edits.append(edit)
    return edits, state


def _respond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lefts, exits = [], []
        for kinds, right in zip(batch.column("kinds").to_pylist(), batch.column("right").to_pylist()):
            lefts.append(costs_after_turns(kinds, tuple(right))[1])
            exits.append([trace(kinds, tuple(right), q)[1] for q in range(4)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("head", "place", "last", "right")] + [pa.array(x, pa.list_(pa.int32())) for x in (lefts, exits)],
            ["head", "place", "last", "right", "left", "exits"])


def _stitch(found: pd.DataFrame) -> pd.DataFrame:
    """Which costs follow each part of one conversation and where the edits before it lead."""
    answers = {(r.place, tuple(r.right)): (tuple(r.left), r.exits) for r in found.itertuples()}
    places, costs, rows, state = sorted(set(found.place)), END, [], 0
    chosen = {}
    for place in reversed(places):
        chosen[place] = costs
        costs = answers[place, costs][0]
    for place in places:
        rows.append((place, list(chosen[place]), state))
        state = int(answers[place, chosen[place]][1][state])
    return pd.DataFrame(rows, columns=["place", "right", "state"])


def _borders(parts: DataFrame, folder: str) -> DataFrame:
    """For every part of a conversation that has several: the costs after it and the state before it."""
    spark, step = parts.sparkSession, 0
    ask = parts.select("*", F.when(F.col("last"), F.array(*map(F.lit, END))).otherwise(F.array(*map(F.lit, GUESS))).alias("right"))
    while True:
        path = f"{folder}/pass={step}"
        ask.mapInArrow(_respond, f"head bigint, place bigint, last boolean, right {_COSTS}, left {_COSTS}, exits {_COSTS}").write.parquet(path)
        if spark.read.parquet(path).isEmpty():
            break
        known = spark.read.parquet(folder)
        came = known.select("head", F.col("left").alias("right")).distinct()
        ask = (parts.where("not last").join(came, "head")
               .join(known.select("place", "right"), ["place", "right"], "left_anti"))
        step += 1
    return spark.read.parquet(folder).groupBy("head").applyInPandas(_stitch, f"place bigint, right {_COSTS}, state int")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plans = []
        for kinds, right, state, last in zip(*(batch.column(c).to_pylist() for c in ("kinds", "right", "state", "last"))):
            edits, state = trace(kinds, tuple(right or END), state or 0)
            while last and state in (1, 2):
                edits[-1], state = edits[-1] + "I", _NEXT[state]
            plans.append(" ".join(edits))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("place"), batch.column("kinds"), pa.array(plans, pa.string())],
                                         ["conv_id", "place", "role", "text"])


_FAULTS = {"B": "blank", "D": "duplicate"}


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, in order, from turns that follow the plan of their part."""
    current, state, plan, kinds = (), 0, iter(()), iter(())
    for batch in batches:
        rows = []
        conv_ids = batch.column("conv_id").to_pylist()
        for conv, step, turn, role, text in zip(conv_ids, *(batch.column(c).to_pylist() for c in ("step", "turn", "role", "text"))):
            if (conv,) != current:
                current, state = (conv,), 0
            if step == 0:
                rows.append((conv, None, None, None, None, None, None))
            elif step == 1:
                plan, kinds = iter(text.split(" ")), iter(role)
            else:
                kind = next(kinds)
                for edit in next(plan):
                    if edit == "I":
                        state = _NEXT[state]
                        rows.append((conv, None, None, None, edit, _ROLES[state], ""))
                        continue
                    fault = _FAULTS.get(kind) or ("truncated" if kind.isupper() else None)
                    if edit != "D":
                        state = _MOVES[state][kind.lower()] if edit == "K" else _NEXT[state]
                    rows.append((conv, turn, role, fault, edit, _ROLES[state] if edit == "R" else role, text))
        names = ["conv_id", "turn", "old_role", "fault", "edit", "role", "text"]
        kinds_of = [batch.schema.field("conv_id").type, batch.schema.field("turn").type, *[pa.string()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 7, kinds_of)], names)


def _edits(conversations: DataFrame, ids: DataFrame | None, part_bits: int) -> DataFrame:
    spark = conversations.sparkSession
    folder = work_dir(spark, "conversation-repair")
    turn = dict(conversations.dtypes)["turn"]
    blank, end = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("row")]
    rows = conversations.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")),
                                F.monotonically_increasing_id().alias("row"))
    # Ids that rise with the order also tell where each turn stands.
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place"),
             F.rlike("text", F.lit(blank)).alias("filled"), F.rlike("text", F.lit(end)).alias("ended"),
             F.md5(F.concat(F.length("role"), F.lit(" "), "role", "text")).alias("content"))
     .write.parquet(f"{folder}/turns"))
    turns = spark.read.parquet(f"{folder}/turns")
    firsts = turns.where("filled").groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = (F.when(~F.col("filled"), "B").when(F.col("new").isNull(), "D").when(F.col("ended"), initial).otherwise(F.upper(initial)))
    # A part has a bounded number of turns, so it can be gathered.
    gathered = F.array_sort(F.collect_list(F.struct("place", kind.alias("kind"))))
    parts = (turns.select("conv_id", "place", "role", "filled", "ended").join(firsts, "place", "left")
             .groupBy("conv_id", F.shiftright("place", part_bits).alias("part")).agg(gathered.alias("kinds"))
             .select("conv_id", F.col("kinds")[0]["place"].alias("place"), F.array_join("kinds.kind", "").alias("kinds")))
    same = Window.partitionBy("conv_id")
    parts.select("*", F.min("place").over(same).alias("head"), F.lead("place").over(same.orderBy("place")).isNull().alias("last")) \
        .write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    several = parts.where("not last or place <> head").select("head", "place", "last", "kinds")
    plans = parts.join(_borders(several, f"{folder}/borders"), "place", "left").mapInArrow(
        _plan, f"conv_id {dict(parts.dtypes)['conv_id']}, place bigint, role string, text string")
    nothing = F.lit(None).cast(turn).alias("turn")
    stream = turns.select("conv_id", "place", F.lit(2).alias("step"), "turn", "role", "text").unionByName(
        plans.select("conv_id", "place", F.lit(1).alias("step"), nothing, "role", "text"))
    if ids is not None:
        none = F.lit(None).cast("string")
        stream = stream.unionByName(ids.select(
            "conv_id", F.lit(-1).cast("long").alias("place"), F.lit(0).alias("step"), nothing, none.alias("role"), none.alias("text")).distinct())
    return stream.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(
        _edited, f"conv_id {dict(turns.dtypes)['conv_id']}, turn {turn}, old_role string, fault string, edit string, role string, text string")


def repair_conversations(conversations: DataFrame, part_bits: int = PART_BITS) -> DataFrame:
    """Every edit of the cheapest repair of each conversation, in order within a conversation's rows.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, a null role or text counting as one
    space; other columns are left out.  Turns are taken by ``turn``, nulls first, then role and text.  Blank turns
    and those whose role and text came before are always deleted.  ``edit`` is K (kept), R (other role), D
    (deleted) or I (put in); ``role`` and ``text`` are the repaired ones, ``old_role`` and ``fault`` tell what was found.
    Among equally cheap repairs the one whose edits come first in the alphabet is taken.
    """
    return _edits(conversations, None, part_bits)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    prices = {"D": DELETE, "I": INSERT, "R": RENAME, "K": 0}
    current, counts, turns, initial, audit, digest, kept = None, {}, [], None, [], None, 0

    def row() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return (*current, gaps, *(counts[c] for c in names[2:7]), "".join(audit), digest.hexdigest())

    for batch in batches:
        done = []
        for conv, turn, old_role, fault, edit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if (conv,) != current:
                if current:
                    done.append(row())
                current, counts, turns, initial, audit, digest, kept = (conv,), dict.fromkeys(names[2:7], 0), [], None, [], hashlib.sha256(), 0
            if edit is None:
                continue
            audit.append(edit)
            counts["cost"] += prices[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
            if edit != "D":
                digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                kept += 1
            if edit == "I":
                continue
            if fault:
                counts[fault] += 1
            counts["illegal"] += initial is not None and initial + old_role[:1] not in ("su", "ua", "au")
            initial = old_role[:1]
            if turn is not None:
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
            zip(*done) if done else [()] * 9, [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()])], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
            row(), [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()])], names)


def repair_report(conversations: DataFrame, ids: DataFrame | None = None, part_bits: int = PART_BITS) -> DataFrame:
    """Per conversation: its faults, what its repair costs, all edits and a digest of the repaired turns.

    ``ids`` may name conversations that are reported even if they have no turns left.  A turn counts under its first
    fault: blank, duplicate or truncated.  ``gaps`` counts the missing turn numbers, ``illegal`` the neighbouring
    roles that may not follow each other.  The digest needs the turns of a conversation one after another, so they
    pass through one task, but are never held together.
    """
    conv = dict(conversations.dtypes)["conv_id"]
    return _edits(conversations, ids, part_bits).mapInArrow(
        _reports, f"conv_id {conv}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                  "cost bigint, audit string, repaired_sha256 string")

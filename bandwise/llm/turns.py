"""Repair the order of speakers in conversations at the least cost.

A sound conversation is an optional system turn, then pairs of a user turn and
an assistant turn. Turns may be kept, given to the other speaker, deleted, or
inserted; :data:`COSTS` says what each edit costs. The cheapest edits come from
dynamic programming over four states (:data:`NEXT`), from the last turn back to
the first.

A conversation may hold any share of all turns, so it is cut into stretches that
are worked on side by side:

1. To know its own costs, a stretch needs those of the stretch after it. At first
   each one guesses that it is the last.
2. Fix-up passes follow the costs from stretch to stretch and run the stretches
   again from costs that no run has begun with. A run stops where its costs
   differ from those of an earlier run only by a constant, as the same edits are
   best from there on. Costs that differ by a constant count as equal, and few
   different ones exist, so the passes do not grow with the conversation.
3. With all costs in place, the edits are traced from the first turn on. Of
   equally cheap edits the alphabetically first are taken.

Blank and repeated turns have to go whatever the rest looks like, so they take
no part in this.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwise.llm.tables import column_names, saved

#: Delete, insert, keep, and give to the other speaker.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
#: What a turn that breaks off costs when it stays.
TRUNCATED = 3
#: State after each speaker's turn: 0 nothing yet, 1 system, 2 user, 3 assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SPEAKERS = {2: "user", 3: "assistant"}
#: Costs from each state when no turn is left: what has to be inserted.
END = (0, 6, 3, 0)
#: Turns of a stretch, as a power of two.
STRETCH_BITS = 12
#: Place of what is inserted after the last turn.
AFTER_ALL = 1 << 62
SOUND = {"su", "ua", "au"}


def _answer(state: int) -> int:
    """State after the only user or assistant turn that may follow."""
    return 3 if state == 2 else 2


def _options(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn but insertions, with their costs and the state after them.

    A turn is the initial of its speaker, in upper case if the text breaks off.
    """
    stay = TRUNCATED * turn.isupper()
    yield "D", COSTS["D"], state
    if kept := NEXT[state].get(turn.lower()):
        yield "K", COSTS["K"] + stay, kept
    yield "R", COSTS["R"] + stay, _answer(state)


@lru_cache(maxsize=4096)
def costs_before(after: tuple[int, ...], turn: str) -> tuple[int, ...]:
    """Costs from each state before a turn, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in _options(turn, state)) for state in range(len(NEXT))]
    for _ in range(2):  # a third insertion would only repeat the first
        costs = [min(cost, COSTS["I"] + costs[_answer(state)]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=4096)
def levelled(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The costs less their minimum: equal for costs that differ by a constant."""
    return tuple(cost - min(costs) for cost in costs)


def run_back(turns: str, end: tuple[int, ...], runs: dict[tuple, tuple]) -> tuple[int, ...]:
    """Levelled costs before a stretch, given those after it; ``runs`` holds earlier outcomes."""
    now, others = end, {start: start for start in runs}
    for turn in reversed(turns):
        if same := [start for start, costs in others.items() if costs == now]:
            return runs[same[0]]
        now = levelled(costs_before(now, turn))
        others = {start: levelled(costs_before(costs, turn)) for start, costs in others.items()}
    return now


@lru_cache(maxsize=4096)
def cheapest_edits(after: tuple[int, ...], turn: str, state: int) -> tuple[str, int]:
    """The first of the cheapest edits up to and including a turn, and the state after them."""
    costs, edits = costs_before(after, turn), ""
    while True:
        fitting = {edit: to for edit, cost, to in _options(turn, state) if cost + after[to] == costs[state]}
        if costs[state] == COSTS["I"] + costs[_answer(state)]:
            fitting["I"] = _answer(state)
        edit = min(fitting)
        edits, state = edits + edit, fitting[edit]
        if edit != "I":
            return edits, state


def trace(turns: str, end: tuple[int, ...], state: int) -> tuple[list[tuple[str, int]], int]:
    """Edits of each turn of a stretch with the state before them, and the state after all."""
    after = [end]
    for turn in reversed(turns[1:]):
        after.append(levelled(costs_before(after[-1], turn)))
    edits = []
    for turn, costs in zip(turns, reversed(after), strict=True):
        done, following = cheapest_edits(costs, turn, state)
        edits.append((done, state))
        state = following
    return edits, state


def _run_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = []
        for row in batch.select(["turns", "runs", "untried"]).to_pylist():
            runs = {tuple(run["after"]): tuple(run["before"]) for run in row["runs"]}
            for end in map(tuple, row["untried"]):
                if end not in runs:
                    runs[end] = run_back(row["turns"], end, runs)
            column.append([{"after": a, "before": b} for a, b in runs.items()])
        runs = pa.array(column, pa.list_(pa.struct({"after": pa.list_(pa.int32()), "before": pa.list_(pa.int32())})))
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["stretch"], batch["turns"], runs],
                                         ["conv_id", "stretch", "turns", "runs"])


def _hand_over(stretches: pa.Table) -> pa.Table:
    """Costs after each stretch of a conversation; ``untried`` lists those that some stretch has no run for."""
    stretches = stretches.sort_by([("stretch", "descending")])
    end, ends, untried = END, [], set()
    for row in stretches["runs"].to_pylist():
        runs = {tuple(run["after"]): tuple(run["before"]) for run in row}
        ends.append(end)
        if end not in runs:
            untried.add(end)
        end = runs.get(end, runs[END])
    vector = pa.list_(pa.int32())
    return pa.table({"conv_id": stretches["conv_id"], "stretch": stretches["stretch"], "after": pa.array(ends, vector),
                     "untried": pa.array([sorted(untried)] * len(ends), pa.list_(vector))})


def _ways_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ways = [[trace(row["turns"], tuple(row["after"]), state)[1] for state in range(len(NEXT))]
                for row in batch.select(["turns", "after"]).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["stretch"], batch["after"], pa.array(ways, pa.list_(pa.int32()))],
            ["conv_id", "stretch", "after", "ways"])


def _enter(stretches: pa.Table) -> pa.Table:
    """State in which the edits of a conversation reach each of its stretches."""
    stretches = stretches.sort_by("stretch")
    states = [0]
    for ways in stretches["ways"].to_pylist():
        states.append(ways[states[-1]])
    return pa.table({"conv_id": stretches["conv_id"], "stretch": stretches["stretch"], "after": stretches["after"],
                     "state": pa.array(states[:-1], pa.int32())})


def _edit_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        origin, places, steps, edits, speakers = [], [], [], [], []
        for i, row in enumerate(batch.select(["turns", "places", "after", "state", "last"]).to_pylist()):
            done, state = trace(row["turns"], tuple(row["after"]), row["state"])
            if row["last"]:
                done.append(("I" * (END[state] // COSTS["I"]), state))
            for place, (some, state) in zip([*row["places"], AFTER_ALL], done, strict=False):
                for step, edit in enumerate(some):
                    state = _answer(state)
                    origin.append(i)
                    places.append(place)
                    steps.append(step)
                    edits.append(edit)
                    speakers.append(SPEAKERS[state] if edit in "IR" else None)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"].take(pa.array(origin, pa.int64())), pa.array(places, pa.int64()),
             pa.array(steps, pa.int32()), pa.array(edits, pa.string()), pa.array(speakers, pa.string())],
            ["conv_id", "place", "step", "edit", "speaker"])


def _cheapest(stretches: DataFrame, conv: str) -> DataFrame:
    """Edits of all turns in ``stretches``: ``(conv_id, place, step, edit, speaker)``."""
    vector, key = "array<int>", f"conv_id {conv}, stretch long"
    several = stretches.where("not (first and last)").select("conv_id", "stretch", "turns")
    no_runs = F.array().cast(f"array<struct<after:{vector},before:{vector}>>")
    todo = several.withColumn("runs", no_runs).withColumn("untried", F.array(F.lit(list(END))))
    while True:
        runs = saved(todo.mapInArrow(_run_stretches,
                                     f"{key}, turns string, runs array<struct<after:{vector},before:{vector}>>"))
        handed = saved(runs.drop("turns").groupBy("conv_id").applyInArrow(
            _hand_over, f"{key}, after {vector}, untried array<{vector}>"))
        if handed.where("size(untried) > 0").isEmpty():
            break
        todo = runs.join(handed.drop("after"), ["conv_id", "stretch"])
    entered = runs.drop("runs").join(handed.drop("untried"), ["conv_id", "stretch"]) \
        .mapInArrow(_ways_through, f"{key}, after {vector}, ways {vector}") \
        .groupBy("conv_id").applyInArrow(_enter, f"{key}, after {vector}, state int")
    known = stretches.join(saved(entered), ["conv_id", "stretch"], "left") \
        .withColumn("after", F.coalesce("after", F.lit(list(END)))).withColumn("state", F.coalesce("state", F.lit(0)))
    return known.mapInArrow(_edit_stretches, f"conv_id {conv}, place long, step int, edit string, speaker string")


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns without their texts, by ``place``, with their first fault."""
    has_text = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ends_well = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    distinct = turns.groupBy("conv_id", "turn", "role", "key").agg(
        F.count("*").alias("copies"), F.any_value(has_text).alias("has_text"), F.any_value(ends_well).alias("ends_well"))
    distinct = saved(distinct)
    earliest = distinct.groupBy("conv_id", "role", "key").agg(F.min(F.struct("turn")).alias("earliest"))
    copy = F.explode(F.sequence(F.lit(1), F.col("copies")))
    fault = F.when(~F.col("has_text"), "blank") \
        .when((F.col("copy") > 1) | ~F.col("turn").eqNullSafe(F.col("earliest.turn")), "duplicate") \
        .when(~F.col("ends_well"), "truncated")
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("key"), F.col("copy")]
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(distinct.join(earliest, ["conv_id", "role", "key"]).withColumn("copy", copy)
                 .select("conv_id", "turn", "role", "key", "copy", fault.alias("fault"))
                 .repartitionByRange(partitions, *order).sortWithinPartitions(*order)) \
        .withColumn("place", F.monotonically_increasing_id())


def _stretches(ordered: DataFrame) -> DataFrame:
    """Turns that may stay, as one letter each, in stretches of successive places."""
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isNull(), letter).otherwise(F.upper(letter))
    staying = ordered.where("coalesce(fault, '') not in ('blank', 'duplicate')") \
        .withColumn("stretch", F.shiftright("place", STRETCH_BITS))
    grouped = staying.groupBy("conv_id", "stretch").agg(
        F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))).alias("all"))
    ends = staying.groupBy("conv_id").agg(F.min("stretch").alias("begin"), F.max("stretch").alias("end"))
    return saved(grouped.join(ends, "conv_id").select(
        "conv_id", "stretch", F.array_join("all.letter", "").alias("turns"), F.col("all.place").alias("places"),
        (F.col("stretch") == F.col("begin")).alias("first"), (F.col("stretch") == F.col("end")).alias("last")))


def repair_conversations(conversations: DataFrame, *, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The edits that give every conversation a sound order of speakers at the least cost.

    Returns one row per edit, in the order of ``place`` and ``step`` within
    ``conv_id``: ``edit`` (a letter of :data:`COSTS`), ``turn``, ``fault`` and
    ``was`` (number, first fault and role of the original turn, null for an
    insertion), ``role`` and ``text`` (null for a deletion).

    Turns are taken by number, nulls first, and those with the same number by
    role and text. Faults are ``blank`` (no text), ``duplicate`` (role and text
    occurred before in the conversation) and ``truncated`` (the text does not
    end with a full stop, question mark or exclamation mark). Null roles and
    texts count as empty, and rows without a conversation id are left out.
    """
    named = column_names(conversations, {"conv_id": id_column, "turn": turn_column, "role": role_column,
                                         "text": text_column}).where("conv_id is not null")
    turns = named.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))}) \
        .withColumn("key", F.md5("text"))
    ordered = _ordered_turns(turns)
    edits = saved(_cheapest(_stretches(ordered), named.schema["conv_id"].dataType.simpleString()))
    texts = turns.groupBy("conv_id", "role", "key").agg(F.min("text").alias("text"))
    original = ordered.withColumnRenamed("role", "was").drop("copy")
    going = original.where("fault in ('blank', 'duplicate')").withColumns({"step": F.lit(0), "edit": F.lit("D")})
    edited = original.join(edits.where("edit <> 'I'"), ["conv_id", "place"])
    staying = edited.where("edit <> 'D'").join(texts.withColumnRenamed("role", "was"), ["conv_id", "was", "key"]) \
        .withColumn("role", F.coalesce("speaker", "was"))
    inserted = edits.where("edit = 'I'").select("conv_id", "place", "step", "edit", F.col("speaker").alias("role"),
                                                F.lit("").alias("text"))
    rows = staying.unionByName(edited.where("edit = 'D'"), True).unionByName(going, True).unionByName(inserted, True)
    return rows.select("conv_id", "place", "step", "edit", "turn", "fault", "was", "role", "text")


class _Report:
    """What is known of a conversation after some of its edits."""

    def __init__(self, conv_id):
        self.conv_id, self.faults = conv_id, {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.low, self.high, self.before = 0, None, None, None
        self.illegal, self.cost, self.audit, self.text = 0, 0, [], None

    def add(self, edit: str, turn: int | None, fault: str | None, was: str | None, role: str | None,
            text: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            self.illegal += self.before is not None and self.before + was[:1] not in SOUND
            self.before = was[:1]
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.high:
                self.turns, self.high = self.turns + 1, turn
                self.low = turn if self.low is None else self.low
        if edit != "D":
            line = f"{role}:{text}".encode()
            if self.text is None:
                self.text = hashlib.sha256(line)
            else:
                self.text.update(b"\n" + line)

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                (self.text or hashlib.sha256()).hexdigest())


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *[field.split()[0] for field in REPORT.split(", ")]]
    now, kind = None, None
    for batch in batches:
        done, kind = [], batch["conv_id"].type
        for conv_id, *edit in zip(*[batch[name].to_pylist() for name in
                                    ("conv_id", "edit", "turn", "fault", "was", "role", "text")], strict=True):
            if now is None or now.conv_id != conv_id:
                if now:
                    done.append(now.row())
                now = _Report(conv_id)
            now.add(*edit)
        yield _report_batch(done, kind, names)
    if now:
        yield _report_batch([now.row()], kind, names)


def _report_batch(rows: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation from the edits of :func:`repair_conversations`.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault; ``illegal`` successive turns whose
    speakers may not follow each other. ``cost`` is that of all edits and
    ``audit`` lists their letters. ``repaired_sha256`` is the hash of the repaired
    conversation, a line ``role:text`` for each turn.

    A task reads the edits of a conversation one after the other, as the hash demands,
    and keeps only their letters.
    """
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(
        "conv_id", "edit", "turn", "fault", "was", "role", "text").mapInArrow(
        _report, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, {REPORT}")

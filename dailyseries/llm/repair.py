"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

The cheapest edits that leave an optional system turn and then pairs of a user and an
assistant turn are found by dynamic programming over four states. A long conversation is
cut into chunks that are solved side by side: each starts from a guess of the costs
behind it, and is run again with those its neighbour found until the two differ by a
constant only, which is soon the case. The costs then guide a trace that picks, of all
cheapest repairs, the one whose edits come first in ASCII order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.llm.common import discard, written

CHUNK = 4096  # turns of a chunk
BLANKS = " \t\n\x0b\x0c\r"

# States: nothing yet, and after a system, user or assistant turn.
STATES = range(4)
ROLES = (None, "system", "user", "assistant")
ADDED = (2, 2, 3, 2)  # state after a turn whose role the repair chooses
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "-": (None,) * 4}
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs
FAR = 1 << 30

Costs = tuple[int, ...]


def with_inserts(costs: list[int]) -> Costs:
    """Costs from each state if turns may first be inserted."""
    for _ in STATES:
        costs = [min(costs[s], INSERT + costs[ADDED[s]]) for s in STATES]
    return tuple(costs)


END = with_inserts([0, FAR, FAR, 0])  # a conversation may end empty or after an assistant turn
GUESS = (0, 0, 0, 0)


def edits(turn: str) -> list[tuple[str, int, tuple]]:
    """(letter, cost, next states) of what can be done with a turn, in ASCII order.

    A turn is written as its role's initial and a mark: "x" must be deleted, "~" is cut off.
    """
    found = [("D", DELETE, tuple(STATES))]
    if turn[1] != "x":
        extra = TRUNCATED if turn[1] == "~" else 0
        found += [("K", extra, KEPT[turn[0]]), ("R", RELABEL + extra, ADDED)]
    return found


@cache
def before(after: Costs, turn: str) -> Costs:
    """Cheapest cost from each state before a turn, given those after it."""
    return with_inserts(
        [min(cost + after[to[s]] for _, cost, to in edits(turn) if to[s] is not None) for s in STATES]
    )


@cache
def relative(costs: Costs) -> Costs:
    """Costs less their minimum: equal for vectors that differ by a constant."""
    return tuple(c - min(costs) for c in costs)


@cache
def through(state: int, after: Costs, turn: str) -> tuple[str, int]:
    """First of the cheapest edits, in ASCII order, from a state through a turn."""
    left, letters = before(after, turn), ""
    while True:
        options = edits(turn)
        options.insert(1, ("I", INSERT, ADDED))
        for letter, cost, to in options:
            onward = left if letter == "I" else after
            if to[state] is not None and cost + onward[to[state]] == left[state]:
                letters, state = letters + letter, to[state]
                break
        if letter != "I":
            return letters, state


def split(turns: str) -> list[str]:
    return [turns[i : i + 2] for i in range(0, len(turns), 2)]


def begin(turns: list[str], end: Costs, old_end: Costs | None = None, old_begin: Costs | None = None) -> Costs:
    """Relative costs before the first turn, given those after the last.

    With an earlier run's costs, stops as soon as both runs agree and takes its result.
    """
    for turn in reversed(turns):
        if end == old_end:
            return old_begin
        end = relative(before(end, turn))
        old_end = old_end and relative(before(old_end, turn))
    return end


def trace(turns: list[str], end: Costs, state: int) -> Iterator[tuple[str, int]]:
    """(edits, state after them) of each turn: inserts first, the turn's own edit last."""
    costs = [end]
    for turn in reversed(turns[1:]):
        costs.append(relative(before(costs[-1], turn)))
    for turn, after in zip(turns, reversed(costs)):
        letters, state = through(state, after, turn)
        yield letters, state


def in_order(turns: DataFrame) -> DataFrame:
    """The turns with ``place``, a number that follows the order of each conversation.

    Order is by turn, null first, then role and text. One large conversation spreads over
    several sorted ranges.
    """
    digest = F.md5(F.coalesce("text", F.lit("")))
    turns = turns.select("conv_id", F.col("turn").cast("long"), "role", "text", digest.alias("digest"))
    order = ["conv_id", "turn", "role", "digest", "landed"]
    turns = turns.withColumn("landed", F.monotonically_increasing_id()).repartitionByRange(*order)
    turns = turns.sortWithinPartitions(*order).drop("landed")
    return written(turns.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def faults(placed: DataFrame) -> DataFrame:
    """(conv_id, place, initial, fault): the first fault of each turn, or null.

    Copies are told by the place of the first turn with their role and text, joined back
    on the place itself, so that a text repeated everywhere does not meet in one task.
    """
    firsts = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    seen = placed.join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return seen.select("conv_id", "place", F.left(F.coalesce("role", F.lit("")), F.lit(1)).alias("initial"), fault.alias("fault"))


def chunks(judged: DataFrame, size: int) -> DataFrame:
    """(conv_id, first, next, several, turns): places of this chunk and the next one, and its turns' marks."""
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    mark = F.when(F.col("fault") == "truncated", "~").when(F.col("fault").isNotNull(), "x").otherwise(".")
    turn = F.struct("place", F.concat(initial, mark).alias("mark"))
    found = judged.groupBy("conv_id", F.floor(F.col("place") / size).alias("part")).agg(
        F.min("place").alias("first"), F.array_sort(F.collect_list(turn)).alias("turns")
    )
    along = Window.partitionBy("conv_id").orderBy("first")
    return found.select(
        "conv_id", "first", F.lead("first").over(along).alias("next"),
        (F.count("*").over(Window.partitionBy("conv_id")) > 1).alias("several"), F.array_join("turns.mark", "").alias("turns"),
    )


def vector(values) -> Costs:
    return tuple(int(v) for v in values)


def solved(parts: DataFrame) -> DataFrame:
    """(first, end): relative costs behind each chunk of the long conversations."""
    schema = "first long, next long, turns string, end array<int>, begin array<int>, changed boolean"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                turns, old = split(row.turns), None if row.end is None else vector(row.end)
                if old is None:
                    end = END if pd.isna(row.next) else GUESS
                    start = begin(turns, end)
                else:
                    end = old if row.found is None else vector(row.found)
                    start = begin(turns, end, old, vector(row.begin))
                out.append((row.first, row.next, row.turns, end, start, end != old))
            frame = pd.DataFrame(out, columns=["first", "next", "turns", "end", "begin", "changed"])
            yield frame.astype({"next": "Int64"})

    unknown = F.lit(None).cast("array<int>")
    state = parts.select("first", "next", "turns", unknown.alias("end"), unknown.alias("begin"), unknown.alias("found"))
    state = written(state.mapInPandas(run, schema), "chunk-costs")
    while not state.where("changed and next is not null").isEmpty():
        behind = state.select(F.col("first").alias("next"), F.col("begin").alias("found"))
        again = state.drop("changed").join(behind, "next", "left").select("first", "next", "turns", "end", "begin", "found")
        old, state = state, written(again.mapInPandas(run, schema), "chunk-costs")
        discard(old)
    return state.select("first", "end")


def entered(parts: DataFrame) -> DataFrame:
    """(first, state): the state in which the trace enters each chunk of the long conversations.

    Every chunk is traced from all four states; only those four results are chained.
    """

    def exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = []
            for row in batch.itertuples(index=False):
                turns = split(row.turns)
                ends.append([[*trace(turns, vector(row.end), s)][-1][1] for s in STATES])
            yield batch[["conv_id", "first"]].assign(exits=ends)

    def chain(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first")
        states = [0]
        for ends in group["exits"].iloc[:-1]:
            states.append(int(ends[states[-1]]))
        return pd.DataFrame({"first": group["first"], "state": states})

    kind = parts.schema["conv_id"].dataType.simpleString()
    found = parts.select("conv_id", "first", "turns", "end").mapInPandas(exits, f"conv_id {kind}, first long, exits array<int>")
    return found.groupBy("conv_id").applyInPandas(chain, "first long, state int")


def chosen_edits(parts: DataFrame) -> DataFrame:
    """(place, step, edit, new_role): what is done at each turn; inserts stand around step 0."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                state, place = int(row.state), row.first
                for place, (letters, after) in enumerate(trace(split(row.turns), vector(row.end), state), row.first):
                    for step, letter in enumerate(letters, 1 - len(letters)):
                        state = ADDED[state] if letter == "I" else after
                        out.append((place, step, letter, ROLES[state] if letter in "IR" else None))
                if pd.isna(row.next):
                    step = 1
                    while END[state]:
                        state = ADDED[state]
                        out.append((place, step, "I", ROLES[state]))
                        step += 1
            yield pd.DataFrame(out, columns=["place", "step", "edit", "new_role"])

    return parts.select("first", "next", "turns", "end", "state").mapInPandas(run, "place long, step int, edit string, new_role string")


def repair(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Edited turns of (conv_id, turn, role, text), deleted ones included.

    Returns conv_id, place and step (their order), edit (Keep, Rerole, Delete or Insert, by
    initial), turn, role and text after the edit, old_role (null for an inserted turn) and
    fault: blank, duplicate (role and text seen earlier) or truncated (no full stop,
    exclamation or question mark at the end). Null texts are blank; a null role fits no
    place; a null conv_id is a conversation like any other. Other columns are ignored.
    """
    placed = in_order(turns)
    judged = written(faults(placed), "turn-faults")
    parts = written(chunks(judged, chunk), "chunks")
    known = F.array(*map(F.lit, END))
    short = parts.where("not several").select("first", "next", "turns", known.alias("end"), F.lit(0).alias("state"))
    long = parts.where("several")
    if not long.isEmpty():
        long = written(long.join(solved(long), "first"), "solved-chunks")
        short = short.unionByName(long.join(entered(long), "first").select(*short.columns))
    own = F.col("step") == 0
    found = chosen_edits(short).join(placed, "place").join(judged.select("place", "fault"), "place")
    return found.select(
        "conv_id", "place", "step", "edit", F.when(own, F.col("turn")).alias("turn"),
        F.coalesce("new_role", "role").alias("role"), F.when(own, F.coalesce("text", F.lit(""))).otherwise("").alias("text"),
        F.when(own, F.coalesce("role", F.lit(""))).alias("old_role"), F.when(own, F.col("fault")).alias("fault"),
    )


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
PRICES = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}


class Report:
    """Figures of one conversation, gathered while its edited turns pass by in order."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(COUNTS, 0)
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.empty = True
        self.last_turn = self.last_initial = None

    def add(self, edit: str, turn: int | None, role: str, text: str, old_role: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.counts["cost"] += PRICES[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "replace"))
            self.empty = False
        if old_role is None:
            return
        if fault:
            self.counts[fault] += 1
        if self.last_initial is not None and self.last_initial + old_role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        if turn is not None and self.last_turn is not None:
            self.counts["gaps"] += max(0, turn - self.last_turn - 1)
        self.last_initial, self.last_turn = old_role[:1], turn

    def row(self) -> tuple:
        return (*self.counts.values(), "".join(self.audit), self.text.hexdigest())


def reports(edited: DataFrame) -> DataFrame:
    """One row per conversation: its gaps, faults, illegal role pairs, and what the repair did.

    A digest of a whole conversation has to be made in order, so each one passes through
    one task, turn by turn; only its figures are held.
    """
    kind = edited.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
    schema = f"conv_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, report = None, None
        for batch in batches:
            done = []
            for row in zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in batch.columns)):
                if report is None or row[0] != key:
                    if report:
                        done.append((key, *report.row()))
                    key, report = row[0], Report()
                report.add(*row[1:])
            yield pd.DataFrame(done, columns=columns)
        if report:
            yield pd.DataFrame([(key, *report.row())], columns=columns)

    order = ["conv_id", "place", "step"]
    dealt = edited.repartition("conv_id").sortWithinPartitions(*order)
    return dealt.select("conv_id", "edit", "turn", "role", "text", "old_role", "fault").mapInPandas(run, schema)

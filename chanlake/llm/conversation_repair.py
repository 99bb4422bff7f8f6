"""Repair conversations so that user and assistant take turns.

A repaired conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn. Roles count by their first letter.
Edits and their costs: K keeps a turn (0), R gives it the role that is due,
user or assistant (1), D deletes it (2), I inserts an empty turn of the role
that is due (5). Blank and repeated turns must go; a turn that ends without
``.``, ``!`` or ``?`` adds 5 if it stays. Of the cheapest repairs, the one
whose edits come first in ASCII order is taken.

The cheapest cost from each place to the end is known only from the end, so
every conversation passes a task twice: backwards without texts, which leaves
the costs at checkpoints, and forwards with texts, where the costs between two
checkpoints are computed again before the edits of that block are chosen.
Both passes come sorted from the shuffle, and memory grows with the square
root of a conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chanlake.llm.common import with_python

SPACES = " \t\n\x0b\x0c\r"
FINE, BLANK, REPEATED, CUT_OFF = range(4)
REROLE, DELETE, INSERT, CUT_OFF_STAYS = 1, 2, 5, 5

# What stands before a place: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEPS = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
IN_ORDER = {("s", "u"), ("u", "a"), ("a", "u")}

FIRST_GAP = 64  # turns between checkpoints, doubled as a conversation grows
ROWS_AT_ONCE, CHARS_AT_ONCE = 256, 4_000_000

Costs = tuple[float, ...]


def with_inserts(costs: list[float]) -> Costs:
    """Costs when up to two turns may be inserted first; more never pay."""
    once = [min(c, INSERT + costs[DUE[s]]) for s, c in enumerate(costs)]
    return tuple(min(c, INSERT + once[DUE[s]]) for s, c in enumerate(once))


AT_END = with_inserts([0, float("inf"), float("inf"), 0])


def options(initial: str, fault: int, state: int) -> Iterator[tuple[str, float, int]]:
    """Edits of a turn in ASCII order: letter, cost, and the state after it."""
    yield "D", DELETE, state
    if fault not in (BLANK, REPEATED):
        extra = CUT_OFF_STAYS if fault == CUT_OFF else 0
        if (initial, state) in KEEPS:
            yield "K", extra, KEEPS[initial, state]
        yield "R", REROLE + extra, DUE[state]


def costs_before(initial: str, fault: int, after: Costs) -> Costs:
    """Cheapest cost to the end from before a turn, by state, given that after it."""
    return with_inserts([min(cost + after[to] for _, cost, to in options(initial, fault, s)) for s in range(4)])


@dataclass
class Plan:
    """What the backward pass learns about a conversation."""

    turns: int = 0
    faults: list[int] = field(default_factory=lambda: [0, 0, 0, 0])
    illegal: int = 0
    gaps: int = 0
    costs: Costs = AT_END
    gap: int = FIRST_GAP
    checkpoints: list[Costs] = field(default_factory=lambda: [AT_END])

    def read(self, rows: Iterator[dict]) -> Plan:
        """Take the turns from last to first."""
        later = last = lowest = None
        distinct = 0
        for row in rows:
            initial, fault, turn = row["initial"], row["fault"], row["turn"]
            self.faults[fault] += 1
            self.illegal += later is not None and (initial, later) not in IN_ORDER
            later = initial
            if turn is not None:
                last = turn if last is None else last
                distinct += turn != lowest
                lowest = turn
            self.costs = costs_before(initial, fault, self.costs)
            self.turns += 1
            if self.turns % self.gap == 0:
                self.checkpoints.append(self.costs)
                if len(self.checkpoints) > self.gap:
                    self.checkpoints, self.gap = self.checkpoints[::2], 2 * self.gap
        self.gaps = last - lowest + 1 - distinct if distinct else 0
        return self

    def edits(self, rows: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
        """Take the turns from first to last; give each edit with its role and text."""
        state, left = NOTHING, self.turns
        while left:
            checkpoint = (left - 1) // self.gap
            block = list(islice(rows, left - checkpoint * self.gap))
            left = checkpoint * self.gap
            costs = [self.checkpoints[checkpoint]]
            for row in reversed(block):
                costs.append(costs_before(row["initial"], row["fault"], costs[-1]))
            for row in block:
                here, after = costs.pop(), costs[-1]
                while True:
                    tight = [
                        (letter, to)
                        for letter, cost, to in options(row["initial"], row["fault"], state)
                        if cost + after[to] == here[state]
                    ]
                    if INSERT + here[DUE[state]] != here[state] or (tight and tight[0][0] == "D"):
                        break
                    state = DUE[state]
                    yield "I", ROLES[state], ""
                letter, state = tight[0]
                yield letter, ROLES[state] if letter == "R" else row["role"], row["text"]
        while state in (SYSTEM, USER):
            state = DUE[state]
            yield "I", ROLES[state], ""


def _two_passes(turns: DataFrame) -> DataFrame:
    """Each conversation twice in a row: backwards without texts, then forwards."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turns = turns.withColumn("place", F.row_number().over(by_turn))
    # Rows already lie together by conversation, so this window needs no further shuffle.
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", BLANK).when(again, REPEATED).when(~end.isin(".", "!", "?"), CUT_OFF).otherwise(FINE)
    turns = turns.withColumns({"fault": fault, "initial": F.left("role", F.lit(1))})
    turns = turns.withColumn("forward", F.explode(F.array(F.lit(False), F.lit(True))))
    shown = lambda name: F.when(F.col("forward"), F.col(name)).alias(name)
    turns = turns.select("conv_id", "forward", "place", "turn", "initial", "fault", shown("role"), shown("text"))
    return turns.sortWithinPartitions("conv_id", "forward", F.when(F.col("forward"), F.col("place")).otherwise(-F.col("place")))


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Plan, Iterator[tuple[str, str, str]]]]:
    """Each conversation's id, plan and edits; take its edits before the next conversation."""
    parts = (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))
    rows = (row for part in parts for row in part.to_pylist())
    plan = Plan()
    for (conv_id, forward), part in groupby(rows, itemgetter("conv_id", "forward")):
        if forward:
            yield conv_id, plan, plan.edits(part)
        else:
            plan = Plan().read(part)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches; the last value of a row is its long text."""
    out, chars = [], 0
    for row in rows:
        out.append(row)
        chars += len(row[-1])
        if len(out) == ROWS_AT_ONCE or chars > CHARS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out, chars = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row per edit of each conversation: ``conv_id, place, edit, role, text``.

    ``turns`` has conv_id, turn, role and text; other columns are dropped.
    Turns go by ``turn``, nulls first, ties by role and text. A null role or
    text counts as empty, and rows with a null conv_id are one conversation.
    ``place`` counts a conversation's edits from 0; deleted turns keep their
    role and text.
    """
    passes = _two_passes(with_python(turns))
    schema = StructType([passes.schema["conv_id"]]).add("place", "long").add("edit", "string").add("role", "string").add("text", "string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, place, *edit) for conv_id, _, edits in _repairs(batches) for place, edit in enumerate(edits))
        yield from _batches(rows, arrow)

    return passes.mapInArrow(run, schema)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the edits that repair it.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault; ``illegal`` counts neighbours out of order. ``cost`` and ``audit``
    are the cost and the letters of the edits, and ``repaired_sha256`` is the
    digest of the repaired ``role:text`` lines. Rows as in ``repaired_turns``.
    """
    passes = _two_passes(with_python(turns))
    schema = StructType([passes.schema["conv_id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("repaired_sha256", "string").add("audit", "string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_report(*found) for found in _repairs(batches)), arrow)

    return passes.mapInArrow(run, schema)


def _report(conv_id: object, plan: Plan, edits: Iterator[tuple[str, str, str]]) -> tuple:
    letters, digest, between = bytearray(), hashlib.sha256(), ""
    for letter, role, text in edits:
        letters += letter.encode()
        if letter != "D":
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    cost = int(plan.costs[NOTHING])
    return conv_id, plan.gaps, *plan.faults[BLANK:], plan.illegal, cost, digest.hexdigest(), letters.decode()

"""Conversation repair against a plain search for the cheapest edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from chanlake.llm import conversation_repair
from chanlake.llm.conversation_repair import Plan, repair_reports, repaired_turns

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows: list[tuple[str, int]], insert: int = 5) -> tuple[int, str]:
    """Cheapest cost and its ASCII-least edits for (initial, fault) turns, by trying all."""

    @cache
    def best(at: int, state: str, inserts: int) -> tuple[float, str]:
        found = []
        if at == len(rows):
            if state in ("", "a"):
                found.append((0, ""))
        else:
            initial, fault = rows[at]
            found.append(_add(2, "D", best(at + 1, state, 0)))
            if fault not in (1, 2):
                extra = 5 * (fault == 3)
                if initial == DUE[state] or (initial, state) == ("s", ""):
                    found.append(_add(extra, "K", best(at + 1, initial, 0)))
                found.append(_add(extra + 1, "R", best(at + 1, DUE[state], 0)))
        if inserts < 3:
            found.append(_add(insert, "I", best(at, DUE[state], inserts + 1)))
        return min(found, default=(float("inf"), ""))

    return best(0, "", 0)


def _add(cost: float, letter: str, rest: tuple[float, str]) -> tuple[float, str]:
    return cost + rest[0], letter + rest[1]


def plain_report(rows: list[tuple]) -> tuple:
    """Report of one conversation of (turn, role, text), by following its definition."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append(1 if not end else 2 if (role, text) in seen else 0 if end in ".!?" else 3)
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = plain_repair(list(zip(initials, faults)))
    lines, left, state = [], iter(rows), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)[1:]
        if letter == "D":
            continue
        if letter in "IR":
            role = {"u": "user", "a": "assistant"}[DUE[state]]
        state = role[:1]
        lines.append(f"{role}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in (1, 2, 3)), illegal, cost, digest, audit


def made_up(seed: int, size: int) -> list[tuple]:
    r = random.Random(seed)
    role = lambda: r.choice(["user", "assistant"] * 4 + ["system", "tool", "", None, "a", "user"])
    text = lambda: r.choice([None, "", " \n", "Yes.", "No", f"Hm {r.random()}.", f"So {r.random()}!\t", f"{r.random()} é水?", "cut\x0c"])
    return [(r.choice([None, *range(size), *range(size)]), role(), text()) for _ in range(size)]


def test_reports_and_turns_match_plain_repair(spark):
    talks = {i: made_up(i, 1 + i % 9) for i in range(150)} | {900: made_up(900, 400), None: made_up(7, 5)}
    rows = [(c, *row, "extra") for c, talk in talks.items() for row in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    got = {r[0]: tuple(r[1:]) for r in repair_reports(turns).collect()}
    want = {c: plain_report(talk) for c, talk in talks.items()}
    assert got == want
    edits = repaired_turns(turns).orderBy("conv_id", "place").collect()
    for conv_id in talks:
        mine = [r for r in edits if r["conv_id"] == conv_id]
        assert "".join(r["edit"] for r in mine) == want[conv_id][-1]
        kept = "\n".join(f"{r['role']}:{r['text']}" for r in mine if r["edit"] != "D")
        assert hashlib.sha256(kept.encode()).hexdigest() == want[conv_id][-2]
    assert repair_reports(turns.limit(0)).count() == 0


def test_long_conversation_keeps_few_checkpoints(monkeypatch):
    """Here an insertion costs less than a deletion, which it never does otherwise."""
    monkeypatch.setattr(conversation_repair, "INSERT", 1)
    end = conversation_repair.with_inserts([0, float("inf"), float("inf"), 0])
    letters = set()
    for seed in range(30):
        r = random.Random(seed)
        turns = [(r.choice("suuuaaa"), r.choice([0, 0, 0, 1, 2, 3])) for _ in range(150)]
        rows = [{"initial": i, "fault": f, "turn": None, "role": i, "text": ""} for i, f in turns]
        plan = Plan(gap=2, costs=end, checkpoints=[end]).read(iter(rows[::-1]))
        assert len(plan.checkpoints) <= plan.gap <= 16
        edits = "".join(letter for letter, _, _ in plan.edits(iter(rows)))
        assert (plan.costs[0], edits) == plain_repair(turns, insert=1)
        letters |= set(edits)
    assert letters == set("DIKR")

"""Repairing the order of roles in conversations with the cheapest edits.

A well-formed conversation has an optional system turn and then user and assistant in turn, so its role initials
are ``s?(ua)+``, or it is empty. For a given length there is one such string without and one with the system turn,
and the Wagner-Fischer table of the turns against it gives the cheapest edits. All strings without a system turn are
ends of the longest one, so one table, indexed by how many of the last letters are still to come, serves every length.
A quick repair gives a cost that the best one cannot exceed; table entries which would need more inserts or deletions
than that cost allows are left out (Ukkonen's band).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
LEGAL = {"su", "ua", "au"}
NEVER = 1 << 40
KEPT_ROWS = 256
BATCH_BYTES = 1 << 22

REPAIRED = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
            "cost bigint, audit string, repaired array<struct<role: string, text: string>>")


class Turn(NamedTuple):
    """What an edit of a turn depends on: its role's initial, and its fault, one of blank, duplicate and truncated."""

    initial: str
    fault: str | None = None

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")

    @property
    def surcharge(self) -> int:
        return CUT_OFF if self.fault == "truncated" else 0


class Repair(NamedTuple):
    """The cheapest edits: K(eep), R(erole), D(elete) and I(nsert), with the new role of each R and I."""

    cost: int
    audit: str
    roles: list[str | None]


def _letter(left: int) -> str:
    """The first of the last ``left`` letters of ``uaua...ua``."""
    return "a" if left % 2 else "u"


def quick_cost(turns: list[Turn]) -> int:
    """Cost of a repair in one pass: insert the role that is missing between two turns, rerole what fits nowhere."""
    cost, expected, started = 0, "u", False
    for turn in turns:
        if turn.must_go:
            cost += DELETE
            continue
        cost += turn.surcharge
        if turn.initial == "s" and not started:
            started = True
            continue
        if turn.initial in ("u", "a"):
            cost += INSERT * (turn.initial != expected)
            expected = "a" if turn.initial == "u" else "u"
        else:
            cost += REROLE
            expected = "a" if expected == "u" else "u"
        started = True
    only_system = started and expected == "u" and sum(not t.must_go for t in turns) == 1
    return cost + INSERT * (2 if only_system else expected == "a")


class Table:
    """Costs of turning the turns from i on into the last ``left`` letters, and the same with a system turn before them.

    Row i covers only lengths near the number of turns that may stay. Every 256th row is kept, and the rows between are
    computed again when the edits are read off, so that memory grows little with long conversations.
    """

    def __init__(self, turns: list[Turn]) -> None:
        self.turns = turns
        free = np.array([not t.must_go for t in turns] + [False], np.int64)
        self.free = np.cumsum(free[::-1])[::-1].tolist()
        spare = quick_cost(turns) - DELETE * (len(turns) - self.free[0])
        self.fewer = spare // DELETE + 1
        more = (spare - sum(t.surcharge for t in turns if not t.must_go)) // INSERT + 1
        self.steps = np.arange(self.fewer + more + 1)
        left = self.steps - self.fewer
        last = np.where(left >= 0, left * INSERT, NEVER)
        self.rows = {len(turns): np.stack([last, np.full_like(last, NEVER)])}
        self.kept = dict(self.rows)
        self._fill(len(turns), 0)

    def _fill(self, start: int, stop: int) -> None:
        """Compute rows ``start`` - 1 down to ``stop`` from row ``start``, and forget those of later blocks."""
        row = self.kept[start]
        self.rows = {start: row}
        for i in range(start - 1, stop - 1, -1):
            row = self._before(i, row)
            if i % KEPT_ROWS == 0:
                self.kept[i] = row
                if i > stop:
                    self.rows = {}
            self.rows[i] = row

    def _before(self, i: int, after: np.ndarray) -> np.ndarray:
        turn = self.turns[i]
        if turn.must_go:
            return after + DELETE
        left = self.steps + (self.free[i] - self.fewer)
        deleted = np.full_like(after, NEVER)
        deleted[:, :-1] = after[:, 1:] + DELETE
        change = {x: turn.surcharge + REROLE * (turn.initial != x) for x in "ua"}
        used = np.where(left > 0, after[0] + np.where(left % 2, change["a"], change["u"]), NEVER)
        plain = np.minimum(deleted[0], used)
        plain = np.minimum.accumulate(plain - INSERT * self.steps) + INSERT * self.steps
        plain[left < 0] = NEVER
        headed = deleted[1]
        if turn.initial == "s":
            headed[:-1] = np.minimum(headed[:-1], after[0, 1:] + turn.surcharge)
        return np.stack([plain, headed])

    def cost(self, i: int, headed: bool, left: int) -> int:
        if i not in self.rows:
            self._fill(min(len(self.turns), (i // KEPT_ROWS + 1) * KEPT_ROWS), i // KEPT_ROWS * KEPT_ROWS)
        at = left - self.free[i] + self.fewer
        return int(self.rows[i][int(headed), at]) if left >= 0 and 0 <= at < len(self.steps) else NEVER


def _next(table: Table, i: int, edit: str, headed: bool, left: int) -> tuple[int, int, bool, int] | None:
    """Price and following state (turn, system turn to come, letters to come) of an edit, if it is allowed."""
    if edit == "I":
        return None if headed or not left else (INSERT, i, False, left - 1)
    if i == len(table.turns):
        return None
    turn = table.turns[i]
    if edit == "D":
        return DELETE, i + 1, headed, left
    if turn.must_go:
        return None
    if headed:
        return (turn.surcharge, i + 1, False, left) if edit == "K" and turn.initial == "s" else None
    if not left or (turn.initial == _letter(left)) != (edit == "K"):
        return None
    return turn.surcharge + REROLE * (edit == "R"), i + 1, False, left - 1


def cheapest(turns: list[Turn]) -> Repair:
    """The cheapest edits over all lengths; of equally cheap ones those whose audit comes first in ASCII order.

    The edits of all cheapest lengths are read off together. After each letter only the lengths that allow the smallest
    one go on.
    """
    table = Table(turns)
    longest = table.free[0] + len(table.steps)
    starts = [(headed, left) for headed in (False, True) for left in range(2 * headed, longest + 1, 2)]
    total = cost = min(table.cost(0, *s) for s in starts)
    states = [s for s in starts if table.cost(0, *s) == cost]
    i, audit, roles = 0, [], []
    while i < len(turns) or cost:
        for edit in "DIKR":
            after = [(s, _next(table, i, edit, *s)) for s in states]
            after = [(s, x) for s, x in after if x and x[0] + table.cost(*x[1:]) == cost]
            if after:
                break
        (_, left), (price, i, _, _) = after[0]
        audit.append(edit)
        roles.append({"u": "user", "a": "assistant"}[_letter(left)] if edit in "IR" else None)
        cost -= price
        states = [x[2:] for _, x in after]
    return Repair(total, "".join(audit), roles)


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate of an earlier turn, truncated, or None."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        out.append("blank" if not text else "duplicate" if turn in seen else
                   None if text[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return out


def _repaired(conv_id: int | None, numbers: list[int], turns: list[tuple[str, str]]) -> tuple:
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    repair = cheapest([Turn(a, b) for a, b in zip(initials, found)])
    rest, out = iter(turns), []
    for edit, role in zip(repair.audit, repair.roles):
        own, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            out.append({"role": role or own, "text": text})
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return (conv_id, gaps, found.count("blank"), found.count("duplicate"), found.count("truncated"), illegal,
            repair.cost, repair.audit, out)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    done, size = [], 0
    current, numbers, turns = None, [], []

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)

    for rows in batches:
        for conv_id, number, role, text, real in zip(*[c.to_pylist() for c in rows.columns]):
            if current != (conv_id,):
                if current:
                    done.append(_repaired(*current, numbers, turns))
                if size > BATCH_BYTES:
                    yield batch()
                    done, size = [], 0
                current, numbers, turns = (conv_id,), [], []
            if real:
                turns.append((role, text))
                size += len(text)
                if number is not None:
                    numbers.append(number)
    if current:
        done.append(_repaired(*current, numbers, turns))
        yield batch()


def repaired(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): what is wrong, and its cheapest repair.

    Turns go by number, null first; those with equal numbers by role and text. A turn's fault is the first that holds:
    it is blank, it repeats the role and text of an earlier turn, or it is truncated, as its last character ends no
    sentence. Blank and repeated turns are always deleted; a truncated one that stays adds to the cost. ``gaps`` counts
    missing turn numbers and ``illegal`` neighbours out of order, both before the repair. ``audit`` has one letter for
    each edit and ``repaired`` the resulting turns.

    Null roles and texts count as empty; an empty or unknown role fits nowhere. A null conv_id is a conversation too.
    Ids in ``conversations`` get a row even without turns: zeros, an empty audit and no turns. Other columns are
    ignored. A conversation is repaired in one task, whose memory grows with that conversation only.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("real"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None), F.lit(""), F.lit(""), F.lit(False)).distinct())
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair, REPAIRED))

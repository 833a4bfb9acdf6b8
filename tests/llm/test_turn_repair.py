"""Conversation repair against a search over all edits."""

from __future__ import annotations

import heapq
import random

from flowaudit.llm import turn_repair
from flowaudit.llm.turn_repair import Turn, cheapest, quick_cost, repaired

NEXT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "assistant",
        ("assistant", "u"): "user"}


def best_edits(turns: list[Turn]) -> tuple[int, str]:
    """The cheapest (cost, audit), by trying edits in the order of their total."""
    open_ends, seen = [(0, "", 0, "start")], set()
    while True:
        cost, audit, i, state = heapq.heappop(open_ends)
        if i == len(turns) and state in ("start", "assistant"):
            return cost, audit
        if (i, state) in seen:
            continue
        seen.add((i, state))
        after = [("I", 3, i, NEXT.get((state, x))) for x in "ua"]
        if i < len(turns):
            turn = turns[i]
            after.append(("D", 4, i + 1, state))
            if not turn.must_go:
                after.append(("K", turn.surcharge, i + 1, NEXT.get((state, turn.initial))))
                after += [("R", 3 + turn.surcharge, i + 1, NEXT.get((state, x))) for x in "ua"]
        for letter, price, j, to in after:
            if to:
                heapq.heappush(open_ends, (cost + price, audit + letter, j, to))


def test_cheapest_edits_equal_a_full_search(monkeypatch):
    monkeypatch.setattr(turn_repair, "KEPT_ROWS", 4)
    draw = random.Random(5)
    for _ in range(3000):
        turns = [Turn(draw.choice(["u", "u", "a", "a", "s", "t", ""]),
                      draw.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(draw.randrange(14))]
        found = cheapest(turns)
        assert (found.cost, found.audit) == best_edits(turns)
        assert quick_cost(turns) >= found.cost


def test_long_conversations_are_repaired_whole():
    turns = [Turn("ua"[i % 2]) for i in range(3000) if i % 50]
    assert cheapest(turns).cost == best_edits(turns)[0]


def test_repairs_of_odd_conversations(spark):
    # All turns are made up for this test.
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi", "x"),
        (1, 4, "assistant", "Hi.", "x"), (1, 4, "assistant", "Hi.", "x"),
        (2, None, "user", None, None), (2, 7, None, "So.", None),
        (None, 0, "user", "Yes.", "x"),
    ], "conv_id long, turn int, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    rows = {r.conv_id: r for r in repaired(turns, ids).collect()}
    assert set(rows) == {1, 2, 3, None}
    assert rows[1][1:8] == (1, 0, 1, 1, 2, 8, "KKDKD")
    assert [tuple(t) for t in rows[1].repaired] == [
        ("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert rows[2][1:8] == (0, 1, 0, 0, 1, 8, "DD") and rows[2].repaired == []
    assert rows[3][1:8] == (0, 0, 0, 0, 0, 0, "") and rows[3].repaired == []
    assert rows[None].audit == "KI" and [tuple(t) for t in rows[None].repaired] == [("user", "Yes."), ("assistant", "")]
    assert repaired(turns.limit(0)).collect() == []

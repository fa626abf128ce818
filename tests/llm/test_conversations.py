"""Repaired conversations against a plain search over the edits of each one. All turns are made up."""

from __future__ import annotations

import random

from funnelchurn.llm.conversations import cheapest_edits, repair_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def _plain_search(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest edits of ``(role initial, fault)`` pairs, by the last role that stands so far."""
    best = {"": (0, "")}

    def offer(to: dict, last: str, cost: int, audit: str) -> None:
        to[last] = min(to.get(last, (cost, audit)), (cost, audit))

    def insert() -> None:
        for _ in range(3):
            for last, (cost, audit) in list(best.items()):
                offer(best, NEXT[last], cost + 2, audit + "I")

    for role, fault in turns:
        insert()
        after: dict = {}
        for last, (cost, audit) in best.items():
            offer(after, last, cost + 3, audit + "D")
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                offer(after, NEXT[last], cost + 2, audit + "R")
                if role == NEXT[last] or role == "s" and not last:
                    offer(after, role, cost, audit + "K")
        best = after
    insert()
    return min(best[last] for last in ("", "a") if last in best)


def test_edits_are_the_cheapest():
    pick, cases = random.Random(3), [[]]
    faults = ["", "blank", "duplicate", "truncated"]
    for n in list(range(1, 9)) * 60 + [300, 2000]:
        cases.append([(pick.choice("suax"), pick.choice(faults + [""] * 6)) for _ in range(n)])
        cases.append([("ua"[i % 2], pick.choice(faults) if pick.random() < .1 else "") for i in range(n)])
    marks = ["".join(chr(65 + 4 * "suax".index(r) + faults.index(f)) for r, f in case) for case in cases]
    found = cheapest_edits(marks)
    for case, text in zip(cases, marks):
        assert found[text] == _plain_search(case)
    assert cheapest_edits([]) == {}


def test_faults_repairs_and_odd_rows(spark):
    rows = [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Yes?"),
        (2, 5, "user", "Hi."), (2, 2, "user", "Hi."), (2, 3, "assistant", "And then"), (2, None, "user", " \n"),
        (3, 1, None, None), (3, 1, None, None),
        (None, 1, "assistant", "Well."), (4, 7, "user", "Only this!")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows],
                                  "conv_id int, turn int, role string, text string, mark string, old string")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert {c: tuple(r)[1:8] for c, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 1, 1, 1, 1, 7, "DKKD"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
        4: (0, 0, 0, 0, 0, 2, "KI")}
    assert [tuple(t) for t in found[2].turns] == [("user", "Hi."), ("assistant", "And then")]
    assert [tuple(t) for t in found[None].turns] == [("user", ""), ("assistant", "Well.")]
    assert found[3].turns == []
    assert repair_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation(spark):
    turns = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
        "if(id % 1000 = 500, '', concat('Turn ', id, '.')) AS text")
    (row,) = repair_conversations(turns).collect()
    assert (row.blank, row.cost) == (20, 100) and len(row.audit) == 20_020

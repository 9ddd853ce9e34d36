"""Conversation repair against an exhaustive search. All turns are made up for the test."""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

import pytest

from tillroll.llm import conversations
from tillroll.llm.conversations import conversation_repairs, plan_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def _search(rows: str) -> tuple[int, str]:
    """The least cost and list of edits over everything that may be done; ``tail`` is how the repaired
    roles end so far."""

    @lru_cache(maxsize=None)
    def best(i: int, tail: str, inserts: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(rows) and tail in ("", "a") else []
        role = "a" if tail == "u" else "u"
        steps = [(2, "I", i, role, inserts + 1)] if inserts < 3 else []
        if i < len(rows):
            cut = rows[i].isupper()
            steps.append((3, "D", i + 1, tail, 0))
            if rows[i] != "-":
                steps.append((2 + cut, "R", i + 1, role, 0))
                if rows[i].lower() == role or rows[i].lower() == "s" and not tail:
                    steps.append((cut, "K", i + 1, rows[i].lower(), 0))
        for cost, edit, *after in steps:
            rest = best(*after)
            ways.append((cost + rest[0], edit + rest[1]))
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("piece", [1, 3, 1 << 14])
def test_plans_equal_an_exhaustive_search(monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    draw = random.Random(3)
    for _ in range(1500):
        rows = "".join(draw.choice("suaauuaSUAx-") for _ in range(draw.randint(0, 11)))
        assert plan_repair(rows)[::-1] == _search(rows), rows


def _sha(*turns: str) -> str:
    return sha256("\n".join(turns).encode()).hexdigest()


def test_faults_costs_and_digests_of_odd_conversations(spark):
    big = 2**60 + 1
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So it is!"),
        (2, 5, "user", "Hello."), (2, 9, "user", "Hello."), (2, 9, "user", " \t\x0b"), (2, 10, "assistant", "It was cut"),
        (big, None, "assistant", "First?"), (big, 3, None, "Whose?"), (big, 4, "tool", None),
        (None, None, "user", "No id.\n"), (None, None, "assistant", "None."),
        (4, 1, "", "Empty role."), (5, 1, "user", None),
    ]
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_repairs(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(4)).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", _sha("system:Be brief.", "user:Why?", "assistant:So it is!")),
        2: (3, 1, 1, 1, 2, 7, "KDDK", _sha("user:Hello.", "assistant:It was cut")),
        big: (0, 1, 0, 0, 2, 7, "RRD", _sha("user:First?", "assistant:Whose?")),
        None: (0, 0, 0, 0, 0, 4, "IKKI", _sha("user:", "assistant:None.", "user:No id.\n", "assistant:")),
        4: (0, 0, 0, 0, 0, 3, "D", _sha()),
        5: (0, 1, 0, 0, 0, 3, "D", _sha()),
    }


def test_repaired_turns_alternate_and_long_conversations_hold(spark):
    rows = [(7, i, "user" if i % 3 else "assistant", f"Turn {i}.", 0) for i in range(40_000)] + [(8, 0, "user", "x" * 3_000_000, 0), (9, 0, "user", None, 0)]
    turns = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    of = lambda c: [r for r in sorted(turns, key=lambda r: r["turn"]) if r["conv_id"] == c]
    assert [r["role"] for r in of(7)] == ["user", "assistant"] * (len(of(7)) // 2)
    assert [r["turn"] for r in of(7)] == list(range(len(of(7))))
    assert [len(r["text"]) for r in of(8)] in ([3_000_000, 0], []) and not of(9)
    assert conversation_repairs(spark.createDataFrame([], SCHEMA)).count() == 0

"""Repair of chat conversations whose turns are blank, repeated, cut off or out of order.

Training needs conversations of the form system (optional), then user and assistant in turn. Each
row is kept, given another role or deleted, and turns without text are inserted, at the least total
cost. Among equally cheap repairs the one whose list of edits comes first in the alphabet is taken,
so results do not depend on chance.

The cost of finishing is computed from the end for every row and every state of the dialogue. The
arcs on cheapest ways form a graph, whose nodes are ranked by the edits that follow them, over 1,
2, 4, 8 and more edits at a time; pointers doubled along with the ranks list the least path.

Conversations are streamed in order through sorted partitions. What is held of one is a character
or two per row, no more than its list of edits; its texts pass by one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored

DELETE, NEW_ROLE, INSERT, CUT_OFF = 3, 2, 2, 1
# Rows planned together; a longer conversation is planned piece by piece from the costs at their borders.
PIECE = 1 << 14
_SPACES = "' \\t\\n\\u000b\\f\\r'"

# States of the repaired dialogue: nothing yet, after the system's turn, the user's, the assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_KEPT = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_PLAN = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
_PLAN_TYPES = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
# Cost of ending in each state: inserts complete a dialogue that stops after the system or the user.
_END = (0, 2 * INSERT, INSERT, 0)


def _arcs(row: str, state: int) -> list[tuple[str, int, int]]:
    """``(edit, cost, next state)`` of what can be done with a row: its role's initial (x if it is none
    of s, u and a), in capitals if its text is cut off, or - if it must go."""
    arcs, cut = [("D", DELETE, state)], CUT_OFF * row.isupper()
    if row != "-":
        kept = _KEPT.get(row.lower(), {}).get(state)
        if kept is not None:
            arcs.append(("K", cut, kept))
        arcs.append(("R", NEW_ROLE + cut, _NEXT[state]))
    return arcs


def _costs(rows: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The least cost of finishing in each state, before each row and after the last."""
    costs = [end]
    for row in reversed(rows):
        now = [min(cost + costs[-1][to] for _, cost, to in _arcs(row, s)) for s in range(4)]
        for _ in range(2):  # two inserts reach every state that more would reach
            now = [min(c, INSERT + now[_NEXT[s]]) for s, c in enumerate(now)]
        costs.append(tuple(now))
    return costs[::-1]


def _least(node: np.ndarray, edit: np.ndarray, to: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The arc of each node whose edit, then whose target's rank, is least."""
    order = np.lexsort((ranks[to], edit, node))
    return order[np.unique(node[order], return_index=True)[1]]


@lru_cache(maxsize=4_096)
def _least_path(rows: str, end: tuple[int, ...], start: int) -> tuple[str, int]:
    """The alphabetically first of the cheapest lists of edits for ``rows`` from state ``start``, and
    the state it leads to. ``end`` is the cost of what follows in each state."""
    costs, last, arcs = _costs(rows, end), 4 * len(rows), []
    for i, row in enumerate(rows):
        for s in range(4):
            arcs += [(4 * i + s, ord(edit), 4 * i + 4 + to) for edit, cost, to in _arcs(row, s) if costs[i][s] == cost + costs[i + 1][to]]
            if costs[i][s] == INSERT + costs[i][_NEXT[s]]:
                arcs.append((4 * i + s, ord("I"), 4 * i + _NEXT[s]))
    node, edit, to = np.array(arcs, dtype=np.int64).reshape(-1, 3).T
    letters, ahead = np.zeros(last + 4, dtype=np.int64), np.arange(last + 4)
    # an edit leads from a node to one other only, so the first letter already fixes where its pointer goes
    best = _least(node, edit, to, letters)
    letters[node[best]], ahead[node[best]] = edit[best], to[best]
    ranks, jump = letters, ahead
    while (jump < last).any():
        ranks = np.unique(ranks * (ranks.max() + 1) + ranks[jump], return_inverse=True)[1]
        jump = jump[jump]
    best = _least(node, edit, to, ranks)
    letters[node[best]], ahead[node[best]] = edit[best], to[best]
    path = np.array([start])
    while path[-1] < last:
        path, ahead = np.concatenate([path, ahead[path]]), ahead[ahead]
    steps = int(np.argmax(path >= last))
    return "".join(map(chr, letters[path[:steps]])), int(path[steps]) - last


def plan_repair(rows: str) -> tuple[str, int]:
    """Edits that repair a conversation, as initials in order, and their cost. ``rows`` has a character
    per row, see ``_arcs``."""
    pieces, ends = [rows[at : at + PIECE] for at in range(0, len(rows), PIECE)], [_END]
    for piece in reversed(pieces):
        ends.append(_costs(piece, ends[-1])[0])
    state, edits = _START, []
    for piece, end in zip(pieces, ends[-2::-1]):
        done, state = _least_path(piece, end, state)
        edits.append(done)
    return "".join(edits) + "I" * (_END[state] // INSERT), ends[-1][_START]


def _summary(key: str, turns: list[str], initials: str, faults: str) -> tuple:
    rows = "".join("-" if f in "bd" else i.upper() if f == "t" else i for i, f in zip(initials, faults))
    edits, cost = plan_repair(rows)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = int(turns[1]) - int(turns[0]) + 1 - int(turns[2]) if turns else 0
    return key, gaps, *(faults.count(f) for f in "bdt"), illegal, cost, edits


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from the sorted rows of a partition."""
    key, turns, initials, faults, done = None, [], [], [], []
    for batch in batches:
        for conv, turn, initial, fault in zip(batch["conv"], batch["turn"], batch["initial"], batch["fault"]):
            if conv != key:
                if key is not None:
                    done.append(_summary(key, turns, "".join(initials), "".join(faults)))
                key, turns, initials, faults = conv, [], [], []
            initials.append(initial)
            faults.append(fault)
            if turn is not None and (not turns or turn != turns[1]):
                turns = [turns[0] if turns else turn, turn, turns[2] + 1 if turns else 1]
        initials, faults = ["".join(initials)], ["".join(faults)]
        yield pd.DataFrame(done, columns=_PLAN)
        done = []
    if key is not None:
        yield pd.DataFrame([_summary(key, turns, "".join(initials), "".join(faults))], columns=_PLAN)


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, str | None, str | None]]:
    """``(conversation, role, text)`` of each repaired turn in order; a first one without a role
    announces each conversation. Its edits come before its rows."""
    key, edits, at, state = None, "", 0, _START
    for batch in batches:
        for conv, audit, role, text in zip(batch["conv"], batch["audit"], batch["role"], batch["text"]):
            if audit is not None:
                while at < len(edits):
                    at, state = at + 1, _NEXT[state]
                    yield key, _ROLE[state], ""
                key, edits, at, state = conv, audit, 0, _START
                yield key, None, None
                continue
            while edits[at] == "I":
                at, state = at + 1, _NEXT[state]
                yield key, _ROLE[state], ""
            edit, at = edits[at], at + 1
            if edit == "K":
                state = _KEPT[role[0]][state]
                yield key, role, text
            elif edit == "R":
                state = _NEXT[state]
                yield key, _ROLE[state], text
    while at < len(edits):
        at, state = at + 1, _NEXT[state]
        yield key, _ROLE[state], ""


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, digest, first, done = None, sha256(), True, []
    for conv, role, text in _repaired(batches):
        if role is None:
            if key is not None:
                done.append((key, digest.hexdigest()))
            key, digest, first = conv, sha256(), True
            if len(done) >= PIECE:
                yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
                done = []
            continue
        digest.update(f"{'' if first else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
        first = False
    if key is not None:
        yield pd.DataFrame([*done, (key, digest.hexdigest())], columns=["conv", "repaired_sha256"])


def _turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, done, place = ["conv", "turn", "role", "text"], [], 0
    for conv, role, text in _repaired(batches):
        place = 0 if role is None else place + 1
        if role is not None:
            done.append((conv, place - 1, role, text))
        if len(done) >= 1_000:
            yield pd.DataFrame(done, columns=columns)
            done = []
    yield pd.DataFrame(done, columns=columns)


def _numbered_rows(conversations: DataFrame) -> DataFrame:
    """Rows with a never-NULL conversation key ``conv`` and ``nth``, which is 1 where role and text
    occur in the conversation for the first time."""
    rows = conversations.select(
        F.coalesce(F.concat(F.lit("+"), F.col("conv_id").cast("string")), F.lit("")).alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    return stored(rows.withColumn("nth", F.row_number().over(W.partitionBy("conv", "role", "text").orderBy("turn"))), "conversation-rows")


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv").sortWithinPartitions("conv", *first, "turn", "role", "text", "nth")


def _planned(rows: DataFrame) -> DataFrame:
    bare = F.expr(f"rtrim({_SPACES}, text)")
    fault = F.when(bare == "", "b").when(F.col("nth") > 1, "d").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    return stored(_in_order(rows).select("conv", F.col("turn").cast("string").alias("turn"), initial.alias("initial"), fault.alias("fault")).mapInPandas(_plans, _PLAN_TYPES), "conversation-plans")


def _with_edits(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows of each conversation in order, after a row that holds its edits."""
    both = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(plans.select("conv", "audit"), allowMissingColumns=True)
    return _in_order(both.withColumn("is_row", F.col("audit").isNull()), "is_row").select("conv", "audit", "role", "text")


def _conv_id(conversations: DataFrame) -> Column:
    """The original id behind a conversation key."""
    return F.when(F.col("conv") != "", F.expr("substring(conv, 2)")).cast(conversations.schema["conv_id"].dataType).alias("conv_id")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: the repaired turns of ``conversations``, numbered from 0.

    See ``conversation_repairs`` for what is repaired and how odd rows are read. A conversation
    of which nothing remains has no rows.
    """
    rows = _numbered_rows(conversations)
    turns = _with_edits(rows, _planned(rows)).mapInPandas(_turns, "conv string, turn long, role string, text string")
    return turns.select(_conv_id(conversations), "turn", "role", "text")


def conversation_repairs(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and how it is repaired.

    ``conversations`` has ``conv_id, turn, role, text``; rows count in the order of ``turn``, NULL
    first, and rows of one turn in that of role and text. Columns: ``conv_id``; ``gaps``, the turn
    numbers missing between the first and the last; ``blank``, ``duplicate`` and ``truncated``
    rows, each counted for its first fault; ``illegal`` neighbours (roles other than system-user,
    user-assistant, assistant-user); ``cost`` and ``audit``, the initials of the edits (Keep,
    Rerole, Delete, Insert); ``repaired_sha256``, a digest of the repaired turns.

    NULL roles and texts are read as one space, so such a text is blank and such a role needs
    another. Roles count by their initial; an empty one has none. Rows without ``conv_id`` form
    one conversation. Repeated rows are duplicates. Other columns are ignored.
    """
    rows = _numbered_rows(conversations)
    plans = _planned(rows)
    digests = _with_edits(rows, plans).mapInPandas(_digests, "conv string, repaired_sha256 string")
    return plans.join(digests, "conv").select(_conv_id(conversations), *_PLAN[1:], "repaired_sha256")

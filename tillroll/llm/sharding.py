"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Groups of one size are interchangeable, so the state of
the propagation is how many groups of each size stand in each shard: its size does not grow
with the groups, nor with the documents of one. Every group that fits starts whole in one
shard. A group left over moves to the shard with the most free places, for which groups there
swap places with smaller ones elsewhere, until no group can move. Only what still fits nowhere
is split. Documents linked with nothing fill the places left over, which makes the counts
exactly even. The documents are placed by joins, groupings and windows of Spark.
"""

from __future__ import annotations

import json
from collections import Counter
from itertools import accumulate
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.positions import with_positions
from tillroll.llm.scratch import stored

SHARDS = 8

# Documents of one group per shard.
Spread = dict[int, int]


def _emptiest(free: list[int]) -> int:
    return max(range(len(free)), key=lambda s: free[s])


def _widen(held: list[Counter], free: list[int], to: int, size: int) -> None:
    """Free up to ``size`` places in shard ``to``: groups there swap with smaller ones, or with free
    places, of shards that have room for the difference."""
    for other in sorted((s for s in range(len(free)) if s != to), key=lambda s: -free[s]):
        while free[to] < size and free[other]:
            most = min(size - free[to], free[other])
            leaving, coming = np.array(sorted(held[to])), np.array([0, *sorted(held[other])])
            if not len(leaving):
                return
            at = np.searchsorted(leaving, coming + most, side="right") - 1
            gain = np.where(at >= 0, leaving[at] - coming, 0)
            best = int(gain.argmax())
            if gain[best] <= 0:
                break
            out, back, won = int(leaving[at[best]]), int(coming[best]), int(gain[best])
            times = min(most // won, held[to][out], held[other][back] if back else most)
            for shard, gone, come in ((to, out, back), (other, back, out)):
                held[shard] = +(held[shard] + Counter({come: times} if come else {}) - Counter({gone: times} if gone else {}))
            free[to] += times * won
            free[other] -= times * won


def _split(size: int, free: list[int]) -> Spread:
    """Deal a group over the emptiest shards, as few as hold it."""
    spread: Spread = {}
    while size:
        to = _emptiest(free)
        spread[to] = min(size, free[to])
        size -= spread[to]
        free[to] -= spread[to]
    return spread


def propagate(groups: dict[int, int], capacity: list[int]) -> dict[int, list[tuple[int, Spread]]]:
    """Where ``groups[size]`` groups of every size go: per size, how many of them are spread how.

    No shard ``s`` gets more than ``capacity[s]`` documents, which together must hold all groups.
    Besides groups larger than a shard, fewer groups than there are shards are split.
    """
    free, held = list(capacity), [Counter() for _ in capacity]
    split: list[tuple[int, Spread]] = []
    waiting: list[int] = []
    for size in sorted(groups, reverse=True):
        if size > max(capacity):
            split += [(size, _split(size, free)) for _ in range(groups[size])]
            continue
        room, count = sum(free), groups[size]
        shares = [count * f // room for f in free]
        for s, n in enumerate(shares):
            held[s][size] += n
            free[s] -= n * size
        for _ in range(count - sum(shares)):
            to = _emptiest(free)
            if free[to] < size:
                waiting.append(size)
                continue
            held[to][size] += 1
            free[to] -= size
    held, moved = [+h for h in held], True
    while waiting and moved:
        moved = False
        for size in list(waiting):
            to = _emptiest(free)
            _widen(held, free, to, size)
            if free[to] >= size:
                held[to][size] += 1
                free[to] -= size
                waiting.remove(size)
                moved = True
    split += [(size, _split(size, free)) for size in waiting]
    placed: dict[int, list[tuple[int, Spread]]] = {size: [] for size in groups}
    for s, own in enumerate(held):
        for size, n in own.items():
            placed[size].append((n, {s: size}))
    for size, spread in split:
        placed[size].append((1, spread))
    return placed


def _ranges(placed: dict[int, list[tuple[int, Spread]]]) -> str:
    """JSON rows: of the groups of ``n`` documents, those ranked ``first`` to before ``until`` fill the
    shards of ``ranges`` up to the document numbers given there."""
    rows = []
    for size, spreads in placed.items():
        first = 0
        for count, spread in spreads:
            shards = sorted(spread)
            ends = accumulate(spread[s] for s in shards)
            rows.append({"n": size, "first": first, "until": first + count, "ranges": [{"end": e, "shard": s} for e, s in zip(ends, shards)]})
            first += count
    return json.dumps(rows)


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``documents``.

    Shards are numbered from 0 and their row counts differ by at most one (law ``rows``). ``size``
    is the text's UTF-8 bytes plus one; a NULL text counts as none and is linked with empty
    texts. ``slot`` numbers a shard's documents without gaps. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group_a"),
            F.xxhash64(F.lit(1), text).alias("group_b"),
            F.expr("uuid()").alias("row_id"),
        ),
        "shard-rows",
    )
    total = rows.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    group = ["group_a", "group_b"]
    groups = stored(rows.groupBy(*group).count().where("count > 1").select(*group, F.col("count").alias("n")), "shard-groups")
    labelled = stored(rows.join(groups, group, "left").withColumn("linked", F.col("n").isNotNull()).drop("n"), "shard-links")
    linked = labelled.where("linked")
    sizes = {r["n"]: r["count"] for r in groups.groupBy("n").count().collect()}
    linked_count = sum(n * count for n, count in sizes.items())
    planned = propagate(sizes, capacity)
    # the plan has a few rows per distinct size, so its size grows at most with the root of the documents
    plan = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(_ranges(planned)), "array<struct<n: long, first: long, until: long, ranges: array<struct<end: long, shard: int>>>>")))
    ranked = with_positions(groups, ["n"], "group_a", sum(sizes.values()), "rank")
    ranges = ranked.join(F.broadcast(plan), "n").where("first <= rank AND rank < until").select(*group, "ranges")
    # parts as many as their rows, so that neither a task nor the sum over a very large group's parts is long
    placed = with_positions(linked, group, "row_id", linked_count, "position", part_rows=1 + isqrt(linked_count)).join(ranges, group).withColumn(
        "shard", F.expr("filter(ranges, r -> r.end > position)[0].shard")
    )
    free = [c - sum(n * spread.get(s, 0) for spreads in planned.values() for n, spread in spreads) for s, c in enumerate(capacity)]
    ends = [sum(free[: s + 1]) for s in range(shards)]
    filler = with_positions(labelled.where("NOT linked").withColumn("all", F.lit(0)), ["all"], "row_id", total, "position").withColumn(
        "shard", F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= F.col("position")))
    )
    columns = ["doc_id", "size", "text_crc32", "row_id", "shard"]
    sharded = stored(placed.select(*columns).unionByName(filler.select(*columns)), "shards")
    return with_positions(sharded, ["shard"], "row_id", total, "slot").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard")
    )

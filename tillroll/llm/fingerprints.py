"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

A fingerprint holds, for every bit, what most of a text's hashed word shingles have there, so
similar texts get similar fingerprints. Pairs within four bits are found by multi-index hashing:
they differ in at most two bits of one half, so some value lies within one bit of that half of
both. Every distinct fingerprint is listed under all values within one bit of each half, and
fingerprints listed together are compared on all 64 bits. What meets under a value is named after
its smallest fingerprint, which brings most pairs together once instead of once per value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.scratch import stored

WIDTH = 4
SEED = 42
# Most bits in which linked fingerprints differ; the two halves cover up to five.
DISTANCE = 4
# Shingles whose bits are counted together, 64 bytes each.
PIECE = 1 << 16
# Fingerprints that one side of a comparison holds in memory.
BLOCK = 1_000_000


def text_fingerprint(text: str | None, width: int = WIDTH) -> int:
    """Fingerprint of ``text`` (A-Z lower-cased, words parted by ASCII white space), 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]][: max(1, len(words) - width + 1)]
    ends = ends[width - 1 :] or ends[-1:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), PIECE):
        hashes = [xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts[at : at + PIECE], ends[at : at + PIECE])]
        ones += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def _fingerprint(text: Column) -> Column:
    @F.pandas_udf("long")
    def column(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([text_fingerprint(t) for t in part], dtype="int64")

    return column(text)


def _near_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links that join the fingerprints of a group as far as near pairs join them. Each one is
    compared only with those that nothing has reached yet."""
    waiting, links = np.unique(group["fingerprint"].to_numpy(dtype="int64")), []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            near = np.bitwise_count((waiting ^ one).view(np.uint64)) <= DISTANCE
            found, waiting = waiting[near], waiting[~near]
            links += [(one, other) for other in found]
            reached += list(found)
    return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """``src, dst``: links between near fingerprints (column ``fingerprint``, each once) that connect
    all whom near pairs connect, without listing every pair.

    A value under which very many meet is compared in blocks, so no task holds them all.
    """
    within_one = ", ".join(f"{m}L" for m in (0, *(1 << b for b in range(32))))
    listed = distinct.select(
        "fingerprint",
        F.expr(
            f"explode(concat(transform(array({within_one}), m -> shiftrightunsigned(fingerprint, 32) ^ m),"
            f" transform(array({within_one}), m -> (fingerprint & {(1 << 32) - 1}L ^ m) | {1 << 32}L)))"
        ).alias("value"),
    )
    shared = listed.groupBy("value").agg(F.min("fingerprint").alias("hub"), F.count("*").alias("n")).where("n > 1").select("value", "hub")
    # merged, since the size of a list is underestimated by how often it names each fingerprint
    members = stored(listed.join(shared.hint("merge"), "value").where("fingerprint <> hub").select("hub", "fingerprint").distinct(), "fingerprint-members")
    direct = members.where(f"bit_count(hub ^ fingerprint) <= {DISTANCE}").select(F.col("hub").alias("src"), F.col("fingerprint").alias("dst"))
    parts = members.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1").selectExpr("hub", f"1 + n div {BLOCK} AS parts")
    placed = members.join(parts, "hub").selectExpr("hub", "fingerprint", "parts", "pmod(xxhash64(fingerprint), parts) AS part")
    paired = placed.withColumn("other", F.expr("explode(sequence(0L, parts - 1))")).selectExpr(
        "hub", "fingerprint", "least(part, other) AS low", "greatest(part, other) AS high"
    )
    return direct.union(paired.groupBy("hub", "low", "high").applyInPandas(_near_links, "src long, dst long"))


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents`` (``doc_id``, ``text``).

    ``fingerprint`` is 16 hexadecimal digits, and ``component_id`` is the smallest ``doc_id``
    reachable over fingerprints that differ in at most four bits. Texts with fewer than four
    words are one shingle; NULL and blank texts have fingerprint zero and are grouped like any
    other. Repeated ids keep a row each. A row without an id still links others, and gets the
    id of its group, NULL if none has one. Other columns are ignored.
    """
    prints = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), _fingerprint(F.col("text").cast("string")).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    joined = connected_components(near_fingerprints(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    # written, so that the join can split a fingerprint that very many documents share
    labels = stored(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(labels, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

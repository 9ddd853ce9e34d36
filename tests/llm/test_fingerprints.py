"""Fingerprints and their groups against plain Python over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from tillroll.llm.fingerprints import fingerprint_groups, near_fingerprints, text_fingerprint


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    lines = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints: dict) -> dict:
    """The smallest node reachable over pairs within four bits."""
    low = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a, fa in prints.items():
            for b, fb in prints.items():
                if low[a] < low[b] and (fa ^ fb).bit_count() <= 4:
                    low[b], changed = low[a], True
    return low


def test_groups_equal_all_pairs_on_odd_texts(spark):
    base = " ".join(f"word{i}" for i in range(300))
    texts = [base, base.upper(), base.replace("word7 ", "other "), base + " more", None, "", " \n\t\x0b", "one two", "One\nTwo", "a b c d", "ÄÖ É x y z", "z" * 40_000, "again " * 70_000]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, component int")
    expected = {i: _fingerprint(t) for i, t in enumerate(texts)}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in fingerprint_groups(rows).collect()}
    low = _groups(expected)
    assert got == {i: (f"{f:016x}", low[i]) for i, f in expected.items()}
    assert low[1] == 0 and low[5] == low[6] == 4 and low[8] == 7


def test_groups_equal_all_pairs_on_a_corpus(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    expected = {r["doc_id"]: _fingerprint(r["text"]) for r in documents.collect()}
    assert {r["doc_id"]: r["component_id"] for r in fingerprint_groups(documents).collect()} == _groups(expected)


def test_links_connect_a_dense_family_and_every_distance_up_to_four(spark):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(200)}
    center = draw.getrandbits(64)
    prints |= {center ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(300)}
    for distance in range(1, 6):
        one = draw.getrandbits(64)
        prints |= {one, one ^ sum(1 << b for b in draw.sample(range(64), distance))}
    signed = lambda f: f - (1 << 64) if f >> 63 else f
    links = near_fingerprints(spark.createDataFrame([(signed(f),) for f in prints], "fingerprint long")).collect()
    nodes = {signed(f): f for f in prints}
    assert all((nodes[r["src"]] ^ nodes[r["dst"]]).bit_count() <= 4 for r in links)
    low = {f: f for f in nodes}
    changed = True
    while changed:
        changed = False
        for r in links:
            a, b = low[r["src"]], low[r["dst"]]
            if a != b:
                low[r["src"]] = low[r["dst"]] = min(a, b)
                changed = True
    assert low == _groups({s: f for s, f in nodes.items()})


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    rows = [(3, "same words in both"), (3, "same words in both"), (None, "same words in both"), (None, "nobody knows this one"), (9007199254740993, None)]
    got = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(3, 3), (3, 3), (None, 3), (None, None), (9007199254740993, 9007199254740993)], key=str)
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_fingerprint_is_the_same_in_pieces(monkeypatch):
    text = " ".join(f"w{i}" for i in range(1000))
    whole = text_fingerprint(text)
    monkeypatch.setattr("tillroll.llm.fingerprints.PIECE", 64)
    assert text_fingerprint(text) == whole == _fingerprint(text) - (_fingerprint(text) >> 63 << 64)


def test_lists_of_fingerprints_are_not_broadcast(spark, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr("tillroll.llm.fingerprints.stored", stored)
    near_fingerprints(spark.range(1, 9).withColumnRenamed("id", "fingerprint"))
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]

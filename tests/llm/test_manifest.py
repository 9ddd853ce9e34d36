"""Row proofs against a hash tree built in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm.manifest import SUPERBLOCK, prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _climb(nodes: list[str], i: int) -> tuple[str, list[tuple[str, str]]]:
    """The tree's top, and what stands before and after node ``i`` on each level."""
    steps = []
    while len(nodes) > 1:
        at = i // 16 * 16
        steps.append(("".join(nodes[at:i]), "".join(nodes[i + 1 : at + 16])))
        nodes, i = [_h(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)], i // 16
    return nodes[0], steps


def _expected(rows: list[tuple], received) -> set[tuple]:
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {}
    for source in order:
        trees[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        leaves[source] = [_leaf(r) for r in trees[source]]
    subroots = [_climb(leaves[s], 0)[0] for s in order]
    out = set()
    for place, source in enumerate(order):
        root, outer = _climb(subroots, place)
        for i, row in enumerate(trees[source]):
            steps = _climb(leaves[source], i)[1] + outer
            folded = _leaf((*row[:4], received(row[4])))
            for before, after in steps:
                folded = _h(before, folded, after)
            proof = _h(*[x for step in steps for x in step])
            out.add((row[0], leaves[source][i], subroots[place], root, proof, folded, folded == root))
    return out


def _rows() -> list[tuple]:
    rows = [(i * 3, f"s{i % 2}", "en", i, f"Text {i}", "x") for i in range(75)]
    rows += [(1000 + i, f"single{i}", None, None, "é:1" * i, None) for i in range(20)]
    return rows + [(5, None, None, None, None, None), (2**60 + 1, None, "", 0, "", None), (None, "s0", "en", 1, "no id", None), (None, "S0", "en", 1, "Z" * 300_000, None)]


@pytest.mark.parametrize("source", ["large", None])
def test_proofs_equal_a_plain_tree(spark, source):
    """Once with one source of more than a superblock, once with more sources than that."""
    rows = _rows() + [(i, source or f"of{i}", "en", i, str(i), None) for i in range(SUPERBLOCK + 40)]
    got = prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), F.regexp_replace("text", "Z|7", "#"))
    assert {tuple(r) for r in got.collect()} == _expected(rows, lambda t: t and t.replace("Z", "#").replace("7", "#"))


def test_one_row_repeated_rows_and_none(spark):
    one = [(1, "a", "en", 1, "x", None)]
    got = prove_rows(spark.createDataFrame(one, SCHEMA)).first()
    assert got["root"] == got["leaf"] == _leaf(one[0]) and got["proof_sha256"] == _h() and got["verified"]
    twice = prove_rows(spark.createDataFrame(one * 2, SCHEMA)).collect()
    assert len(twice) == 2 and all(r["verified"] and r["root"] == _h(_leaf(one[0]), _leaf(one[0])) for r in twice)
    assert prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_kept_proofs_lead_from_each_row_to_the_root(spark):
    for r in prove_rows(spark.createDataFrame(_rows(), SCHEMA), keep_proofs=True).collect():
        node = r["leaf"]
        for step in r["proof"]:
            node = _h(step["before"], node, step["after"])
        assert node == r["root"]

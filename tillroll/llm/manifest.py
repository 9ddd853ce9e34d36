"""A hash tree over a dataset, with a proof for every row that it belongs to the published root.

Each row is hashed to a leaf. The leaves of one source, in the order of their ids, are hashed in
runs of 16 until one digest remains, and the digests of all sources likewise give the root. Trees
are cut into superblocks of 4096 neighbours: one pass reduces every superblock to its top, and the
tops form the next, far smaller tree. On the way back, each superblock's rows are cogrouped with the
nodes that its top needs outside of it, which yields every row's proof and folds the row as
received up to the root. No source is ever held by one task.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored

FANOUT = 16
DEPTH = 3
SUPERBLOCK = FANOUT**DEPTH
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATHS = "tree string, position long, before array<string>, after array<string>, subroot string"


def leaf(text: Column) -> Column:
    """Digest of a row whose text is ``text``: every field with its length in bytes, so that no two
    different rows are hashed from the same characters."""
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: pd.DataFrame) -> list[list[str]]:
    """The digests of a superblock level by level, up to its top."""
    size, levels = int(nodes["size"].iloc[0]), [nodes["digest"].tolist()]
    while size > 1 and len(levels) <= DEPTH:
        last = levels[-1]
        levels.append([_digest(last[at : at + FANOUT]) for at in range(0, len(last), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _siblings(levels: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """What stands before and after node ``i`` in its run, on each level below the top."""
    before, after = [], []
    for level in levels[:-1]:
        at = i - i % FANOUT
        before.append("".join(level[at:i]))
        after.append("".join(level[i + 1 : at + FANOUT]))
        i //= FANOUT
    return before, after


def _top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    top, size = _levels(nodes)[-1][0], -(-int(nodes["size"].iloc[0]) // SUPERBLOCK)
    return pd.DataFrame([(key[0], key[1], size, top)], columns=["tree", "position", "size", "digest"])


def _node_paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes, above = nodes.sort_values("position"), outer.iloc[0]
    levels, rows = _levels(nodes), []
    for i, (tree, position) in enumerate(zip(nodes["tree"], nodes["position"])):
        before, after = _siblings(levels, i)
        rows.append((tree, position, before + list(above["before"]), after + list(above["after"]), above["subroot"]))
    return pd.DataFrame(rows, columns=["tree", "position", "before", "after", "subroot"])


def _row_proofs(root: str | None, keep: bool):
    def run(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        leaves, above = leaves.sort_values("position"), outer.iloc[0]
        levels, rows = _levels(leaves), []
        for i, (doc, own, folded) in enumerate(zip(leaves["doc_id"], leaves["digest"], leaves["received"])):
            before, after = _siblings(levels, i)
            steps = list(zip(before + list(above["before"]), after + list(above["after"])))
            for left, right in steps:
                folded = _digest([left, folded, right])
            proof = [{"before": a, "after": b} for a, b in steps] if keep else None
            rows.append((doc, own, above["subroot"], root, _digest([x for step in steps for x in step]), folded, folded == root, proof))
        return pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "proof"])

    return run


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Add the ``position`` of each row in its ``tree`` by ``order`` and the tree's ``size``. Rows are
    sorted over all tasks, so a large tree spans many of them."""
    keys = ("tree", *order)
    numbered = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), "ordered-leaves")
    numbered = numbered.withColumn("_part", F.shiftright("_at", 33))
    tree = W.partitionBy("tree")
    runs = numbered.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        "tree",
        "_part",
        (F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(tree).alias("size"),
    )
    return stored(numbered.join(stored(runs, "runs"), ["tree", "_part"]).withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"), "leaves")


def _superblocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"position div {SUPERBLOCK}").alias("superblock"))


def _rungs(leaves: DataFrame) -> list[DataFrame]:
    """``leaves``, the tops of their superblocks, the tops of those, up to one node per tree."""
    rungs, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        tops = _superblocks(rungs[-1].select("tree", "position", "size", "digest")).applyInPandas(_top, "tree string, position long, size long, digest string")
        rungs.append(stored(tops, "tops"))
        largest = -(-largest // SUPERBLOCK)
    return rungs


def _paths_down(rungs: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths to the root from the nodes of each rung in turn, down to the first of ``rungs``."""
    for nodes in reversed(rungs):
        paths = _superblocks(nodes).cogroup(paths.groupBy("tree", "position")).applyInPandas(_node_paths, _PATHS)
    return paths


def prove_rows(documents: DataFrame, received_text: Column | None = None, keep_proofs: bool = False) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``documents``
    (``doc_id, source, lang, n_chars, text``).

    ``received_text`` is the text as a later copy of the dataset holds it, by default unchanged.
    ``folded_root`` is what that copy's row gives with the original row's siblings, and
    ``verified`` tells whether it is the root. ``proof_sha256`` digests those siblings from the row
    to the root; with ``keep_proofs``, ``proof`` lists them per level. NULLs hash unlike any value.
    Rows without a source form a source of their own, the first. Rows with equal ids are ordered by
    their leaf, NULL ids first. An empty table has no root and gives no rows.
    """
    hashed = stored(
        documents.select(
            F.col("doc_id").cast("long").alias("number"),
            F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")).alias("tree"),
            leaf(F.col("text").cast("string")).alias("digest"),
            leaf((F.col("text") if received_text is None else received_text).cast("string")).alias("received"),
        ),
        "row-digests",
    )
    leaves = _in_order(hashed, "number", "digest").withColumn("doc_id", F.col("number").cast("string")).drop("number")
    sources = _rungs(leaves)
    subroots = _in_order(sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source")
    above = _rungs(subroots)
    top = above[-1].first()
    end = documents.sparkSession.range(1).selectExpr("'' AS tree", "0L AS position", "CAST(array() AS array<string>) AS before", "CAST(array() AS array<string>) AS after", "'' AS subroot")
    paths = stored(_paths_down(above[:-1], end), "source-paths") if len(above) > 1 else end
    at_source = subroots.select("position", F.col("source").alias("tree"), F.col("digest").alias("subroot")).join(paths.drop("tree", "subroot"), "position")
    outer = _paths_down(sources[1:-1], at_source.withColumn("position", F.lit(0).cast("long")))
    proofs = _superblocks(leaves).cogroup(outer.groupBy("tree", "position")).applyInPandas(
        _row_proofs(top and top["digest"], keep_proofs),
        "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean,"
        " proof array<struct<before: string, after: string>>",
    )
    proofs = proofs.withColumn("doc_id", F.col("doc_id").cast("long"))
    return proofs if keep_proofs else proofs.drop("proof")

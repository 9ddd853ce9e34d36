"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (``src > dst`` throughout)."""
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(least, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(least.select("src", F.col("low").alias("dst"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))"), F.sum(F.expr("xxhash64(dst, src) % 1000003"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``src``, ``dst``, both long), where
    ``component`` is the smallest node reachable.

    Links may repeat and point either way; self-links and NULL ends are ignored. Every step is
    a grouping and a join over the links, so a node with very many links is never gathered in
    one task. An empty table gives an empty result.
    """
    edges = stored(
        links.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        "links",
    )
    before, now = None, _state(edges)
    while now[0] and now != before:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, now = now, _state(edges)
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        edges.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    ).distinct()

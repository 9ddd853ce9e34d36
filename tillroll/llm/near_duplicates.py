"""Near-duplicate documents: minwise signatures, banding, confirmed links and components.

Two documents are linked when the distinct word shingles they share are at least
``threshold`` of all distinct shingles of the two. Texts with equal sets are folded into one
representative first. Signatures are cut into bands; documents that agree on a band share a
bucket, and every bucket is named after its smallest document. Grouping by that name brings
each candidate pair together once or a few times instead of once per band. Inside a group,
signatures rule out distant pairs and the full shingle sets confirm the rest; only the links
that join two parts of a group leave the task, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.scratch import stored
from tillroll.llm.shingles import MinHasher, mix, shingle_sets

BANDS = 32
ROWS = 4
# Shingles that one side of a block comparison holds in memory, about 8 bytes each.
BLOCK_SHINGLES = 2_000_000
BLOCK_DOCUMENTS = 2_000
# A pair at the threshold agrees on a share of its minima with this many standard errors to spare.
SLACK = 5.5


def _sketches(width: int, bands: int, rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = MinHasher(bands * rows)
        for batch in batches:
            out = []
            for doc, values in zip(batch["doc_id"], shingle_sets(batch["text"].tolist(), width)):
                set_a, set_b = (int(x) for x in np.array([values.sum(), mix(values).sum()], dtype=np.uint64).view(np.int64))
                out.append((doc, len(values), set_a, set_b, hasher(values).tobytes() if len(values) else None))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return run


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _block_links(threshold: float, width: int, size: int):
    least_agreement = threshold - SLACK * (threshold * (1 - threshold) / size) ** 0.5

    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Confirmed links that join the documents of one block pair as far as they can be joined."""
        group = group.sort_values("doc_id")
        docs, part = group["doc_id"].to_numpy(), group["part"].to_numpy()
        hasher, sets = MinHasher(size), list(shingle_sets(group["text"].tolist(), width))
        signatures = np.stack([hasher(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        parent, roots, links = list(range(len(docs))), np.arange(len(docs)), []
        names, places = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        mark = np.zeros(len(names), dtype=bool)
        across = len(np.unique(part)) > 1
        for i in range(len(docs) - 1):
            later = np.arange(i + 1, len(docs))
            fit = (roots[later] != roots[i]) & (np.minimum(sizes[later], sizes[i]) >= threshold * np.maximum(sizes[later], sizes[i]))
            if across:
                fit &= part[later] != part[i]
            later = later[fit]
            later = later[(signatures[later] == signatures[i]).mean(axis=1) >= least_agreement]
            if not len(later):
                continue
            own = places[ends[i] : ends[i + 1]]
            mark[own] = True
            for j in later:
                if _root(parent, i) == _root(parent, j):
                    continue
                shared = int(np.count_nonzero(mark[places[ends[j] : ends[j + 1]]]))
                if shared >= threshold * (sizes[i] + sizes[j] - shared):
                    a, b = sorted((_root(parent, i), _root(parent, j)))
                    parent[b] = a
                    links.append((docs[i], docs[j]))
            mark[own] = False
            roots = np.array([_root(parent, k) for k in range(len(docs))]) if links else roots
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    return run


def near_duplicates(documents: DataFrame, threshold: float = 0.75, width: int = 5, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest document reachable over links, and ``kept`` marks that one
    document. A text with fewer than ``width`` words is one shingle. NULL and blank texts have
    no shingles and stay alone, as does a text like no other. Other columns are ignored. The
    chance to miss a pair exactly at the threshold is ``(1 - threshold ** rows) ** bands``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(
        texts.mapInPandas(_sketches(width, bands, rows), "doc_id long, n_shingles long, set_a long, set_b long, signature binary"),
        "sketches",
    )
    filled = sketches.where("n_shingles > 0")
    same = filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    first = filled.join(same.select("doc_id"), "doc_id", "left_semi")
    step = 4 * rows
    banded = first.select(
        "doc_id",
        "n_shingles",
        F.expr(f"explode(transform(sequence(0, {bands - 1}), b -> xxhash64(b, substring(signature, b * {step} + 1, {step}))))").alias("bucket"),
    )
    hubs = banded.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("bucket", "hub")
    members = stored(banded.join(hubs, "bucket").select("hub", "doc_id", "n_shingles").distinct(), "bucket-members")
    blocks = members.groupBy("hub").agg(
        F.expr(f"CAST(greatest(ceil(sum(n_shingles) / {BLOCK_SHINGLES}), ceil(count(*) / {BLOCK_DOCUMENTS})) AS INT)").alias("parts")
    )
    placed = members.join(blocks, "hub").selectExpr("hub", "doc_id", "parts", "CAST(pmod(xxhash64(doc_id), parts) AS INT) AS part")
    paired = placed.withColumn("other", F.expr("explode(sequence(0, parts - 1))")).selectExpr(
        "hub", "doc_id", "part", "least(part, other) AS low", "greatest(part, other) AS high"
    )
    # candidates grow with the corpus, so they are merged with the texts at every size
    found = texts.join(paired.hint("merge"), "doc_id").groupBy("hub", "low", "high")
    links = found.applyInPandas(_block_links(threshold, width, bands * rows), "src long, dst long")
    joined = connected_components(links).withColumnRenamed("node", "first_id")
    classes = same.withColumnRenamed("doc_id", "first_id").join(joined, "first_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component")
    )
    return sketches.join(classes, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def one_of_each(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one row kept of each group of near-duplicates, all columns kept.

    It is the one with the smallest ``doc_id``. Ids may repeat or be NULL: every row is told from
    the others by a number of its own.
    """
    row = "_row"
    while row in documents.columns:
        row += "_"
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    grouped = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), **options).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first")
    kept = grouped.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").drop(row)

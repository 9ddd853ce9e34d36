"""Approximate nearest vectors through the order in which they see a few fixed pivots.

Close vectors see the pivots in a similar order. Every vector is represented by its nearest
pivots in order and posted, with the position, in the inverted file of each of them. A query
reads the files of its own nearest pivots and adds up how much closer each posting brings the
two orders (the Spearman footrule, with absent pivots at the end). Orders know only angles, but
inner products grow with length too, so that closeness is multiplied by the vector's length.
The best share of a segment by the result is ranked again by true inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored
from tillroll.llm.vector_blocks import best_rows, search_blocks, unpack, usable_vectors

# Least pivots, and the least of them that an order holds. Wide vectors need more of both, because
# their distances to few pivots are all alike: as many pivots as numbers, and a third of that in order.
PIVOTS = 256
ORDER = 32
# Distinct vectors that pivots are drawn from, per pivot.
DRAWN = 4
# Share of a segment ranked again by true products, and the least number of its vectors.
RERANKED = 0.35
LEAST_RERANKED = 500


def choose_pivots(vectors: DataFrame, pivots: int) -> dict[int, np.ndarray]:
    """For each width, up to ``pivots`` distinct vectors (or as many as the width, if more), drawn by a
    hash of the vector's values. Only the few rows with the lowest hashes are shuffled."""
    draw = F.pmod(F.xxhash64("vector"), F.lit(1 << 40))
    drawn = vectors.select("vector", F.size("vector").alias("width"), draw.alias("draw"))
    found = {}
    for r in drawn.groupBy("width").agg(F.approx_count_distinct("draw").alias("distinct")).collect():
        wanted = max(pivots, r["width"])
        low = drawn.where((F.col("width") == r["width"]) & (F.col("draw") <= DRAWN * wanted / r["distinct"] * (1 << 40)))
        found[r["width"]] = np.stack([np.array(v["vector"]) for v in low.distinct().orderBy("draw").limit(wanted).collect()])
    return found


def _orders(vectors: np.ndarray, pivots: np.ndarray, size: int) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True) * np.linalg.norm(pivots, axis=1)
    return np.argsort(-(vectors @ pivots.T) / lengths, axis=1, kind="stable")[:, :size]


def _search(pivots: dict[int, np.ndarray], order: int, share: float, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, vectors = unpack(row.ids, row.vectors)
                query_ids, queries = unpack(row.query_ids, row.queries)
                own = pivots[vectors.shape[1]]
                size = min(max(order, vectors.shape[1] // 3), len(own))
                seen, lengths = _orders(vectors, own, size), np.linalg.norm(vectors, axis=1)
                # inverted files: postings of pivot p are posted[ends[p]:ends[p + 1]], with their positions
                by_pivot = np.argsort(seen, axis=None, kind="stable")
                posted, position = by_pivot // size, by_pivot % size
                ends = np.concatenate([[0], np.cumsum(np.bincount(seen.ravel(), minlength=len(own)))])
                # how much a shared pivot at positions i and j lowers the footrule distance
                i, j = np.meshgrid(np.arange(size), np.arange(size), indexing="ij")
                saved = ((size - i) + (size - j) - np.abs(i - j)).astype(np.float32)
                count = min(len(ids), max(LEAST_RERANKED, 4 * k, int(share * len(ids))))
                out = []
                for q, query, near in zip(query_ids, queries, _orders(queries, own, size)):
                    files = [slice(ends[p], ends[p + 1]) for p in near]
                    closer = lengths * np.bincount(
                        np.concatenate([posted[f] for f in files]), np.concatenate([saved[at, position[f]] for at, f in enumerate(files)]), minlength=len(ids)
                    )
                    edge = np.partition(closer, len(ids) - count)[len(ids) - count]
                    chosen = np.flatnonzero(closer >= edge)
                    # one product at a time in a fixed order, so a score does not depend on its block
                    scores = vectors[chosen] @ query
                    kept = scores >= np.partition(scores, max(0, len(scores) - k - 1))[max(0, len(scores) - k - 1)] - 1e-9
                    chosen = chosen[kept]
                    out += best_rows(int(q), ids[chosen], (vectors[chosen] * query).sum(axis=1), k)
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def nearest_vectors(embeddings: DataFrame, queries_every: int = 20, k: int = 20, pivots: int = PIVOTS, order: int = ORDER, share: float = RERANKED) -> DataFrame:
    """About the ``k`` largest inner products per query over all other rows of ``embeddings``
    (``vec_id``, ``embedding``): ``query_id, rank, vec_id, score``.

    Every vector is indexed; pivots are a fixed number of them. Queries are the rows whose id
    ``queries_every`` divides. Vectors that are NULL, empty, all zero or hold NULL or non-finite
    components take no part. Ties go to the smaller id; fewer candidates give fewer rows.
    """
    vectors = stored(usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0)), "vectors")
    return search_blocks(embeddings, queries_every, k, "double", _search(choose_pivots(vectors, pivots), order, share, k), vectors)

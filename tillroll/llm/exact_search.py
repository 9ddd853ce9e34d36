"""Exact largest inner products, pruned by vector length and by rotated partial sums.

Vectors are turned into small integers, so scores are exact. The principal directions of all
vectors (from their matrix of second moments, which is as wide as a vector whatever the
number of rows) put most of a product into its first terms. A task takes its candidates by
descending length, a slice at a time: a slice is skipped when length alone cannot beat the
query's k-th best score so far, and a candidate is dropped when its partial sum plus the
Cauchy-Schwarz bound on the rest cannot. Only what survives gets its exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored
from tillroll.llm.vector_blocks import best_rows, search_blocks, unpack, usable_vectors

SCALE = 256
SLICE = 1024
# Share of the rotated terms in the partial sum.
HEAD = 0.5


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        widths = batch["vector"].map(len).to_numpy()
        for width in np.unique(widths):
            rows = np.stack(batch["vector"].to_numpy()[widths == width])
            sums[width] = sums.get(width, 0) + rows.T @ rows
    yield pd.DataFrame([(int(w), m.tobytes()) for w, m in sums.items()], columns=["width", "moments"])


def _add(group: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(m, dtype=np.float64) for m in group["moments"])
    return pd.DataFrame({"width": [group["width"].iloc[0]], "moments": [total.tobytes()]})


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector width, orthonormal directions from the most to the least energy."""
    parts = vectors.select("vector").mapInPandas(_moments, "width int, moments binary")
    rows = parts.groupBy("width").applyInPandas(_add, "width int, moments binary").collect()
    return {r["width"]: np.linalg.svd(np.frombuffer(r["moments"], dtype=np.float64).reshape(r["width"], -1))[0] for r in rows}


def _search(axes: dict[int, np.ndarray], k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, vectors = unpack(row.ids, row.vectors)
                query_ids, queries = unpack(row.query_ids, row.queries)
                turn = axes[vectors.shape[1]]
                head = max(1, int(HEAD * len(turn)))
                lengths = np.linalg.norm(vectors, axis=1)
                order = np.argsort(-lengths, kind="stable")
                ids, vectors, lengths = ids[order], vectors[order], lengths[order]
                turned, asked = vectors @ turn, queries @ turn
                rest = np.linalg.norm(turned[:, head:], axis=1)
                asked_rest, asked_length = np.linalg.norm(asked[:, head:], axis=1), np.linalg.norm(queries, axis=1)
                floor = np.full(len(queries), -np.inf)
                hits: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in queries]
                for at in range(0, len(ids), SLICE):
                    part = slice(at, at + SLICE)
                    live = np.flatnonzero(asked_length * lengths[at] * (1 + 1e-9) + 1e-6 >= floor)
                    if not len(live):
                        break
                    bound = asked[live, :head] @ turned[part, :head].T + np.outer(asked_rest[live], rest[part])
                    bound += 1e-9 * np.outer(asked_length[live], lengths[part]) + 1e-6
                    for q, own in zip(live, bound >= floor[live, None]):
                        near = np.flatnonzero(own) + at
                        near = near[ids[near] != query_ids[q]]
                        if len(near):
                            hits[q].append((ids[near], vectors[near] @ queries[q]))
                            scores = np.concatenate([s for _, s in hits[q]])
                            if len(scores) >= k:
                                floor[q] = np.partition(scores, len(scores) - k)[len(scores) - k]
                                hits[q] = [(i[s >= floor[q]], s[s >= floor[q]]) for i, s in hits[q]]
                out = [r for q, own in zip(query_ids, hits) if own for r in best_rows(int(q), *(np.concatenate(x) for x in zip(*own)), k)]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "int64"})

    return run


def top_products(embeddings: DataFrame, queries_every: int = 50, k: int = 5, scale: int = SCALE) -> DataFrame:
    """Each query's ``k`` largest integer inner products over all other rows of ``embeddings``
    (``vec_id``, ``embedding``): ``query_id, rank, vec_id, score``.

    A component x counts as ``floor(scale * x)``. Queries are the rows whose id ``queries_every``
    divides. Vectors that are NULL, empty or hold NULL or non-finite components take no part,
    and vectors of different widths are not compared. Fewer candidates give fewer rows.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = stored(usable_vectors(embeddings).withColumn("vector", whole), "vectors")
    return search_blocks(embeddings, queries_every, k, "long", _search(principal_axes(vectors), k), vectors)

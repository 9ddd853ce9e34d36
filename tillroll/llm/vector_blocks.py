"""Vectors gathered into blocks, so that searches run as matrix products inside tasks.

A search compares blocks of queries with segments of candidates. Candidates stay where they
are dealt; the much smaller query blocks are copied once per segment and meet it in a join on its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored

SEGMENT_VECTORS = 8192
QUERY_VECTORS = 1024
_BLOCK = "ids binary, vectors binary"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of rows whose vector is neither NULL nor empty and holds finite numbers only."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite
    )


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("vec_id")
    ids, vectors = group["vec_id"].to_numpy(dtype=np.int64), np.stack(group["vector"].to_numpy())
    return pd.DataFrame({"block": [group["block"].iloc[0]], "width": [vectors.shape[1]], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, dtype=np.int64)
    return own, np.frombuffer(vectors, dtype=np.float64).reshape(len(own), -1)


def blocks_of(vectors: DataFrame, rows: int, size: int) -> DataFrame:
    """``vectors`` dealt by id into blocks of about ``size``: ``block, width, ids, vectors``.

    Vectors of different widths never share a block and are never compared.
    """
    count = 1 + rows // size
    dealt = vectors.withColumns({"width": F.size("vector"), "block": F.expr(f"CAST(pmod(xxhash64(vec_id), {count}) AS INT)")})
    return dealt.groupBy("width", "block").applyInPandas(_pack, f"block int, width int, {_BLOCK}")


def search_blocks(
    embeddings: DataFrame, queries_every: int, k: int, score_type: str, search: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], vectors: DataFrame | None = None
) -> DataFrame:
    """The ``k`` best rows per query: ``query_id, rank, vec_id, score``, ties to the smaller id.

    Queries are the vectors whose id ``queries_every`` divides. ``search`` receives rows with a
    segment's ``ids, vectors`` and a query block's ``query_ids, queries`` and returns the best
    ``query_id, vec_id, score`` of each pair of blocks.
    """
    vectors = stored(usable_vectors(embeddings), "vectors") if vectors is None else vectors
    chosen = vectors.where(F.col("vec_id") % queries_every == 0)
    rows = vectors.count()
    segments = blocks_of(vectors, rows, SEGMENT_VECTORS)
    queries = blocks_of(chosen, chosen.count(), QUERY_VECTORS).selectExpr("width", "ids AS query_ids", "vectors AS queries")
    sent = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(rows // SEGMENT_VECTORS))))
    # merged, since one copy of the queries may look small enough to broadcast, but all copies are not
    pairs = stored(segments, "vector-segments").join(sent.hint("merge"), ["width", "block"]).select("ids", "vectors", "query_ids", "queries")
    found = pairs.mapInPandas(search, f"query_id long, vec_id long, score {score_type}")
    best = found.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))).alias("best"))
    return best.select("query_id", F.posexplode(F.slice("best", 1, k)).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.low")).alias("score")
    )


def best_rows(query: int, ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` highest scores among ``ids`` other than the query itself, ties to smaller ids."""
    other = ids != query
    ids, scores = ids[other], scores[other]
    if len(ids) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = scores >= edge
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return [(query, int(ids[i]), scores[i].item()) for i in order]

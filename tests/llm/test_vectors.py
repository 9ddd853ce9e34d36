"""Vector searches against brute force, with vectors that take no part."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm.exact_search import top_products
from tillroll.llm.permutation_index import nearest_vectors


@pytest.fixture(scope="module")
def vectors():
    made = np.random.default_rng(3).normal(size=(1500, 16)).round(3)
    made[400:420] = made[400]  # repeated vectors tie
    return made


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5050, [], "x"), (5100, [float("nan")] * 16, "x"), (5200, [None] + [1.0] * 15, "x"), (5300, [float("inf")] * 16, "x")]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")


def _best(vectors, every, k):
    for q in range(0, len(vectors), every):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:k]
        yield from ((q, rank, int(i), scores[i]) for rank, i in enumerate(order, 1))


def test_top_products_are_exact(embeddings, vectors):
    got = sorted(tuple(r[c] for c in ("query_id", "rank", "vec_id", "score")) for r in top_products(embeddings).collect())
    assert got == sorted((q, r, i, int(s)) for q, r, i, s in _best(np.floor(256 * vectors), 50, 5))


def test_nearest_vectors_are_mostly_found(embeddings, vectors):
    got = {(r["query_id"], r["vec_id"]): r["score"] for r in nearest_vectors(embeddings).collect()}
    expected = {(q, i): s for q, _, i, s in _best(vectors, 20, 20)}
    assert len(got) == len(expected) and len(got.keys() & expected.keys()) >= 0.9 * len(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got.keys() & expected.keys())


def test_long_vectors_at_a_wider_angle_are_found(spark):
    draw = np.random.default_rng(5)
    made = draw.normal(size=(3000, 32))
    made *= (draw.lognormal(sigma=1.0, size=3000) / np.linalg.norm(made, axis=1))[:, None]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in nearest_vectors(rows).collect()}
    expected = {(q, i) for q, _, i, _ in _best(made, 20, 20)}
    assert len(got & expected) >= 0.95 * len(expected)


def test_wide_vectors_in_random_directions_are_found(spark):
    made = np.random.default_rng(9).normal(size=(4000, 384)).round(3)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in nearest_vectors(rows, queries_every=100).collect()}
    expected = {(q, i) for q, _, i, _ in _best(made, 100, 20)}
    assert len(got & expected) >= 0.9 * len(expected)


def test_searches_cross_segments_without_a_join_on_one_key(spark, embeddings, vectors, monkeypatch):
    monkeypatch.setattr("tillroll.llm.vector_blocks.SEGMENT_VECTORS", 200)
    got = top_products(embeddings)
    assert sorted(tuple(r[c] for c in ("query_id", "rank", "vec_id", "score")) for r in got.collect()) == sorted(
        (q, r, i, int(s)) for q, r, i, s in _best(np.floor(256 * vectors), 50, 5)
    )


def test_copies_of_the_queries_are_not_broadcast(embeddings):
    for found in (top_products(embeddings), nearest_vectors(embeddings)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, [1.0, 2.0]), (3, [1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in nearest_vectors(rows).collect()] == [(0, 1, 2)]
    assert [tuple(r) for r in top_products(rows).orderBy("rank").collect()] == [(0, 1, 2, 65536), (0, 2, 1, 0)]
    assert top_products(rows.where("vec_id < 0")).count() == nearest_vectors(rows.where("vec_id < 0")).count() == 0

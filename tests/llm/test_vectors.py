"""Vector operators against brute force, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from reelhouse.llm import ball_tree, vector_graph

ODD = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None] + [0.0] * 6), (904, [float("nan")] * 8)]


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + 0.1 * draw.normal(size=8)).tolist()) for i in range(400)]
    rows += [(500 + i, rows[0][1]) for i in range(20)] + ODD
    return spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<float>, node long")


def whole(rows):
    return {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all()}


def test_search_is_exact(vectors):
    rows = {i: np.floor(256 * v).astype(int) for i, v in whole(vectors.select("vec_id", "embedding").collect()).items()}
    got = ball_tree.top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5).collect()
    expected = []
    for q in (i for i in rows if i % 50 == 0):
        scored = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scored)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_links_and_components(vectors):
    got = {r.vec_id: r for r in vector_graph.near_duplicate_vectors(vectors).collect()}
    rows = {i: v / np.linalg.norm(v) for i, v in whole(vectors.select("vec_id", "embedding").collect()).items() if v.any()}
    linked = {i: {j for j, w in rows.items() if j != i and v @ w >= 0.9} for i, v in rows.items()}
    assert sum(got[i].n_links for i in rows) >= 0.95 * sum(map(len, linked.values()))
    assert all(got[i].n_links <= len(linked[i]) for i in rows)
    for i, _ in ODD:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert all(got[i].component_id == got[0].component_id for i in range(500, 520))


def test_pairs_beside_a_large_group(spark, monkeypatch):
    """Lone pairs keep their links although nearly all links belong to one large group."""
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 8)
    draw = np.random.default_rng(9)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    group = unit(draw.normal(size=(1, 64))) + 0.02 * draw.normal(size=(400, 64))
    left = unit(draw.normal(size=(500, 64)))
    aside = draw.normal(size=(500, 64))
    aside = unit(aside - (aside * left).sum(axis=1, keepdims=True) * left)
    right = 0.92 * left + np.sqrt(1 - 0.92**2) * aside
    rows = enumerate(np.concatenate([group, left, right]).tolist())
    table = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in vector_graph.near_duplicate_vectors(table).collect()}
    assert sum(got[900 + i] == got[400 + i] for i in range(500)) >= 0.95 * 500


def test_empty_table(vectors):
    assert vector_graph.near_duplicate_vectors(vectors.limit(0)).count() == 0
    assert ball_tree.top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0

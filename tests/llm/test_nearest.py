"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rankfeat.llm import nearest
from rankfeat.llm.storage import read_table


def brute_force(ids, matrix, query_id, vector, k=10):
    distance = np.sqrt(((matrix - vector) ** 2).sum(1))
    order = [i for i in np.lexsort((ids, distance)) if ids[i] != query_id]
    return [(int(ids[i]), float(distance[i])) for i in order[:k]]


def test_recall_on_embeddings(spark, sf_small):
    table = nearest.usable_vectors(read_table(spark, sf_small.replace("sf0.01", "sf0.1"), "embeddings")).toPandas()
    out = nearest.search_embeddings(spark, sf_small.replace("sf0.01", "sf0.1")).toPandas()
    ids, matrix = table["id"].to_numpy(), np.stack(table["vector"])
    hits = total = 0
    for query_id, rows in out.groupby("query_id"):
        expected = brute_force(ids, matrix, query_id, matrix[ids == query_id][0])
        assert rows.sort_values("rank")["rank"].tolist() == list(range(1, 11))
        hits += len({i for i, _ in expected} & set(rows.vec_id))
        total += 10
    assert out.query_id.nunique() == (ids % 100 == 0).sum()
    assert hits / total >= 0.9


def test_recall_with_many_lists(spark, monkeypatch):
    # Short lists give a small table as many of them as a large one has.
    monkeypatch.setattr(nearest, "LIST_ROWS", 10)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(20_000, 32))
    ids = np.arange(len(matrix))
    table = pa.table({"id": ids, "vector": pa.array(list(matrix), pa.list_(pa.float64()))})
    vectors = spark.createDataFrame(table)
    out = nearest.nearest_neighbours(vectors, vectors.filter("id % 200 = 0")).toPandas()
    found = out.groupby("query_id")["id"].agg(set)
    hits = [len({i for i, _ in brute_force(ids, matrix, q, matrix[q])} & found[q]) for q in ids[::200]]
    assert np.mean(hits) >= 9


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [4.0, 4.0]), (9, [1.0]), (None, [1.0, 1.0])]
    vectors = nearest.usable_vectors(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, id string"))
    out = nearest.nearest_neighbours(vectors, vectors.filter("id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.id, r.distance) for r in out] == [(1, 1, 0.0), (2, 2, 0.0), (3, 8, 5.0)]
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_walk_finds_the_nearest_centroids():
    points = np.random.default_rng(0).normal(size=(5000, 16))
    graph = nearest.CentroidGraph.build(points, 300)
    found, distance = graph.search(points[:200])
    exact = np.sqrt(((points[:200, None] - graph.centroids[None]) ** 2).sum(-1)).min(1)
    assert np.mean(np.isclose(distance[:, 0], exact)) > 0.97


def test_walk_reaches_all_centroids_about_as_near():
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(60, 16)) * 3
    points = middles[rng.integers(0, 60, 8000)] + rng.normal(size=(8000, 16))
    graph = nearest.CentroidGraph.build(points, 512)
    exact = np.sqrt(((points[:64, None] - graph.centroids[None]) ** 2).sum(-1))
    near = exact <= 1.2 * exact.min(1, keepdims=True)
    distance = graph.within(points[:64], 1.2)
    seen = ~np.isnan(distance)
    assert np.allclose(distance[seen], exact[seen])
    assert seen[near].mean() > 0.98
    assert seen.mean() < 0.6
    assert not np.isnan(graph.within(points[:64], np.inf)).any()

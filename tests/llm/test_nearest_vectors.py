"""The search for nearest vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.llm import nearest_vectors
from reelrank.llm.nearest_vectors import ListIndex, balanced_centroids, fit_index, search_nearest, walk_to_lists

SCHEMA = "vec_id long, embedding array<float>"


def nearest(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    others = [(i, float(np.einsum("i,i->", vectors[query], v))) for i, v in vectors.items() if i != query]
    return sorted(others, key=lambda pair: (-pair[1], pair[0]))[:k]


def found(frame) -> dict[int, list[tuple[int, float]]]:
    lists: dict[int, list[tuple[int, float]]] = {}
    for row in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        lists.setdefault(row.query_id, []).append((row.id, row.score))
        assert row.rank == len(lists[row.query_id])
    return lists


def test_copies_odd_vectors_and_ties(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 6).astype(float) for i in range(40)} | {i: np.array([2.0, 1, 0, 0, 0, 0]) for i in range(40, 90)}
    vectors = {i: v for i, v in vectors.items() if v.any()}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(45, vectors[45].tolist())]  # one row twice
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0], [float("nan")] * 6, [float("inf"), 1.0]]
    rows += [(100 + i, v) for i, v in enumerate(odd)] + [(None, [9.0] * 6), (110, [-0.0, 4.0])]  # the last one ends in zeros
    vectors[110] = np.array([0, 4.0, 0, 0, 0, 0])
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS list", "3 AS score").repartition(4)
    got = found(search_nearest(table, table.where("vec_id % 5 = 0 OR vec_id > 80"), k=7))
    assert got == {q: nearest(vectors, q, 7) for q in vectors if q % 5 == 0 or q > 80}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5])], SCHEMA)
    assert found(search_nearest(table, table)) == {1: [(2, 0.5)], 2: [(1, 0.5)]}
    assert found(search_nearest(table.limit(0), table)) == found(search_nearest(table, table.limit(0))) == {}
    assert search_nearest(table.where("vec_id < 0"), table.where("vec_id < 0")).columns == ["query_id", "rank", "id", "score"]


@pytest.mark.parametrize("meeting_rows", [20_000, 60])
def test_recall_in_clustered_vectors_of_all_lengths(spark, monkeypatch, meeting_rows):
    monkeypatch.setattr(nearest_vectors, "MEETING_ROWS", meeting_rows)
    monkeypatch.setattr(nearest_vectors, "LIST_SIZE", 64)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    points = (centres[rng.integers(0, 30, 4000)] + rng.normal(size=(4000, 16)) * 0.3) * rng.uniform(0.2, 2, (4000, 1))
    points = points.astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], SCHEMA).repartition(4)
    got = found(search_nearest(table, table.where("vec_id % 20 = 0")))
    scores = points[::20] @ points.T
    scores[np.arange(200), np.arange(200) * 20] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert len(got) == 200 and all(len(pairs) == 20 for pairs in got.values())
    assert all(np.isclose(score, points[q] @ points[i]) for q, pairs in got.items() for i, score in pairs)
    assert np.mean([len({i for i, _ in got[q * 20]} & set(best[q])) / 20 for q in range(200)]) >= 0.93


def test_clusters_are_balanced_and_the_graph_leads_to_the_nearest_lists():
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(size=(2000, 8)), rng.normal(size=(2000, 8)) * 0.01])  # half of them nearly equal
    centroids = balanced_centroids(points, 100, rng)
    assert 100 <= len(centroids) <= 140
    index = fit_index(points, 100, float(np.linalg.norm(points, axis=1).max()), 10)
    assert isinstance(index, ListIndex) and index.radius >= 1
    aimed = index.aimed(points[::40])
    away = np.linalg.norm(aimed[:, None] - index.centroids[None], axis=2)
    seen = walk_to_lists(index, aimed, 1.0)
    assert np.mean(np.isclose(seen.min(axis=1), away.min(axis=1), atol=1e-3)) > 0.98

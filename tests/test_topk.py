"""Exact top-k scoring against brute force on factors the tests make up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators.topk import TopKScorer, flatten_recommendations, recommend_top_k


def _factors(spark, n, rank, seed, start=1):
    rng = np.random.default_rng(seed)
    # Scores in steps of 1/64 keep float32 sums exact; a per-row offset breaks ties.
    mat = np.floor(rng.random((n, rank)) * 8) / 8
    mat[:, -1] = (np.arange(n) + 1) / (8 * (n + 1))
    rows = [(int(start + i), [float(x) for x in mat[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, features array<float>"), mat


def _brute(users, items, k, exclude=None):
    out = {}
    scores = users[1] @ items[1].T
    for r, uid in enumerate(users[0]):
        order = sorted(range(len(items[0])), key=lambda j: (-scores[r, j], items[0][j]))
        order = [j for j in order if not exclude or items[0][j] not in exclude.get(uid, set())]
        out[uid] = [int(items[0][j]) for j in order[:k]]
    return out


@pytest.mark.parametrize("n_items,k,bound", [(50, 10, 1 << 28), (7, 10, 1 << 28), (300, 10, 4000)])
def test_flat_top_k_matches_brute_force(spark, n_items, k, bound):
    users, umat = _factors(spark, 40, 16, 1)
    items, imat = _factors(spark, n_items, 16, 2, start=1000)
    got = recommend_top_k(users, items, k, max_broadcast_bytes=bound).collect()
    expected = _brute((list(range(1, 41)), umat), (list(range(1000, 1000 + n_items)), imat), k)
    by_user = {}
    for r in sorted(got, key=lambda r: (r.userId, r.rank)):
        by_user.setdefault(r.userId, []).append(r.movieId)
        assert r.rating == pytest.approx(float(umat[r.userId - 1] @ imat[r.movieId - 1000]), rel=1e-6)
    assert by_user == expected


def test_nested_lists_flatten_to_the_flat_form(spark):
    users, _ = _factors(spark, 25, 16, 3)
    items, _ = _factors(spark, 60, 16, 4, start=500)
    nested = recommend_top_k(users, items, 10, nested=True)
    flat = recommend_top_k(users, items, 10)
    assert sorted(flatten_recommendations(nested).collect()) == sorted(flat.collect())


def test_sharded_scoring_equals_single_broadcast(spark):
    users, _ = _factors(spark, 30, 16, 5)
    items, _ = _factors(spark, 200, 16, 6, start=10)
    one = TopKScorer(items, 10)
    many = TopKScorer(items, 10, max_broadcast_bytes=2000)
    assert one.n_shards == 1 and many.n_shards > 1
    assert sorted(one.recommend(users).collect()) == sorted(many.recommend(users).collect())
    assert sorted(one.recommend(users, nested=True).collect()) == sorted(
        many.recommend(users, nested=True).collect()
    )


def test_sharded_cells_match_broadcast_with_blocks_and_exclusions(spark, monkeypatch):
    from reelrank.operators import topk

    # A small user block forces several user blocks as well as several item shards.
    monkeypatch.setattr(topk, "USER_BLOCK_BYTES", 500)
    users, _ = _factors(spark, 30, 16, 11)
    items, _ = _factors(spark, 120, 16, 12, start=10)
    seen = spark.createDataFrame(
        [(1, list(range(10, 60))), (2, list(range(10, 130))), (3, []), (4, None)],
        "id bigint, seen array<bigint>",
    )
    rows = users.join(seen, "id", "left")
    one = TopKScorer(items, 10)
    many = TopKScorer(items, 10, max_broadcast_bytes=1500)
    assert many.n_shards > 2
    assert sorted(one.recommend(rows, exclude_col="seen").collect()) == sorted(
        many.recommend(rows, exclude_col="seen").collect()
    )
    assert sorted(one.recommend(rows, exclude_col="seen", nested=True).collect()) == sorted(
        many.recommend(rows, exclude_col="seen", nested=True).collect()
    )


def test_excluded_items_do_not_compete(spark):
    users, umat = _factors(spark, 5, 16, 7)
    items, imat = _factors(spark, 12, 16, 8, start=100)
    exclude = {1: {100, 101, 102}, 2: set(range(100, 112)), 3: set(range(100, 105))}
    rows = users.join(
        spark.createDataFrame([(u, sorted(s)) for u, s in exclude.items()], "id bigint, seen array<bigint>"),
        "id",
        "left",
    )
    got = TopKScorer(items, 10).recommend(rows, exclude_col="seen").collect()
    by_user = {}
    for r in sorted(got, key=lambda r: (r.userId, r.rank)):
        by_user.setdefault(r.userId, []).append(r.movieId)
    expected = _brute((list(range(1, 6)), umat), (list(range(100, 112)), imat), 10, exclude)
    expected = {u: v for u, v in expected.items() if v}
    assert by_user == expected
    assert 2 not in by_user  # every item excluded: no rows at all


def test_no_items_gives_no_rows(spark):
    users, _ = _factors(spark, 3, 16, 9)
    empty = spark.createDataFrame([], "id bigint, features array<float>")
    assert recommend_top_k(users, empty, 10).count() == 0
    assert recommend_top_k(users, empty, 10, nested=True).count() == 0


def test_tiny_model_scores_are_not_clipped(spark):
    # Two users and three movies with hand-picked factors.
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 2.0])], "id bigint, features array<float>")
    items = spark.createDataFrame(
        [(10, [4.0, 0.5]), (20, [3.0, 2.0]), (30, [1.0, 1.5])], "id bigint, features array<float>"
    )
    got = {(r.userId, r.rank): (r.movieId, r.rating) for r in recommend_top_k(users, items, 2).collect()}
    assert got == {(1, 1): (10, 4.0), (1, 2): (20, 3.0), (2, 1): (20, 5.5), (2, 2): (30, 3.5)}
    assert recommend_top_k(users, items, 10).where(F.col("userId") == 1).count() == 3

"""Ranking metrics and RMSE on small hand-built lists and ratings."""

from __future__ import annotations

import math

import pytest

from reelrank.operators.ranking import mean_ranking_metrics, user_ranking_metrics

NAN = float("nan")


def _lists(spark, lists):
    rows = [(u, r + 1, m) for u, ms in lists.items() for r, m in enumerate(ms)]
    return spark.createDataFrame(rows, "userId bigint, rank int, movieId bigint")


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, rating float, timestamp bigint")


def _gain(r):
    return 1 / math.log2(r + 1)


def test_precision_and_ndcg_at_3(spark):
    lists = _lists(spark, {1: [10, 20, 30], 2: [10, 20, 30], 3: [20, 10], 4: [10, 20, 30]})
    relevant = [(1, 10), (1, 30), (2, 40), (3, 10), (3, 30), (3, 40), (3, 50), (5, 10)]
    # Odd rows: a low rating, a null rating and a null user never count.
    ratings = _ratings(spark, [(u, m, 4.5, 1) for u, m in relevant] + [(2, 20, 1.0, 1), (1, 99, None, 1), (None, 10, 5.0, 1)])
    got = {r.userId: r for r in user_ranking_metrics(lists, ratings, k=3).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].precision_at_3 == pytest.approx(2 / 3)
    assert got[1].ndcg_at_3 == pytest.approx((_gain(1) + _gain(3)) / (_gain(1) + _gain(2)))
    assert got[1].ndcg_at_3 == pytest.approx(0.919721, abs=1e-6)
    assert got[2].precision_at_3 == 0 and got[2].ndcg_at_3 == 0
    assert got[3].precision_at_3 == pytest.approx(1 / 3)
    assert got[3].ndcg_at_3 == pytest.approx(0.296082, abs=1e-6)
    mean = mean_ranking_metrics(user_ranking_metrics(lists, ratings, k=3), k=3).first()
    assert mean.n_users == 3
    assert mean.mean_precision_at_3 == pytest.approx(1 / 3)
    assert mean.mean_ndcg_at_3 == pytest.approx(0.405268, abs=1e-6)


def test_repeated_relevant_rows_enlarge_ideal_dcg_and_nan_counts(spark):
    lists = _lists(spark, {1: [10, 20]})
    ratings = _ratings(spark, [(1, 10, 5.0, 1), (1, 10, 4.0, 2), (1, 20, NAN, 3)])
    row = user_ranking_metrics(lists, ratings, k=10).first()
    assert row.n_relevant == 3 and row.n_hits == 2
    assert row.precision_at_10 == pytest.approx(0.2)
    assert row.ndcg_at_10 == pytest.approx((_gain(1) + _gain(2)) / (_gain(1) + _gain(2) + _gain(3)))


def test_no_evaluated_user_gives_null_means(spark):
    lists = _lists(spark, {1: [10]})
    ratings = _ratings(spark, [(2, 10, 5.0, 1)])
    mean = mean_ranking_metrics(user_ranking_metrics(lists, ratings)).first()
    assert mean.n_users == 0 and mean.mean_precision_at_10 is None and mean.mean_ndcg_at_10 is None

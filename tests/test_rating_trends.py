"""Intervals, diversified lists, daily summaries and shift points against brute force."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np
import pytest

from table_folders import data_root, duck_for
from reelrank.operators.confidence import bootstrap_intervals
from reelrank.operators.diversity import Catalog, diversified_top_k, fill_places
from reelrank.operators.ranking import unbiased_metrics
from reelrank.plans import evaluation_jobs, ratings_jobs

FACTORS = "id long, features array<float>"


def test_intervals_agree_with_redrawing_users(spark):
    rng = np.random.default_rng(0)
    weight = rng.integers(1, 50, 400)
    total = weight * rng.gamma(2, 1, 400)
    rows = [("a", i, float(t), float(w)) for i, (t, w) in enumerate(zip(total, weight))] + [("b", 7, 3.0, 2.0)]
    table = spark.createDataFrame(rows, "metric string, userId long, total double, weight double")
    got = {r.metric: r for r in bootstrap_intervals(table.repartition(5)).collect()}
    drawn = rng.integers(0, 400, (4000, 400))
    low, high = np.quantile(total[drawn].sum(axis=1) / weight[drawn].sum(axis=1), [0.025, 0.975])
    assert got["a"].n_users == 400 and math.isclose(got["a"].value, total.sum() / weight.sum())
    assert abs(got["a"].low - low) < 0.1 * (high - low) and abs(got["a"].high - high) < 0.1 * (high - low)
    assert (got["b"].value, got["b"].low, got["b"].high) == (1.5, 1.5, 1.5)
    again = {r.metric: r for r in bootstrap_intervals(table.repartition(2)).collect()}
    assert math.isclose(again["a"].low, got["a"].low) and math.isclose(again["a"].high, got["a"].high)
    assert bootstrap_intervals(table.limit(0)).collect() == []


def test_intervals_hold_the_saved_models_metrics(spark):
    tables = os.path.join(data_root(), "sf0.01")
    rows = {r.metric: r for r in evaluation_jobs.metric_confidence_intervals(spark, tables).collect()}
    report = evaluation_jobs.held_out_ranking_report(spark, tables).first()
    assert rows.keys() == {"rmse", "precision_at_10", "ndcg_at_10"}
    assert all(r.low <= r.value <= r.high for r in rows.values())
    for name in ("precision_at_10", "ndcg_at_10"):
        assert rows[name].n_users == report.n_users_evaluated and math.isclose(rows[name].value, report[name])


def greedy(user: np.ndarray, items: dict[int, np.ndarray], k: int) -> list[tuple]:
    def cosine(a, b):
        lengths = np.linalg.norm(a) * np.linalg.norm(b)
        return a @ b / lengths if lengths else 0.0

    best, chosen = max(user @ v for v in items.values()), []
    for _ in range(min(k, len(items))):
        ways = []
        for i in items.keys() - {c[0] for c in chosen}:
            like = max((cosine(items[i], items[c[0]]) for c in chosen), default=None)
            value = user @ items[i] if like is None else (user @ items[i] / best if best else 0) - like
            ways.append((round(-value, 6), i, like))
        _, pick, like = min(ways)
        chosen.append((pick, user @ items[pick], like))
    return chosen


@pytest.mark.parametrize("max_bytes", [10**9, 400])
def test_diverse_lists_equal_a_greedy_loop(spark, max_bytes):
    rng = np.random.default_rng(4)
    items = {i: rng.gamma(0.5, 1, 5).astype(np.float32).astype(float) for i in range(40)} | {50: np.zeros(5)}
    users = {i: rng.gamma(1, 1, 5).astype(np.float32).astype(float) for i in range(6)} | {9: np.zeros(5)}
    frames = [spark.createDataFrame([(i, v.tolist()) for i, v in side.items()], FACTORS) for side in (users, items)]
    got: dict[int, list] = {}
    for r in sorted(diversified_top_k(*frames, k=4, max_broadcast_bytes=max_bytes).collect(), key=lambda r: (r.userId, r.rank)):
        got.setdefault(r.userId, []).append((r.movieId, r.rating, r.max_likeness))
    assert got.keys() == users.keys()
    for user, rows in got.items():
        expected = greedy(users[user], items, 4)
        assert [r[0] for r in rows] == [e[0] for e in expected]
        for (_, rating, like), (_, score, alike) in zip(rows, expected):
            assert math.isclose(rating, score, rel_tol=1e-5) and (like is None) == (alike is None)
            assert like is None or math.isclose(like, alike, abs_tol=1e-5)


def test_large_catalogs_are_not_searched_again_for_every_place(monkeypatch):
    rng = np.random.default_rng(6)
    items = rng.gamma(0.5, 1, (9000, 8))
    items[5000:5040], items[7] = items[0], 0
    users = np.vstack([rng.gamma(1, 1, (30, 8)), np.zeros(8), np.full(8, 1e-9)])
    looks, look = [], Catalog.candidates
    monkeypatch.setattr(Catalog, "candidates", lambda self, shares, listed: looks.append(len(shares)) or look(self, shares, listed))
    found, expected = Catalog(items).fill_lists(users, 10), fill_places(users, items, 10)
    assert (found[0] == expected[0]).all()
    for ours, theirs in zip(found[1:3], expected[1:3]):
        np.testing.assert_allclose(ours, theirs, atol=1e-9)
    assert sum(looks) < 6 * len(users)


def test_weights_undo_a_planted_preference_for_popular_movies(spark):
    # Movie 1 has 99 raters and is always listed; movie 2 has 9 and is listed for one user in ten.
    relevant = spark.createDataFrame([(u, 1) for u in range(100)] + [(u, 2) for u in range(10)], "userId long, movieId long")
    lists = spark.createDataFrame([(u, 1, 1) for u in range(100)] + [(0, 2, 3)], "userId long, movieId long, rank int")
    row = unbiased_metrics(lists, relevant, spark.createDataFrame([(1, 99), (2, 9)], "movieId long, n_raters long")).first()
    assert math.isclose(row.recall_at_10, 101 / 110)
    assert math.isclose(row.weighted_recall_at_10, (100 / 100 + 1 / 10) / 2)
    assert math.isclose(row.weighted_gain_at_10, (1 + 0.5 / 10) / 2)
    assert tuple(unbiased_metrics(lists, relevant.limit(0), lists.selectExpr("movieId", "1 AS n_raters").limit(0)).first()) == (0, None, None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_summaries_stay_within_the_sketches_error(spark, folder):
    tables = os.path.join(data_root(), folder)
    days: dict[datetime.date, list] = {}
    rows = duck_for(tables).sql(
        """SELECT (epoch_ms(timestamp * 1000))::DATE, userId, rating FROM (SELECT * FROM movie_ratings UNION ALL SELECT * FROM later_ratings)
        WHERE userId IS NOT NULL AND movieId IS NOT NULL AND NOT isnan(rating) AND timestamp BETWEEN 788918400 AND 1893455999"""
    ).fetchall()
    for day, user, rating in rows:
        days.setdefault(day, []).append((user, rating))
    got = {r.day: r for r in ratings_jobs.rating_sketch_rollup(spark, tables).collect()}
    assert got.keys() == days.keys()
    for day, r in got.items():
        month = [row for back in range(30) for row in days.get(day - datetime.timedelta(back), [])]
        values = np.array([rating for _, rating in month])
        users, month_users = (len({u for u, _ in part}) for part in (days[day], month))
        assert (r.n_ratings, r.n_ratings_30d) == (len(days[day]), len(month))
        assert abs(r.users_1d - users) <= max(1, 0.05 * users) and abs(r.users_30d - month_users) <= max(1, 0.05 * month_users)
        assert r.median_30d in values and min((values <= r.median_30d).mean(), (values >= r.median_30d).mean()) >= 0.49

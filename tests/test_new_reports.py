"""Similar movies, held-out metrics and the cleaning report against brute force."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
from table_folders import data_root

from reelrank.operators.cleaning import usable_ratings
from reelrank.plans import evaluation_jobs, model_jobs, ratings_jobs, recommend_jobs
from reelrank.plans.common import ratings, saved_model
from reelrank.sources.model_store import load_model, load_published_model, publish_model


def test_similar_movies_match_cosines(spark, sf0001):
    items = duckdb.sql(f"SELECT id, features FROM '{sf0001}/saved_item_factors.parquet'").fetchall()
    items = [(i, np.array(f, float)) for i, f in items if any(f)]
    unit = np.stack([f / np.linalg.norm(f) for _, f in items])
    cosines = unit @ unit.T
    at = {i: n for n, (i, _) in enumerate(items)}
    np.fill_diagonal(cosines, -1)
    best = -np.sort(-cosines, axis=1)
    rows = recommend_jobs.similar_movies(spark, sf0001).collect()
    assert len(rows) == len(items) * min(10, len(items) - 1)
    for r in rows:
        assert r.movieId != r.similarMovieId
        assert math.isclose(r.similarity, best[at[r.movieId], r["rank"] - 1], rel_tol=1e-5)
        assert math.isclose(r.similarity, cosines[at[r.movieId], at[r.similarMovieId]], rel_tol=1e-5)


def test_held_out_report_matches_brute_force(spark):
    tables = os.path.join(data_root(), "sf0.001")

    def rows(name, columns):
        return duckdb.sql(f"SELECT {columns} FROM '{tables}/{name}.parquet'").fetchall()

    known = set(rows("movie_ratings", "userId, movieId"))
    relevant: dict[int, list[int]] = {}
    for user, movie, rating in rows("later_ratings", "userId, movieId, rating"):
        liked = rating is not None and (rating != rating or rating >= 4)
        if liked and None not in (user, movie) and (user, movie) not in known:
            relevant.setdefault(user, []).append(movie)
    items = rows("saved_item_factors", "id, features")
    ids, matrix = [i for i, _ in items], np.array([f for _, f in items], float)
    precision, ndcg = [], []
    for user, features in rows("saved_user_factors", "id, features"):
        if user in relevant:
            order = [ids[n] for n in np.argsort(-(matrix @ np.array(features, float))) if (user, ids[n]) not in known][:10]
            hits = [n for n, movie in enumerate(order) if movie in relevant[user]]
            ideal = sum(1 / math.log2(n + 2) for n in range(min(10, len(relevant[user]))))
            precision.append(len(hits) / 10)
            ndcg.append(sum(1 / math.log2(n + 2) for n in hits) / ideal)
    got = evaluation_jobs.held_out_ranking_report(spark, tables).first()
    assert got.n_users_evaluated == len(precision)
    assert np.allclose([got.precision_at_10, got.ndcg_at_10], [np.mean(precision), np.mean(ndcg)])


def test_cleaning_writes_its_report(spark, sf0001, tmp_path):
    kept = ratings_jobs.clean_ratings(spark, sf0001, str(tmp_path / "report")).count()
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report.n_kept == kept < report.n_read


def test_training_saves_a_complete_model(spark, sf0001, tmp_path):
    report = model_jobs.train_and_report(ratings(spark, sf0001), str(tmp_path / "model")).first()
    model = load_model(spark, str(tmp_path / "model"))
    for side, n in ((model.user_factors, report.n_users), (model.item_factors, report.n_movies)):
        factors = side.collect()
        assert len({r.id for r in factors}) == len(factors) == n
        assert all(len(r.features) == 16 and min(r.features) >= 0 for r in factors)


def test_unusable_ratings_are_set_aside_with_their_defects(spark, odd_dir, tmp_path):
    ratings_jobs.refresh_ratings_snapshot(spark, odd_dir, str(tmp_path / "snapshot"), str(tmp_path / "rejects"))
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    n = duckdb.sql(f"""SELECT count(*) FROM (FROM '{odd_dir}/movie_ratings.parquet' UNION ALL FROM '{odd_dir}/later_ratings.parquet')
        WHERE userId IS NULL OR movieId IS NULL OR rating IS NULL OR isnan(rating)""").fetchall()[0][0]
    assert rejects.count() == n > 0
    assert rejects.where("rating is null and not contains(defect, 'null_rating')").count() == 0


def test_better_model_is_published_for_serving(spark, sf0001, tmp_path):
    rows = {r.model: r for r in model_jobs.promote_better_model(spark, sf0001, str(tmp_path / "served")).collect()}
    assert rows["saved"].n_scored == rows["new"].n_scored > 0
    best = min(rows.values(), key=lambda r: (r.rmse, r.model != "saved"))
    assert [r.model for r in rows.values() if r.promoted] == [best.model]
    served = load_published_model(spark, str(tmp_path / "served"))
    n_saved = duckdb.sql(f"SELECT count(*) FROM '{sf0001}/saved_item_factors.parquet'").fetchall()[0][0]
    assert served.item_factors.count() > 0 and (best.model == "new" or served.item_factors.count() == n_saved)
    published = saved_model(spark, sf0001)
    publish_model(published, str(tmp_path / "served"))
    assert load_published_model(spark, str(tmp_path / "served")).item_factors.count() == n_saved


def test_tuning_covers_all_rows_and_saves_the_best_setting(spark, sf0001, tmp_path):
    rows = model_jobs.tune_factor_model(spark, sf0001, str(tmp_path / "tuned")).collect()
    n = usable_ratings(ratings(spark, sf0001)).count()
    settings = {(r["rank"], r.reg_param): [x for x in rows if (x["rank"], x.reg_param) == (r["rank"], r.reg_param)] for r in rows}
    assert len(settings) == 4 and all(len(folds) == 3 and sum(r.n_test for r in folds) == n for folds in settings.values())
    assert all(r.n_train + r.n_test == n and 0 < r.n_scored <= r.n_test for r in rows)
    chosen = {(r["rank"], r.reg_param) for r in rows if r.chosen}
    assert len(chosen) == 1 and min(r.mean_rmse for r in rows) == next(r.mean_rmse for r in rows if r.chosen)
    assert load_model(spark, str(tmp_path / "tuned")).rank == chosen.pop()[0]

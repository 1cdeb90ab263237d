"""Tag normalisation, model fitting laws and message encoding."""

from __future__ import annotations

import json
import math
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_folders import data_root
from reelrank.plans import catalog_jobs, model_jobs, recommend_jobs, request_jobs
from reelrank.plans.common import ratings, saved_model, tags
from reelrank.operators.topk import recommend_top_k


def _norm(tag):
    if tag is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", tag).lower().split()) or None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_counts_and_top_tags_match_python(spark, folder):
    tables = os.path.join(data_root(), folder)
    users = defaultdict(set)
    rows = Counter()
    for r in tags(spark, tables).collect():
        t = _norm(r.tag)
        if t is not None:
            users[(r.movieId, t)].add(r.userId)
            rows[(r.movieId, t)] += 1
    got = {(r.movieId, r.tag): (r.n_users, r.n_rows) for r in catalog_jobs.normalized_tag_counts(spark, tables).collect()}
    assert got == {k: (len(users[k]), rows[k]) for k in rows}
    per_movie = defaultdict(list)
    for (m, t), us in users.items():
        per_movie[m].append((-len(us), t))
    expected = {(m, i + 1): (t, -n) for m, lst in per_movie.items() for i, (n, t) in enumerate(sorted(lst)[:3])}
    top = {(r.movieId, r.rank): (r.tag, r.n_users) for r in catalog_jobs.movie_top_tags(spark, tables).collect()}
    assert top == expected


def test_made_up_tags_normalise(spark):
    # Made-up tags: case, doubled and odd white space, full-width letters, ligature, emoji.
    rows = [(1, 5, "Dark  Comedy ", 1), (2, 5, "dark comedy", 2), (3, 5, " DARK\tcomedy", 3),
            (1, 5, "Ｄａｒｋ ｃｏｍｅｄｙ", 4), (1, 6, "ﬁlm noir", 5), (1, 6, "   ", 6), (1, 6, None, 7), (2, 6, "🎬", 8)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, tag string, timestamp bigint")
    from reelrank.operators.catalog import tag_counts

    got = {(r.movieId, r.tag): (r.n_users, r.n_rows) for r in tag_counts(df).collect()}
    assert got == {(5, "dark comedy"): (3, 4), (6, "film noir"): (1, 1), (6, "🎬"): (1, 1)}


def test_fit_als_laws(spark):
    tables = os.path.join(data_root(), "sf0.01")
    sides = model_jobs.fit_als_job(spark, tables)
    usable = ratings(spark, tables).where("userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)")
    users = {r.userId for r in usable.select("userId").distinct().collect()}
    items = {r.movieId for r in usable.select("movieId").distinct().collect()}
    rows = sides.collect()
    assert {r.id for r in rows if r.side == "user"} == users
    assert {r.id for r in rows if r.side == "item"} == items
    for r in rows:
        assert len(r.features) == 16 and all(math.isfinite(x) and x >= 0 for x in r.features)
    uf = {r.id: np.asarray(r.features) for r in rows if r.side == "user"}
    itf = {r.id: np.asarray(r.features) for r in rows if r.side == "item"}
    obs = [(r.userId, r.movieId, r.rating) for r in usable.collect()]
    y = np.array([o[2] for o in obs])
    pred = np.array([uf[u] @ itf[m] for u, m, _ in obs])
    assert math.sqrt(np.mean((y - pred) ** 2)) < math.sqrt(np.mean((y - y.mean()) ** 2))


def test_fit_and_recommend_lists_every_trained_user(spark):
    tables = os.path.join(data_root(), "sf0.001")
    got = model_jobs.fit_and_recommend(spark, tables).collect()
    usable = ratings(spark, tables).where("userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)")
    n_items = usable.select("movieId").distinct().count()
    by_user = defaultdict(list)
    for r in got:
        by_user[r.userId].append(r)
    assert set(by_user) == {r.userId for r in usable.select("userId").distinct().collect()}
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(10, n_items) + 1))
        assert len({r.movieId for r in rows}) == len(rows)
        assert all(a.rating >= b.rating for a, b in zip(rows, rows[1:]))


def test_train_evaluate_save_report(spark):
    tables = os.path.join(data_root(), "sf0.01")
    row = model_jobs.train_evaluate_save(spark, tables).first()
    assert row.n_train + row.n_test == row.n_read - row.n_dropped
    assert 0 < row.n_scored <= row.n_test
    assert row.rmse > 0 and row.n_users_evaluated > 0
    assert 0 <= row.precision_at_10 <= 1 and 0 <= row.ndcg_at_10 <= 1


def test_published_messages_parse_to_the_top_10(spark):
    tables = os.path.join(data_root(), "sf0.01")
    model = saved_model(spark, tables)
    flat = recommend_top_k(model.user_factors, model.item_factors).collect()
    expected = defaultdict(list)
    for r in sorted(flat, key=lambda r: (r.userId, r.rank)):
        expected[r.userId].append((r.movieId, r.rating))
    messages = recommend_jobs.publish_all_recommendations(spark, tables).collect()
    assert len(messages) == len(expected)
    for m in messages:
        body = json.loads(m.value)
        assert list(body) == ["userId", "recommendations"] and str(body["userId"]) == m.key
        got = [(e["movieId"], e["rating"]) for e in body["recommendations"]]
        assert [g[0] for g in got] == [e[0] for e in expected[body["userId"]]]
        for (_, s), (_, e) in zip(got, expected[body["userId"]]):
            assert float(np.float32(s)) == pytest.approx(e, rel=1e-6)
            assert len(repr(s)) <= len(repr(float(np.float32(e)))) or s == e


def test_encoded_responses_match_answers(spark):
    tables = os.path.join(data_root(), "sf0.01")
    answers = defaultdict(list)
    for r in request_jobs.answer_requests(spark, tables).collect():
        answers[(r.partition, r.offset)].append((r.rank, r.movieId, r.rating))
    encoded = request_jobs.encode_responses(spark, tables).collect()
    assert len(encoded) == len(answers)
    for r in encoded:
        body = json.loads(r.value)
        want = [(m, s) for _, m, s in sorted(answers[(r.partition, r.offset)])]
        assert r.key == str(body["userId"])
        assert [(e["movieId"], e["rating"]) for e in body["recommendations"]] == [
            (m, float(np.float32(s))) for m, s in want
        ]
        assert ", " not in r.value and ": " not in r.value

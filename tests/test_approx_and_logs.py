"""Cluster-pruned top-k, request-log chunking, and split stability."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_folders import data_root
from reelrank.operators import cleaning
from reelrank.operators.approx import SMALL_CATALOG_BYTES, approx_top_k, clusters_to_probe
from reelrank.operators.request_log import late_records, retried_records
from reelrank.operators.topk import recommend_top_k
from reelrank.plans.common import ratings, requests, saved_model


@pytest.mark.parametrize("folder,small", [("sf0.01", 0), ("sf0.1", SMALL_CATALOG_BYTES)])
def test_approx_recall_and_exact_scores(spark, folder, small):
    model = saved_model(spark, os.path.join(data_root(), folder))
    exact = recommend_top_k(model.user_factors, model.item_factors, 10).collect()
    approx = approx_top_k(model.user_factors, model.item_factors, 10, small_catalog_bytes=small).collect()
    tenth = {r.userId: r.rating for r in exact if r.rank == 10}
    exact_sets, approx_sets = {}, {}
    for r in exact:
        exact_sets.setdefault(r.userId, set()).add(r.movieId)
    for r in approx:
        approx_sets.setdefault(r.userId, []).append(r)
    assert set(approx_sets) == set(exact_sets)
    recalls = []
    for uid, rows in approx_sets.items():
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        assert len({r.movieId for r in rows}) == len(rows) == len(exact_sets[uid])
        found = {r.movieId for r in rows}
        # A returned movie scoring within 1e-5 of the exact tenth counts as a hit.
        hits = len(found & exact_sets[uid]) + sum(
            1 for r in rows if r.movieId not in exact_sets[uid] and r.rating >= tenth[uid] * (1 - 1e-5)
        )
        recalls.append(min(1.0, hits / len(exact_sets[uid])))
    assert sum(recalls) / len(recalls) >= 0.95


def test_cluster_pruning_is_exact_and_prunes(spark):
    model = saved_model(spark, os.path.join(data_root(), "sf0.1"))
    exact = recommend_top_k(model.user_factors, model.item_factors, 10).select("userId", "rank", "movieId")
    pruned = approx_top_k(model.user_factors, model.item_factors, 10, small_catalog_bytes=0).select("userId", "rank", "movieId")
    assert sorted(exact.collect()) == sorted(pruned.collect())


def test_probing_scores_a_fraction_of_pairs():
    rng = np.random.default_rng(3)
    # Made-up factors: 400 items in 20 tight groups, 50 users.
    centres = rng.random((20, 16)) * 2
    items = centres[np.repeat(np.arange(20), 20)] + rng.random((400, 16)) * 0.05
    users = rng.random((50, 16))
    groups, sizes = np.repeat(np.arange(20), 20), np.full(20, 20)
    cents = np.stack([items[groups == g].mean(axis=0) for g in range(20)])
    radii = np.array([np.linalg.norm(items[groups == g] - cents[g], axis=1).max() for g in range(20)])
    scores = users @ items.T
    first = clusters_to_probe(users, cents, radii, sizes, 10)
    floors = -np.sort(-np.where(first[:, groups], scores, -np.inf), axis=1)[:, 9]
    probed = first | clusters_to_probe(users, cents, radii, sizes, 10, floors)
    assert (probed @ sizes).sum() < 0.5 * scores.size
    tenth = -np.sort(-scores, axis=1)[:, 9:10]
    assert probed[:, groups][scores >= tenth].all()


@pytest.mark.parametrize("chunk", [7, 1000])
def test_chunked_log_checks_equal_whole_partition_windows(spark, chunk):
    records = requests(spark, os.path.join(data_root(), "sf0.01"))
    whole = 1 << 40
    assert sorted(late_records(records, chunk).collect()) == sorted(late_records(records, whole).collect())
    assert sorted(retried_records(records, chunk).collect()) == sorted(retried_records(records, whole).collect())


def test_log_checks_on_made_up_records(spark):
    t0 = datetime.datetime(2025, 3, 1, 12, 0, 0)
    sec = datetime.timedelta(seconds=1)
    # Made-up records: a retry run (offsets 2-4), a late record (5) and a null key repeat (7-8).
    rows = [
        (b"k", b"a", 0, 1, t0),
        (b"k", b"b", 0, 2, t0 + sec),
        (b"k", b"b", 0, 3, t0 + sec),
        (b"k", b"b", 0, 4, t0 + sec),
        (b"k", b"c", 0, 5, t0 - 10 * sec),
        (b"k", b"c", 0, 6, t0 + 2 * sec),
        (None, b"d", 0, 7, t0 + 3 * sec),
        (None, b"d", 0, 8, t0 + 3 * sec),
        (b"k", b"b", 1, 3, t0),
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, partition int, offset bigint, timestamp timestamp")
    late = {(r.partition, r.offset): r.lateness_us for r in late_records(df, 3).collect()}
    assert late == {(0, 5): 11_000_000}
    retried = {(r.partition, r.offset): r.first_offset for r in retried_records(df, 3).collect()}
    assert retried == {(0, 3): 2, (0, 4): 2, (0, 8): 7}


def test_hash_split_is_stable_disjoint_and_exhaustive(spark):
    rows = ratings(spark, os.path.join(data_root(), "odd"))
    a = cleaning.split_train_test(rows)
    b = cleaning.split_train_test(rows.repartition(7, "movieId"))
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    usable = cleaning.usable_ratings(rows)
    assert a.count() == usable.count()
    assert Counter(map(tuple, a.drop("side").collect())) == Counter(map(tuple, usable.collect()))
    share = a.agg(F.avg((F.col("side") == "train").cast("double"))).first()[0]
    assert abs(share - 0.8) <= 0.01

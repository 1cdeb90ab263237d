"""Cluster-pruned top-k, for catalogs too large to score every user-movie pair.

Items are clustered with MLlib k-means.  For a user u and a cluster with
centroid c and radius r (largest distance of a member from c), every member
v satisfies u.v <= u.c + |u| r: an upper bound on what the cluster can
offer.  Users first meet the clusters with the highest bounds.  The k-th best
score found there is a floor, and a second round sends each user only to
those other clusters whose bound reaches it.  No movie left out can then beat
the list, so the result equals the exact top k.

Items stay distributed by cluster, and each cell of one cluster's items and
one block of the users that need them is a task's work.  Only the centroids,
radii and sizes of the clusters are sent to every task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.topk import USER_BLOCK_BYTES, USER_CHUNK, TopKScorer, _matrix, _score_cell
from reelrank.settings import DEFAULT_K, SPLIT_SEED, ensure_checkpoint_dir

# Catalogs up to this size are scored whole: that costs less than clustering them.
SMALL_CATALOG_BYTES = 16 * 1024 * 1024
MAX_CLUSTERS = 4096
# Items that the centroids are fitted on; all items are then assigned to them.
FIT_ITEMS = 1_000_000
FIRST_PROBES = 4
# Bytes of items in one cell; larger clusters are split.
ITEM_PART_BYTES = 64 * 1024 * 1024


def clusters_to_probe(
    users: np.ndarray, centroids: np.ndarray, radii: np.ndarray, sizes: np.ndarray, k: int, floors: np.ndarray | None = None
) -> np.ndarray:
    """Which clusters (columns) each user (row) has to meet, as booleans.

    Without ``floors``, those with the highest bounds, and enough of them to
    hold ``k`` items.  With each user's floor, the others that may reach it.
    """
    bounds = users @ centroids.T + np.linalg.norm(users, axis=1)[:, None] * radii
    order = np.argsort(-bounds, axis=1, kind="stable")
    before = np.cumsum(sizes[order], axis=1) - sizes[order]
    first = np.zeros(bounds.shape, bool)
    np.put_along_axis(first, order, (before < k) | (np.arange(len(sizes)) < FIRST_PROBES), axis=1)
    if floors is None:
        return first
    rounding = 1e-5 * np.abs(bounds)
    return ~first & (bounds + rounding >= floors[:, None])


class ClusteredItems:
    """Item factors (``id, features``) by cluster, with what bounds each cluster's scores."""

    def __init__(self, items: DataFrame, n_items: int, rank: int, n_clusters: int, seed: int) -> None:
        spark = items.sparkSession
        self.row_bytes = 4 * rank + 8
        vectors = items.withColumn("vector", array_to_vector("features"))
        sample = vectors if n_items <= FIT_ITEMS else vectors.sample(FIT_ITEMS / n_items, seed)
        means = KMeans(k=n_clusters, seed=seed, maxIter=10, featuresCol="vector", predictionCol="cluster").fit(sample)
        self.items = means.transform(vectors).select("cluster", "id", "features").checkpoint()
        centroids = np.array(means.clusterCenters())
        centers = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, center array<double>")
        gaps = F.zip_with("features", "center", lambda x, c: (x - c) * (x - c))
        distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap))
        spans = (
            self.items.join(F.broadcast(centers), "cluster")
            .groupBy("cluster")
            .agg(F.max(distance).alias("radius"), F.count("*").alias("n"))
            .collect()  # one row for each cluster
        )
        radii, sizes = np.zeros(len(centroids)), np.zeros(len(centroids), np.int64)
        for span in spans:
            radii[span.cluster], sizes[span.cluster] = span.radius, span.n
        self.bounds = spark.sparkContext.broadcast((centroids, radii, sizes))
        parts = [(i, max(1, math.ceil(n * self.row_bytes / ITEM_PART_BYTES))) for i, n in enumerate(sizes.tolist())]
        self.parts = dict(parts)

    def candidates(self, users: DataFrame, k: int) -> DataFrame:
        """``userId, movieId, rating``: the k best items of each cell that a user meets.

        ``users`` has ``id`` and ``features``, and ``floor`` in the second round.
        """
        shared, rank = self.bounds, (self.row_bytes - 8) // 4

        def choose(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, USER_CHUNK):
                    rows = batch.slice(start, USER_CHUNK)
                    floors = rows.column(2).to_numpy(zero_copy_only=False) if rows.num_columns > 2 else None
                    needed = clusters_to_probe(_matrix(rows.column(1), rank).astype(float), *shared.value, k, floors)
                    ends = np.concatenate([[0], np.cumsum(needed.sum(axis=1))])
                    clusters = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(needed)[1], pa.int32()))
                    yield pa.RecordBatch.from_arrays([*rows.columns[:2], clusters], names=["id", "features", "clusters"])

        probes = users.mapInArrow(choose, "id long, features array<float>, clusters array<int>").select(
            "id", "features", F.explode("clusters").alias("cluster")
        )
        blocks = F.ceil(F.count("*") * self.row_bytes / USER_BLOCK_BYTES).cast("int").alias("blocks")
        asked = probes.groupBy("cluster").agg(blocks).collect()  # one row for each cluster
        cells = [(c.cluster, self.parts[c.cluster], c.blocks) for c in asked]

        def split(table: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
            grid = table.sparkSession.createDataFrame(cells, "cluster int, parts int, blocks int")
            placed = table.join(F.broadcast(grid), "cluster").withColumn(own, F.pmod(F.xxhash64("id"), F.col(n_own)).cast("int"))
            return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(n_other) - 1)))

        cell = ["cluster", "part", "block"]
        asking = split(probes, "block", "blocks", "part", "parts").groupBy(*cell)
        offered = split(self.items, "part", "parts", "block", "blocks").groupBy(*cell)

        def score(user_rows, item_rows):
            return _score_cell(user_rows, item_rows, k, rank, False, "userId", "movieId")

        return asking.cogroup(offered).applyInPandas(score, "userId long, movieId long, rating float")


def _best(candidates: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("userId").orderBy(F.col("rating").desc(), "movieId")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("userId", "rank", "movieId", "rating")


def approx_top_k(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = DEFAULT_K,
    *,
    n_clusters: int | None = None,
    small_catalog_bytes: int = SMALL_CATALOG_BYTES,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Top-k per user (flat ``userId, rank, movieId, rating``) by cluster pruning.

    Ratings are the dot products, and ties are ordered by movie id.
    ``n_clusters`` defaults to 4 * sqrt(items), at most ``MAX_CLUSTERS``.
    Catalogs of up to ``small_catalog_bytes`` are scored without clusters.
    """
    factors = [F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<float>").alias("features")]
    items, users = (side.where("features is not null").select(*factors) for side in (item_factors, user_factors))
    stats = items.agg(F.count("*").alias("n"), F.max(F.size("features")).alias("rank")).first()
    if stats.n * (4 * (stats.rank or 0) + 8) <= small_catalog_bytes:
        return TopKScorer(items, k).recommend(users)
    ensure_checkpoint_dir(items.sparkSession)
    n_clusters = min(n_clusters or round(4 * math.sqrt(stats.n)), stats.n, MAX_CLUSTERS)
    clustered = ClusteredItems(items, stats.n, stats.rank, max(2, n_clusters), seed)
    first = _best(clustered.candidates(users, k), k).checkpoint()
    full = F.when(F.count("*") == k, F.min("rating").cast("double"))
    floors = first.groupBy(F.col("userId").alias("id")).agg(F.coalesce(full, F.lit(float("-inf"))).alias("floor"))
    rest = clustered.candidates(users.join(floors, "id").select("id", "features", "floor"), k)
    return _best(first.select("userId", "movieId", "rating").union(rest), k)


__all__ = ["approx_top_k", "clusters_to_probe"]

"""Exact top-k recommendation by dot product of factor vectors.

Plan: the item factor matrix is shipped to every executor once, as a
broadcast whose size is checked first (rows x rank x 4 bytes against
``max_broadcast_bytes``).  Users are dealt evenly to tasks, however few files
they come from.  Each task scores its users with blocked matrix products
(numpy/BLAS on Arrow batches) and keeps only the k best items per user, so no
user-item pair is ever emitted as a row: the output is exactly k rows (or one
nested list) per user.

Items come longest vector first.  A score is at most the product of both
lengths, so blocks of items too short to reach a user's list are left out.

When the item matrix exceeds the bound nothing goes through the driver:
items are split by hash into shards that each fit in a task, users into
blocks of bounded size, and every (user block, item shard) cell is one
cogrouped task that scores its users against its items.  Each cell yields k
candidates per user; the candidates are merged per user (k x shards rows per
user, whatever the catalog size).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.settings import DEFAULT_K, MAX_BROADCAST_BYTES

# Users and items scored per matrix product inside a task; bounds the score
# block to USER_CHUNK x ITEM_CHUNK floats (4 MiB).
USER_CHUNK = 512
ITEM_CHUNK = 2048
# Tasks for each core among which users are dealt.
TASKS_PER_CORE = 2
# Bytes of user factors one cell of the sharded plan holds.
USER_BLOCK_BYTES = 64 * 1024 * 1024


def _flat_schema(user_col: str, item_col: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(user_col, T.LongType(), False),
            T.StructField("rank", T.IntegerType(), False),
            T.StructField(item_col, T.LongType(), False),
            T.StructField("rating", T.FloatType(), False),
        ]
    )


def _nested_schema(user_col: str, item_col: str) -> T.StructType:
    entry = T.StructType(
        [T.StructField(item_col, T.LongType(), False), T.StructField("rating", T.FloatType(), False)]
    )
    return T.StructType(
        [
            T.StructField(user_col, T.LongType(), False),
            T.StructField("recommendations", T.ArrayType(entry, False), False),
        ]
    )


def _matrix(features: pa.Array, rank: int) -> np.ndarray:
    """A list<float> Arrow column with rows of length ``rank`` as an (n, rank) matrix."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    n = len(features)
    if n == 0:
        return np.zeros((0, rank), dtype=np.float32)
    lengths = pc.list_value_length(features)
    if pc.min(lengths).as_py() != rank or pc.max(lengths).as_py() != rank:
        raise ValueError(f"every factor array must hold {rank} values")
    values = features.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(n, rank), dtype=np.float32)


def best_k(
    users: np.ndarray,
    items: np.ndarray,
    item_ids: np.ndarray,
    k: int,
    mask_rows: np.ndarray | None = None,
    mask_items: np.ndarray | None = None,
):
    """Row-wise k best items: (item positions, scores), best first.

    Scores come from float32 matrix products over item blocks; each block's
    k best are merged into a running k best, so memory stays at one block.
    Only users whose list a block can change are scored or merged.
    ``(mask_rows[i], mask_items[i])`` pairs are excluded (their score is set
    to -inf).  Equal scores are ordered by the smaller item id.
    """
    b = users.shape[0]
    n = items.shape[0]
    kk = min(k, n)
    best_i = np.zeros((b, kk), dtype=np.int64)
    best_s = np.full((b, kk), -np.inf, dtype=np.float32)
    # Rounding must not make a bound too low.
    reach = np.linalg.norm(users, axis=1) * np.float32(1.0001)
    lengths = np.linalg.norm(items, axis=1)
    for start in range(0, n, ITEM_CHUNK):
        block = items[start : start + ITEM_CHUNK]
        width = len(block)
        lowest = best_s.min(axis=1, initial=np.inf)
        rows = np.flatnonzero(~(reach * lengths[start : start + width].max() < lowest))
        if not len(rows):
            continue
        scores = users[rows] @ block.T
        if mask_rows is not None and len(mask_rows):
            inside = (mask_items >= start) & (mask_items < start + width)
            place = np.full(b, -1)
            place[rows] = np.arange(len(rows))
            at, masked = place[mask_rows[inside]], mask_items[inside] - start
            scores[at[at >= 0], masked[at >= 0]] = -np.inf
        better = scores.max(axis=1) > lowest[rows]
        rows, scores = rows[better], scores[better]
        if width > kk:
            pos = np.argpartition(scores, width - kk, axis=1)[:, width - kk :]
        else:
            pos = np.broadcast_to(np.arange(width), scores.shape)
        cand_s = np.concatenate([best_s[rows], np.take_along_axis(scores, pos, axis=1)], axis=1)
        cand_i = np.concatenate([best_i[rows], pos + start], axis=1)
        keep = np.argpartition(-cand_s, kk - 1, axis=1)[:, :kk]
        best_s[rows] = np.take_along_axis(cand_s, keep, axis=1)
        best_i[rows] = np.take_along_axis(cand_i, keep, axis=1)
    # Matrix products round by the shape of the batch; summed pair by pair, a
    # user and a movie have the same score wherever they meet.
    best_s = np.where(np.isneginf(best_s), best_s, np.einsum("ukr,ur->uk", items[best_i], users))
    order = np.lexsort((item_ids[best_i], -best_s), axis=-1)
    return np.take_along_axis(best_i, order, axis=1), np.take_along_axis(best_s, order, axis=1)


def _excluded_positions(exclude: pa.Array, sorted_ids: np.ndarray, order: np.ndarray):
    """(row, item position) pairs for the excluded item ids of each row."""
    if isinstance(exclude, pa.ChunkedArray):
        exclude = exclude.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(exclude), 0).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(exclude).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    if len(flat) == 0 or len(sorted_ids) == 0:
        return rows[:0], rows[:0]
    at = np.minimum(np.searchsorted(sorted_ids, flat), len(sorted_ids) - 1)
    hit = sorted_ids[at] == flat
    return rows[hit], order[at[hit]]


def _score_partition(
    batches: Iterator[pa.RecordBatch],
    shard,
    k: int,
    rank: int,
    nested: bool,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    item_ids, items, sorted_ids, order = shard.value
    for batch in batches:
        if batch.num_rows == 0:
            continue
        uids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        umat = _matrix(batch.column(1), rank)
        excludes = batch.column(2) if batch.num_columns > 2 else None
        for start in range(0, len(uids), USER_CHUNK):
            stop = min(start + USER_CHUNK, len(uids))
            u = uids[start:stop]
            mask_rows = mask_items = None
            if excludes is not None:
                mask_rows, mask_items = _excluded_positions(excludes.slice(start, stop - start), sorted_ids, order)
            pos, scores = best_k(umat[start:stop], items, item_ids, k, mask_rows, mask_items)
            keep = np.isfinite(scores)
            counts = keep.sum(axis=1)
            movies = item_ids[pos][keep]
            ratings = scores[keep].astype(np.float32)
            if nested:
                offsets = np.zeros(len(u) + 1, dtype=np.int32)
                np.cumsum(counts, out=offsets[1:])
                entries = pa.StructArray.from_arrays(
                    [pa.array(movies, pa.int64()), pa.array(ratings, pa.float32())],
                    fields=list(schema.field(1).type.value_type),
                )
                lists = pa.ListArray.from_arrays(pa.array(offsets), entries, type=schema.field(1).type)
                yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), lists], schema=schema)
            else:
                ranks = np.broadcast_to(np.arange(1, pos.shape[1] + 1, dtype=np.int32), pos.shape)[keep]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(u, counts), pa.int64()),
                        pa.array(ranks, pa.int32()),
                        pa.array(movies, pa.int64()),
                        pa.array(ratings, pa.float32()),
                    ],
                    schema=schema,
                )


def _score_cell(user_rows, item_rows, k, rank, has_exclude, user_col, item_col):
    """k best items of one item shard for each user of one block (pandas in, pandas out)."""
    import pandas as pd

    empty = pd.DataFrame(
        {user_col: np.zeros(0, np.int64), item_col: np.zeros(0, np.int64), "rating": np.zeros(0, np.float32)}
    )
    if user_rows.empty or item_rows.empty:
        return empty
    uids = user_rows["id"].to_numpy(dtype=np.int64)
    umat = np.stack(user_rows["features"].to_numpy()).astype(np.float32).reshape(len(uids), rank)
    iids = item_rows["id"].to_numpy(dtype=np.int64)
    imat = np.stack(item_rows["features"].to_numpy()).astype(np.float32).reshape(len(iids), rank)
    order = np.argsort(iids, kind="stable")
    sorted_ids = iids[order]
    parts = []
    for start in range(0, len(uids), USER_CHUNK):
        stop = min(start + USER_CHUNK, len(uids))
        mask_rows = mask_items = None
        if has_exclude:
            lists = [x if x is not None else [] for x in user_rows["exclude"].iloc[start:stop]]
            lengths = np.array([len(x) for x in lists], dtype=np.int64)
            flat = np.concatenate([np.asarray(x, dtype=np.int64) for x in lists]) if lengths.sum() else None
            rows = np.repeat(np.arange(stop - start), lengths)
            if flat is None:
                mask_rows, mask_items = rows, rows
            else:
                at = np.minimum(np.searchsorted(sorted_ids, flat), len(sorted_ids) - 1)
                hit = sorted_ids[at] == flat
                mask_rows, mask_items = rows[hit], order[at[hit]]
        pos, scores = best_k(umat[start:stop], imat, iids, k, mask_rows, mask_items)
        keep = np.isfinite(scores)
        parts.append(
            pd.DataFrame(
                {
                    user_col: np.repeat(uids[start:stop], keep.sum(axis=1)),
                    item_col: iids[pos][keep],
                    "rating": scores[keep].astype(np.float32),
                }
            )
        )
    return pd.concat(parts, ignore_index=True) if parts else empty


class TopKScorer:
    """Scores users against a fixed item factor table.

    Building the scorer counts the items and checks the matrix size against
    the broadcast bound.  A matrix within it is broadcast once and every later
    ``recommend`` call -- for all users, a subset, or each micro-batch of a
    stream -- reuses that broadcast; a larger one is scored in distributed
    (user block, item shard) cells and never reaches the driver.
    """

    def __init__(
        self,
        item_factors: DataFrame,
        k: int = DEFAULT_K,
        *,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        spark = item_factors.sparkSession
        items = item_factors.where(F.col("features").isNotNull()).select(
            F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<float>").alias("features")
        )
        stats = items.agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.size("features")).alias("lo"),
            F.max(F.size("features")).alias("hi"),
        ).first()
        self.k = k
        self.n_items = int(stats["n"])
        if self.n_items and stats["lo"] != stats["hi"]:
            raise ValueError("item factor arrays differ in length")
        self.rank = int(stats["hi"] or 0)
        matrix_bytes = self.n_items * (4 * self.rank + 8)
        self.n_shards = max(1, math.ceil(1.25 * matrix_bytes / max_broadcast_bytes))
        self._items = items
        self._shards = []
        if self.n_shards == 1 and self.n_items:
            table = items.toArrow()
            ids = table.column("id").to_numpy().astype(np.int64)
            matrix = _matrix(table.column("features"), self.rank)
            longest_first = np.argsort(-np.linalg.norm(matrix, axis=1), kind="stable")
            ids, matrix = ids[longest_first], matrix[longest_first]
            order = np.argsort(ids, kind="stable")
            self._shards.append(spark.sparkContext.broadcast((ids, matrix, ids[order], order)))

    def recommend(
        self,
        user_factors: DataFrame,
        *,
        user_col: str = "userId",
        item_col: str = "movieId",
        nested: bool = False,
        exclude_col: str | None = None,
    ) -> DataFrame:
        """Top-k items for every row of ``user_factors`` (``id, features``).

        Flat output: ``user, rank, item, rating`` with ranks 1..min(k, items).
        Nested output: ``user, recommendations array<struct<item, rating>>``.
        Ratings are the dot products and nothing is clipped.  With
        ``exclude_col`` (an ``array<bigint>`` of item ids per user) those items
        do not compete, and a user with fewer than k other items gets a
        shorter list (none at all when every item is excluded).
        """
        cols = [F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<float>").alias("features")]
        if exclude_col is not None:
            cols.append(F.col(exclude_col).cast("array<bigint>").alias("exclude"))
        users = user_factors.where(F.col("features").isNotNull()).select(*cols)
        flat = _flat_schema(user_col, item_col)
        if self.n_items == 0:
            schema = _nested_schema(user_col, item_col) if nested else flat
            return users.sparkSession.createDataFrame([], schema)
        if self.n_shards > 1:
            flat_df = self._sharded(users, user_col, item_col, exclude_col is not None)
            return nest_recommendations(flat_df, user_col, item_col) if nested else flat_df
        out_schema = _nested_schema(user_col, item_col) if nested else flat
        arrow_schema = pa.schema(
            [pa.field(f.name, _arrow_type(f.dataType), nullable=False) for f in out_schema.fields]
        )
        shard, k, rank = self._shards[0], self.k, self.rank

        def score(batches):
            return _score_partition(batches, shard, k, rank, nested, arrow_schema)

        # Scoring takes far longer than reading, so the size of files says nothing about the work.
        n_tasks = TASKS_PER_CORE * users.sparkSession.sparkContext.defaultParallelism
        out = users.repartition(n_tasks, "id").mapInArrow(score, out_schema)
        if nested and exclude_col is not None:
            out = out.where(F.size("recommendations") > 0)
        return out

    def _sharded(self, users: DataFrame, user_col: str, item_col: str, has_exclude: bool) -> DataFrame:
        """Flat top-k from (user block, item shard) cells, for catalogs beyond the bound.

        Users are replicated once per shard and items once per block, so every
        cell meets in one cogroup task; a cell holds at most one block of users
        (``USER_BLOCK_BYTES``) and one shard of items.  An excluded id only
        travels with the copy of its user that meets the id's shard.
        """
        k, rank, n_shards = self.k, self.rank, self.n_shards
        n_users = users.count()
        n_blocks = max(1, math.ceil(n_users * (4 * rank + 8) / USER_BLOCK_BYTES))

        def shard_of(c):
            return F.pmod(F.xxhash64(c), F.lit(n_shards))

        every_shard = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        user_side = users.withColumn("_block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))).withColumn(
            "_shard", every_shard
        )
        if has_exclude:
            user_side = user_side.withColumn(
                "exclude", F.filter("exclude", lambda x: shard_of(x) == F.col("_shard"))
            )
        item_side = self._items.withColumn("_shard", shard_of("id")).withColumn(
            "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        schema = T.StructType(
            [
                T.StructField(user_col, T.LongType(), False),
                T.StructField(item_col, T.LongType(), False),
                T.StructField("rating", T.FloatType(), False),
            ]
        )

        def cell(user_rows, item_rows):
            return _score_cell(user_rows, item_rows, k, rank, has_exclude, user_col, item_col)

        candidates = (
            user_side.groupBy("_block", "_shard")
            .cogroup(item_side.groupBy("_block", "_shard"))
            .applyInPandas(cell, schema)
        )
        w = Window.partitionBy(user_col).orderBy(F.col("rating").desc(), F.col(item_col).asc())
        return (
            candidates.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(user_col, "rank", item_col, "rating")
        )


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.FloatType):
        return pa.float32()
    if isinstance(dt, T.ArrayType):
        return pa.list_(pa.field("element", _arrow_type(dt.elementType), nullable=False))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType), nullable=False) for f in dt.fields])
    raise TypeError(dt)


def recommend_top_k(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = DEFAULT_K,
    *,
    user_col: str = "userId",
    item_col: str = "movieId",
    nested: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Exact top-k items per user by dot product (see the module notes)."""
    scorer = TopKScorer(item_factors, k, max_broadcast_bytes=max_broadcast_bytes)
    return scorer.recommend(user_factors, user_col=user_col, item_col=item_col, nested=nested)


def flatten_recommendations(nested: DataFrame, user_col: str = "userId", item_col: str = "movieId") -> DataFrame:
    """One row per list entry with its 1-based position carried as ``rank``."""
    return nested.select(
        F.col(user_col), F.posexplode("recommendations").alias("pos", "rec")
    ).select(
        F.col(user_col),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec").getField(item_col).alias(item_col),
        F.col("rec").getField("rating").alias("rating"),
    )


def nest_recommendations(flat: DataFrame, user_col: str = "userId", item_col: str = "movieId") -> DataFrame:
    """Regroup flat ``user, rank, item, rating`` rows into one ranked list per user.

    Lists are at most k long, so each group is bounded; order comes from the
    explicit rank, not from row order.
    """
    return flat.groupBy(user_col).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", item_col, "rating"))),
            lambda e: F.struct(e.getField(item_col).alias(item_col), e.getField("rating").alias("rating")),
        ).alias("recommendations")
    )

"""Recommendation lists whose movies are not all alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.topk import TASKS_PER_CORE
from reelrank.settings import DEFAULT_K, MAX_BROADCAST_BYTES, ensure_checkpoint_dir

# Users whose lists a task fills together, and movies that it values for them at a time.
_USERS_AT_ONCE = 256
_ITEMS_AT_ONCE = 4096
# Movies are cut in groups of this size; a user's candidates are those of its best groups.
_GROUP = 32
_BEST_GROUPS = 32
# More than what rounding changes in a value.
_ROUNDING = 1e-5
_PICKS = "userId long, rank int, movieId long, rating float, max_likeness double, value double"


def _directions(factors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    lengths = np.linalg.norm(factors, axis=1, keepdims=True)
    return factors / np.where(lengths > 0, lengths, 1)


def fill_places(
    users: np.ndarray, items: np.ndarray, places: int, listed: np.ndarray | None = None, best: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The next ``places`` items of each user's list: positions, scores, likeness and values.

    ``listed`` has the directions of the items in the lists so far, and
    ``best`` each user's highest score; without them the lists are empty.
    """
    directions, scores, rows = _directions(items), users @ items.T, np.arange(len(users))
    free = np.ones(scores.shape, bool)
    likeness = None if listed is None else np.max(listed @ directions.T, axis=1)
    picks = []
    for _ in range(min(places, len(items))):
        if likeness is None:
            value = scores
        else:
            value = np.divide(scores, best[:, None], out=np.zeros_like(scores), where=best[:, None] != 0) - likeness
        at = np.where(free, value, -np.inf).argmax(axis=1)
        picks.append((at, scores[rows, at], np.full(len(users), np.nan) if likeness is None else likeness[rows, at], value[rows, at]))
        best = scores[rows, at] if best is None else best
        free[rows, at] = False
        alike = directions[at] @ directions.T
        likeness = alike if likeness is None else np.maximum(likeness, alike)
    return tuple(np.stack(column, axis=1) for column in zip(*picks))


class Catalog:
    """Movies, in order of their ids, whose values for many users are found with few looks at all of them.

    A movie's value only falls while a list grows.  So a place is filled from
    candidates that an earlier look at all movies found, as long as the best
    of them is worth more than any other movie was then.
    """

    def __init__(self, items: np.ndarray) -> None:
        self.items, self.directions = items, _directions(items)
        n_blocks = -(-len(items) // _ITEMS_AT_ONCE)
        # Rows of zeros fill the last block; they are no movies.
        both = np.zeros((n_blocks * _ITEMS_AT_ONCE, 2 * items.shape[1]), np.float32)
        both[: len(items)] = np.hstack([items, self.directions])
        self.blocks = both.reshape(n_blocks, _ITEMS_AT_ONCE, -1)

    def candidates(self, shares: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of each user's candidates in order, and the highest value of any other movie."""
        rank, n_groups = shares.shape[1], _ITEMS_AT_ONCE // _GROUP
        # A value is one product with a movie's factors and direction; the least over the list counts.
        weights = [np.hstack([shares, -listed[:, i]]).astype(np.float32) for i in range(listed.shape[1])]
        best = np.empty((len(shares), len(self.blocks), n_groups), np.float32)
        for b, block in enumerate(self.blocks):
            values = weights[0] @ block.T if weights else shares.astype(np.float32) @ block[:, :rank].T
            for more in weights[1:]:
                np.minimum(values, more @ block.T, out=values)
            if b == len(self.blocks) - 1:
                values[:, len(self.items) - b * _ITEMS_AT_ONCE :] = -np.inf
            best[:, b] = values.reshape(len(shares), _GROUP, n_groups).max(axis=1)
        best = best.reshape(len(shares), -1)
        order = np.argpartition(-best, _BEST_GROUPS, axis=1)
        block, group = np.divmod(order[:, :_BEST_GROUPS], n_groups)
        at = (block * _ITEMS_AT_ONCE + group)[:, :, None] + np.arange(_GROUP) * n_groups
        others = np.take_along_axis(best, order[:, _BEST_GROUPS : _BEST_GROUPS + 1], axis=1)[:, 0]
        return np.sort(at.reshape(len(shares), -1), axis=1), others

    def fill_lists(self, users: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What ``fill_places`` returns for empty lists."""
        if len(self.items) <= _ITEMS_AT_ONCE:
            return fill_places(users, self.items, places)
        asked, users = users, _directions(users)  # a user's length changes no list
        rows, rank = np.arange(len(users)), users.shape[1]
        listed = np.zeros((len(users), places, rank))
        at, others = self.candidates(users, listed[:, :0])
        scores, likeness = np.empty(at.shape), np.empty(at.shape)
        highest, picks = np.ones(len(users)), []
        tied = np.zeros(len(users), bool)

        def look_up(some: np.ndarray, place: int) -> None:
            inside = np.minimum(at[some], len(self.items) - 1)
            scores[some] = np.einsum("ucr,ur->uc", self.items[inside], users[some])
            scores[some] = np.where(at[some] < len(self.items), scores[some], -np.inf)
            if place:
                likeness[some] = (self.directions[inside] @ listed[some, :place].transpose(0, 2, 1)).max(axis=2)

        def values(some: np.ndarray) -> np.ndarray:
            share = np.divide(scores[some], highest[some, None], out=np.zeros_like(scores[some]), where=highest[some, None] != 0)
            taken = (at[some, :, None] == chosen[some, None, : len(picks)]).any(axis=2)
            return np.where(taken | (at[some] >= len(self.items)), -np.inf, share - likeness[some])

        chosen = np.full((len(users), places), -1)
        look_up(rows, 0)
        for place in range(places):
            value = values(rows) if place else scores
            if place:
                # The first look went by score alone, so the second place needs another.
                stale = rows if place == 1 else np.flatnonzero(value.max(axis=1) <= others + _ROUNDING)
                if len(stale):
                    share = np.divide(users[stale], highest[stale, None], out=np.zeros_like(users[stale]), where=highest[stale, None] != 0)
                    at[stale], others[stale] = self.candidates(share, listed[stale, :place])
                    look_up(stale, place)
                    value[stale] = values(stale)
            tied |= value.max(axis=1) <= others + _ROUNDING
            best = value.argmax(axis=1)
            item = at[rows, best]
            picks.append((item, scores[rows, best], likeness[rows, best] if place else np.full(len(users), np.nan), value[rows, best]))
            highest = highest if place else scores[rows, best]
            chosen[:, place], listed[:, place] = item, self.directions[item]
            alike = np.einsum("ucr,ur->uc", self.directions[np.minimum(at, len(self.items) - 1)], listed[:, place])
            likeness = np.maximum(likeness, alike) if place else alike
        result = tuple(np.stack(column, axis=1) for column in zip(*picks))
        result[1][:] = np.einsum("upr,ur->up", self.items[result[0]], asked)
        for user in np.flatnonzero(tied):  # more equal values than there are candidates
            for column, exact in zip(result, fill_places(asked[user : user + 1], self.items, places)):
                column[user] = exact[0]
        return result


def _first_of_equals(items: np.ndarray, n: int) -> np.ndarray:
    """Positions, in order, of the first ``n`` of all rows with the same factors; a list of ``n`` can't hold others."""
    order = np.lexsort(items.T)  # stable, so equal rows stay in order
    new = np.r_[True, (np.diff(items[order], axis=0) != 0).any(axis=1)]
    starts = np.flatnonzero(new)
    return np.sort(order[np.arange(len(items)) - starts[np.cumsum(new) - 1] < n])


def _rows(ids: np.ndarray, item_ids: np.ndarray, picks: tuple[np.ndarray, ...], first: int) -> pa.RecordBatch:
    at, scores, likeness, value = picks
    ranks = np.tile(np.arange(first, first + at.shape[1], dtype=np.int32), len(ids))
    columns = [np.repeat(ids, at.shape[1]), ranks, item_ids[at].ravel(), scores.ravel().astype(np.float32)]
    like = pa.array(likeness.ravel(), from_pandas=True)  # null at the first place
    names = ["userId", "rank", "movieId", "rating", "max_likeness", "value"]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), like, pa.array(value.ravel())], names=names)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def diversified_top_k(
    user_factors: DataFrame, item_factors: DataFrame, k: int = DEFAULT_K, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Each user's list, filled place by place: ``userId, rank, movieId, rating, max_likeness``.

    The first place goes to the highest score, each further one to the movie
    with the highest value: its score as a share of the highest, minus its
    greatest likeness to a movie listed so far.  Likeness is the cosine of the
    angle between factors, 0 for factors of all zeros.  Equal values go to the
    smaller movie id.

    All movies compete for every place.  Up to ``max_broadcast_bytes`` their
    factors are sent to every task, which fills whole lists (see ``Catalog``).  Larger catalogs
    are cut in shards of that size: each place is then a round in which every
    shard proposes its best movie.
    """
    spark = user_factors.sparkSession
    items = item_factors.select(F.col("id").cast("long").alias("id"), "features")
    n_items, rank = items.agg(F.count("*"), F.max(F.size("features"))).first()
    if not n_items:
        return spark.createDataFrame([], _PICKS).drop("value")
    users = user_factors.select(F.col("id").cast("long").alias("id"), "features")
    n_shards = -(-n_items * (8 + 4 * rank) // max_broadcast_bytes)
    if n_shards > 1:
        return _fill_in_rounds(users, items, min(k, n_items), n_shards)
    table = items.toArrow().sort_by("id")
    ids, matrix = np.asarray(table["id"]), _matrix(table["features"])
    kept = _first_of_equals(matrix, k)
    shared = spark.sparkContext.broadcast((ids[kept], matrix[kept].astype(np.float32)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, matrix = shared.value
        catalog = Catalog(matrix.astype(np.float64))
        for batch in batches:
            for start in range(0, batch.num_rows, _USERS_AT_ONCE):
                part = batch.slice(start, _USERS_AT_ONCE)
                picks = catalog.fill_lists(_matrix(part.column(1)), min(k, len(item_ids)))
                yield _rows(np.asarray(part.column(0)), item_ids, picks, 1)

    # Filling lists takes far longer than reading, so the size of files says nothing about the work.
    n_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return users.repartition(n_tasks, "id").mapInArrow(fill, _PICKS).drop("value")


def _fill_in_rounds(users: DataFrame, items: DataFrame, k: int, n_shards: int) -> DataFrame:
    ensure_checkpoint_dir(users.sparkSession)
    n_blocks = max(1, users.sparkSession.sparkContext.defaultParallelism // n_shards)
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
    copies = items.select(shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), "id", "features")
    nothing = F.array().cast("array<array<double>>")
    state = users.select("id", "features", F.lit(None).cast("double").alias("best"), nothing.alias("listed"), F.array().cast("array<long>").alias("taken"))
    chosen = []

    def propose(place: int):
        def best_of_shard(asking: pa.Table, offered: pa.Table) -> pa.Table:
            out = []
            if asking.num_rows and offered.num_rows:
                offered = offered.sort_by("id")
                ids, matrix = np.asarray(offered["id"]), _matrix(offered["features"])
                for user in asking.to_pylist():  # each leaves out other movies
                    open_ = ~np.isin(ids, user["taken"])
                    if open_.any():
                        listed = np.array(user["listed"])[None] if place > 1 else None
                        best = np.array([user["best"]]) if place > 1 else None
                        picks = fill_places(np.array([user["features"]], float), matrix[open_], 1, listed, best)
                        out.append(_rows(np.array([user["id"]]), ids[open_], picks, place))
            empty = _rows(np.empty(0, np.int64), np.empty(0, np.int64), tuple(np.empty((0, 1), t) for t in (int, float, float, float)), place)
            return pa.Table.from_batches([empty, *out])

        return best_of_shard

    for place in range(1, k + 1):
        asking = state.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))
        proposals = asking.groupBy("block", "shard").cogroup(copies.groupBy("block", "shard")).applyInArrow(propose(place), _PICKS)
        order = F.struct("value", -F.col("movieId"))
        best = proposals.groupBy("userId").agg(F.max_by(F.struct(*proposals.columns), order).alias("pick")).select("pick.*").checkpoint()
        chosen.append(best)
        length = F.sqrt(F.aggregate("item", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
        direction = F.transform("item", lambda x: F.coalesce(F.try_divide(x.cast("double"), length), F.lit(0.0)))
        picked = best.join(items.select(F.col("id").alias("movieId"), F.col("features").alias("item")), "movieId")
        new = picked.select(F.col("userId").alias("id"), "movieId", "rating", direction.alias("direction"))
        state = state.join(new, "id").select(
            "id",
            "features",
            F.coalesce("best", F.col("rating").cast("double")).alias("best"),
            F.concat("listed", F.array("direction")).alias("listed"),
            F.concat("taken", F.array("movieId")).alias("taken"),
        ).checkpoint()
    lists = chosen[0]
    for more in chosen[1:]:
        lists = lists.unionByName(more)
    return lists.drop("value")

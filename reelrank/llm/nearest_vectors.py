"""Approximate nearest neighbours by inner product, with balanced posting lists.

All vectors are dealt to lists around centroids that a balanced clustering of
a sample finds.  A vector near the boundary between lists is stored in each of
them.  Every task holds the centroids and their neighbour graph in memory.  It
walks the graph to the lists nearest to a query, and skips lists much farther
away than the nearest.  Queries then meet the lists in a join.  Neighbouring
lists share a shelf there, and a query brings back the best of each shelf.

Nearness by inner product becomes nearness by distance with one more
component: it lifts all stored vectors to the length of the longest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.settings import ensure_checkpoint_dir

# Vectors a list should hold, and the most lists there are; beyond that lists grow.
LIST_SIZE, MAX_LISTS = 256, 4096
# Vectors that the clustering and the search radius are fitted on (about so many).
SAMPLE_ROWS = 65_536
# A vector is stored in so many lists at most, none this many times farther away than the nearest.
COPIES, BOUNDARY = 4, 1.2
# Share of the sampled neighbours that the searched lists must hold.
TARGET_RECALL = 0.97
PROBES = 512
# Graph links of a centroid to its nearest and to random ones, and the centroids always looked at.
NEAR_LINKS, FAR_LINKS, WIDTH = 12, 4, 16
# Rows of either side that a task holds at a time, and points that walk the graph together.
MEETING_ROWS, WALKERS = 20_000, 128


@dataclass(frozen=True)
class ListIndex:
    """Centroids of the lists with the graph that joins them."""

    centroids: np.ndarray
    links: np.ndarray
    longest: float
    radius: float = 1.0  # lists up to this many times the nearest list's distance are searched

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors with the component that makes them equally long."""
        rest = np.maximum(self.longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]]).astype(np.float32)

    def aimed(self, vectors: np.ndarray) -> np.ndarray:
        """Queries as points: of the same length, without the added component."""
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
        return np.hstack([vectors * (self.longest / lengths), np.zeros_like(lengths)]).astype(np.float32)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum("ij,ij->i", centroids, centroids)
    return np.sqrt(np.maximum(squares - 2 * points @ centroids.T, 0))


def balanced_centroids(points: np.ndarray, n_lists: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of clusters of nearly equal size, found by splitting clusters again and again."""
    size = -(-len(points) // n_lists)
    waiting, centres = [points], []
    while waiting:
        cluster = waiting.pop()
        n_parts = min(16, -(-len(cluster) // size))
        if n_parts < 2:
            centres.append(cluster.mean(axis=0))
            continue
        seeds = cluster[rng.choice(len(cluster), n_parts, replace=False)]
        room = -(-len(cluster) // n_parts)
        for _ in range(6):
            part = _dealt(_distances(cluster, seeds), room)
            seeds = np.stack([cluster[part == i].mean(axis=0) if (part == i).any() else seeds[i] for i in range(n_parts)])
        waiting += [cluster[part == i] for i in range(n_parts) if (part == i).any()]
    return np.stack(centres).astype(np.float32)


def _dealt(distances: np.ndarray, room: int) -> np.ndarray:
    """The nearest part of each row, where no part takes more than ``room`` rows."""
    distances, part = distances.copy(), np.full(len(distances), -1)
    while (part < 0).any():
        left = np.flatnonzero(part < 0)
        wish = distances[left].argmin(axis=1)
        for i in np.unique(wish):
            asking = left[wish == i]
            free = room - int((part == i).sum())
            part[asking[np.argsort(distances[asking, i], kind="stable")[:free]]] = i
            if len(asking) >= free:
                distances[:, i] = np.inf
    return part


def _graph(centroids: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Each centroid's nearest ones, and some random ones as short cuts."""
    n = len(centroids)
    near = []
    for start in range(0, n, 512):
        away = _distances(centroids[start : start + 512], centroids)
        near.append(np.argsort(away, axis=1, kind="stable")[:, 1 : NEAR_LINKS + 1])
    return np.hstack([np.concatenate(near), rng.integers(0, n, (n, FAR_LINKS))]).astype(np.int32)


def walk_to_lists(index: ListIndex, points: np.ndarray, radius: float) -> np.ndarray:
    """Distances from points to the lists seen on a walk through the graph; infinite for all others.

    The walk goes on while any of the ``WIDTH`` nearest lists seen, or any
    within ``radius`` times the nearest one's distance, still has unseen links.
    """
    n_lists = len(index.centroids)
    seen = np.full((len(points), n_lists), np.inf, np.float32)
    starts = np.linspace(0, n_lists - 1, min(WIDTH, n_lists)).astype(int)
    seen[:, starts] = _distances(points, index.centroids[starts])
    passed = np.zeros(seen.shape, bool)
    while True:
        limit = np.maximum(seen.min(axis=1) * radius, np.partition(seen, len(starts) - 1, axis=1)[:, len(starts) - 1])
        row, at = np.nonzero((seen <= limit[:, None]) & ~passed & np.isfinite(seen))
        if not len(row):
            return seen
        passed[row, at] = True
        row, to = np.repeat(row, index.links.shape[1]), index.links[at].ravel()
        new = np.isinf(seen[row, to])
        row, to = np.divmod(np.unique(row[new] * n_lists + to[new]), n_lists)
        away = points[row] - index.centroids[to]
        seen[row, to] = np.sqrt(np.einsum("ij,ij->i", away, away))


def storing_lists(index: ListIndex, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(point, list, is_nearest)`` for each list that stores a point."""
    seen = walk_to_lists(index, points, BOUNDARY)
    nearest = np.argsort(seen, axis=1, kind="stable")[:, :COPIES]
    away = np.take_along_axis(seen, nearest, axis=1)
    row, place = np.nonzero(np.isfinite(away) & (away <= away[:, :1] * BOUNDARY))
    return row, nearest[row, place], place == 0


def searched_lists(index: ListIndex, points: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """``(point, list)`` for each list to search: all within the radius, and more until they hold ``least`` vectors."""
    seen = walk_to_lists(index, points, index.radius)
    poor = np.where(np.isfinite(seen), sizes, 0).sum(axis=1) < least
    if poor.any():
        seen[poor] = _distances(points[poor], index.centroids)
    nearest = np.argsort(seen, axis=1, kind="stable")
    away = np.take_along_axis(seen, nearest, axis=1)
    held_before = np.cumsum(sizes[nearest], axis=1) - sizes[nearest]
    row, place = np.nonzero(np.isfinite(away) & ((away <= away[:, :1] * index.radius) | (held_before < least)))
    return row, nearest[row, place]


def fit_index(sample: np.ndarray, n_lists: int, longest: float, k: int) -> ListIndex:
    """Clusters sampled vectors, and sets the search radius so that it finds their neighbours within the sample."""
    rng = np.random.default_rng(7)
    unfit = ListIndex(np.empty(0), np.empty(0), longest)
    points = unfit.lifted(sample)
    centroids = balanced_centroids(points, n_lists, rng)
    index = replace(unfit, centroids=centroids, links=_graph(centroids, rng))
    if len(sample) < 2:
        return index
    probes = rng.choice(len(sample), min(PROBES, len(sample)), replace=False)
    n_near = min(k, len(sample) - 1)
    neighbours = np.empty((len(probes), n_near), np.int64)
    for start in range(0, len(probes), 32):
        some = probes[start : start + 32]
        scores = sample[some] @ sample.T
        scores[np.arange(len(some)), some] = -np.inf
        neighbours[start : start + 32] = np.argpartition(scores, -n_near, axis=1)[:, -n_near:]
    reach = _distances(index.aimed(sample[probes]), centroids)
    reach /= np.maximum(reach.min(axis=1, keepdims=True), 1e-6)
    wanted, place = np.unique(neighbours, return_inverse=True)
    needed = np.full(neighbours.size, np.inf)
    probe, place = np.repeat(np.arange(len(probes)), neighbours.shape[1]), place.ravel()
    stores = np.full((len(wanted), COPIES), -1)
    for start in range(0, len(wanted), WALKERS):
        row, at, _ = storing_lists(index, points[wanted[start : start + WALKERS]])
        stores[start + row, np.arange(len(row)) - np.searchsorted(row, row)] = at
    for copy in stores.T:
        at = copy[place]
        needed = np.minimum(needed, np.where(at >= 0, reach[probe, at], np.inf))
    return replace(index, radius=max(1.0, float(np.quantile(needed, TARGET_RECALL))))


def _matrix(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and rows of the vectors that take part; shorter ones end in zeros."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    rows = np.zeros((len(column), dims))
    rows[np.arange(dims) < lengths[:, None]] = np.asarray(column.flatten().cast(pa.float64()).fill_null(np.nan))
    used = np.flatnonzero(np.isfinite(rows).all(axis=1) & rows.any(axis=1))
    return used, rows[used] + 0.0  # makes -0.0 plain zero


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def search_nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query, approximately.

    ``queries`` has the same two columns.  A query never finds a row with its
    own id, and finds all other rows where there are fewer than ``k``.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``: the inner
    product in double precision.  Equal scores go to the smaller id.

    Rows without an id, and vectors that are null, all zero or hold a null or
    non-finite component, take no part.  A shorter vector counts as filled up
    with zeros.  An id that several rows share is listed once, as near as the
    nearest of them.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    id_type = vectors.schema[id_col].dataType.simpleString()
    nothing = spark.createDataFrame([], f"query_id {id_type}, rank int, id {id_type}, score double")
    stored = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    asked = queries.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    dims = max(frame.agg(F.max(F.size("vector"))).first()[0] or 0 for frame in (stored, asked))
    if dims < 1:
        return nothing

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used, rows = _matrix(batch.column(1), dims)
            if len(used):
                ids = batch.column(0).take(pa.array(used))
                _, first, copy = np.unique(rows.view(f"V{8 * dims}").ravel(), return_index=True, return_inverse=True)
                order = np.lexsort((np.asarray(pc.rank(ids)), copy))
                place = np.arange(len(order)) - np.searchsorted(copy[order], copy[order])
                order = order[place <= k]
                starts = np.searchsorted(copy[order], np.arange(len(first) + 1)).astype(np.int32)
                columns = [pa.ListArray.from_arrays(starts, ids.take(pa.array(order))), _lists(rows[first])]
                yield pa.RecordBatch.from_arrays(columns, names=["ids", "vector"])

    # Of exact copies only the smallest ids can be among the nearest, so copies are stored once.
    merged = stored.mapInArrow(merge_copies, f"ids array<{id_type}>, vector array<double>").groupBy("vector")
    least_ids = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1)
    distinct = merged.agg(least_ids.alias("ids")).checkpoint()
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, longest = distinct.agg(F.count("*"), F.sqrt(F.max(length))).first()
    if not n:
        return nothing
    share = int(min(1.0, SAMPLE_ROWS / n) * 2**30)
    sample = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(2**30)) < share).select("vector").toArrow()
    _, rows = _matrix(sample.column(0).combine_chunks(), dims)
    n_lists = min(-(-n // LIST_SIZE), MAX_LISTS, max(1, len(rows)))
    if not len(rows):  # nothing sampled from very few vectors: one list around the origin
        rows = np.zeros((1, dims))
    index = fit_index(rows, n_lists, longest, k)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, WALKERS):
                part = batch.slice(start, WALKERS)
                _, rows = _matrix(part.column(1), dims)
                row, at, nearest = storing_lists(index, index.lifted(rows))
                columns = [pa.array(at.astype(np.int32)), pa.array(nearest), *part.take(pa.array(row)).columns]
                yield pa.RecordBatch.from_arrays(columns, names=["list", "nearest", "ids", "vector"])

    layout = f"list int, nearest boolean, ids array<{id_type}>, vector array<double>"
    lists = distinct.select("ids", "vector").mapInArrow(store, layout).checkpoint()
    rows_in, sizes = np.zeros(len(index.centroids), np.int64), np.zeros(len(index.centroids), np.int64)
    held = F.sum(F.when(F.col("nearest"), F.size("ids")).otherwise(0))
    for at, n_rows, n_ids in lists.groupBy("list").agg(F.count("*"), held).collect():  # one row per list
        rows_in[at], sizes[at] = n_rows, n_ids
    shelves = _shelves(rows_in)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used, rows = _matrix(batch.column(1), dims)
            for start in range(0, len(used), WALKERS):
                part = rows[start : start + WALKERS]
                row, at = searched_lists(index, index.aimed(part), sizes, k + 1)
                order = np.lexsort((at, shelves[at], row))
                row, at = row[order], at[order]
                first = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(shelves[at], prepend=-1))
                wanted = pa.ListArray.from_arrays(np.append(first, len(at)).astype(np.int32), at.astype(np.int32))
                columns = [shelves[at[first]].astype(np.int32), batch.column(0).take(pa.array(used[start + row[first]])), _lists(part[row[first]]), wanted]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shelf", "id", "vector", "lists"])

    routed = asked.mapInArrow(route, f"shelf int, id {id_type}, vector array<double>, lists array<int>").checkpoint()
    asking = dict(routed.groupBy("shelf").count().collect())
    held_rows = np.bincount(shelves, rows_in)
    blocks = [(shelf, int(-(-n // MEETING_ROWS)) or 1, -(-asking.get(shelf, 0) // MEETING_ROWS) or 1) for shelf, n in enumerate(held_rows)]
    cut = F.broadcast(spark.createDataFrame(blocks, "shelf int, parts int, turns int"))  # no more rows than lists

    def dealt(frame: DataFrame, own: str, number: str, other: str, others: str, key: str) -> DataFrame:
        """Each row in one block of its own side, and with every block of the other side."""
        block = F.pmod(F.xxhash64(key), F.col(number)).cast("int").alias(own)
        return frame.join(cut, "shelf").select(*frame.columns, block, F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other))

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        id_field = asked.schema.field("id").type
        out = [pa.table({"query_id": pa.array([], id_field), "id": pa.array([], id_field), "score": pa.array([], pa.float64())})]
        if asked.num_rows and held.num_rows:
            held = held.sort_by("list")
            vectors = _matrix(held["vector"].combine_chunks(), dims)[1]
            names, first = np.unique(np.asarray(held["list"]), return_index=True)
            ends, ids = np.append(first[1:], held.num_rows), held["ids"].combine_chunks()
            for start in range(0, asked.num_rows, WALKERS):
                some = asked.slice(start, WALKERS)
                wanted, lists = _matrix(some["vector"].combine_chunks(), dims)[1], some["lists"].combine_chunks()
                asker = np.repeat(np.arange(some.num_rows), np.asarray(lists.value_lengths()))
                found = [_near(wanted, asker[np.asarray(lists.flatten()) == name], vectors, a, b, k) for name, a, b in zip(names, first, ends)]
                query, at = (np.concatenate(x) for x in zip(*found))
                out.append(_best(some["id"].combine_chunks(), ids, wanted, vectors, query, at, k))
        return pa.concat_tables(out)

    left = dealt(routed, "turn", "turns", "part", "parts", "id").groupBy("shelf", "part", "turn")
    on_shelves = lists.join(F.broadcast(spark.createDataFrame([(i, int(x)) for i, x in enumerate(shelves)], "list int, shelf int")), "list")
    right = dealt(on_shelves.drop("nearest"), "part", "parts", "turn", "turns", "vector").groupBy("shelf", "part", "turn")
    pairs = left.cogroup(right).applyInArrow(meet, f"query_id {id_type}, id {id_type}, score double").repartition("query_id")
    best = pairs.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _shelves(rows_in: np.ndarray) -> np.ndarray:
    """The shelf of each list: neighbouring lists share one while a task can hold them."""
    shelves, held = np.zeros(len(rows_in), np.int64), 0
    for at, n in enumerate(rows_in):
        full = at > 0 and held + n > MEETING_ROWS
        held = n if full else held + n
        shelves[at] = (shelves[at - 1] if at else 0) + full
    return shelves


def _near(wanted: np.ndarray, asker: np.ndarray, vectors: np.ndarray, start: int, end: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, vector)`` for the k + 1 best from ``start`` to ``end`` for each asker, and what rounding may have put behind."""
    scores = wanted[asker] @ vectors[start:end].T
    last = np.partition(scores, -k - 1, axis=1)[:, -k - 1, None] if end - start > k + 1 else np.full((len(asker), 1), -np.inf)
    query, at = np.nonzero(scores >= last - 1e-12 * np.abs(last)) if np.isfinite(last).all() else (x.ravel() for x in np.indices(scores.shape))
    return asker[query], start + at


def _best(own: pa.Array, ids: pa.Array, wanted: np.ndarray, vectors: np.ndarray, query: np.ndarray, at: np.ndarray, k: int) -> pa.Table:
    """Each query's ``k`` best ids other than its own, of vectors that may come from several lists."""
    score = np.einsum("ij,ij->i", wanted[query], vectors[at])  # the same for a pair in every task
    starts, copies = np.asarray(ids.offsets)[at], np.asarray(ids.value_lengths())[at]
    pair = np.repeat(np.arange(len(at)), copies)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(copies) - copies, copies)
    named, asker = ids.values.take(pa.array(starts[pair] + place)), own.take(pa.array(query[pair]))
    query, score, name = query[pair], score[pair], np.asarray(pc.rank(named, tiebreaker="dense"))
    order = np.lexsort((name, -score, query))
    _, first = np.unique(np.stack([query, name])[:, order], axis=1, return_index=True)
    order = order[np.sort(first)]
    order = order[np.asarray(pc.not_equal(asker, named))[order]]
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return pa.table({"query_id": asker, "id": named, "score": score}).take(pa.array(order[rank < k]))

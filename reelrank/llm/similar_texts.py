"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold.  The join finds all links between different texts without ever
comparing all pairs:

1.  Documents with the same set are one class, and only its first goes on.
2.  Each set is cut by hash ranges into slightly more groups than a linked
    pair can have differences.  So a linked pair agrees in at least one whole
    group, and documents only have to be compared where they share one.
3.  There, the sizes of a fixed number of hash groups are a point for each
    document.  An R-tree over the points bounds the overlap of two sets by the
    sum of their coordinates' minima.
4.  Documents connected by pairs that survive the bound form a family, and
    within it the pairs are verified on the sets themselves.

Where very many documents meet, they are split into tiles that are compared
in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.arrow_text import raw_texts, small_parts
from reelrank.llm.components import connected_components
from reelrank.operators.frames import broadcast_if_bounded

# Coordinates of a point.  Large sets need more, or chance fills all groups alike.
DIMENSIONS, MANY_DIMENSIONS = 128, 1024
LARGE_SET = 1_500
# Children of an R-tree node.
FANOUT = 16
# Documents that are compared with as many others at a time, and their bytes.
TILE_ROWS = 1_000
TILE_BYTES = 16 * 1024 * 1024
# Sizes of sets that are cut in the same way: each limit is this many times the last.
CLASS_RATIO = 1.4
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX[salt]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words.

    Words are split at ASCII white space, with A-Z in lower case.  A text with
    fewer words is one shingle, and one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = max(1, len(words) - width + 1)
    rolled = np.full(n, min(len(words), width), np.uint64)
    for i in range(min(len(words), width)):
        rolled = _mix(rolled * MIX[1] + hashes[i : i + n])
    return np.unique(rolled)


@lru_cache(maxsize=1)
def _size_limits() -> np.ndarray:
    limits = [8]
    while limits[-1] < 2**40:
        limits.append(int(limits[-1] * CLASS_RATIO) + 1)
    return np.array(limits)


def group_keys(shingles: np.ndarray, percent: int, light: int) -> np.ndarray:
    """Hashes of whole groups; any two linked, different sets have one in common.

    Sets of up to ``limit`` shingles differ from a linked larger one in at most
    ``limit * (100 - percent) / percent`` of them, so with more groups than
    that, some group is the same in both.  Groups of under ``light`` shingles
    (under one, for small sets) say little and are left out.  Spare groups make
    up for them, and the rare set with more light groups than spare ones keeps
    them all.
    """
    size = len(shingles)
    limits = _size_limits()
    smallest_partner = -(-size * percent // 100)
    keys = []
    for at in range(np.searchsorted(limits, smallest_partner), np.searchsorted(limits, size) + 1):
        differences = int(limits[at]) * (100 - percent) // percent
        spare = int(0.15 * differences + 1.2 * differences**0.5) + 1
        n_groups = differences + spare + 1
        edges = (np.arange(1, n_groups) * (2.0**64 / n_groups)).astype(np.uint64)
        bounds = np.concatenate([[0], np.searchsorted(shingles, edges), [size]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(shingles, 1))])
        content = sums[bounds[1:]] - sums[bounds[:-1]]
        found = _mix(content + _mix(np.arange(n_groups, dtype=np.uint64) + np.uint64(at << 32), 2))
        heavy = np.diff(bounds) >= (light if differences >= 8 else 1)
        keys.append(found[heavy] if n_groups - heavy.sum() <= spare else found)
    return np.concatenate(keys)


class CountTree:
    """An R-tree over count vectors, packed in order of size.

    A query's overlap with anything below a node is at most the sum over
    coordinates of the smaller of the query's count and the node's largest.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        highest, least = counts[self.order], sizes[self.order]
        self.levels = [(highest, least)]
        while len(highest) > FANOUT:
            starts = np.arange(0, len(highest), FANOUT)
            highest, least = np.maximum.reduceat(highest, starts), np.minimum.reduceat(least, starts)
            self.levels.append((highest, least))

    def partners(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points whose sets may overlap enough with a set of ``size`` and ``counts``."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth, (highest, least) in enumerate(reversed(self.levels)):
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(highest)]
            overlap = np.minimum(highest[nodes], counts).sum(axis=1)
            nodes = nodes[(100 + percent) * overlap >= percent * (size + least[nodes])]
        return self.order[nodes]


def count_groups(shingles: np.ndarray) -> np.ndarray:
    """The point of a set: how many of its shingles fall in each of a number of groups."""
    dimensions = MANY_DIMENSIONS if len(shingles) > LARGE_SET else DIMENSIONS
    return np.bincount((shingles & np.uint64(dimensions - 1)).astype(np.int64), minlength=dimensions).astype(np.uint16)


def comparable(points: list[np.ndarray]) -> np.ndarray:
    """Points as one matrix, with as many coordinates as all of them have."""
    if all(len(p) == MANY_DIMENSIONS for p in points):
        return np.stack(points).astype(np.int32)
    return np.stack([p.reshape(-1, DIMENSIONS).sum(axis=0, dtype=np.int32) for p in points])


def linked_pairs(
    points: list[np.ndarray], sets: list[np.ndarray] | None, left: np.ndarray, right: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that connect what is connected between ``left`` and ``right``.

    Both are positions in ``points`` and ``sets``.  Pairs that earlier links
    connect already are passed over.  Without ``sets``, all pairs that survive
    the bound count as links.
    """
    counts = comparable(points)
    sizes = counts.sum(axis=1, dtype=np.int64)
    root = list(range(len(points)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def linked(a: int, b: int) -> bool:
        small, large = (sets[a], sets[b]) if sizes[a] <= sizes[b] else (sets[b], sets[a])
        at = np.searchsorted(large, small)
        shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
        return 100 * shared >= percent * (len(small) + len(large) - shared)

    tree, links = CountTree(counts[right], sizes[right]), []
    within = np.array_equal(left, right)
    for a in left.tolist():
        near = right[tree.partners(counts[a], int(sizes[a]), percent)]
        for b in (near[near > a] if within else near).tolist():
            ra, rb = find(a), find(b)
            if ra != rb and (sets is None or linked(a, b)):
                root[max(ra, rb)] = min(ra, rb)
                links.append((a, b))
    return links


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of whole cells, and where each cell begins and the last one ends."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        cell = [table[c].to_numpy() for c in ("meeting", "first", "second")]
        starts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in cell], axis=0)) + 1
        held = table
        if len(starts):
            yield table.slice(0, starts[-1]), np.concatenate([[0], starts])
            held = table.slice(starts[-1])
    if held is not None:
        yield held, np.array([0, held.num_rows])


def link_within(members: DataFrame, percent: int, verify: bool) -> DataFrame:
    """Links ``a``, ``b`` among the members of each meeting.

    ``members`` has ``meeting``, ``id`` and ``content``: sets of shingles to
    verify, or else just their points.  Meetings of over ``TILE_ROWS`` members
    are dealt into parts, and a cell compares one part with another.
    """
    id_type = members.schema["id"].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_cells(batches):
            contents = table["content"].to_pylist()
            sets = [np.frombuffer(c, np.uint64) for c in contents] if verify else None
            points = [count_groups(s) for s in sets] if verify else [np.frombuffer(c, np.uint16) for c in contents]
            first, second, part = (table[c].to_numpy() for c in ("first", "second", "part"))
            pairs, done = [], set()
            if not verify:  # most meetings are of two, and those are bounded in one go
                couples = [i for i in bounds[:-1][np.diff(bounds) == 2].tolist() if len(points[i]) + len(points[i + 1]) < 2 * MANY_DIMENSIONS]
                done.update(couples)
                blank = [np.zeros(DIMENSIONS, np.uint16)]
                a, b = (comparable([points[i + side] for i in couples] + blank)[:-1] for side in (0, 1))
                overlap = np.minimum(a, b).sum(axis=1, dtype=np.int64)
                enough = (100 + percent) * overlap >= percent * (a.sum(axis=1) + b.sum(axis=1))
                pairs += [(i, i + 1) for i, e in zip(couples, enough) if e]
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                if start in done or end - start < 2:
                    continue
                left, right = (np.flatnonzero(part[start:end] == side[start:end]) for side in (first, second))
                if len(left) and len(right):
                    own = sets[start:end] if verify else None
                    pairs += [(start + a, start + b) for a, b in linked_pairs(points[start:end], own, left, right, percent)]
            if pairs:
                a, b = (table["id"].take(pa.array(side)).combine_chunks() for side in zip(*pairs))
                yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"])

    parts = F.greatest(F.ceil(F.count("*") / TILE_ROWS), F.ceil(F.sum(F.octet_length("content")) / TILE_BYTES))
    sizes = members.groupBy("meeting").agg(parts.cast("int").alias("parts"))
    placed = members.join(sizes, "meeting").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    # A member meets each part in one cell.
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "meeting", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "id", "content"
    )
    cell = ["meeting", "first", "second"]
    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(link, f"a {id_type}, b {id_type}")


def _copies_first(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``id``, ``n_shingles``, the set's ``point``, and ``first``: the smallest id with the same set.

    Empty sets have no ``first``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            sets = [shingle_set(t, width) for t in raw_texts(batch.column(1))]
            marks = [np.array([_mix(s, 1).sum(), _mix(s, 2).sum()], np.uint64).tobytes() if len(s) else None for s in sets]
            points = pa.array([count_groups(s).tobytes() for s in sets], pa.binary())
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(marks, pa.binary()), points]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "mark", "point"])

    ddl = f"id {id_type}, n_shingles long, mark binary, point binary"
    profiles = docs.select(id_col, text_col).mapInArrow(profile, ddl).checkpoint()
    same = profiles.where("mark is not null").groupBy("mark", "n_shingles").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # Stored before the join, so that a set with very many copies can be split over tasks.
    copied = broadcast_if_bounded(same.where("n > 1").drop("n").checkpoint(), 64, MAX_BROADCAST_BYTES)
    first = F.when(F.col("mark").isNotNull(), F.coalesce("first", "id")).alias("first")
    return profiles.join(copied, ["mark", "n_shingles"], "left").select("id", "n_shingles", "point", first).checkpoint()


def link_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for every document.

    Documents link when their sets of ``width``-word shingles have at least
    ``percent`` percent of their union in common.  ``component_id`` is the
    smallest id that links lead to, the document's own included.  Null texts
    and texts without words have no shingles and link with nothing.  Ids must
    be unique and not null; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = _copies_first(docs, id_col, text_col, width)
    light = 3 if width < 5 else 1  # short shingles of common words meet by chance

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            sets = [shingle_set(t, width) for t in raw_texts(batch.column(1))]
            found = [group_keys(s, percent, light) if len(s) * (100 - percent) >= percent - 1 else s[:0] for s in sets]
            rows = np.repeat(np.arange(len(found)), [len(k) for k in found])
            if len(rows):
                values = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), values], names=["id", "key"])

    # Copies of an earlier set take no part; usually they are few enough to send everywhere.
    copies = broadcast_if_bounded(profiles.where("first is null or id > first").select("id"), 16, MAX_BROADCAST_BYTES)
    groups = texts.join(copies, "id", "left_anti").mapInArrow(keys, f"id {id_type}, key long")
    same_key = Window.partitionBy("key").orderBy("id")
    neighbours = groups.select("key", "id", F.lag("id").over(same_key).alias("before"), F.lead("id").over(same_key).alias("after"))
    shared = neighbours.where("before is not null or after is not null").select("key", "id").checkpoint()
    # Similar texts share many groups; one meeting of the same documents is enough.
    attendance = shared.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least"), F.sum(F.shiftright(F.xxhash64("id"), 20)).alias("who"))
    meetings = attendance.groupBy("n", "least", "who").agg(F.min("key").alias("key")).select("key").checkpoint()
    members = shared.join(broadcast_if_bounded(meetings, 16, MAX_BROADCAST_BYTES), "key")
    points = members.join(profiles.select("id", "point"), "id").select(F.col("key").alias("meeting"), "id", F.col("point").alias("content"))
    families = connected_components(link_within(points, percent, verify=False))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            sets = [shingle_set(t, width).tobytes() for t in raw_texts(batch.column(2))]
            columns = [*batch.columns[:2], pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["meeting", "id", "content"])

    relatives = broadcast_if_bounded(families.select(F.col("node").alias("id"), "component"), 32, MAX_BROADCAST_BYTES)
    sets = texts.join(relatives, "id").select("component", "id", "text")
    verifiable = sets.mapInArrow(sets_of, f"meeting {id_type}, id {id_type}, content binary").checkpoint()
    found = link_within(verifiable, percent, verify=True)
    linked = connected_components(found).select(F.col("node").alias("first"), F.col("component").alias("linked"))
    component = F.coalesce("linked", "first", "id").alias("component_id")
    return profiles.join(linked, "first", "left").select("id", "n_shingles", component)

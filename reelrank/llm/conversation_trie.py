"""The trie of conversation prefixes, built from the ends of the conversations.

Truncation peeling starts at the greatest depth.  Conversations that end there
join the nodes that survive from below.  Equal prefixes merge into one node,
whose totals are then complete.  Then the last turn is stripped, and the next
depth follows.  So nodes are found and summed up in one pass, whose state is
one row per node of the current depth.

Subtrees of bounded size are peeled within a task, all depths at once.  Only
the few nodes above them need a Spark aggregation per depth; those may stand
for any number of conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.frames import broadcast_if_bounded
from reelrank.settings import ensure_checkpoint_dir

# Different conversations that a subtree peeled within a task may hold.
SUBTREE = 2000
# Different conversations that a task peels together.
BLOCK = 20_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
WORD = r"[^\x20\x09-\x0D]+"

# What a node adds to its parent's totals, and the columns of peeled nodes.
SUMS = ["n_convs", "n_leaves", "saved_tokens"]
NODE = ["node", "above", "conv_id", "depth", "parent_conv_id", "n_children", *SUMS]


def _keys(high: np.ndarray, low: np.ndarray) -> pa.Array:
    """128-bit keys as binary values."""
    flat = np.stack([high, low], axis=1).astype(np.uint64).tobytes()
    offsets = np.arange(0, len(flat) + 1, 16, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(high), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


def _stirred(values: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit hashes (the finaliser of a common integer hash)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the key of every prefix: the combined hashes of its turns and their places."""
    for batch in batches:
        hashes = batch.column(1)
        bounds = np.asarray(hashes.offsets)
        place = np.arange(bounds[0], bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
        halves = []
        for name, salt in (("first", 1), ("second", 2)):
            own = np.asarray(hashes.flatten().field(name)).view(np.uint64)
            mixed = _stirred(own + _stirred((2 * place + salt).astype(np.uint64)))
            so_far = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(mixed)]) if len(mixed) else np.zeros(1, np.uint64)
            before = so_far[bounds[:-1] - bounds[0]]
            halves.append(so_far[1:] ^ np.repeat(before, np.diff(bounds)))
        keys = pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), _keys(*halves))
        yield pa.RecordBatch.from_arrays([batch.column(0), keys, batch.column(2)], names=["conv_id", "keys", "words"])


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``keys`` of all its prefixes and ``words`` of their last turns, from the empty one on.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    Turns go by ``turn``, those without one first; equal ones by role and text.
    A null role or text counts as empty.  ``conversations`` names more
    ``conv_id`` values, which count as conversations without turns unless
    ``turns`` has some.  Only hashes of the turns are gathered, not their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    # Equal roles and texts have equal hashes, so hashes break ties between turns.
    entry = F.struct("turn", F.xxhash64(role, text).alias("first"), F.xxhash64(text, F.lit(1), role).alias("second"), words.alias("words"))
    rows = turns.select("conv_id", entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("entry")).alias("turns"))
    hashes = F.transform("turns", lambda t: F.struct(t["first"].alias("first"), t["second"].alias("second")))
    lists = ordered.select("conv_id", hashes.alias("hashes"), F.col("turns.words").alias("words"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    keyed = lists.mapInArrow(_prefix_keys, f"conv_id {id_type}, keys array<binary>, words array<long>")
    root = F.array(F.lit(b"")), F.array(F.lit(0).cast("long"))
    return keyed.select("conv_id", F.concat(root[0], "keys").alias("keys"), F.concat(root[1], "words").alias("words"))


def _peel(keys: np.ndarray, words: np.ndarray, bounds: np.ndarray, top: np.ndarray, order: np.ndarray, copies: np.ndarray) -> dict[str, np.ndarray]:
    """The nodes of different conversations, from their depths ``top`` downwards.

    ``keys`` and ``words`` hold the prefixes of all conversations one after
    the other, cut at ``bounds``.  A node's ``row`` is the conversation that
    comes first by ``order``; so is its parent's, -1 above the top.
    """
    last = np.diff(bounds) - 1
    live = {name: np.empty(0, np.int64) for name in ("row", "child", *SUMS)}
    levels: list[dict[str, np.ndarray]] = []
    for depth in range(int(last.max()), 0, -1):
        ended = np.flatnonzero((last == depth) & (top <= depth))
        none = np.zeros(len(ended), np.int64)
        row = np.concatenate([live["row"], ended])
        if not len(row):
            continue
        child = np.concatenate([live["child"], none - 1])
        adds = {"n_convs": copies[ended], "n_leaves": none, "saved_tokens": none}
        _, group = np.unique(keys[bounds[row] + depth], return_inverse=True)
        sorted_rows = np.lexsort((order[row], group))
        _, first = np.unique(group[sorted_rows], return_index=True)
        n = len(first)
        node = {name: np.bincount(group, np.concatenate([live[name], adds[name]]), n).astype(np.int64) for name in SUMS}
        node["row"], node["parent"], node["depth"] = row[sorted_rows[first]], np.full(n, -1), np.full(n, depth)
        node["n_children"] = np.bincount(group, child >= 0, n).astype(np.int64)
        node["n_leaves"] = np.maximum(node["n_leaves"], 1)
        node["saved_tokens"] += (node["n_convs"] - 1) * words[bounds[node["row"]] + depth]
        if len(live["row"]):
            levels[-1]["parent"][live["child"]] = node["row"][group[: len(live["row"])]]
        levels.append(node)
        stays = np.flatnonzero(top[node["row"]] < depth)
        live = {name: node[name][stays] for name in ("row", *SUMS)} | {"child": stays}
    return {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}


def _peel_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peels conversations that come sorted by subtree, some whole subtrees at a time."""

    def nodes(part: pa.Table) -> pa.RecordBatch:
        keys, words = part["keys"].combine_chunks(), part["words"].combine_chunks()
        bounds, top, ids = np.asarray(keys.offsets), np.asarray(part["top"]), part["conv_id"].combine_chunks()
        flat = keys.flatten()
        found = _peel(_fixed(flat), np.asarray(words.flatten()), bounds - bounds[0], top, np.asarray(pc.rank(ids)), np.asarray(part["copies"]))
        at = bounds[found["row"]] - bounds[0] + found["depth"]
        above = pc.if_else(pa.array(found["parent"] < 0), flat.take(pa.array(at - 1)), pa.scalar(None, pa.binary()))
        parent = ids.take(pa.array(found["parent"], mask=found["parent"] < 0))
        columns = [flat.take(pa.array(at)), above, ids.take(pa.array(found["row"])), pa.array(found["depth"], pa.int32()), parent]
        columns += [pa.array(found[name]) for name in ("n_children", *SUMS)]
        return pa.RecordBatch.from_arrays(columns, names=NODE)

    held = None
    for batch in batches:
        held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
        if held.num_rows >= BLOCK:
            subtree = held["subtree"]
            whole = held.num_rows - pc.sum(pc.equal(subtree, subtree[-1])).as_py()
            if whole:
                yield nodes(held.slice(0, whole))
                held = held.slice(whole)
    if held:
        yield nodes(held)


def _fixed(keys: pa.Array) -> np.ndarray:
    """Binary keys as an array of 16 bytes each; the root's empty key is all zeros."""
    return np.array([key.ljust(16, b"\0") for key in keys.to_pylist()], "S16").view("V16")


def prefix_trie(conversations: DataFrame, subtree: int = SUBTREE) -> DataFrame:
    """One row for each different prefix of the conversations that ``conversation_keys`` returns.

    Columns: ``node`` (the prefix's key, empty for the root), ``conv_id`` (the
    smallest that starts with it), ``depth`` (its turns), ``parent_conv_id``
    (the parent's ``conv_id``; null for the root), ``n_convs`` (conversations
    that start with it), ``n_children``, ``n_leaves`` (nodes without children
    in its subtree, itself included) and ``saved_tokens``: the words that needn't be
    read again in its subtree if each node's last turn is read once for all
    its conversations.

    Without conversations there is no node.  Copies of a conversation are
    counted once and then carried as a number.  ``subtree`` bounds the
    different conversations that one task peels as a group; nodes above such
    subtrees take one Spark aggregation per depth.
    """
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    node_type = f"node binary, above binary, conv_id {id_type}, depth int, parent_conv_id {id_type}, n_children long, " + ", ".join(f"{s} long" for s in SUMS)
    different = (
        conversations.groupBy(F.element_at("keys", -1).alias("end"))
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.any_value("keys").alias("keys"), F.any_value("words").alias("words"))
        .checkpoint()
    )
    prefixes = different.select("end", "keys", "words", F.posexplode("keys").alias("depth", "node"))
    above = F.when(F.col("depth") > 0, F.get("keys", F.col("depth") - 1))
    upper = (
        prefixes.groupBy("node", "depth")
        .agg(F.count("*").alias("n"), F.any_value(above).alias("above"), F.any_value(F.get("words", "depth")).alias("words"))
        .where((F.col("n") > subtree) | (F.col("depth") == 0))
        .drop("n")
        .checkpoint()
    )
    few = broadcast_if_bounded(upper.select("node"), 40, MAX_BROADCAST_BYTES)
    tops = prefixes.select("end", "depth", "node").join(few, "node").groupBy("end").agg((F.max("depth") + 1).alias("top"))
    placed = different.join(tops, "end")
    below = placed.where(F.size("keys") > F.col("top")).withColumn("subtree", F.get("keys", "top"))
    peeled = below.repartition("subtree").sortWithinPartitions("subtree").mapInArrow(_peel_subtrees, node_type).checkpoint()

    add = [F.col("conv_id"), F.lit(0).cast("long").alias("n_children")]
    ended = placed.where(F.size("keys") <= F.col("top")).select(
        F.col("end").alias("node"), *add, F.col("copies").alias("n_convs"), *[F.lit(0).cast("long").alias(s) for s in SUMS[1:]]
    )

    def stripped(nodes: DataFrame) -> DataFrame:
        return nodes.select(F.col("above").alias("node"), "conv_id", F.lit(1).cast("long").alias("n_children"), *SUMS)

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *[F.sum(s).alias(s) for s in ("n_children", *SUMS)])

    added = merged(ended.unionByName(stripped(peeled.where("above is not null")))).checkpoint()
    levels, survivors = [], None
    for depth in range(upper.agg(F.max("depth")).first()[0] if upper.count() else -1, -1, -1):
        joining = added if survivors is None else merged(added.unionByName(survivors))
        here = upper.where(F.col("depth") == depth).join(joining, "node").withColumns(
            {"n_leaves": F.greatest("n_leaves", F.lit(1)), "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")}
        ).checkpoint()
        levels.append(here.drop("words"))
        survivors = stripped(here)
    empty = spark.createDataFrame([], node_type)
    top_nodes = reduce(DataFrame.unionByName, levels, empty.drop("parent_conv_id"))
    parents = broadcast_if_bounded(top_nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("upper_conv_id")), 64, MAX_BROADCAST_BYTES)
    everything = peeled.unionByName(top_nodes, allowMissingColumns=True).join(parents, "above", "left")
    parent = F.coalesce("parent_conv_id", "upper_conv_id").alias("parent_conv_id")
    return everything.select("node", "conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens")

"""Summaries of conversations: the trie of their prefixes, and what repairs them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.conversation_repair import marked_turns, plan_repairs, repaired_turns
from reelrank.llm.conversation_trie import conversation_keys, prefix_trie
from reelrank.llm.digests import ordered_sha256
from reelrank.settings import ensure_checkpoint_dir

# Conversation ids that are joined to one text before all of a node's are hashed.
IDS_PER_PART = 4096


def summarise_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie, with a hash of the ids of the conversations that end there."""
    ensure_checkpoint_dir(turns.sparkSession)
    keyed = conversation_keys(turns, conversations).checkpoint()
    nodes = prefix_trie(keyed)
    ends = keyed.select(F.element_at("keys", -1).alias("node"), "conv_id", F.floor(F.col("conv_id") / IDS_PER_PART).alias("part"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    hashes = ordered_sha256(ends.groupBy("node", "part").agg(ids.alias("ids")), "node", "part", "ids", ",")
    return nodes.join(hashes, "node", "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def digest_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of ``conversations``, with a hash of its repaired turns."""
    marked = marked_turns(turns)
    ensure_checkpoint_dir(turns.sparkSession)
    plans = plan_repairs(marked).checkpoint()
    lines = repaired_turns(marked, plans).select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line"))
    hashes = ordered_sha256(lines, "conv_id", "step", "line", "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.join(plans, "conv_id", "left").join(hashes, "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )

"""The prefix trie and the repair of conversations against brute force.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from hashlib import sha256
from itertools import product

import pytest

from reelrank.llm.conversation_jobs import digest_repairs, summarise_trie
from reelrank.llm.conversation_repair import CHOICES, END, node_before
from reelrank.llm.conversation_trie import conversation_keys, prefix_trie
from reelrank.llm.digests import ordered_sha256

SCHEMA = "conv_id long, turn long, role string, text string"
NODE = "conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens"


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, nodes, leaves, saved = defaultdict(list), set(), {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        convs, below = members[prefix], children[prefix]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        saved[prefix] = sum(saved[c] for c in below) + (len(convs) - 1) * words
        if prefix:
            children[prefix[:-1]].append(prefix)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        nodes.add((min(convs), len(prefix), parent, len(convs), len(below), leaves[prefix], saved[prefix], hashed(ends)))
    return nodes


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    made = {0: [], 1: [("", "")], 2: [("system", "x " * 50_000), ("user", "hi")], 3: [("user", "a")] * 60}
    starts = [("system", "be brief"), ("user", "hello there"), ("assistant", "a b c")]
    for conv in range(4, 90):
        made[conv] = starts[: conv % 4] + [("user", f"w{conv % d} \t\n w") for d in (2, 3, 5)][: conv % 3]
    return made


def turn_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    # Empty roles and texts come as nulls, first turns without a number.
    return [(c, place or None, role or None, text or None) for c, turns in conversations.items() for place, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("subtree", [1, 5, 10_000])
def test_trie_equals_brute_force_whatever_a_task_peels(spark, conversations, subtree):
    turns = spark.createDataFrame(turn_rows(conversations)[::-1], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = prefix_trie(conversation_keys(turns, ids).checkpoint(), subtree=subtree).selectExpr(*NODE.split(", "))
    assert sorted(map(repr, map(tuple, nodes.collect()))) == sorted(repr(node[:-1]) for node in brute_force_trie(conversations))


def test_trie_summary_names_the_conversations_that_end(spark, conversations):
    turns = spark.createDataFrame(turn_rows(conversations), SCHEMA).selectExpr("*", "1 AS depth", "2 AS keys", "3 AS node")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert set(map(tuple, summarise_trie(turns, ids).collect())) == brute_force_trie(conversations)


def test_trie_without_conversations_is_empty(spark):
    assert summarise_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_hash_of_many_rows_equals_that_of_their_text(spark):
    rows = [(g, i, f"{g}ü{i}" * i) for g in range(7) for i in range(g * 9)]
    frame = spark.createDataFrame(rows, "g long, i long, t string").repartition(4)
    expected = {g: hashed("--".join(t for h, _, t in rows if h == g)) for g in range(1, 7)}
    assert dict(map(tuple, ordered_sha256(frame, "g", "i", "t", "--").collect())) == expected


def cheapest(word: str) -> tuple[int, str, str]:
    """Cost, edits and roles by trying everything with up to three inserted turns in a row."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def rest(at: int, last: str, inserted: int) -> tuple[int, str, str]:
        ways = [(0, "", "")] if at == len(word) and last in ("", "a") else []

        def step(cost, edit, role, after):
            ways.append((cost + after[0], edit + after[1], role + after[2]))

        if inserted < 3:
            for role in set("ua") & set(follows[last]):
                step(3, "I", role, rest(at, role, inserted + 1))
        if at < len(word):
            step(4, "D", "-", rest(at + 1, last, 0))
            extra = 3 * word[at].isupper()
            for role in follows[last] if word[at] != "x" else "":
                if role == word[at].lower():
                    step(extra, "K", role, rest(at + 1, role, 0))
                if role != "s":
                    step(3 + extra, "R", role, rest(at + 1, role, 0))
        return min(ways, default=(10**9, "", ""))

    return rest(0, "", 0)


def test_automaton_finds_the_cheapest_edits_of_every_short_word():
    letters = sorted({letter for letter, _ in CHOICES})
    for word in ("".join(w) for n in range(5) for w in product(letters, repeat=n)):
        nodes = [END]
        for letter in reversed(word):
            nodes.append(node_before(letter, nodes[-1]))
        state, edits, roles = 0, "", ""
        for node in reversed(nodes):
            choice = node.choices[state]
            state, edits, roles = choice.state, edits + choice.edits, roles + choice.roles
        assert (nodes[-1].costs[0], edits, roles) == cheapest(word)


def test_repairs_of_odd_conversations(spark):
    good = [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    made = {
        1: good,
        2: good[1:] + good[1:],  # repeated turns go
        3: [("user", None), (None, "  \n"), ("", "")],  # nothing but blanks
        4: [("user", "a."), ("user", "b.")],
        5: [("user", "cut off"), ("assistant", "yes. \t")],
        6: [("user", f"{i}.") if i % 2 == 0 else ("assistant", f"{i}.") for i in range(500)],
        7: [("tool", "x" * 300_000 + ".")],
    }
    rows = [(c, place * (1 + (c == 4)), *turn) for c, turns in made.items() for place, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS fault", "1 AS place", "2 AS word", "3 AS audit").repartition(3)
    got = {r.conv_id: r for r in digest_repairs(turns, spark.createDataFrame([(c,) for c in range(1, 9)], "conv_id long")).collect()}
    counts = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in got.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (0, 0, 2, 0, 0, 8, "KKDD"),
        3: (0, 3, 0, 0, 2, 12, "DDD"),
        4: (1, 0, 0, 0, 1, 3, "KR"),
        5: (0, 0, 0, 1, 0, 3, "KK"),
        6: (0, 0, 0, 0, 0, 0, "K" * 500),
        7: (0, 0, 0, 0, 0, 4, "D"),
        8: (0, 0, 0, 0, 0, 0, ""),
    }
    kept = {1: good, 2: good[1:], 4: [("user", "a."), ("assistant", "b.")], 5: made[5], 6: made[6]}
    for c, row in got.items():
        assert row.repaired_sha256 == hashed("\n".join(f"{role}:{text}" for role, text in kept.get(c, [])))


def test_repairs_without_conversations_are_empty(spark):
    assert digest_repairs(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "conv_id long")).collect() == []

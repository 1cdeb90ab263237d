"""The cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty or has an optional system turn and then pairs
of a user and an assistant turn.  What a repair costs depends only on each
turn's role and fault, so a conversation is reduced to a word with one letter
for each turn.  Words with the same ending share the nodes of an automaton.
Each node stands for an ending, and has the cost-to-go and the best list of
edits from each state of the grammar.  Sorted by their endings, all words pass
through the tasks as one walk over the automaton; a task holds the nodes of
one word at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# What may follow the start, a system, a user and an assistant turn, and the state it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
ALLOWED = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# A blank or repeated turn, which has to go.  Other turns have their role's letter, in upper case if cut off.
UNUSABLE, OTHER_ROLE = "x", "o"


class Choice(NamedTuple):
    """The edits up to and including a turn, the roles they leave, and the state after them."""

    cost: int
    edits: str
    roles: str
    state: int


class Node(NamedTuple):
    """For each state of the grammar: the cheapest edits of an ending, and their place among those of all states."""

    costs: tuple[int, ...]
    places: tuple[int, ...]
    choices: tuple[Choice, ...]


def _insertions(state: int) -> Iterator[Choice]:
    """No turn, one or two inserted: more never lead to another state."""
    choice = Choice(0, "", "", state)
    for _ in range(3):
        yield choice
        role = "a" if choice.state == USER else "u"
        choice = Choice(choice.cost + INSERT_COST, choice.edits + "I", choice.roles + role, ALLOWED[choice.state][role])


def _choices(letter: str, state: int) -> list[Choice]:
    """All ways to pass a turn."""
    ways = []
    for cost, edits, roles, at in _insertions(state):
        ways.append(Choice(cost + DELETE_COST, edits + "D", roles + "-", at))
        if letter != UNUSABLE:
            cost += TRUNCATED_COST * letter.isupper()
            role, wanted = letter.lower(), "a" if at == USER else "u"
            if role in ALLOWED[at]:
                ways.append(Choice(cost, edits + "K", roles + role, ALLOWED[at][role]))
            ways.append(Choice(cost + RENAME_COST, edits + "R", roles + wanted, ALLOWED[at][wanted]))
    return ways


CHOICES = {(letter, state): _choices(letter, state) for letter, state in product("xsuaoSUAO", range(4))}


def _node(ways: list[list[tuple[int, tuple, Choice]]]) -> Node:
    """From each state's ways, as total cost, what orders their edits and the choice."""
    best = [min(options, key=lambda way: way[:2]) for options in ways]
    order = sorted({edits for _, edits, _ in best})
    return Node(tuple(b[0] for b in best), tuple(order.index(b[1]) for b in best), tuple(b[2] for b in best))


# The end: what is missing there can only be inserted.
END = _node([[(c.cost, (c.edits,), c) for c in _insertions(state) if c.state in (START, ASSISTANT)] for state in range(4)])


def node_before(letter: str, rest: Node) -> Node:
    """The node for ``letter`` followed by the ending of ``rest``."""
    return _node(
        [
            # Two lists of edits that begin alike differ as what follows them does.
            [(c.cost + rest.costs[c.state], (c.edits, rest.places[c.state]), c) for c in CHOICES[letter, state]]
            for state in range(4)
        ]
    )


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best repair of each word, for words sorted by their reversed letters."""
    path, nodes = "", [END]
    for batch in batches:
        costs, edits, roles = [], [], []
        for word in batch.column(0).to_pylist():
            ending = word[::-1]
            shared = len(commonprefix([path, ending]))
            del nodes[shared + 1 :]
            for letter in ending[shared:]:
                nodes.append(node_before(letter, nodes[-1]))
            path, state, steps = ending, START, []
            for node in reversed(nodes):
                steps.append(node.choices[state])
                state = steps[-1].state
            costs.append(nodes[-1].costs[START])
            edits.append("".join(s.edits for s in steps))
            roles.append("".join(s.roles for s in steps))
        columns = [batch.column(0), pa.array(costs, pa.int64()), pa.array(edits, pa.string()), pa.array(roles, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "cost", "audit", "roles"])


def marked_turns(turns: DataFrame) -> DataFrame:
    """``turns`` in order, each with its ``place`` in the conversation and its first ``fault``.

    Turns go by ``turn``, those without one first, and equal ones by role and
    text.  A turn is ``blank`` without any character other than white space,
    ``duplicate`` if an earlier one has the same role and text, and
    ``truncated`` if its last such character doesn't end a sentence.
    A null role or text counts as empty.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order[0])) > 1
    written = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(written == "", "blank")
        .when(F.col("earlier"), "duplicate")
        .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    before = F.lag(F.left("role", F.lit(1))).over(conversation)
    legal = F.concat(before, F.left("role", F.lit(1))).isin("su", "ua", "au")
    placed = clean.withColumn("earlier", earlier).withColumns({"place": F.row_number().over(conversation), "illegal": ~legal})
    return placed.withColumn("fault", fault).drop("earlier")


def _letter() -> Column:
    role = F.left("role", F.lit(1))
    letter = F.when(role.isin("s", "u", "a"), role).otherwise(OTHER_ROLE)
    return F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation of ``marked_turns``: its faults and its cheapest repair.

    ``gaps`` counts the numbers missing between its first and last ``turn``,
    ``illegal`` the neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit in order: K keeps a turn, R gives it
    the role that fits, D deletes it and I inserts an empty one.  Of equally
    cheap repairs the alphabetically first is taken.  ``roles`` has the initial of
    the role after each edit, ``-`` for deleted turns.
    """
    letters = F.transform(F.array_sort(F.collect_list(F.struct("place", _letter().alias("letter")))), lambda t: t["letter"])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0))
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    judged = marked.groupBy("conv_id").agg(
        F.array_join(letters, "").alias("word"), gaps.cast("long").alias("gaps"), *faults, F.count_if("illegal").alias("illegal")
    )
    words = judged.groupBy("word").agg(F.count("*").alias("n")).withColumn("ending", F.reverse("word"))
    repairs = words.repartitionByRange("ending").sortWithinPartitions("ending").select("word").mapInArrow(
        _walk, "word string, cost long, audit string, roles string"
    )
    return judged.join(repairs, "word").drop("word")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits in ``plans``: ``conv_id``, ``step`` (their order), ``edit``, ``role`` and ``text``."""
    edit = F.substring("audit", F.col("step"), F.lit(1))
    steps = plans.where("audit != ''").select("conv_id", "audit", "roles", F.explode(F.sequence(F.lit(1), F.length("audit"))).alias("step"))
    named = steps.select("conv_id", "step", edit.alias("edit"), F.substring("roles", F.col("step"), F.lit(1)).alias("initial"))
    passed = F.sum(F.when(F.col("edit") != "I", 1).otherwise(0)).over(Window.partitionBy("conv_id").orderBy("step"))
    placed = named.withColumn("place", F.when(F.col("edit") != "I", passed)).where("edit != 'D'")
    own = marked.select("conv_id", "place", F.col("role").alias("own_role"), "text")
    fitting = F.when(F.col("initial") == "a", "assistant").otherwise("user")
    return placed.join(own, ["conv_id", "place"], "left").select(
        "conv_id",
        "step",
        "edit",
        F.when(F.col("edit") == "K", F.col("own_role")).otherwise(fitting).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

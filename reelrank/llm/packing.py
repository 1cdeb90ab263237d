"""Packing documents into training sequences of similar attention cost.

A sequence costs its reader time in proportion to its tokens, plus attention
time in proportion to the square of each document piece in it.  Documents are
taken longest first, and each goes to the cheapest sequence that still has
room for it.  What fits nowhere is cut to fill the gaps that are left, so a
block of documents leaves less than one sequence of padding.

Each task packs its own documents in blocks of bounded size; nothing is
shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Has no rank: its id follows the last one.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 0
# Cost of a token by itself, and of each pair of tokens that attend to each other.
TOKEN_COST, PAIR_COST = 1.0, 1.0 / 512
# Tokens that a task packs at a time.
BLOCK_TOKENS = 1_000_000
# White space as the split pattern sees it, in runs too long for it to search through.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = 10_000
LONG_BLANK = re.compile(rf"(?<![{SPACE}])[{SPACE}]{{{LONG_RUN},}}+(?=(.?))", re.DOTALL)


@lru_cache(maxsize=4)
def load_tokenizer(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text.

    The split pattern makes one piece of a run of white space, except that the
    last character before a word goes with what follows.  It can't look through
    very long runs, so these are cut out first in the same way.
    """
    encode = load_tokenizer(path).encode_to_numpy
    if len(text) < LONG_RUN:
        return encode(text, allowed_special="all")
    ids, done = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - bool(run[1])
        ids.append(encode(text[done : run.start()], allowed_special="all"))
        ids.append(load_tokenizer(path, r"\s+").encode_to_numpy(text[run.start() : end]))
        done = end
    return np.concatenate([*ids, encode(text[done:], allowed_special="all")])


def assign_pieces(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places documents of the given lengths: ``(document, start, length, sequence, offset)``.

    Sequences are numbered from 0; each token is in exactly one piece.
    """
    pieces, rests, sequence = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if length > whole:
            rests.append((length - whole, doc, whole))
    n_open = -(-sum(r[0] for r in rests) // capacity)
    used, cost = np.zeros(n_open, np.int64), np.zeros(n_open)

    def put(doc: int, start: int, length: int, at: int) -> None:
        pieces.append((doc, start, length, sequence + at, int(used[at])))
        used[at] += length
        cost[at] += TOKEN_COST * length + PAIR_COST * length * length

    cut = []
    for length, doc, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        at = int(np.argmin(np.where(used + length <= capacity, cost, np.inf)))
        if used[at] + length <= capacity:
            put(doc, start, length, at)
        else:
            cut.append((length, doc, start))
    for length, doc, start in cut:
        while length:
            at = int(np.argmin(used))
            part = min(length, capacity - int(used[at]))
            put(doc, start, part, at)
            start, length = start + part, length - part
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024
) -> DataFrame:
    """The documents' tokens in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE rank file, which every
    worker reads; variables such as ``$TOKENIZER_DIR`` are resolved there.
    Each document's ids are followed by id 0, so a null or empty text is that
    id alone.  Where a text spells out a special token, it gets that token's id.
    Rows are packed one by one, whether or not their ids or texts repeat.

    Returns one row per piece: ``id``, ``start`` (the document's tokens before
    the piece), ``length``, ``ids binary`` (32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence).
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.expandvars(tokenizer)
        end = np.array([END_OF_DOCUMENT], np.uint32)
        next_sequence = TaskContext.get().partitionId() << 40

        def flush(ids: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal next_sequence
            doc, start, length, sequence, offset = np.array(assign_pieces([len(t) for t in tokens], capacity)).T
            parts = [tokens[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length)]
            columns = [
                pa.array(ids, id_field).take(pa.array(doc)),
                pa.array(start),
                pa.array(length),
                pa.array(parts, pa.binary()),
                pa.array(np.array([len(t) for t in tokens])[doc]),
                pa.array(sequence + next_sequence),
                pa.array(offset),
            ]
            next_sequence += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(columns, names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        # Plain values: a slice of a batch would keep all of its texts in memory.
        ids, tokens, held, id_field = [], [], 0, None
        for batch in batches:
            id_field = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens.append(np.concatenate([token_ids(text.as_py() or "", path), end]))
                ids.append(doc)
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    yield flush(ids, tokens)
                    ids, tokens, held = [], [], 0
        if tokens:
            yield flush(ids, tokens)

    ddl = f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(id_col, text_col).mapInArrow(pack, ddl)

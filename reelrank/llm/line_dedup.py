"""Removal of lines that many documents share.

Almost all lines of a corpus occur once, so shuffling every line hash to
count it is wasted work.  Two Bloom filters find the few that may repeat: one
holds the line hashes seen at least once, the other those seen at least
twice.  Tasks fill them for their own lines, and the pieces are merged in
parallel.  Only lines in the second filter are shuffled, as counts that each
task has already summed, and counted exactly.

The filters have a fixed size.  On a corpus too large for them more lines
pass as suspects and are shuffled; the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from reelrank.llm.arrow_text import WHITE_SPACE, add_columns, raw_texts, text_array

# Bits of each Bloom filter (16 MiB), and of the pieces they are merged in.
FILTER_BITS = 2**27
PIECE_BITS = 2**20
# Repeated lines sent to every task at once; beyond it they are joined.
MAX_BROADCAST_LINES = 500_000


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: no outer white space, A-Z in lower case."""
    return line.strip(WHITE_SPACE).lower()


def _digests(text: bytes, min_chars: int) -> list[bytes]:
    """A 128-bit digest for each line, empty for lines shorter than ``min_chars``."""
    out = []
    for line in text.split(b"\n"):
        key = line_key(line)
        long_enough = len(key) >= min_chars and (min_chars < 2 or len(key.decode("utf-8", "replace")) >= min_chars)
        out.append(xxhash.xxh3_128_digest(key) if long_enough else b"")
    return out


def _bit_positions(digests: np.ndarray) -> np.ndarray:
    """Two filter positions for each digest, given as pairs of 64-bit numbers."""
    return (digests % np.uint64(FILTER_BITS)).astype(np.int64)


def _as_pairs(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _twice_seen_filter(docs: DataFrame, text_col: str, min_chars: int) -> np.ndarray:
    """The filter of line hashes seen in at least two documents, as packed bits."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for batch in batches:
            distinct = [d for text in raw_texts(batch.column(0)) for d in set(_digests(text, min_chars)) if d]
            seen.append(_as_pairs(distinct))
        if not seen:
            return
        lines, counts = np.unique(np.concatenate(seen).view("V16").ravel(), return_counts=True)
        positions = _bit_positions(lines.view(np.uint64).reshape(-1, 2))
        once = np.unique(positions)
        twice = np.unique(positions[counts > 1])
        for piece in np.unique(once // PIECE_BITS):
            low, high = piece * PIECE_BITS, (piece + 1) * PIECE_BITS
            parts = [(x[np.searchsorted(x, low) : np.searchsorted(x, high)] - low) for x in (once, twice)]
            yield pa.RecordBatch.from_pydict(
                {"piece": [int(piece)], **{n: [p.astype(np.uint32).tobytes()] for n, p in zip(("once", "twice"), parts)}},
                pa.schema([("piece", pa.int64()), ("once", pa.binary()), ("twice", pa.binary())]),
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for piece, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                if piece not in pieces:
                    pieces[piece] = (np.zeros(PIECE_BITS, bool), np.zeros(PIECE_BITS, bool))
                seen, again = pieces[piece]
                new = np.frombuffer(once, np.uint32)
                again[new[seen[new]]] = True
                again[np.frombuffer(twice, np.uint32)] = True
                seen[new] = True
        for piece, (_, again) in pieces.items():
            yield pa.RecordBatch.from_pydict(
                {"piece": [piece], "bits": [np.packbits(again).tobytes()]},
                pa.schema([("piece", pa.int64()), ("bits", pa.binary())]),
            )

    filled = docs.select(text_col).mapInArrow(fill, "piece long, once binary, twice binary")
    merged = filled.repartition("piece").mapInArrow(merge, "piece long, bits binary")
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in merged.toLocalIterator():  # FILTER_BITS bits in all, whatever the corpus
        start = row.piece * PIECE_BITS // 8
        bits[start : start + PIECE_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def _may_repeat(bits: np.ndarray, digests: list[bytes]) -> np.ndarray:
    positions = _bit_positions(_as_pairs(digests))
    return ((bits[positions >> 3] >> (7 - (positions & 7)).astype(np.uint8)) & 1).all(axis=1)


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """Lines found in at least ``min_docs`` documents.

    Returns ``line binary`` (a digest of the line's key), ``n_docs long`` and
    ``first_id``, the smallest id among those documents.  Counts are exact.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2: every line is in one document")
    spark = docs.sparkSession
    bits = spark.sparkContext.broadcast(_twice_seen_filter(docs, text_col, min_chars))
    id_type = docs.schema[id_col].dataType.simpleString()

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, list] = {}
        id_field = None
        for batch in batches:
            id_field = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
                distinct = [d for d in set(_digests(text, min_chars)) if d]
                if not distinct:
                    continue
                for i in np.flatnonzero(_may_repeat(bits.value, distinct)):
                    entry = counts.setdefault(distinct[i], [0, doc])
                    entry[0] += 1
                    if entry[1] is None or (doc is not None and doc < entry[1]):
                        entry[1] = doc
        if counts:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(list(counts), pa.binary()),
                    pa.array([n for n, _ in counts.values()], pa.int64()),
                    pa.array([first for _, first in counts.values()], id_field),
                ],
                names=["line", "n", "first"],
            )

    partial = docs.select(id_col, text_col).mapInArrow(suspects, f"line binary, n long, first {id_type}")
    return (
        partial.groupBy("line")
        .agg(F.sum("n").alias("n_docs"), F.min("first").alias("first_id"))
        .where(F.col("n_docs") >= min_docs)
    )


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    Lines are compared without outer white space and with A-Z in lower case;
    lines whose key has fewer than ``min_chars`` code points always stay.
    With ``keep_first`` the document with the smallest id keeps its first copy
    of each such line.  Adds ``n_lines`` (before dropping) and ``n_dropped``.

    A null text counts as one empty line and stays null.  Rows that repeat an
    id count as documents of their own.
    """
    # Written once: it is counted here and then read by the pass that drops lines.
    repeated = repeated_lines(docs, id_col, text_col, min_docs, min_chars).checkpoint()
    fields = [
        StructField(text_col, StringType()),
        StructField("n_lines", LongType()),
        StructField("n_dropped", LongType()),
    ]

    def without(text: bytes | None, doc, repeats: dict) -> tuple[bytes | None, int, int]:
        if text is None:
            return None, 1, 0
        lines, kept, taken = text.split(b"\n"), [], set()
        for line, digest in zip(lines, _digests(text, min_chars)):
            if digest and digest in repeats:
                if not keep_first or repeats[digest] != doc or digest in taken:
                    continue
                taken.add(digest)
            kept.append(line)
        return b"\n".join(kept), len(lines), len(lines) - len(kept)

    def columns(rows: list[tuple]) -> list[pa.Array]:
        texts, lines, dropped = zip(*rows)
        return [text_array(texts), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]

    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    if repeated.count() <= max_broadcast_lines:
        shared = docs.sparkSession.sparkContext.broadcast({bytes(r.line): r.first_id for r in repeated.collect()})

        def drop(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column(text_at).cast(pa.binary()).to_pylist()
            return columns([without(t, d, shared.value) for d, t in zip(batch.column(id_at).to_pylist(), texts)])

        return add_columns(docs, fields, drop)

    # Too many to send everywhere: each document gets the repeated lines it holds.
    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(raw_texts(batch.column(1))):
                distinct = [d for d in set(_digests(text, min_chars)) if d]
                ids = pa.concat_arrays([batch.column(0).slice(i, 1)] * len(distinct)) if distinct else None
                if ids is not None:
                    yield pa.RecordBatch.from_arrays([ids, pa.array(distinct, pa.binary())], names=["id", "line"])

    id_type = docs.schema[id_col].dataType.simpleString()
    held = (
        docs.select(id_col, text_col)
        .mapInArrow(lines_of, f"__id {id_type}, line binary")
        .join(repeated, "line")
        .groupBy("__id")
        .agg(F.collect_set(F.struct("line", "first_id")).alias("__repeats"))
    )
    joined = docs.join(held, docs[id_col].eqNullSafe(held["__id"]), "left").drop("__id")

    def drop_own(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(text_at).cast(pa.binary()).to_pylist()
        held_lines = [{x["line"]: x["first_id"] for x in row or []} for row in batch.column(len(batch.columns) - 1).to_pylist()]
        return columns([without(t, d, h) for d, t, h in zip(batch.column(id_at).to_pylist(), texts, held_lines)])

    return add_columns(joined, fields, drop_own).drop("__repeats")

"""Credentials in texts, told apart by who holds them.

A credential that many owners have copied is an example from a manual; one
that a single owner holds may be live.  So every candidate's hash is counted
over the whole corpus, by distinct repositories and by distinct owners.
Values themselves never leave the task that found them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "opaque"]
NAMED_VALUE = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")
# Long runs that may be keys of a format without a name.
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{24,}")
MIN_VALUE_CHARS = 8
MIN_ENTROPY_BITS = 3.8
# A value that more owners hold is a copied example.
MAX_OWNERS = 2


def looks_random(value: str) -> bool:
    """Digits and both letter cases, spread evenly enough for a generated key."""
    if not (any(c.isdigit() for c in value) and any(c.islower() for c in value) and any(c.isupper() for c in value)):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= MIN_ENTROPY_BITS


def find_candidates(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` for each candidate, ends exclusive, in code points."""
    found = []
    if "=" in text or ":" in text:
        for m in NAMED_VALUE.finditer(text):
            if len(m[1]) >= MIN_VALUE_CHARS:
                found.append(("assign", m.start(), m.end(), m[1]))
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in LONG_HEX.finditer(text)]
    taken = [(start, end) for _, start, end, _ in found]
    for m in OPAQUE.finditer(text):
        if looks_random(m[0]) and all(m.end() <= start or end <= m.start() for start, end in taken):
            found.append(("opaque", m.start(), m.end(), m[0]))
    return found


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    max_owners: int = MAX_OWNERS,
) -> DataFrame:
    """One row per candidate: where it is, and how widely its value is held.

    Columns: ``id``, ``kind``, ``start``, ``end`` (exclusive, in code points),
    ``value_hash``, ``n_repositories``, ``n_owners`` and ``verdict``
    (``owner_specific``, or ``copied`` when more than ``max_owners`` hold it).
    ``opaque`` candidates, which have no telling format, are kept only when
    they are owner-specific.  Null and empty texts have no candidates; rows
    with a null owner count as one owner.
    """
    fields = docs.schema
    types = [fields[c].dataType.simpleString() for c in (id_col, repository_col, owner_col)]
    ddl = (
        f"id {types[0]}, repository {types[1]}, owner {types[2]}, kind string, "
        "start long, end long, value_hash binary"
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(3).to_pylist()):
                candidates = find_candidates(text) if text else []
                rows += [i] * len(candidates)
                found += candidates
            if found:
                kinds, starts, ends, values = zip(*found)
                hashes = [hashlib.sha256(v.encode()).digest() for v in values]
                held_by = [batch.column(c).take(pa.array(rows)) for c in range(3)]
                columns = [*held_by, pa.array(kinds), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(hashes)]
                names = ["id", "repository", "owner", "kind", "start", "end", "value_hash"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    columns = [F.col(id_col), F.col(repository_col).alias("__repository"), F.col(owner_col).alias("__owner"), F.col(text_col)]
    # Written once: the counts and the rows that get them come from the same scan.
    found = docs.select(*columns).mapInArrow(scan, ddl).checkpoint()
    held = found.groupBy("value_hash").agg(
        F.countDistinct("repository").alias("n_repositories"),
        F.countDistinct(F.coalesce(F.col("owner").cast("string"), F.lit(""))).alias("n_owners"),
    )
    verdict = F.when(F.col("n_owners") > max_owners, "copied").otherwise("owner_specific")
    return (
        found.join(held, "value_hash")
        .withColumn("verdict", verdict)
        .where("kind != 'opaque' or verdict = 'owner_specific'")
        .select("id", "kind", "start", "end", "value_hash", "n_repositories", "n_owners", "verdict")
    )

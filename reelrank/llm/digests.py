"""Hashes of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_sha256(rows: DataFrame, group: str, order: str, text: str, separator: str) -> DataFrame:
    """``group`` and ``sha256``: the hash in lowercase hex of each group's texts in order, joined by ``separator``.

    Each task reads its rows in sorted order and keeps one running hash, so a
    group may be longer than its memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            keys, done = [], []
            for key, part in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                if state is None or key != current:
                    if state is not None:
                        keys.append(current)
                        done.append(state.hexdigest())
                    current, state = key, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(part.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.column(0).type), pa.array(done, pa.string())], names=[group, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.column(0).type), pa.array([state.hexdigest()])], names=[group, "sha256"])

    kind = rows.schema[group].dataType.simpleString()
    ordered = rows.repartition(group).sortWithinPartitions(group, order).select(F.col(group), F.col(text))
    return ordered.mapInArrow(run, f"{group} {kind}, sha256 string")

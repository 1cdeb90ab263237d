"""Moving text columns between Spark and the tasks that read them.

Texts cross as Arrow batches and are handled as UTF-8 bytes, so nothing is
decoded unless an operator needs code points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Code points that a task turns into arrays at once; a longer text goes alone.
BLOCK_CHARS = 2_000_000

# Texts that a task turns into other things at a time.
PART_ROWS = 500


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that what is made of them takes little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(start, PART_ROWS)


def text_array(values: list[bytes | None]) -> pa.Array:
    """A string column from UTF-8 bytes."""
    return pa.array(values, pa.binary()).view(pa.string())


def text_blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold a bounded number of code points."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > BLOCK_CHARS:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def add_columns(
    docs: DataFrame,
    fields: list[StructField],
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    without: tuple[str, ...] = (),
) -> DataFrame:
    """``docs`` with ``fields`` computed batch by batch, without a shuffle.

    ``compute`` gets a batch with all columns of ``docs`` and returns one
    array per field.  A column of ``docs`` that has the name of an added
    field is replaced; those named in ``without`` are left out.
    """
    added = {field.name for field in fields} | set(without)
    kept = [i for i, field in enumerate(docs.schema.fields) if field.name not in added]
    schema = StructType([docs.schema.fields[i] for i in kept] + fields)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            columns = [batch.column(i) for i in kept] + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, schema)

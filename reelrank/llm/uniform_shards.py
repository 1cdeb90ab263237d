"""Uniform random distribution of rows into shards of exact sizes.

A random permutation cut into shards sends a certain number of rows from each
input partition to each shard.  Those numbers form the communication matrix,
and they follow a multivariate hypergeometric law.  Drawing the matrix first
lets every task permute its own rows and exchange them once, and still gives
the law of one global shuffle with shard sizes fixed in advance.

No task needs the whole matrix.  Partitions are halved again and again, each
half drawing its share of every shard from a generator seeded by the range,
so a task finds its own row after a few draws.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

# Rows that one task sorts at most, about, when it permutes its part of a shard.
ROWS_PER_SORT = 250_000


def hypergeometric(rng: np.random.Generator, marked: int, total: int, drawn: int) -> int:
    """How many marked items are among ``drawn`` taken from ``total``, at any size.

    Inverts the distribution over all outcomes within 12 standard deviations
    of the mean; what lies outside has a chance below 1e-30.
    """
    low, high = max(0, drawn - (total - marked)), min(marked, drawn)
    if low == high:
        return low
    share = marked / total
    mean = drawn * share
    spread = 12 * math.sqrt(mean * (1 - share) * (total - drawn) / max(1, total - 1)) + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(marked - k) + np.log(drawn - k) - np.log(k + 1) - np.log(total - marked - drawn + k + 1)
    chance = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1], side="right").clip(0, high - low))


def split_quotas(rng: np.random.Generator, quotas: list[int], drawn: int) -> list[int]:
    """A random part of ``drawn`` items out of groups holding ``quotas`` items."""
    left, out = sum(quotas), []
    for quota in quotas:
        out.append(hypergeometric(rng, quota, left, drawn) if left else 0)
        left -= quota
        drawn -= out[-1]
    return out


def matrix_row(starts: np.ndarray, block: int, quotas: list[int], seed: int) -> list[int]:
    """Rows that block ``block`` sends to each shard; ``starts`` has each block's first row and the total."""
    low, high = 0, len(starts) - 1
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = split_quotas(rng, quotas, int(starts[middle] - starts[low]))
        if block < middle:
            quotas, high = left, middle
        else:
            quotas, low = [q - x for q, x in zip(quotas, left)], middle
    return quotas


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 42) -> DataFrame:
    """``rows`` in uniformly random order, cut into shards of equal size.

    Adds ``shard int`` and ``slot long``, a row's place in its shard, gapless
    from 0.  Shard sizes differ by one row at most.  Contents play no part,
    so nulls, repeated rows and empty tables need no care.  Columns of
    ``rows`` that are named ``shard`` or ``slot`` are replaced.

    The rows are written to the checkpoint folder once: their partitions must
    stay as counted even if a task runs again.
    """
    rows = rows.drop("shard", "slot")
    stored = rows.withColumn("__block", F.spark_partition_id()).checkpoint()
    counts = {r["__block"]: r["count"] for r in stored.groupBy("__block").count().collect()}
    starts = np.concatenate([[0], np.cumsum([counts.get(b, 0) for b in range(max(counts, default=0) + 1)])])
    total = int(starts[-1])
    quotas = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    schema = StructType(stored.schema.fields + [StructField("shard", IntegerType()), StructField("__at", LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, done = np.empty(0, np.int32), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if not done:
                block = batch.column(batch.num_columns - 1)[0].as_py()
                row = matrix_row(starts, block, quotas, seed)
                shards = np.repeat(np.arange(n_shards, dtype=np.int32), row)
                np.random.default_rng([seed, block]).shuffle(shards)
            places = np.arange(done, done + batch.num_rows)
            columns = [*batch.columns, pa.array(shards[places]), pa.array(places)]
            done += batch.num_rows
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    key = F.xxhash64(F.lit(seed), "__block", "__at")
    bits = max(3, math.ceil(math.log2(max(1, total / n_shards / ROWS_PER_SORT))))
    sent = stored.mapInArrow(assign, schema).withColumn("__key", key)
    sent = sent.withColumn("__range", F.shiftright("__key", 64 - bits))
    before = Window.partitionBy("shard").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sent.groupBy("shard", "__range")
        .count()
        .select("shard", "__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    )
    order = Window.partitionBy("shard", "__range").orderBy("__key", "__block", "__at")
    return (
        sent.withColumn("__rank", F.row_number().over(order))
        .join(offsets, ["shard", "__range"])
        .withColumn("slot", F.col("__offset") + F.col("__rank") - 1)
        .select(*rows.columns, "shard", "slot")
    )

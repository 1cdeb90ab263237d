"""Small helpers for shaping DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Side-by-side combination of one-row aggregate frames with distinct columns.

    Each frame contributes its columns; the frames are stacked (missing
    columns null) and folded back to one row, so no join is needed.
    """
    columns: list[str] = []
    for f in frames:
        columns.extend(f.columns)
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row of ``df``.

    The one-row side is broadcast (its size is one row by construction) and
    matched on a constant key, so ``df`` is never shuffled.
    """
    key = "__one__"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(totals.withColumn(key, F.lit(1))), key, "inner")
        .drop(key)
    )


def broadcast_if_bounded(df: DataFrame, row_bytes: int | Column, max_bytes: int) -> DataFrame:
    """``df`` marked for broadcast when its size fits ``max_bytes``.

    The size is proven, not estimated: the rows are counted (a metadata read
    for a plain Parquet table) and multiplied by the fixed width of a row.
    Where rows hold texts or arrays, ``row_bytes`` is an expression of a row's
    width, and the widths are added up.
    Beyond the bound the frame is returned unmarked and the join shuffles.
    """
    if isinstance(row_bytes, Column):
        size = df.agg(F.sum(row_bytes)).first()[0] or 0
    else:
        size = df.count() * row_bytes
    return F.broadcast(df) if size <= max_bytes else df


def spread_over_cores(df: DataFrame) -> DataFrame:
    """``df`` dealt to all cores if it comes in fewer partitions, else as it is.

    For rows that cost far more to work on than to read and move.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, spread_on: list[str], buckets: int = 64
) -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (a total order), with ``rank``.

    Two stages keep a very large group from landing in one task: rows are
    first ranked within (group, hash bucket of ``spread_on``) and cut to n,
    then the at most ``buckets`` x n survivors of each group are ranked again.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_on]), F.lit(buckets))
    within_bucket = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", salt)
        .withColumn("_r", F.row_number().over(within_bucket))
        .where(F.col("_r") <= n)
        .drop("_r", "_bucket")
    )
    within_group = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(within_group).cast("int")).where(F.col("rank") <= n)

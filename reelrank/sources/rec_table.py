"""Recommendation tables that serving joins against, replaced atomically.

A publish writes the complete new version and then commits it (see
``reelrank.sources.committed``); readers always get the newest committed
version in full, never a mix of two, and never a partly written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.committed import read_slot, write_attempt


def publish_table(table: DataFrame, root: str) -> str:
    """Write ``table`` as the new current version under ``root``; returns its label."""
    return write_attempt(table, root, slot=0)


def read_published_table(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current version of a published table (``schema`` without extras)."""
    table = read_slot(spark, root, schema)
    return spark.createDataFrame([], schema) if table is None else table

"""The ratings export as headered CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.schemas import RATINGS_CSV_SCHEMA


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered ratings CSV under the fixed schema, without cleaning.

    ``userId int, movieId int, rating float, timestamp bigint``; the schema is
    declared, never inferred.  Spark's permissive mode turns a field that does
    not parse into null in that field only, pads short lines with nulls and
    ignores extra fields; no row is dropped, deduplicated or sorted.  ``NaN``
    reads as NaN and an empty field as null.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("nanValue", "NaN")
        .schema(RATINGS_CSV_SCHEMA)
        .csv(path)
    )


def write_ratings_csv(ratings: DataFrame, path: str, null_text: str = "") -> None:
    """Write ratings as headered UTF-8 CSV: nulls as ``null_text``, NaN as ``NaN``."""
    (
        ratings.select("userId", "movieId", "rating", "timestamp")
        .write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", null_text)
        .csv(path)
    )

"""Table access shared by the jobs.

Every job takes the folder holding the project's tables; the table names are
fixed: ``movie_ratings``, ``movies``, ``movie_links``, ``movie_tags``,
``user_requests``, ``saved_user_factors`` and ``saved_item_factors``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.requests import decoded_user_id
from reelrank.operators.frames import spread_over_cores
from reelrank.settings import ALS_RANK, scratch_path
from reelrank.sources.model_store import FactorModel
from reelrank.sources.requests import read_request_table
from reelrank.sources.tables import read_table, table_path


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings").select("userId", "movieId", "rating", "timestamp")


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_links")


def tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_tags")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_request_table(spark, table_path(tables_dir, "user_requests"))


def saved_model(spark: SparkSession, tables_dir: str, rank: int = ALS_RANK) -> FactorModel:
    """The saved factor tables as a model (``id bigint, features array<float>``)."""
    users = read_table(spark, tables_dir, "saved_user_factors").select("id", "features")
    items = read_table(spark, tables_dir, "saved_item_factors").select("id", "features")
    return FactorModel(users, items, rank)


def decoded_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition, offset, timestamp, userId`` for every request record
    (``userId`` null when the payload is not a valid request)."""
    records = requests(spark, tables_dir)
    return records.select("partition", "offset", "timestamp", decoded_user_id("value").alias("userId"))


def stored_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition, offset, userId`` of every request record, decoded once and stored.

    For jobs that go over the requests several times: decoding a payload
    costs far more than reading its id back.  A topic in few files is spread
    over all cores first.
    """
    records = spread_over_cores(requests(spark, tables_dir))
    path = scratch_path(spark, "decoded-requests")
    records.select("partition", "offset", decoded_user_id("value").alias("userId")).write.parquet(path)
    return spark.read.schema("partition int, offset bigint, userId int").parquet(path)


def known_user_flag(decoded: DataFrame, model: FactorModel) -> DataFrame:
    """Adds ``known``: the decoded id has a user factor row (false for null ids)."""
    known = model.user_factors.select(F.col("id").alias("userId"), F.lit(True).alias("known"))
    return decoded.join(known, "userId", "left").withColumn("known", F.coalesce("known", F.lit(False)))

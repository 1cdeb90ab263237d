"""Factor-model directories.

A model directory uses MLlib's ``ALSModel`` layout -- ``metadata/`` (one JSON
line holding the rank), ``userFactors/`` and ``itemFactors/`` (Parquet,
``id int, features array<float>``) -- so a model fitted by MLlib and saved
with ``ALSModel.write()`` loads here, and factor tables saved here load with
``ALSModel.load``.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.settings import ALS_RANK
from reelrank.sources.committed import attempt_number, newest_attempt, read_slot, write_attempt

_PUBLISHED = T.StructType([T.StructField("path", T.StringType())])
_MODEL_CLASS = "org.apache.spark.ml.recommendation.ALSModel"


@dataclass(frozen=True)
class FactorModel:
    """User and item factor tables (``id bigint, features array<float>``)."""

    user_factors: DataFrame
    item_factors: DataFrame
    rank: int = ALS_RANK

    def sides(self) -> DataFrame:
        """Both factor tables as one ``side, id, features`` table."""
        users = self.user_factors.select(F.lit("user").alias("side"), "id", "features")
        items = self.item_factors.select(F.lit("item").alias("side"), "id", "features")
        return users.unionByName(items)

    @staticmethod
    def from_als(model: ALSModel) -> "FactorModel":
        return FactorModel(_as_long_ids(model.userFactors), _as_long_ids(model.itemFactors), model.rank)


def _as_long_ids(factors: DataFrame) -> DataFrame:
    return factors.select(F.col("id").cast("bigint").alias("id"), F.col("features"))


def _as_int_ids(factors: DataFrame) -> DataFrame:
    # ANSI casts raise on ids beyond 32 bits instead of wrapping them.
    return factors.select(
        F.col("id").cast("int").alias("id"),
        F.col("features").cast("array<float>").alias("features"),
    )


def _metadata_json(spark: SparkSession, rank: int, user_col: str, item_col: str) -> str:
    params = {"blockSize": 4096, "coldStartStrategy": "drop", "itemCol": item_col, "userCol": user_col}
    defaults = {
        "blockSize": 4096,
        "coldStartStrategy": "nan",
        "itemCol": "item",
        "predictionCol": "prediction",
        "userCol": "user",
    }
    return json.dumps(
        {
            "class": _MODEL_CLASS,
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"ALS_{uuid.uuid4().hex[:12]}",
            "paramMap": params,
            "defaultParamMap": defaults,
            "rank": int(rank),
        },
        separators=(",", ":"),
    )


def save_model(
    model: FactorModel,
    path: str,
    *,
    user_col: str = "userId",
    item_col: str = "movieId",
) -> None:
    """Write ``model`` to ``path``, replacing any model already there.

    Every part is written in overwrite mode, so no factor row of an earlier
    model at the path survives.  The rank is stored in the metadata.
    """
    spark = model.user_factors.sparkSession
    meta = spark.createDataFrame([(_metadata_json(spark, model.rank, user_col, item_col),)], "value string")
    meta.coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    _as_int_ids(model.user_factors).write.mode("overwrite").parquet(f"{path}/userFactors")
    _as_int_ids(model.item_factors).write.mode("overwrite").parquet(f"{path}/itemFactors")


def save_als_model(model: ALSModel, path: str) -> None:
    """Persist a fitted MLlib model, replacing any model at ``path``."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model directory; a missing or unreadable path raises an error."""
    als = ALSModel.load(path)
    return FactorModel.from_als(als)


def publish_model(model: FactorModel, root: str) -> int:
    """Save ``model`` beside the earlier ones under ``root`` and make it the current one.

    Readers get the earlier model or this one, never parts of both.  Returns
    the new version: 1 for the first model.  Earlier versions stay readable.
    """
    path = f"{root}/model-{uuid.uuid4().hex[:12]}"
    save_model(model, path)
    label = write_attempt(model.user_factors.sparkSession.createDataFrame([(path,)], _PUBLISHED), f"{root}/current")
    return attempt_number(label) + 1


def published_version(spark: SparkSession, root: str) -> int:
    """The version of the current model under ``root``; 0 if none was published."""
    newest = newest_attempt(spark, f"{root}/current")
    return attempt_number(newest) + 1 if newest else 0


def load_published_model(spark: SparkSession, root: str, version: int | None = None) -> FactorModel:
    """The current model under ``root``, or an earlier version of it; an error if there is none."""
    number = None if version is None else version - 1
    current = read_slot(spark, f"{root}/current", _PUBLISHED, number=number)
    if current is None:
        raise FileNotFoundError(f"no model was published under {root}" + (f" as version {version}" if version else ""))
    return load_model(spark, current.first().path)

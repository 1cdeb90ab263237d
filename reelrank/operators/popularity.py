"""Popularity ranking: the list served to users the model cannot score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_usable
from reelrank.settings import DEFAULT_K


def popular_movies(ratings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``rank, movieId, n_users, mean_rating`` for the k movies with the most
    distinct raters among usable rows; ties go to the smaller movie id.

    Repeats and re-ratings count once towards ``n_users`` and every row
    towards the mean.  ``orderBy`` + ``limit`` plans as a top-k per partition
    and a k-row merge, so only k rows ever meet in one task.
    """
    per_movie = (
        ratings.where(is_usable())
        .groupBy("movieId")
        .agg(
            F.count_distinct("userId").alias("n_users"),
            F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        )
    )
    top = per_movie.orderBy(F.col("n_users").desc(), F.col("movieId").asc()).limit(k)
    w = Window.orderBy(F.col("n_users").desc(), F.col("movieId").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "movieId", "n_users", "mean_rating")

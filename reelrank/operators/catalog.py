"""Catalog operators: titles, genres, tags and a catalog audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import NO_GENRES, genre_list, normalized_tag, title_has_year, title_name, title_year
from reelrank.operators.frames import combine_rows, top_n_per_group


def parse_titles(movies: DataFrame) -> DataFrame:
    """``movieId, name, year`` from each title's trailing ``(YYYY)``."""
    return movies.select("movieId", title_name("title").alias("name"), title_year("title").alias("year"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and listed genre (trimmed, distinct, no marker)."""
    return movies.select("movieId", F.explode(genre_list("genres")).alias("genre"))


def normalized_tags(tags: DataFrame) -> DataFrame:
    """Tag rows with ``tag`` normalised; rows left empty are dropped."""
    return tags.select("userId", "movieId", normalized_tag("tag").alias("tag")).where(F.col("tag").isNotNull())


def tag_counts(tags: DataFrame) -> DataFrame:
    """Per movie and normalised tag: distinct taggers and rows."""
    return (
        normalized_tags(tags)
        .groupBy("movieId", "tag")
        .agg(F.count_distinct("userId").alias("n_users"), F.count(F.lit(1)).alias("n_rows"))
    )


def top_tags(tags: DataFrame, n: int = 3) -> DataFrame:
    """Each movie's n most used tags by distinct taggers, ties by tag text.

    Ranking runs on the per-(movie, tag) counts, one row per distinct tag,
    in two stages so that a movie with very many distinct tags is ranked
    across many tasks.
    """
    order = [F.col("n_users").desc(), F.col("tag").asc()]
    return top_n_per_group(tag_counts(tags), ["movieId"], order, n, spread_on=["tag"]).select(
        "movieId", "rank", "tag", "n_users"
    )


def catalog_quality_report(
    movies: DataFrame, links: DataFrame, ratings: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """One-row catalog audit: titles, genres, links and ids missing from it."""
    title = F.col("title")
    base = movies.agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count_if(title.isNull()).alias("n_null_title"),
        F.count_if(title.isNotNull() & ~title_has_year(title)).alias("n_no_year"),
        F.count_if(F.col("genres").isNull() | (F.col("genres") == F.lit(NO_GENRES))).alias("n_no_genres"),
    )
    shared = (
        movies.where(title.isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("n_shared_title"))
    )
    catalog_ids = movies.select("movieId")
    no_link = catalog_ids.join(links.select("movieId"), "movieId", "left_anti").agg(
        F.count(F.lit(1)).alias("n_no_link")
    )
    null_tmdb = links.agg(F.count_if(F.col("tmdbId").isNull()).alias("n_null_tmdb"))
    rated_missing = (
        ratings.where(F.col("movieId").isNotNull())
        .select("movieId")
        .distinct()
        .join(catalog_ids, "movieId", "left_anti")
        .agg(F.count(F.lit(1)).alias("n_rated_not_in_catalog"))
    )
    factors_missing = (
        item_factors.select(F.col("id").alias("movieId"))
        .join(catalog_ids, "movieId", "left_anti")
        .agg(F.count(F.lit(1)).alias("n_factors_not_in_catalog"))
    )
    row = combine_rows(base, shared, no_link, null_tmdb, rated_missing, factors_missing)
    return row.select(
        "n_movies",
        "n_null_title",
        "n_no_year",
        "n_shared_title",
        "n_no_genres",
        "n_no_link",
        "n_null_tmdb",
        "n_rated_not_in_catalog",
        "n_factors_not_in_catalog",
    )

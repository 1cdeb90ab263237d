"""Jobs over the catalog files: titles, genres, tags and the catalog audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog
from reelrank.plans.common import links, movies, ratings, saved_model, tags


def parse_movie_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.parse_titles(movies(spark, tables_dir))


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.movie_genres(movies(spark, tables_dir))


def normalized_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.tag_counts(tags(spark, tables_dir))


def movie_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.top_tags(tags(spark, tables_dir), 3)


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return catalog.catalog_quality_report(
        movies(spark, tables_dir), links(spark, tables_dir), ratings(spark, tables_dir), model.item_factors
    )


# Reference SQL (DuckDB, over the tables as views) stating what the jobs above
# return; the test suite compares each job with its statement.

EXPLODE_GENRES_SQL = """
SELECT DISTINCT movieId, genre FROM (
  SELECT movieId, trim(piece) AS genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS piece FROM movies WHERE genres IS NOT NULL)
) WHERE genre <> '' AND genre <> '(no genres listed)'
"""

PARSE_MOVIE_TITLES_SQL = r"""
SELECT movieId,
       CASE WHEN regexp_matches(title, '\(\d{4}\)\s*$')
            THEN trim(regexp_extract(title, '^([\s\S]*?)\s*\((\d{4})\)\s*$', 1))
            ELSE trim(title) END AS name,
       CASE WHEN regexp_matches(title, '\(\d{4}\)\s*$')
            THEN regexp_extract(title, '\((\d{4})\)\s*$', 1)::INT END AS year
FROM movies
"""

CATALOG_QUALITY_REPORT_SQL = r"""
SELECT
  (SELECT count(*) FROM movies) AS n_movies,
  (SELECT count(*) FROM movies WHERE title IS NULL) AS n_null_title,
  (SELECT count(*) FROM movies WHERE title IS NOT NULL AND NOT regexp_matches(title, '\(\d{4}\)\s*$')) AS n_no_year,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM movies WHERE title IS NOT NULL
                                    GROUP BY title HAVING count(*) > 1)) AS n_shared_title,
  (SELECT count(*) FROM movies WHERE genres IS NULL OR genres = '(no genres listed)') AS n_no_genres,
  (SELECT count(*) FROM movies WHERE movieId NOT IN (SELECT movieId FROM movie_links)) AS n_no_link,
  (SELECT count(*) FROM movie_links WHERE tmdbId IS NULL) AS n_null_tmdb,
  (SELECT count(DISTINCT movieId) FROM movie_ratings
    WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies)) AS n_rated_not_in_catalog,
  (SELECT count(*) FROM saved_item_factors WHERE id NOT IN (SELECT movieId FROM movies)) AS n_factors_not_in_catalog
"""

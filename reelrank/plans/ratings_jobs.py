"""Jobs over the ratings export: cleaning, audits, splits and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_usable
from reelrank.operators import cleaning, shifts
from reelrank.operators.catalog import movie_genres
from reelrank.operators.frames import attach_totals
from reelrank.operators.popularity import popular_movies
from reelrank.operators.sketches import activity_report, daily_summaries, merge_summaries
from reelrank.plans.common import movies, ratings
from reelrank.settings import DEFAULT_K, scratch_path
from reelrank.sources.rec_table import publish_table, read_published_table
from reelrank.sources.tables import read_table

# Epoch-second bounds of the years counted per year (1995 through 2029).
YEAR_TS_MIN = 788918400
YEAR_TS_MAX = 1893455999


def clean_ratings(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """The usable rating rows, unchanged and with repeats.

    ``clean_ratings_report`` is written to ``report_path``, by default in the
    shared checkpoint folder.
    """
    report = clean_ratings_report(spark, tables_dir)
    report.write.parquet(report_path or scratch_path(spark, "clean-ratings-report"))
    return cleaning.usable_ratings(ratings(spark, tables_dir))


def clean_ratings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rows read, dropped per defect, and kept."""
    return cleaning.cleaning_counts(ratings(spark, tables_dir))


def refresh_ratings_snapshot(
    spark: SparkSession, tables_dir: str, root: str | None = None, rejects_path: str | None = None
) -> DataFrame:
    """Merges newly arrived ratings into the export, as the next training input.

    The snapshot replaces the one published under ``root`` as a whole, and is
    read back.  Unusable rows of both tables go to ``rejects_path`` with
    ``defect``.  Both lie in the shared checkpoint folder by default.
    """
    before = ratings(spark, tables_dir)
    later = read_table(spark, tables_dir, "later_ratings").select(*before.columns)
    rejects = before.union(later).withColumn("defect", cleaning.rating_defects()).where("defect != ''")
    rejects.write.parquet(rejects_path or scratch_path(spark, "unusable-ratings"))
    snapshot = cleaning.latest_ratings(before, later)
    root = root or scratch_path(spark, "ratings-snapshot")
    publish_table(snapshot, root)
    return read_published_table(spark, root, snapshot.schema)


def ratings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.ratings_quality_report(ratings(spark, tables_dir))


def duplicate_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_rating_pairs(ratings(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.split_train_test(ratings(spark, tables_dir))


def filter_relevant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.relevant_ratings(ratings(spark, tables_dir))


def relevant_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.relevant_items_per_user(ratings(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated movie: count, distinct raters, mean and sample deviation, title."""
    r = F.col("rating").cast("double")
    stats = (
        ratings(spark, tables_dir)
        .where(is_usable())
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("userId").alias("n_users"),
            F.avg(r).alias("mean_rating"),
            F.stddev_samp(r).alias("stddev_rating"),
        )
    )
    titles = movies(spark, tables_dir).select("movieId", "title")
    return stats.join(titles, "movieId", "left").select(
        "movieId", "title", "n_ratings", "n_users", "mean_rating", "stddev_rating"
    )


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        ratings(spark, tables_dir)
        .where(is_usable())
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("movieId").alias("n_movies"),
            F.avg(F.col("rating").cast("double")).alias("mean_rating"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre, over usable ratings of movies listing it (a rating counts
    once under each genre of its movie)."""
    genres = movie_genres(movies(spark, tables_dir))
    rated = ratings(spark, tables_dir).where(is_usable()).join(genres, "movieId", "inner")
    return rated.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movieId").alias("n_movies"),
        F.count_distinct("userId").alias("n_users"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
    )


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per distinct rating value (null and NaN each one value) and share."""
    rows = ratings(spark, tables_dir).select("rating")
    counts = rows.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("n_total"))
    return attach_totals(counts, total).select(
        "rating", "n_rows", (F.col("n_rows") / F.col("n_total")).alias("share")
    )


def ratings_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable ratings, raters, movies and mean per UTC calendar year."""
    ts = F.col("timestamp")
    # Whole days since the epoch give a DATE, whose year needs no time zone.
    year = F.year(F.date_from_unix_date(F.floor(ts / 86400).cast("int")))
    return (
        ratings(spark, tables_dir)
        .where(is_usable() & ts.between(YEAR_TS_MIN, YEAR_TS_MAX))
        .withColumn("year", year)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("userId").alias("n_users"),
            F.count_distinct("movieId").alias("n_movies"),
            F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        )
    )


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and genre: ratings, share of the user's rows on genred movies, mean."""
    genres = movie_genres(movies(spark, tables_dir))
    usable = ratings(spark, tables_dir).where(is_usable()).select("userId", "movieId", "rating")
    rated = usable.join(genres, "movieId", "inner")
    genred_movies = genres.select("movieId").distinct()
    per_user = (
        usable.join(genred_movies, "movieId", "left_semi")
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("n_user_rows"))
    )
    per_genre = rated.groupBy("userId", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )
    return per_genre.join(per_user, "userId").select(
        "userId",
        "genre",
        "n_ratings",
        (F.col("n_ratings") / F.col("n_user_rows")).alias("share"),
        "mean_rating",
    )


def popular_items(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k movies with the most distinct raters (ties: smaller id first)."""
    return popular_movies(ratings(spark, tables_dir), k)


def rating_sketch_rollup(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Daily activity of the service, from stored summaries that new ratings are merged into."""
    root = root or scratch_path(spark, "daily-summaries")
    known = daily_summaries(ratings(spark, tables_dir))
    publish_table(known, root)
    new = daily_summaries(read_table(spark, tables_dir, "later_ratings"))
    publish_table(merge_summaries(read_published_table(spark, root, known.schema), new), root)
    return activity_report(read_published_table(spark, root, known.schema))


def rating_shift_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each movie's ratings moved to a new level."""
    return shifts.rating_shift_points(ratings(spark, tables_dir))


# Reference SQL (DuckDB, over the tables as views) stating what the jobs above
# return; the test suite compares each job with its statement.

USABLE_SQL = (
    "userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"
)

MOVIE_GENRES_SQL = """
SELECT DISTINCT movieId, genre FROM (
  SELECT movieId, trim(piece) AS genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS piece FROM movies WHERE genres IS NOT NULL)
) WHERE genre <> '' AND genre <> '(no genres listed)'
"""

CLEAN_RATINGS_SQL = f"SELECT userId, movieId, rating, timestamp FROM movie_ratings WHERE {USABLE_SQL}"

FILTER_RELEVANT_SQL = "SELECT userId, movieId, rating, timestamp FROM movie_ratings WHERE rating >= 4.0"

RELEVANT_ITEMS_PER_USER_SQL = """
SELECT userId, list_sort(list(movieId)) AS true_items, count(*)::INT AS n_items
FROM movie_ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND (rating >= 4.0 OR isnan(rating))
GROUP BY userId
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT r.movieId, m.title, count(*) AS n_ratings, count(DISTINCT r.userId) AS n_users,
       avg(r.rating::DOUBLE) AS mean_rating, stddev_samp(r.rating::DOUBLE) AS stddev_rating
FROM (SELECT * FROM movie_ratings WHERE {USABLE_SQL}) r
LEFT JOIN movies m ON r.movieId = m.movieId
GROUP BY r.movieId, m.title
"""

USER_RATING_STATS_SQL = f"""
SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies,
       avg(rating::DOUBLE) AS mean_rating, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM movie_ratings WHERE {USABLE_SQL}
GROUP BY userId
"""

GENRE_RATING_STATS_SQL = f"""
WITH g AS ({MOVIE_GENRES_SQL})
SELECT g.genre, count(*) AS n_ratings, count(DISTINCT r.movieId) AS n_movies,
       count(DISTINCT r.userId) AS n_users, avg(r.rating::DOUBLE) AS mean_rating
FROM (SELECT * FROM movie_ratings WHERE {USABLE_SQL}) r JOIN g ON r.movieId = g.movieId
GROUP BY g.genre
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows, count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY rating
"""

RATINGS_PER_YEAR_SQL = f"""
SELECT year(make_timestamp(timestamp * 1000000))::INT AS year, count(*) AS n_ratings,
       count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies,
       avg(rating::DOUBLE) AS mean_rating
FROM movie_ratings
WHERE {USABLE_SQL} AND timestamp BETWEEN 788918400 AND 1893455999
GROUP BY 1
"""

USER_GENRE_PROFILE_SQL = f"""
WITH g AS ({MOVIE_GENRES_SQL}),
     r AS (SELECT * FROM movie_ratings WHERE {USABLE_SQL}),
     per_user AS (SELECT userId, count(*) AS n FROM r WHERE movieId IN (SELECT movieId FROM g) GROUP BY userId)
SELECT r.userId, g.genre, count(*) AS n_ratings, count(*) / any_value(p.n) AS share,
       avg(r.rating::DOUBLE) AS mean_rating
FROM r JOIN g ON r.movieId = g.movieId JOIN per_user p ON p.userId = r.userId
GROUP BY r.userId, g.genre
"""

POPULAR_ITEMS_SQL = f"""
SELECT row_number() OVER (ORDER BY n_users DESC, movieId)::INT AS rank, movieId, n_users, mean_rating
FROM (SELECT movieId, count(DISTINCT userId) AS n_users, avg(rating::DOUBLE) AS mean_rating
      FROM movie_ratings WHERE {USABLE_SQL} GROUP BY movieId)
ORDER BY n_users DESC, movieId LIMIT 10
"""

DUPLICATE_RATING_PAIRS_SQL = """
SELECT userId, movieId, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
       min(CASE WHEN NOT isnan(rating) THEN rating END) AS min_rating,
       max(CASE WHEN NOT isnan(rating) THEN rating END) AS max_rating,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM movie_ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL
GROUP BY userId, movieId HAVING count(*) >= 2
"""

RATINGS_QUALITY_REPORT_SQL = f"""
WITH base AS (
  SELECT count(*) AS n_rows,
         count(*) FILTER (WHERE userId IS NULL) AS n_null_user,
         count(*) FILTER (WHERE movieId IS NULL) AS n_null_movie,
         count(*) FILTER (WHERE rating IS NULL) AS n_null_rating,
         count(*) FILTER (WHERE timestamp IS NULL) AS n_null_timestamp,
         count(*) FILTER (WHERE isnan(rating)) AS n_nan_rating,
         count(*) FILTER (WHERE NOT isnan(rating) AND (rating < 0.5 OR rating > 5.0)) AS n_out_of_range,
         count(*) FILTER (WHERE NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
                          AND rating * 2 <> floor(rating * 2)) AS n_off_grid,
         count(*) FILTER (WHERE timestamp < 788918400 OR timestamp > 1893455999) AS n_bad_timestamp
  FROM movie_ratings),
rows AS (SELECT coalesce(sum(n - 1), 0) AS n_repeated_rows
         FROM (SELECT count(*) AS n FROM movie_ratings GROUP BY userId, movieId, rating, timestamp)),
pairs AS (SELECT coalesce(sum(n - 1), 0) AS n_repeated_pairs
          FROM (SELECT count(*) AS n FROM movie_ratings
                WHERE userId IS NOT NULL AND movieId IS NOT NULL GROUP BY userId, movieId)),
light AS (SELECT count(*) AS n_users_under_20 FROM (
            SELECT userId, count(*) FILTER (WHERE {USABLE_SQL}) AS n FROM movie_ratings
            WHERE userId IS NOT NULL GROUP BY userId) WHERE n > 0 AND n < 20)
SELECT * FROM base, rows, pairs, light
"""

REFRESH_RATINGS_SNAPSHOT_SQL = f"""
WITH both_tables AS (SELECT *, 0 AS newer FROM movie_ratings UNION ALL SELECT *, 1 FROM later_ratings),
timed AS (
  SELECT userId, movieId, rating, newer,
         CASE WHEN timestamp BETWEEN {YEAR_TS_MIN} AND {YEAR_TS_MAX} THEN timestamp END AS timestamp
  FROM both_tables WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT userId, movieId, rating, timestamp FROM timed
QUALIFY row_number() OVER (PARTITION BY userId, movieId
                           ORDER BY timestamp DESC NULLS LAST, newer DESC, rating DESC) = 1
"""

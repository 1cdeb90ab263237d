"""Jobs that rank movies for the users of the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.responses import response_value
from reelrank.operators import ranking, topk
from reelrank.operators.approx import approx_top_k
from reelrank.operators.catalog import movie_genres
from reelrank.operators.diversity import diversified_top_k
from reelrank.operators.frames import attach_totals
from reelrank.plans import reference_sql as rs
from reelrank.plans.common import decoded_requests, links, movies, ratings, saved_model
from reelrank.schemas import FLAT_RECS_SCHEMA
from reelrank.settings import DEFAULT_K, scratch_path
from reelrank.sources.messages import read_keyed_messages, write_keyed_messages
from reelrank.sources.model_store import FactorModel
from reelrank.sources.rec_table import publish_table, read_published_table


def saved_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, nested: bool = False) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return topk.recommend_top_k(model.user_factors, model.item_factors, k, nested=nested)


def recommend_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``userId, recommendations``: every saved user's ranked top 10."""
    return saved_top_k(spark, tables_dir, nested=True)


def flatten_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested lists as one row per entry with an explicit rank."""
    return topk.flatten_recommendations(recommend_all_users(spark, tables_dir))


def predicted_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.predicted_items(recommend_all_users(spark, tables_dir))


def requested_users(spark: SparkSession, tables_dir: str, model: FactorModel) -> DataFrame:
    """Factor rows of the distinct users that asked in the request topic."""
    asked = decoded_requests(spark, tables_dir).where(F.col("userId").isNotNull()).select("userId").distinct()
    return model.user_factors.join(asked.select(F.col("userId").cast("bigint").alias("id")), "id", "left_semi")


def recommend_user_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 for each distinct requesting user the model knows (flat)."""
    model = saved_model(spark, tables_dir)
    return topk.recommend_top_k(requested_users(spark, tables_dir, model), model.item_factors)


def recommend_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 per saved user among movies the user has not rated."""
    model = saved_model(spark, tables_dir)
    return recommend_excluding_rated(model, ratings(spark, tables_dir))


def recommend_excluding_rated(model: FactorModel, rating_rows: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top k per user over the items the user has no rating row for.

    Each user's rated set is restricted to items that have factors, so it is
    bounded by the catalog size; the rated items are masked out inside the
    scoring task.  Pairs are made distinct first (a shuffle spread over user
    and movie), so even a user with a large share of all ratings sends each
    of its movies to the per-user list once.
    """
    item_ids = model.item_factors.select(F.col("id").alias("movieId"))
    rated = (
        rating_rows.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
        .select("userId", "movieId")
        .join(item_ids, "movieId", "left_semi")
        .distinct()
        .groupBy("userId")
        .agg(F.collect_list("movieId").alias("rated"))
    )
    users = model.user_factors.join(rated.withColumnRenamed("userId", "id"), "id", "left")
    return topk.TopKScorer(model.item_factors, k).recommend(users, exclude_col="rated")


def approx_recommend_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return approx_top_k(model.user_factors, model.item_factors, DEFAULT_K)


def diversified_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten movies per saved user that suit the user and aren't all alike."""
    model = saved_model(spark, tables_dir)
    return diversified_top_k(model.user_factors, model.item_factors, DEFAULT_K)


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten movies most like each movie, by the angle between their factors.

    Factors are scaled to length 1, so that the top-k scorer's dot product is
    the cosine.  Movies whose factors are all 0 have no direction and are left out.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    directions = (
        saved_model(spark, tables_dir)
        .item_factors.withColumn("length", length)
        .where("length > 0")
        .select("id", F.transform("features", lambda x: (x / F.col("length")).cast("float")).alias("features"))
    )
    alike = topk.TopKScorer(directions, DEFAULT_K).recommend(
        directions.withColumn("itself", F.array("id")), exclude_col="itself", item_col="similarMovieId"
    )
    return alike.select(
        F.col("userId").alias("movieId"), "rank", "similarMovieId", F.col("rating").cast("double").alias("similarity")
    )


def item_recommendation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved movie: lists containing it, first places and mean rank."""
    model = saved_model(spark, tables_dir)
    flat = topk.recommend_top_k(model.user_factors, model.item_factors)
    counts = flat.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_lists"),
        F.count_if(F.col("rank") == 1).alias("n_top1"),
        F.avg(F.col("rank").cast("double")).alias("mean_rank"),
    )
    return (
        model.item_factors.select(F.col("id").alias("movieId"))
        .join(counts, "movieId", "left")
        .select(
            "movieId",
            F.coalesce("n_lists", F.lit(0)).cast("bigint").alias("n_lists"),
            F.coalesce("n_top1", F.lit(0)).cast("bigint").alias("n_top1"),
            "mean_rank",
        )
    )


def already_rated_in_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved user: list length, listed movies already rated, scores above 5."""
    model = saved_model(spark, tables_dir)
    flat = topk.recommend_top_k(model.user_factors, model.item_factors)
    rated = (
        ratings(spark, tables_dir)
        .where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
        .groupBy("userId", "movieId")
        .agg(F.lit(True).alias("rated"))
    )
    return (
        flat.join(rated, ["userId", "movieId"], "left")
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_listed"),
            F.count_if(F.coalesce("rated", F.lit(False))).cast("int").alias("n_already_rated"),
            F.count_if(F.col("rating") > 5.0).cast("int").alias("n_above_5"),
            F.max("rating").alias("max_score"),
        )
    )


def enrich_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 rows with title, genres and external ids (null when missing)."""
    flat = saved_top_k(spark, tables_dir)
    catalog = movies(spark, tables_dir).select("movieId", "title", "genres")
    ext = links(spark, tables_dir).select("movieId", "imdbId", "tmdbId")
    # The catalog is put together first: one join of the lists can be split where many name the same movie.
    described = catalog.join(ext, "movieId", "full")
    return (
        flat.join(described, "movieId", "left")
        .select("userId", "rank", "movieId", "rating", "title", "genres", "imdbId", "tmdbId")
    )


def genre_recommendation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre mix of all top-10 entries against the genre mix of the catalog."""
    flat = saved_top_k(spark, tables_dir)
    genres = movie_genres(movies(spark, tables_dir))
    genred = genres.select("movieId").distinct()
    catalog_counts = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("n_catalog"))
    # An entry counts once for each of its genres, and once in all: with the first of them.
    firsts = genres.groupBy("movieId").agg(F.min("genre").alias("first_genre"))
    rec_counts = flat.join(genres.join(firsts, "movieId"), "movieId", "inner").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_recommended"), F.count_if(F.col("genre") == F.col("first_genre")).alias("n_first")
    )
    all_genres = Window.partitionBy(F.lit(1))  # a row per genre
    joined = (
        catalog_counts.join(rec_counts, "genre", "left")
        .withColumn("n_recommended", F.coalesce("n_recommended", F.lit(0)).cast("bigint"))
        .withColumn("n_entries", F.coalesce(F.sum("n_first").over(all_genres), F.lit(0)))
    )
    return attach_totals(joined, genred.agg(F.count(F.lit(1)).alias("n_genred"))).select(
        "genre",
        "n_recommended",
        F.when(F.col("n_entries") > 0, F.col("n_recommended") / F.col("n_entries")).alias("rec_share"),
        (F.col("n_catalog") / F.col("n_genred")).alias("catalog_share"),
    )


def genre_coverage_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each user's unseen top 10 reaches beyond the genres they rate.

    Per saved user with a list: ``n_listed`` entries, ``n_genred`` entries
    with at least one listed genre, ``n_new_genre`` entries with a genre the
    user has no rating row in, their share of the list, and
    ``n_new_genres`` distinct such genres.  The user's genres come from
    distinct (user, genre) pairs, partially aggregated before the shuffle,
    so a user with a large share of all ratings still sends each genre once
    per task; lists and pairs then meet on (user, genre).
    """
    genres = movie_genres(movies(spark, tables_dir))
    flat = recommend_unseen(spark, tables_dir).select("userId", "movieId")
    rated_genres = (
        ratings(spark, tables_dir)
        .where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
        .select("userId", "movieId")
        .join(genres, "movieId", "inner")
        .select("userId", "genre")
        .distinct()
        .withColumn("_rated", F.lit(True))
    )
    entries = flat.join(genres, "movieId", "left").join(rated_genres, ["userId", "genre"], "left")
    is_new = F.col("genre").isNotNull() & F.col("_rated").isNull()
    per_user = entries.groupBy("userId").agg(
        F.count_distinct("movieId").alias("n_listed"),
        F.count_distinct(F.when(F.col("genre").isNotNull(), F.col("movieId"))).alias("n_genred"),
        F.count_distinct(F.when(is_new, F.col("movieId"))).alias("n_new_genre"),
        F.count_distinct(F.when(is_new, F.col("genre"))).alias("n_new_genres"),
    )
    return per_user.select(
        "userId",
        F.col("n_listed").cast("int").alias("n_listed"),
        F.col("n_genred").cast("int").alias("n_genred"),
        F.col("n_new_genre").cast("int").alias("n_new_genre"),
        (F.col("n_new_genre") / F.col("n_listed")).alias("new_genre_share"),
        F.col("n_new_genres").cast("int").alias("n_new_genres"),
    )


def recommendation_messages(nested: DataFrame, score_type: str = "float") -> DataFrame:
    """``key`` (user id text) and JSON ``value`` for each nested list."""
    return nested.select(
        F.col("userId").cast("string").alias("key"),
        response_value("userId", "recommendations", score_type).alias("value"),
    )


def publish_all_recommendations(
    spark: SparkSession, tables_dir: str, sink: str | None = None, fmt: str = "parquet", options=None
) -> DataFrame:
    """One keyed JSON message per saved user, written in one batch to a sink.

    Returns the messages as read back from a folder sink (or the messages
    themselves when publishing to Kafka).
    """
    messages = recommendation_messages(recommend_all_users(spark, tables_dir), "float")
    target = sink or scratch_path(spark, "published-messages")
    write_keyed_messages(messages, target, fmt=fmt, options=options)
    if fmt == "kafka":
        return messages
    return read_keyed_messages(spark, target, fmt)


def publish_recommendation_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store every saved user's flat top 10 as the new version of a table
    serving can join against, and return the current version read back."""
    target = root or scratch_path(spark, "recommendation-table")
    publish_table(saved_top_k(spark, tables_dir), target)
    return read_published_table(spark, target, FLAT_RECS_SCHEMA)


# Reference SQL (DuckDB, over the tables as views) stating what the jobs above
# return; the test suite compares each job with its statement.

FLATTEN_RECOMMENDATIONS_SQL = f"WITH {rs.TOP10_CTE} SELECT userId, rank, movieId, rating FROM top10"

RECOMMEND_ALL_USERS_SQL = f"""
WITH {rs.TOP10_CTE}
SELECT userId, list({{'movieId': movieId, 'rating': rating}} ORDER BY rank) AS recommendations
FROM top10 GROUP BY userId
"""

PREDICTED_ITEMS_PER_USER_SQL = f"""
WITH {rs.TOP10_CTE}
SELECT userId, list(movieId ORDER BY rank) AS predicted_items FROM top10 GROUP BY userId
"""

PUBLISH_RECOMMENDATION_TABLE_SQL = FLATTEN_RECOMMENDATIONS_SQL

RECOMMEND_USER_SUBSET_SQL = f"""
WITH {rs.TOP10_CTE}, {rs.DECODED_CTE}
SELECT userId, rank, movieId, rating FROM top10
WHERE userId IN (SELECT userId FROM decoded WHERE userId IS NOT NULL)
"""

RECOMMEND_UNSEEN_SQL = """
SELECT userId, rank, movieId, rating FROM (
  SELECT u.id AS userId, i.id AS movieId, list_dot_product(u.features, i.features) AS rating,
         row_number() OVER (PARTITION BY u.id
                            ORDER BY list_dot_product(u.features, i.features) DESC, i.id)::INT AS rank
  FROM saved_user_factors u, saved_item_factors i
  WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.userId = u.id AND r.movieId = i.id))
WHERE rank <= 10
"""

GENRE_COVERAGE_BY_USER_SQL = f"""
WITH unseen AS ({RECOMMEND_UNSEEN_SQL}),
g AS (SELECT DISTINCT movieId, genre FROM (
        SELECT movieId, trim(piece) AS genre
        FROM (SELECT movieId, unnest(string_split(genres, '|')) AS piece FROM movies WHERE genres IS NOT NULL))
      WHERE genre <> '' AND genre <> '(no genres listed)'),
rated AS (SELECT DISTINCT r.userId, g.genre FROM movie_ratings r JOIN g ON g.movieId = r.movieId
          WHERE r.userId IS NOT NULL),
e AS (SELECT u.userId, u.movieId, g.genre,
             g.genre IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM rated x WHERE x.userId = u.userId AND x.genre = g.genre) AS is_new
      FROM unseen u LEFT JOIN g ON g.movieId = u.movieId)
SELECT userId,
       count(DISTINCT movieId)::INT AS n_listed,
       count(DISTINCT movieId) FILTER (WHERE genre IS NOT NULL)::INT AS n_genred,
       count(DISTINCT movieId) FILTER (WHERE is_new)::INT AS n_new_genre,
       count(DISTINCT movieId) FILTER (WHERE is_new) / count(DISTINCT movieId) AS new_genre_share,
       count(DISTINCT genre) FILTER (WHERE is_new)::INT AS n_new_genres
FROM e GROUP BY userId
"""

ITEM_RECOMMENDATION_COUNTS_SQL = f"""
WITH {rs.TOP10_CTE}
SELECT i.id AS movieId, count(t.userId) AS n_lists, count(t.userId) FILTER (WHERE t.rank = 1) AS n_top1,
       avg(t.rank::DOUBLE) AS mean_rank
FROM saved_item_factors i LEFT JOIN top10 t ON t.movieId = i.id GROUP BY i.id
"""

ALREADY_RATED_IN_TOP10_SQL = f"""
WITH {rs.TOP10_CTE},
rated AS (SELECT DISTINCT userId, movieId FROM movie_ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL)
SELECT t.userId, count(*)::INT AS n_listed, count(r.movieId)::INT AS n_already_rated,
       count(*) FILTER (WHERE t.rating > 5.0)::INT AS n_above_5, max(t.rating) AS max_score
FROM top10 t LEFT JOIN rated r ON r.userId = t.userId AND r.movieId = t.movieId
GROUP BY t.userId
"""

ENRICH_RECOMMENDATIONS_SQL = f"""
WITH {rs.TOP10_CTE}
SELECT t.userId, t.rank, t.movieId, t.rating, m.title, m.genres, l.imdbId, l.tmdbId
FROM top10 t LEFT JOIN movies m ON m.movieId = t.movieId LEFT JOIN movie_links l ON l.movieId = t.movieId
"""

GENRE_RECOMMENDATION_SHARE_SQL = f"""
WITH {rs.TOP10_CTE},
g AS (SELECT DISTINCT movieId, genre FROM (
        SELECT movieId, trim(piece) AS genre
        FROM (SELECT movieId, unnest(string_split(genres, '|')) AS piece FROM movies WHERE genres IS NOT NULL))
      WHERE genre <> '' AND genre <> '(no genres listed)'),
genred AS (SELECT DISTINCT movieId FROM g),
entries AS (SELECT count(*) AS n FROM top10 WHERE movieId IN (SELECT movieId FROM genred)),
rec AS (SELECT g.genre, count(*) AS n FROM top10 t JOIN g ON g.movieId = t.movieId GROUP BY g.genre),
cat AS (SELECT genre, count(*) AS n FROM g GROUP BY genre)
SELECT cat.genre, coalesce(rec.n, 0) AS n_recommended,
       CASE WHEN (SELECT n FROM entries) > 0 THEN coalesce(rec.n, 0) / (SELECT n FROM entries) END AS rec_share,
       cat.n / (SELECT count(*) FROM genred) AS catalog_share
FROM cat LEFT JOIN rec ON rec.genre = cat.genre
"""

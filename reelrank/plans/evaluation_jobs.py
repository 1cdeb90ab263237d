"""Jobs that measure the saved model against the ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_relevant
from reelrank.functions.requests import decoded_user_id
from reelrank.operators import ranking, scoring, topk
from reelrank.operators.confidence import bootstrap_intervals
from reelrank.operators.frames import combine_rows
from reelrank.plans import reference_sql as rs
from reelrank.plans.common import ratings, requests, saved_model
from reelrank.plans.recommend_jobs import RECOMMEND_UNSEEN_SQL, recommend_excluding_rated
from reelrank.settings import DEFAULT_K
from reelrank.sources.tables import read_table


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_pairs(ratings(spark, tables_dir), saved_model(spark, tables_dir))


def drop_cold_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.drop_cold_start(ratings(spark, tables_dir), saved_model(spark, tables_dir))


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_scored, rmse`` over usable rows whose user and movie have factors."""
    return scoring.rmse(scoring.scored_usable(ratings(spark, tables_dir), saved_model(spark, tables_dir)))


def rmse_by_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.rmse_by_user_activity(ratings(spark, tables_dir), saved_model(spark, tables_dir))


def join_predicted_relevant(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    nested = topk.recommend_top_k(model.user_factors, model.item_factors, nested=True)
    return ranking.join_predicted_relevant(nested, ratings(spark, tables_dir))


def user_ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evaluated user: relevant rows, hits, Precision@10 and NDCG@10."""
    model = saved_model(spark, tables_dir)
    flat = topk.recommend_top_k(model.user_factors, model.item_factors)
    return ranking.user_ranking_metrics(flat, ratings(spark, tables_dir), DEFAULT_K)


def precision_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_ranking_metrics(spark, tables_dir).select("userId", "precision_at_10")


def ndcg_at_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_ranking_metrics(spark, tables_dir).select("userId", "ndcg_at_10")


def mean_ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.mean_ranking_metrics(user_ranking_metrics(spark, tables_dir), DEFAULT_K)


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: RMSE over scorable usable rows and mean ranking metrics."""
    model = saved_model(spark, tables_dir)
    rating_rows = ratings(spark, tables_dir)
    error = scoring.rmse(scoring.scored_usable(rating_rows, model))
    flat = topk.recommend_top_k(model.user_factors, model.item_factors)
    means = ranking.mean_ranking_metrics(ranking.user_ranking_metrics(flat, rating_rows), DEFAULT_K)
    return combine_rows(error, means).select(
        "n_scored",
        "rmse",
        F.col("n_users").alias("n_users_evaluated"),
        F.col("mean_precision_at_10").alias("precision_at_10"),
        F.col("mean_ndcg_at_10").alias("ndcg_at_10"),
    )


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of ids the saved model cannot score, and model ids never rated.

    Every place an id appears -- a rating, a factor row, a decoded request --
    becomes an ``(side, id, tag)`` row with one bit per source.  One
    aggregation per ``(side, id)`` ORs the bits (combined map-side first, so
    each task ships at most one row per id it saw), and a final one-row
    aggregation counts the bit patterns.  The whole report is one shuffle of
    distinct ids, however many ratings and requests there are.
    """
    model = saved_model(spark, tables_dir)
    rating_rows = ratings(spark, tables_dir)
    rated, modelled, asked = 1, 2, 4

    def tagged(df: DataFrame, side: str, id_col, tag: int) -> DataFrame:
        return df.select(F.lit(side).alias("side"), id_col.cast("bigint").alias("id"), F.lit(tag).alias("tag"))

    ids = reduce(
        DataFrame.unionByName,
        [
            tagged(rating_rows, "user", F.col("userId"), rated),
            tagged(rating_rows, "movie", F.col("movieId"), rated),
            tagged(model.user_factors, "user", F.col("id"), modelled),
            tagged(model.item_factors, "movie", F.col("id"), modelled),
            tagged(requests(spark, tables_dir), "user", decoded_user_id("value"), asked),
        ],
    )
    per_id = ids.where(F.col("id").isNotNull()).groupBy("side", "id").agg(F.bit_or("tag").alias("tags"))

    def n(side: str, has: int, lacks: int = 0):
        tags = F.col("tags")
        hit = (F.col("side") == side) & (tags.bitwiseAND(has) == has) & (tags.bitwiseAND(lacks) == 0)
        return F.count_if(hit).cast("bigint")

    return per_id.agg(
        n("user", rated).alias("n_rating_users"),
        n("user", rated, modelled).alias("n_rating_users_without_factors"),
        n("movie", rated).alias("n_rating_movies"),
        n("movie", rated, modelled).alias("n_rating_movies_without_factors"),
        n("user", asked).alias("n_request_users"),
        n("user", asked, modelled).alias("n_request_users_without_factors"),
        n("user", modelled, rated).alias("n_factor_users_without_ratings"),
        n("movie", modelled, rated).alias("n_factor_movies_without_ratings"),
    )


def held_out_ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking metrics of the saved model on ratings that came after its training.

    Movies that a user had rated before neither compete for the user's list
    nor count as relevant.  One row: evaluated users and mean metrics.
    """
    lists = recommend_excluding_rated(saved_model(spark, tables_dir), ratings(spark, tables_dir), DEFAULT_K)
    per_user = ranking.user_ranking_metrics(lists, _unseen_later_ratings(spark, tables_dir))
    return ranking.mean_ranking_metrics(per_user, DEFAULT_K).select(
        F.col("n_users").alias("n_users_evaluated"),
        F.col("mean_precision_at_10").alias("precision_at_10"),
        F.col("mean_ndcg_at_10").alias("ndcg_at_10"),
    )


def metric_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, Precision@10 and NDCG@10 of the saved model on later ratings, each with a 95% interval.

    The interval shows how the metric would vary if other users had been
    observed.  Metrics that no user has a value for get a row with nulls.
    """
    model, before, later = saved_model(spark, tables_dir), ratings(spark, tables_dir), _unseen_later_ratings(spark, tables_dir)
    error = F.pow(F.col("rating").cast("double") - F.col("prediction"), F.lit(2))
    errors = scoring.scored_usable(later, model).groupBy("userId").agg(F.sum(error).alias("total"), F.count("*").alias("weight"))
    ranked = ranking.user_ranking_metrics(recommend_excluding_rated(model, before, DEFAULT_K), later)
    names = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("total")) for m in ("precision_at_10", "ndcg_at_10")])
    per_user = ranked.select("userId", F.explode(names).alias("m")).select("m.metric", "userId", "m.total", F.lit(1).alias("weight"))
    intervals = bootstrap_intervals(errors.select(F.lit("rmse").alias("metric"), "userId", "total", "weight").unionByName(per_user))
    metrics = spark.createDataFrame([("rmse",), ("precision_at_10",), ("ndcg_at_10",)], "metric string")
    root = [F.when(F.col("metric") == "rmse", F.sqrt(c)).otherwise(F.col(c)).alias(c) for c in ("value", "low", "high")]
    return metrics.join(intervals, "metric", "left").select("metric", F.coalesce("n_users", F.lit(0)).alias("n_users"), *root)


def unbiased_ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's top 10 on later ratings, also as if every movie were equally likely to be rated."""
    model, before = saved_model(spark, tables_dir), ratings(spark, tables_dir)
    relevant = _unseen_later_ratings(spark, tables_dir).where(is_relevant()).select("userId", "movieId").distinct()
    known = relevant.join(model.user_factors.select(F.col("id").alias("userId")), "userId", "left_semi")
    raters = before.where("userId is not null").groupBy("movieId").agg(F.count_distinct("userId").alias("n_raters"))
    return ranking.unbiased_metrics(recommend_excluding_rated(model, before, DEFAULT_K), known, raters)


def _unseen_later_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later ratings of movies that the user hadn't rated before."""
    later = read_table(spark, tables_dir, "later_ratings").where("userId is not null and movieId is not null")
    return later.join(ratings(spark, tables_dir).select("userId", "movieId").distinct(), ["userId", "movieId"], "left_anti")


# Reference SQL (DuckDB, over the tables as views) stating what the jobs above
# return; the test suite compares each job with its statement.

SCORE_PAIRS_SQL = """
SELECT r.userId, r.movieId, r.rating, r.timestamp,
       coalesce(list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]), 'NaN'::DOUBLE)::FLOAT AS prediction
FROM movie_ratings r
LEFT JOIN saved_user_factors u ON u.id = r.userId
LEFT JOIN saved_item_factors i ON i.id = r.movieId
"""

DROP_COLD_START_SQL = """
SELECT userId, movieId, rating, timestamp FROM movie_ratings
WHERE userId IN (SELECT id FROM saved_user_factors) AND movieId IN (SELECT id FROM saved_item_factors)
"""

RMSE_SQL = f"""
WITH {rs.SCORED_CTE}
SELECT count(*) AS n_scored, sqrt(avg(power(rating::DOUBLE - prediction, 2))) AS rmse FROM scored
"""

RMSE_BY_USER_ACTIVITY_SQL = f"""
WITH {rs.SCORED_CTE},
activity AS (
  SELECT userId, CASE WHEN n < 20 THEN '1-19' WHEN n < 50 THEN '20-49' WHEN n < 100 THEN '50-99'
                      WHEN n < 500 THEN '100-499' ELSE '500+' END AS bucket
  FROM (SELECT userId, count(*) AS n FROM movie_ratings WHERE {rs.USABLE} GROUP BY userId))
SELECT a.bucket, count(DISTINCT s.userId) AS n_users, count(*) AS n_scored,
       sqrt(avg(power(s.rating::DOUBLE - s.prediction, 2))) AS rmse
FROM scored s JOIN activity a ON a.userId = s.userId GROUP BY a.bucket
"""

JOIN_PREDICTED_RELEVANT_SQL = f"""
WITH {rs.TOP10_CTE},
pred AS (SELECT userId, list(movieId ORDER BY rank) AS predicted_items FROM top10 GROUP BY userId),
truth AS (SELECT userId, list_sort(list(movieId)) AS true_items FROM movie_ratings WHERE {rs.RELEVANT} GROUP BY userId)
SELECT p.userId, p.predicted_items, t.true_items FROM pred p JOIN truth t ON p.userId = t.userId
"""

USER_RANKING_METRICS_SQL = f"""
WITH {rs.TOP10_CTE}, {rs.RELEVANT_CTE}, {rs.USER_METRICS_CTE}
SELECT userId, n_relevant, n_hits, precision_at_10, ndcg_at_10 FROM metrics
"""

PRECISION_AT_K_SQL = f"""
WITH {rs.TOP10_CTE}, {rs.RELEVANT_CTE}, {rs.USER_METRICS_CTE}
SELECT userId, precision_at_10 FROM metrics
"""

NDCG_AT_K_SQL = f"""
WITH {rs.TOP10_CTE}, {rs.RELEVANT_CTE}, {rs.USER_METRICS_CTE}
SELECT userId, ndcg_at_10 FROM metrics
"""

MEAN_RANKING_METRICS_SQL = f"""
WITH {rs.TOP10_CTE}, {rs.RELEVANT_CTE}, {rs.USER_METRICS_CTE}
SELECT count(*) AS n_users, avg(precision_at_10) AS mean_precision_at_10, avg(ndcg_at_10) AS mean_ndcg_at_10
FROM metrics
"""

EVALUATE_SAVED_MODEL_SQL = f"""
WITH {rs.TOP10_CTE}, {rs.RELEVANT_CTE}, {rs.USER_METRICS_CTE}, {rs.SCORED_CTE},
err AS (SELECT count(*) AS n_scored, sqrt(avg(power(rating::DOUBLE - prediction, 2))) AS rmse FROM scored),
means AS (SELECT count(*) AS n_users_evaluated, avg(precision_at_10) AS precision_at_10,
                 avg(ndcg_at_10) AS ndcg_at_10 FROM metrics)
SELECT * FROM err, means
"""

COLD_START_REPORT_SQL = f"""
WITH {rs.DECODED_CTE},
ru AS (SELECT DISTINCT userId AS id FROM movie_ratings WHERE userId IS NOT NULL),
rm AS (SELECT DISTINCT movieId AS id FROM movie_ratings WHERE movieId IS NOT NULL),
qu AS (SELECT DISTINCT userId::BIGINT AS id FROM decoded WHERE userId IS NOT NULL)
SELECT
  (SELECT count(*) FROM ru) AS n_rating_users,
  (SELECT count(*) FROM ru WHERE id NOT IN (SELECT id FROM saved_user_factors)) AS n_rating_users_without_factors,
  (SELECT count(*) FROM rm) AS n_rating_movies,
  (SELECT count(*) FROM rm WHERE id NOT IN (SELECT id FROM saved_item_factors)) AS n_rating_movies_without_factors,
  (SELECT count(*) FROM qu) AS n_request_users,
  (SELECT count(*) FROM qu WHERE id NOT IN (SELECT id FROM saved_user_factors)) AS n_request_users_without_factors,
  (SELECT count(*) FROM saved_user_factors WHERE id NOT IN (SELECT id FROM ru)) AS n_factor_users_without_ratings,
  (SELECT count(*) FROM saved_item_factors WHERE id NOT IN (SELECT id FROM rm)) AS n_factor_movies_without_ratings
"""

UNBIASED_RANKING_METRICS_SQL = f"""
WITH lists AS ({RECOMMEND_UNSEEN_SQL}),
relevant AS (
  SELECT DISTINCT userId, movieId FROM later_ratings
  WHERE rating >= 4.0 AND userId IN (SELECT id FROM saved_user_factors) AND movieId IS NOT NULL
    AND (userId, movieId) NOT IN (SELECT (userId, movieId) FROM movie_ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL)),
raters AS (SELECT movieId, count(DISTINCT userId) AS n FROM movie_ratings GROUP BY movieId),
gained AS (
  SELECT 1.0::DOUBLE / (1 + coalesce(n, 0)) AS weight, (l.rank IS NOT NULL)::INT AS hit, coalesce(1 / log2(l.rank + 1), 0) AS gain
  FROM relevant r LEFT JOIN raters USING (movieId) LEFT JOIN lists l ON l.userId = r.userId AND l.movieId = r.movieId)
SELECT count(*) AS n_relevant, avg(hit) AS recall_at_10, avg(gain) AS gain_at_10,
       sum(weight * hit) / sum(weight) AS weighted_recall_at_10, sum(weight * gain) / sum(weight) AS weighted_gain_at_10
FROM gained
"""

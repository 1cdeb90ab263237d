"""Batch jobs over the request topic: decoding, answering and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import request_log, serving
from reelrank.operators.popularity import popular_movies
from reelrank.operators.topk import TopKScorer
from reelrank.plans import reference_sql as rs
from reelrank.plans.common import decoded_requests, ratings, requests, saved_model, stored_requests


def decode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition, offset, userId`` for every record (null id when invalid)."""
    return decoded_requests(spark, tables_dir).select("partition", "offset", "userId")


def answer_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every servable record paired with its user's ranked top 10."""
    model = saved_model(spark, tables_dir)
    scorer = TopKScorer(model.item_factors)
    return serving.answer_records(stored_requests(spark, tables_dir), model.user_factors, scorer)


def encode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed JSON responses (scores widened to double) per servable record."""
    model = saved_model(spark, tables_dir)
    scorer = TopKScorer(model.item_factors)
    return serving.response_messages(stored_requests(spark, tables_dir), model.user_factors, scorer, "double")


def drop_unservable_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return serving.rejected_records(decoded_requests(spark, tables_dir), model.user_factors)


def request_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return serving.outcome_counts(serving.classify_requests(decoded_requests(spark, tables_dir), model.user_factors))


def requests_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        decoded_requests(spark, tables_dir)
        .where(F.col("userId").isNotNull())
        .groupBy(F.col("userId").cast("bigint").alias("userId"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_distinct("partition").alias("n_partitions"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def unknown_request_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    known = model.user_factors.select(F.col("id").alias("userId"))
    return (
        decoded_requests(spark, tables_dir)
        .where(F.col("userId").isNotNull())
        .groupBy(F.col("userId").cast("bigint").alias("userId"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .join(known, "userId", "left_anti")  # one row per user, however often it asks
    )


def late_request_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_log.late_records(requests(spark, tables_dir))


def retried_request_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_log.retried_records(requests(spark, tables_dir))


def serve_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every decodable request: model lists for known users, the
    popularity list (``rating`` null) for the others."""
    model = saved_model(spark, tables_dir)
    scorer = TopKScorer(model.item_factors)
    popular = popular_movies(ratings(spark, tables_dir))
    return serving.answer_all_records(stored_requests(spark, tables_dir), model.user_factors, scorer, popular)


# Reference SQL (DuckDB, over the tables as views) stating what the jobs above
# return; the test suite compares each job with its statement.

DECODE_REQUESTS_SQL = f'WITH {rs.DECODED_CTE} SELECT partition, "offset", userId FROM decoded'

REQUESTS_PER_USER_SQL = f"""
WITH {rs.DECODED_CTE}
SELECT userId::BIGINT AS userId, count(*) AS n_requests, count(DISTINCT partition) AS n_partitions,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM decoded WHERE userId IS NOT NULL GROUP BY userId
"""

UNKNOWN_REQUEST_USERS_SQL = f"""
WITH {rs.DECODED_CTE}
SELECT userId::BIGINT AS userId, count(*) AS n_requests, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM decoded WHERE userId IS NOT NULL AND userId NOT IN (SELECT id FROM saved_user_factors)
GROUP BY userId
"""

_OUTCOMES_CTE = f"""
{rs.DECODED_CTE},
classified AS (
  SELECT partition, "offset", userId,
         CASE WHEN userId IS NULL THEN 'invalid_request'
              WHEN userId NOT IN (SELECT id FROM saved_user_factors) THEN 'unknown_user'
              ELSE 'answered' END AS outcome
  FROM decoded)
"""

REQUEST_OUTCOME_COUNTS_SQL = f"""
WITH {_OUTCOMES_CTE},
names AS (SELECT * FROM (VALUES ('answered'), ('invalid_request'), ('unknown_user')) v(outcome))
SELECT n.outcome, count(c.outcome) AS n_records, count(DISTINCT c.userId) AS n_users
FROM names n LEFT JOIN classified c ON c.outcome = n.outcome GROUP BY n.outcome
"""

DROP_UNSERVABLE_REQUESTS_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT partition, "offset", userId, outcome AS reason FROM classified WHERE outcome <> 'answered'
"""

ANSWER_REQUESTS_SQL = f"""
WITH {rs.TOP10_CTE}, {rs.DECODED_CTE}
SELECT d.partition, d."offset", t.userId, t.rank, t.movieId, t.rating
FROM decoded d JOIN top10 t ON t.userId = d.userId
"""

SERVE_WITH_FALLBACK_SQL = f"""
WITH {rs.TOP10_CTE}, {rs.DECODED_CTE},
popular AS (
  SELECT row_number() OVER (ORDER BY n_users DESC, movieId)::INT AS rank, movieId FROM (
    SELECT movieId, count(DISTINCT userId) AS n_users FROM movie_ratings WHERE {rs.USABLE} GROUP BY movieId)
  ORDER BY n_users DESC, movieId LIMIT 10)
SELECT d.partition, d."offset", t.userId, t.rank, t.movieId, t.rating, 'model' AS source
FROM decoded d JOIN top10 t ON t.userId = d.userId
UNION ALL
SELECT d.partition, d."offset", d.userId::BIGINT, p.rank, p.movieId, NULL::FLOAT, 'popular'
FROM decoded d, popular p
WHERE d.userId IS NOT NULL AND d.userId NOT IN (SELECT id FROM saved_user_factors)
"""

LATE_REQUEST_RECORDS_SQL = """
SELECT partition, "offset", timestamp, epoch_us(latest_before) - epoch_us(timestamp) AS lateness_us
FROM (SELECT partition, "offset", timestamp,
             max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM user_requests)
WHERE timestamp < latest_before
"""

RETRIED_REQUEST_RECORDS_SQL = """
WITH prev AS (
  SELECT partition, "offset", key, value, timestamp,
         lag("offset") OVER w AS p_offset, lag(key) OVER w AS p_key,
         lag(value) OVER w AS p_value, lag(timestamp) OVER w AS p_ts
  FROM user_requests WINDOW w AS (PARTITION BY partition ORDER BY "offset")),
flagged AS (
  SELECT partition, "offset",
         p_offset IS NOT NULL AND key IS NOT DISTINCT FROM p_key AND value IS NOT DISTINCT FROM p_value
           AND timestamp IS NOT DISTINCT FROM p_ts AS retry
  FROM prev),
runs AS (
  SELECT partition, "offset", retry,
         max(CASE WHEN NOT retry THEN "offset" END) OVER (PARTITION BY partition ORDER BY "offset"
                                                          ROWS UNBOUNDED PRECEDING) AS first_offset
  FROM flagged)
SELECT partition, "offset", first_offset FROM runs WHERE retry
"""

"""Ranking metrics over top-k lists: Precision@k and NDCG@k.

The metrics are computed as joins and aggregates rather than by collecting
lists: each list entry (one row per user and rank) is matched against the
distinct relevant (user, movie) pairs, hits and discounted gains are summed
per user, and the ideal DCG follows from the user's relevant-row count.
Nothing per user is materialised beyond k rows, however many ratings a user
has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.cleaning import relevant_items_per_user, relevant_pairs
from reelrank.settings import DEFAULT_K, RELEVANCE_THRESHOLD


def _gain(rank: Column) -> Column:
    return F.lit(1.0) / F.log2(rank.cast("double") + F.lit(1.0))


def ideal_dcg(n_relevant: str | Column, k: int = DEFAULT_K) -> Column:
    """Sum of 1/log2(r+1) for r = 1..min(n_relevant, k); 0 when n_relevant is 0.

    ``sequence(1, 0)`` counts down in Spark, so the empty case is guarded.
    """
    n = F.col(n_relevant) if isinstance(n_relevant, str) else n_relevant
    top = F.least(n.cast("int"), F.lit(k))
    summed = F.aggregate(F.sequence(F.lit(1), top), F.lit(0.0), lambda acc, r: acc + _gain(r))
    return F.when(top >= 1, summed).otherwise(F.lit(0.0))


def user_ranking_metrics(
    top_k: DataFrame,
    ratings: DataFrame,
    k: int = DEFAULT_K,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Per evaluated user: n_relevant, n_hits, precision_at_k, ndcg_at_k.

    ``top_k`` holds flat lists (``userId, rank, movieId``, no movie twice per
    user).  A user is evaluated when it has a list and at least one relevant
    row; others get no row.  Precision always divides by k.
    """
    lists = top_k.where(F.col("rank") <= k).select("userId", "rank", "movieId")
    pairs = relevant_pairs(ratings, threshold)
    n_relevant = pairs.groupBy("userId").agg(F.sum("n_rows").alias("n_relevant"))
    # The lists are read once: scoring them costs more than all the rest.
    hits = (
        lists.join(pairs.select("userId", "movieId", F.lit(True).alias("hit")), ["userId", "movieId"], "left")
        .groupBy("userId")
        .agg(F.count("hit").cast("int").alias("n_hits"), F.sum(F.when(F.col("hit"), _gain(F.col("rank")))).alias("dcg"))
    )
    evaluated = hits.join(n_relevant, "userId", "inner")
    n_hits = F.col("n_hits")
    idcg = ideal_dcg("n_relevant", k)
    return evaluated.select(
        "userId",
        F.col("n_relevant").cast("bigint").alias("n_relevant"),
        n_hits.alias("n_hits"),
        (n_hits.cast("double") / F.lit(float(k))).alias(f"precision_at_{k}"),
        F.when(idcg > 0, F.coalesce(F.col("dcg"), F.lit(0.0)) / idcg)
        .otherwise(F.lit(0.0))
        .alias(f"ndcg_at_{k}"),
    )


def mean_ranking_metrics(per_user: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """One row: n_users and the unweighted mean precision and NDCG (null when
    no user is evaluated)."""
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(f"precision_at_{k}").alias(f"mean_precision_at_{k}"),
        F.avg(f"ndcg_at_{k}").alias(f"mean_ndcg_at_{k}"),
    )


def unbiased_metrics(top_k: DataFrame, relevant: DataFrame, raters: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Share and mean gain of the distinct ``relevant`` pairs that are listed, plain and weighted.

    Popular movies are rated more often and so make up most relevant pairs.
    A pair's weight is the inverse of its movie's ``n_raters`` plus 1, which
    makes up for that.  One row; all but ``n_relevant`` are null without pairs.
    """
    weight = 1 / (1 + F.coalesce("n_raters", F.lit(0)))
    listed = top_k.where(F.col("rank") <= k).select("userId", "movieId", "rank")
    judged = relevant.join(raters, "movieId", "left").join(listed, ["userId", "movieId"], "left").select(
        weight.alias("weight"),
        F.when(F.col("rank").isNull(), 0.0).otherwise(1.0).alias("hit"),
        F.when(F.col("rank").isNull(), 0.0).otherwise(_gain(F.col("rank"))).alias("gain"),
    )
    return judged.agg(
        F.count("*").alias("n_relevant"),
        F.avg("hit").alias(f"recall_at_{k}"),
        F.avg("gain").alias(f"gain_at_{k}"),
        *[F.try_divide(F.sum(F.col("weight") * F.col(c)), F.sum("weight")).alias(f"weighted_{name}_at_{k}") for c, name in (("hit", "recall"), ("gain", "gain"))],
    )


def predicted_items(nested_recs: DataFrame) -> DataFrame:
    """``userId, predicted_items``: the ranked movie ids of each nested list."""
    return nested_recs.select(
        "userId", F.transform("recommendations", lambda r: r.getField("movieId")).alias("predicted_items")
    )


def join_predicted_relevant(
    nested_recs: DataFrame, ratings: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Users having both a list and relevant rows, with both id lists."""
    relevant = relevant_items_per_user(ratings, threshold).select("userId", "true_items")
    return predicted_items(nested_recs).join(relevant, "userId", "inner")

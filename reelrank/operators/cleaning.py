"""Cleaning, auditing, splitting and filtering rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_relevant, is_usable
from reelrank.operators.frames import combine_rows
from reelrank.settings import RELEVANCE_THRESHOLD, SPLIT_SEED, TRAIN_FRACTION

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]

# Timestamps outside 1995-01-01 .. 2029-12-31 (epoch seconds) are suspect:
# zeros, milliseconds and the like.
MIN_PLAUSIBLE_TS = 788918400
MAX_PLAUSIBLE_TS = 1893455999

# Users are documented to rate at least this many movies.
MIN_RATINGS_PER_USER = 20

# Resolution of the hash split: fractions are honoured to 1 / 2**20.
_SPLIT_BUCKETS = 1 << 20


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rows the model can learn from: non-null ids and a non-null, non-NaN rating."""
    return ratings.where(is_usable()).select(*RATING_COLUMNS)


def cleaning_counts(ratings: DataFrame) -> DataFrame:
    """One row of defect counts; a row with several defects counts under each."""
    nan = F.isnan(F.col("rating"))
    return ratings.agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(F.col("userId").isNull()).alias("n_null_user"),
        F.count_if(F.col("movieId").isNull()).alias("n_null_movie"),
        F.count_if(F.col("rating").isNull()).alias("n_null_rating"),
        F.count_if(F.coalesce(nan, F.lit(False))).alias("n_nan_rating"),
        F.count_if(is_usable()).alias("n_kept"),
    )


def relevant_ratings(ratings: DataFrame, threshold: float = RELEVANCE_THRESHOLD) -> DataFrame:
    """Ratings at or above ``threshold`` (NaN included, as Spark orders NaN
    above every number); null ratings drop out, ids are not checked."""
    return ratings.where(F.col("rating") >= F.lit(threshold)).select(*RATING_COLUMNS)


def rating_defects():
    """What keeps a rating row from being usable, comma-separated; empty for a usable row."""
    defects = {
        "null_user": F.col("userId").isNull(),
        "null_movie": F.col("movieId").isNull(),
        "null_rating": F.col("rating").isNull(),
        "nan_rating": F.isnan("rating"),
    }
    return F.concat_ws(",", *[F.when(found, F.lit(name)) for name, found in defects.items()])


def latest_ratings(ratings: DataFrame, newer: DataFrame) -> DataFrame:
    """Each user's latest usable rating of each movie in either table.

    Times outside 1995 to 2029 are unknown: they become null, and any known
    time is later.  At equal times a row of ``newer`` wins, and within one
    table the higher rating.  So merging the same rows again changes nothing.
    """
    both = usable_ratings(ratings).withColumn("newer", F.lit(0)).union(usable_ratings(newer).withColumn("newer", F.lit(1)))
    time = F.when(F.col("timestamp").between(MIN_PLAUSIBLE_TS, MAX_PLAUSIBLE_TS), F.col("timestamp"))
    latest = F.max(F.struct(time.alias("timestamp"), "newer", "rating")).alias("latest")
    return both.groupBy("userId", "movieId").agg(latest).select("userId", "movieId", "latest.rating", "latest.timestamp")


def split_side(seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION):
    """``'train'`` or ``'test'`` from a seeded hash of (userId, movieId).

    The hash depends only on the row's ids, so the split is the same however
    the input is partitioned, and repeats or re-ratings of a pair stay
    together on one side.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("userId"), F.col("movieId")), F.lit(_SPLIT_BUCKETS))
    cut = int(round(train_fraction * _SPLIT_BUCKETS))
    return F.when(bucket < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))


def split_train_test(
    ratings: DataFrame,
    seed: int = SPLIT_SEED,
    train_fraction: float = TRAIN_FRACTION,
    method: str = "hash",
) -> DataFrame:
    """Usable rows, each once, with ``side`` 'train' or 'test' (~80/20).

    ``method="hash"`` (default) is reproducible under any partitioning;
    ``method="random"`` uses ``randomSplit`` as MLlib users often do, whose
    assignment depends on the input's partitioning.
    """
    usable = usable_ratings(ratings)
    if method == "hash":
        return usable.withColumn("side", split_side(seed, train_fraction))
    if method == "random":
        train, test = usable.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
        return train.withColumn("side", F.lit("train")).unionByName(test.withColumn("side", F.lit("test")))
    raise ValueError(f"unknown split method {method!r}")


def relevant_items_per_user(ratings: DataFrame, threshold: float = RELEVANCE_THRESHOLD) -> DataFrame:
    """Per user, the sorted movie ids of its relevant rows (repeats kept).

    The rows are first counted per (user, movie), so what is shuffled to a
    user's group is at most one entry per catalog movie however many rows
    repeat; the repeats are expanded only in the output list.  The list
    length grows with the user's ratings; metrics use ``relevant_pairs`` and
    counts instead of these lists.
    """
    entries = F.sort_array(F.collect_list(F.struct("movieId", "n_rows")))
    expanded = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["movieId"], e["n_rows"].cast("int"))))
    return (
        relevant_pairs(ratings, threshold)
        .groupBy("userId")
        .agg(expanded.alias("true_items"), F.sum("n_rows").cast("int").alias("n_items"))
    )


def relevant_pairs(ratings: DataFrame, threshold: float = RELEVANCE_THRESHOLD) -> DataFrame:
    """Distinct relevant (userId, movieId) pairs with their row counts.

    Aggregated map-side before the shuffle, so repeated rows of one pair
    collapse early however many copies there are.
    """
    return (
        ratings.where(is_relevant(threshold=threshold))
        .groupBy("userId", "movieId")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def ratings_quality_report(ratings: DataFrame) -> DataFrame:
    """One-row audit of the export against its documented rules."""
    r = F.col("rating")
    ts = F.col("timestamp")
    real = r.isNotNull() & ~F.isnan(r)
    in_range = (r >= 0.5) & (r <= 5.0)
    base = ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("userId").isNull()).alias("n_null_user"),
        F.count_if(F.col("movieId").isNull()).alias("n_null_movie"),
        F.count_if(r.isNull()).alias("n_null_rating"),
        F.count_if(ts.isNull()).alias("n_null_timestamp"),
        F.count_if(F.coalesce(F.isnan(r), F.lit(False))).alias("n_nan_rating"),
        F.count_if(real & ~in_range).alias("n_out_of_range"),
        F.count_if(real & in_range & (F.floor(r * 2) != r * 2)).alias("n_off_grid"),
        F.count_if(ts.isNotNull() & ((ts < MIN_PLAUSIBLE_TS) | (ts > MAX_PLAUSIBLE_TS))).alias(
            "n_bad_timestamp"
        ),
    )
    # Groups of identical rows; grouping treats nulls as equal and collapses
    # copies map-side before the shuffle.
    repeated_rows = (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_repeated_rows"))
    )
    repeated_pairs = (
        ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
        .groupBy("userId", "movieId")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_repeated_pairs"))
    )
    light_users = (
        ratings.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.count_if(is_usable()).alias("n_usable"))
        .agg(
            F.count_if((F.col("n_usable") > 0) & (F.col("n_usable") < MIN_RATINGS_PER_USER)).alias(
                "n_users_under_20"
            )
        )
    )
    return combine_rows(base, repeated_rows, repeated_pairs, light_users)


def duplicate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """User-movie pairs rated more than once, with how their ratings disagree."""
    r = F.col("rating")
    real = F.when(~F.isnan(r), r)
    return (
        ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
        .groupBy("userId", "movieId")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(r).alias("n_distinct_ratings"),
            F.min(real).alias("min_rating"),
            F.max(real).alias("max_rating"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .where(F.col("n_rows") >= 2)
    )

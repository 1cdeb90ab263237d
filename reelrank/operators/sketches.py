"""Daily rating summaries that merge: exact counts, distinct users and quantiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_usable
from reelrank.operators.cleaning import MAX_PLAUSIBLE_TS, MIN_PLAUSIBLE_TS

# Distinct users within about 1.2 % (one standard error), quantiles within about 0.4 % of the ratings.
USER_SKETCH_BITS, RATING_SKETCH_SIZE = 13, 800
REPORT_DAYS = 30
# Days whose report one task makes; it also reads the days before them that they look back on.
DAYS_PER_TASK = 90


def daily_summaries(ratings: DataFrame) -> DataFrame:
    """One row per UTC day: ``day``, ``n_ratings``, and sketches of ``users`` and ``ratings``.

    Usable ratings between 1995 and 2029 count.
    """
    counted = ratings.where(is_usable() & F.col("timestamp").between(MIN_PLAUSIBLE_TS, MAX_PLAUSIBLE_TS))
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    return counted.groupBy(day.alias("day")).agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_agg("userId", F.lit(USER_SKETCH_BITS)).alias("users"),
        F.kll_sketch_agg_float(F.col("rating").cast("float"), F.lit(RATING_SKETCH_SIZE)).alias("ratings"),
    )


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Summaries of several sets of ratings as those of all of them."""
    return reduce(DataFrame.unionByName, summaries).groupBy("day").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.hll_union_agg("users").alias("users"),
        F.kll_merge_agg_float("ratings").alias("ratings"),
    )


def activity_report(summaries: DataFrame) -> DataFrame:
    """Each day's ratings and users, and those of the 30 days that end with it, with their median rating."""
    number = F.unix_date("day")
    own = F.floor(number / DAYS_PER_TASK)
    also = F.floor((number + REPORT_DAYS - 1) / DAYS_PER_TASK)
    dealt = summaries.select("*", number.alias("number"), own.alias("own"), F.explode(F.array_distinct(F.array(own, also))).alias("task"))
    month = Window.partitionBy("task").orderBy("number").rangeBetween(1 - REPORT_DAYS, 0)
    merged = dealt.select(
        "day",
        "n_ratings",
        F.hll_sketch_estimate("users").alias("users_1d"),
        F.sum("n_ratings").over(month).alias("n_ratings_30d"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(month)).alias("users_30d"),
        F.kll_sketch_get_quantile_float(F.kll_merge_agg_float("ratings").over(month), F.lit(0.5)).alias("median_30d"),
        (F.col("own") == F.col("task")).alias("reported"),
    )
    return merged.where("reported").drop("reported")

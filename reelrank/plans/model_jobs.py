"""Jobs that fit, store, check and evaluate factor models."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import cleaning, ranking, scoring
from reelrank.operators.factorization import fit_als, fold_in_users
from reelrank.operators.frames import combine_rows
from reelrank.operators.model_checks import validate_model
from reelrank.operators.topk import recommend_top_k
from reelrank.plans.common import ratings, saved_model
from reelrank.plans.recommend_jobs import recommend_excluding_rated
from reelrank.settings import DEFAULT_K, SPLIT_SEED, ensure_checkpoint_dir, scratch_path
from reelrank.sources.model_store import FactorModel, load_model, publish_model, save_als_model, save_model
from reelrank.sources.tables import read_table

# Settings that tuning compares, and the parts the ratings are divided in for it.
TUNED_RANKS = (8, 16)
TUNED_REG_PARAMS = (0.1, 0.3)
FOLDS = 3


def fit_als_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``side, id, features`` of a model fitted on all usable ratings."""
    return FactorModel.from_als(fit_als(ratings(spark, tables_dir))).sides()


def fit_and_recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all usable ratings; each trained user's top 10, flat with rank."""
    model = FactorModel.from_als(fit_als(ratings(spark, tables_dir)))
    return recommend_top_k(model.user_factors, model.item_factors, DEFAULT_K)


def train_evaluate_save(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """``train_and_report`` on the ratings table, without the counts of trained ids."""
    report = train_and_report(ratings(spark, tables_dir), model_path or scratch_path(spark, "als-model"))
    return report.drop("n_users", "n_movies")


def train_and_report(raw: DataFrame, model_path: str) -> DataFrame:
    """Clean any ratings, split 80/20, fit on the training side, save, then evaluate.

    ``raw`` has ``userId``, ``movieId``, ``rating`` and ``timestamp``, for
    example as scanned from a CSV file.

    The model is saved before evaluation (replacing any model at the path),
    so a failed evaluation never loses it.  RMSE is over test rows the model
    can score; ranking metrics compare each trained user's top 10 with the
    relevant pairs of all rows.  Returns one report row.
    """
    types = {"userId": "bigint", "movieId": "bigint", "rating": "float", "timestamp": "bigint"}
    raw = raw.select(*[F.col(name).cast(kind).alias(name) for name, kind in types.items()])
    split = cleaning.split_train_test(raw)
    train = split.where(F.col("side") == "train").drop("side")
    test = split.where(F.col("side") == "test").drop("side")
    als = fit_als(train)
    save_als_model(als, model_path)
    model = FactorModel.from_als(als)
    counts = combine_rows(
        cleaning.cleaning_counts(raw).select("n_read", (F.col("n_read") - F.col("n_kept")).alias("n_dropped")),
        split.agg(
            F.count_if(F.col("side") == "train").alias("n_train"),
            F.count_if(F.col("side") == "test").alias("n_test"),
        ),
        model.user_factors.agg(F.count("*").alias("n_trained_users")),
        model.item_factors.agg(F.count("*").alias("n_movies")),
    )
    error = scoring.rmse(scoring.scored_usable(test, model))
    lists = recommend_top_k(model.user_factors, model.item_factors, DEFAULT_K)
    means = ranking.mean_ranking_metrics(ranking.user_ranking_metrics(lists, raw), DEFAULT_K)
    return combine_rows(counts, error, means).select(
        F.col("n_read").cast("bigint").alias("n_read"),
        F.col("n_dropped").cast("bigint").alias("n_dropped"),
        F.col("n_train").cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint").alias("n_test"),
        F.col("n_trained_users").alias("n_users"),
        "n_movies",
        F.col("n_scored").cast("bigint").alias("n_scored"),
        "rmse",
        F.col("n_users").cast("bigint").alias("n_users_evaluated"),
        F.col("mean_precision_at_10").alias("precision_at_10"),
        F.col("mean_ndcg_at_10").alias("ndcg_at_10"),
    )


def heldout_ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking metrics without leakage: fit on the training side, rank only
    movies the user did not rate in training, and judge against the test
    side's relevant rows.  One row: evaluated users and mean metrics."""
    raw = ratings(spark, tables_dir)
    split = cleaning.split_train_test(raw)
    train = split.where(F.col("side") == "train").drop("side")
    test = split.where(F.col("side") == "test").drop("side")
    model = FactorModel.from_als(fit_als(train))
    lists = recommend_excluding_rated(model, train, DEFAULT_K)
    per_user = ranking.user_ranking_metrics(lists, test)
    return ranking.mean_ranking_metrics(per_user, DEFAULT_K).select(
        F.col("n_users").alias("n_users_evaluated"),
        F.col("mean_precision_at_10").alias("precision_at_10"),
        F.col("mean_ndcg_at_10").alias("ndcg_at_10"),
    )


def promote_better_model(spark: SparkSession, tables_dir: str, serving_root: str | None = None) -> DataFrame:
    """Fits a new model, and publishes it or the saved one for serving, whichever predicts later ratings better.

    Both are judged on the later ratings whose user and movie both of them
    know.  The saved model stays on a tie and where there is nothing to judge by.
    One row for each model.
    """
    saved = saved_model(spark, tables_dir)
    models = {"saved": saved, "new": FactorModel.from_als(fit_als(ratings(spark, tables_dir)))}
    later = read_table(spark, tables_dir, "later_ratings")
    for model in models.values():
        later = scoring.drop_cold_start(later, model)
    errors = {name: scoring.rmse(scoring.scored_usable(later, model)).first() for name, model in models.items()}
    better = errors["new"].n_scored > 0 and errors["new"].rmse < errors["saved"].rmse
    promoted = "new" if better else "saved"
    publish_model(models[promoted], serving_root or scratch_path(spark, "served-model"))
    rows = [(name, error.n_scored, error.rmse, name == promoted) for name, error in errors.items()]
    return spark.createDataFrame(rows, "model string, n_scored long, rmse double, promoted boolean")


def tune_factor_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Chooses rank and regularisation by cross-validation, then fits that setting on all ratings and saves it.

    One row for each setting and fold.  Rows of one user and movie share a
    fold, so that no model is tested on a rating it has seen.
    """
    ensure_checkpoint_dir(spark)
    fold = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), "userId", "movieId"), F.lit(FOLDS)).cast("int")
    folds = cleaning.usable_ratings(ratings(spark, tables_dir)).withColumn("fold", fold).checkpoint()
    sizes = {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()}
    total, tested = sum(sizes.values()), []
    for rank, reg_param in product(TUNED_RANKS, TUNED_REG_PARAMS):
        results = []
        for part in range(FOLDS):
            train, test = folds.where(F.col("fold") != part), folds.where(F.col("fold") == part)
            n_test = sizes.get(part, 0)
            if 0 < n_test < total:
                model = FactorModel.from_als(fit_als(train, rank=rank, reg_param=reg_param))
                error = scoring.rmse(scoring.scored_usable(test, model)).first()
                results.append((part, total - n_test, n_test, error.n_scored, error.rmse))
            else:
                results.append((part, total - n_test, n_test, 0, None))
        known = [r[-1] for r in results if r[-1] is not None]
        tested.append((rank, reg_param, results, sum(known) / len(known) if known else None))
    best = min(tested, key=lambda setting: (setting[3] is None, setting[3] or 0.0))
    if total:
        save_als_model(fit_als(folds, rank=best[0], reg_param=best[1]), model_path or scratch_path(spark, "tuned-model"))
    rows = [(rank, reg, *result, mean, (rank, reg) == best[:2]) for rank, reg, results, mean in tested for result in results]
    return spark.createDataFrame(
        rows,
        "rank int, reg_param double, fold int, n_train long, n_test long, n_scored long, rmse double, mean_rmse double, chosen boolean",
    )


def save_model_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the saved factor tables as a model directory and read it back."""
    target = path or scratch_path(spark, "model")
    save_model(saved_model(spark, tables_dir), target)
    return load_model(spark, target).sides()


def load_model_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load a model directory (written from the saved tables when no path is
    given) and expose both factor tables."""
    if path is None:
        path = scratch_path(spark, "model")
        save_model(saved_model(spark, tables_dir), path)
    return load_model(spark, path).sides()


def validate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_model(saved_model(spark, tables_dir))


def fold_in_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold_in_users(ratings(spark, tables_dir), saved_model(spark, tables_dir))


# Reference SQL (DuckDB, over the tables as views) stating what the jobs above
# return; the test suite compares each job with its statement.

SAVED_MODEL_SIDES_SQL = """
SELECT 'user' AS side, id, features FROM saved_user_factors
UNION ALL SELECT 'item', id, features FROM saved_item_factors
"""

VALIDATE_SAVED_MODEL_SQL = """
WITH f AS (SELECT 'user' AS side, id, features FROM saved_user_factors
           UNION ALL SELECT 'item', id, features FROM saved_item_factors),
ids AS (SELECT side, id, count(*) AS n FROM f GROUP BY side, id),
checked AS (
  SELECT f.side, f.id, f.features, i.n,
         f.features IS NOT NULL AND len(f.features) <> 16 AS wrong_length,
         f.features IS NOT NULL AND list_bool_or(list_transform(f.features,
             lambda x: x IS NULL OR isnan(x) OR isinf(x) OR x < 0)) AS bad_values
  FROM f JOIN ids i ON i.side = f.side AND i.id IS NOT DISTINCT FROM f.id)
SELECT side, count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       (SELECT coalesce(sum(n - 1), 0) FROM ids WHERE ids.side = checked.side AND ids.id IS NOT NULL)::BIGINT
         AS n_repeated_id,
       count(*) FILTER (WHERE features IS NULL) AS n_null_features,
       count(*) FILTER (WHERE wrong_length) AS n_wrong_length,
       count(*) FILTER (WHERE coalesce(bad_values, false)) AS n_bad_values,
       count(*) FILTER (WHERE id IS NOT NULL AND n = 1 AND features IS NOT NULL AND NOT wrong_length
                        AND NOT coalesce(bad_values, false)) AS n_valid
FROM checked GROUP BY side
"""

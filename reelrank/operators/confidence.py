"""How far metrics over users can be trusted: bootstrap intervals in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REDRAWS = 1000
SEED = 42
# Chances of being drawn 0, 1, 2, ... times when as many users are drawn as there are.
_TIMES = np.cumsum([np.exp(-1)] + [np.exp(-1) / np.prod(np.arange(1.0, n + 1)) for n in range(1, 12)])
_USERS_AT_ONCE = 512


def _draws(users: np.ndarray) -> np.ndarray:
    """How often each user is in each redraw; the same wherever the user's row is."""
    with np.errstate(over="ignore"):
        x = (users.astype(np.uint64)[:, None] * np.uint64(REDRAWS) + np.arange(REDRAWS, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        x += np.uint64(SEED)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return np.searchsorted(_TIMES, x.astype(np.float64) / 2.0**64, side="right").astype(np.float64)


def bootstrap_intervals(per_user: DataFrame, share: float = 0.95) -> DataFrame:
    """For ``metric, userId, total, weight`` rows: the mean, and the interval that holds ``share`` of its redraws.

    A metric is the sum of ``total`` over the sum of ``weight``.  In each redraw a user
    counts, with all that belongs to it, as often as it is drawn: a Poisson
    number with mean 1.  Tasks add up all redraws of their users and return
    one row per metric and redraw.  Returns ``metric, n_users, value, low, high``.
    """

    def redraw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            metrics = np.array(batch.column(0).to_pylist(), dtype=object)
            users, total, weight = (np.asarray(batch.column(i)) for i in (1, 2, 3))
            for start in range(0, len(users), _USERS_AT_ONCE):
                part = slice(start, start + _USERS_AT_ONCE)
                draws = _draws(users[part])
                for metric in set(metrics[part]):
                    own = metrics[part] == metric
                    added = np.stack([total[part][own], weight[part][own]]) @ draws[own]
                    sums[metric] = sums.get(metric, 0) + added
        for metric, (total, weight) in sums.items():
            columns = [pa.array([metric] * REDRAWS), pa.array(np.arange(REDRAWS)), pa.array(total), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, names=["metric", "redraw", "total", "weight"])

    rows = per_user.select("metric", F.col("userId").cast("long"), F.col("total").cast("double"), F.col("weight").cast("double"))
    redrawn = rows.mapInArrow(redraw, "metric string, redraw long, total double, weight double")
    ratio = F.try_divide(F.sum("total"), F.sum("weight")).alias("ratio")
    tails = F.percentile("ratio", F.array(F.lit((1 - share) / 2), F.lit((1 + share) / 2))).alias("tails")
    bounds = redrawn.groupBy("metric", "redraw").agg(ratio).groupBy("metric").agg(tails)
    values = rows.groupBy("metric").agg(F.count("*").alias("n_users"), F.try_divide(F.sum("total"), F.sum("weight")).alias("value"))
    return values.join(bounds, "metric").select("metric", "n_users", "value", F.col("tails")[0].alias("low"), F.col("tails")[1].alias("high"))

"""Shared knobs and the scratch-folder helper.

Jobs that must write intermediate tables (model directories, stream
checkpoints, published recommendation tables) place them in the shared folder
the cluster names in ``spark.checkpoint.dir``; a machine-local temporary
folder would not be visible to other executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Default number of recommendations per user, as served and evaluated.
DEFAULT_K = 10
# Ratings at or above this value count as relevant for ranking metrics.
RELEVANCE_THRESHOLD = 4.0
# Factor model settings used for training.
ALS_RANK = 16
ALS_MAX_ITER = 10
ALS_REG_PARAM = 0.1
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8

# Upper bound, in bytes, for a factor matrix shipped to every executor.  The
# top-k scorer checks the real size (rows x rank) against it before
# broadcasting and shards the items beyond it.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage tables need a shared folder"
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/reelrank/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpointing (used by long ALS fits) at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/reelrank/rdd")

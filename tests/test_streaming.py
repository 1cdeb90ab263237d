"""Serving and monitoring the request stream across stops and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from reelrank.operators.frames import spread_over_cores


def _deliver(records, topic, part):
    # The test splits the topic at the middle offset of each partition.
    bounds = records.groupBy("partition").agg(((F.min("offset") + F.max("offset")) / 2).alias("mid"))
    tagged = records.join(bounds, "partition")
    cond = F.col("offset") <= F.col("mid") if part == 1 else F.col("offset") > F.col("mid")
    tagged.where(cond).drop("mid").repartition(3).write.mode("append").parquet(topic)


def test_only_rows_in_few_partitions_are_dealt_anew(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread_over_cores(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores
    assert spread_over_cores(spark.range(0, 100, 1, 3 * cores)).rdd.getNumPartitions() == 3 * cores

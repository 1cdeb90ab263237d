"""Order-dependent checks on the request log: late records and retries.

Both need, for each record, information about the records before it in its
topic partition.  A window over a whole topic partition would put all of its
records in one task, so the log is cut into offset chunks: a window runs
within each (partition, chunk), and what a chunk needs from earlier chunks
(the running maximum, the previous record) comes from a small per-chunk
table, one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per chunk: bounds the rows one window task sorts.
DEFAULT_CHUNK = 1 << 20


def _chunked(records: DataFrame, chunk: int) -> DataFrame:
    return records.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)).cast("bigint"))


def _prefix_max_before(records: DataFrame, value: Column, name: str, inclusive: bool) -> DataFrame:
    """Adds ``name``: the max of ``value`` over earlier records of the same
    partition (and the record itself when ``inclusive``)."""
    tagged = records.withColumn("_v", value)
    per_chunk = tagged.groupBy("partition", "_chunk").agg(F.max("_v").alias("_chunk_max"))
    earlier = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("partition", "_chunk", F.max("_chunk_max").over(earlier).alias("_carry"))
    frame_end = 0 if inclusive else -1
    within = (
        Window.partitionBy("partition", "_chunk")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        tagged.join(carried, ["partition", "_chunk"], "left")
        .withColumn(name, F.greatest(F.max("_v").over(within), F.col("_carry")))
        .drop("_v", "_carry")
    )


def late_records(records: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Records stamped earlier than some record before them in their partition.

    ``lateness_us`` is the latest earlier timestamp minus the record's own,
    in microseconds.
    """
    base = _chunked(records.select("partition", "offset", "timestamp"), chunk)
    with_max = _prefix_max_before(base, F.col("timestamp"), "_latest_before", inclusive=False)
    lateness = F.unix_micros(F.col("_latest_before")) - F.unix_micros(F.col("timestamp"))
    return (
        with_max.where(F.col("timestamp") < F.col("_latest_before"))
        .select("partition", "offset", "timestamp", lateness.alias("lateness_us"))
    )


def retried_records(records: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Records equal (key, value, timestamp; nulls equal) to the record with
    the next smaller offset in the partition, with the first offset of the
    run of repeats they belong to."""
    base = _chunked(records.select("partition", "offset", "key", "value", "timestamp"), chunk)
    # The last record of every chunk, handed to the next non-empty chunk.
    last = F.max_by(F.struct("offset", "key", "value", "timestamp"), "offset")
    per_chunk = base.groupBy("partition", "_chunk").agg(last.alias("_last"))
    order_chunks = Window.partitionBy("partition").orderBy("_chunk")
    handoff = per_chunk.select("partition", "_chunk", F.lag("_last").over(order_chunks).alias("_prior"))
    within = Window.partitionBy("partition", "_chunk").orderBy("offset")
    prev = F.lag(F.struct("offset", "key", "value", "timestamp")).over(within)
    with_prev = (
        base.withColumn("_prev", prev)
        .join(handoff, ["partition", "_chunk"], "left")
        .withColumn("_prev", F.coalesce("_prev", "_prior"))
    )
    same = (
        F.col("_prev").isNotNull()
        & F.col("key").eqNullSafe(F.col("_prev.key"))
        & F.col("value").eqNullSafe(F.col("_prev.value"))
        & F.col("timestamp").eqNullSafe(F.col("_prev.timestamp"))
    )
    flagged = with_prev.withColumn("_retry", same).drop("_prev", "_prior", "key", "value")
    # A run starts at the latest record at or before this one that is not a retry.
    with_start = _prefix_max_before(
        flagged, F.when(~F.col("_retry"), F.col("offset")), "first_offset", inclusive=True
    )
    return with_start.where(F.col("_retry")).select("partition", "offset", "first_offset")

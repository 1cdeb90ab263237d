"""The request topic, as a Kafka source or as files with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.schemas import REQUEST_RECORD_SCHEMA

_COLUMNS = [f.name for f in REQUEST_RECORD_SCHEMA.fields]


def read_request_stream(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "parquet",
    file_name: str | None = None,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the request topic as a streaming DataFrame.

    ``fmt="kafka"``: ``source`` is the topic; ``options`` carries
    ``kafka.bootstrap.servers`` and the like, and ``starting_offsets`` picks
    where a new query starts ("earliest" answers the backlog; "latest" only
    records arriving after the start).  A restarted query always resumes from
    its checkpoint, whatever this says.

    Any file format: ``source`` is a folder whose files hold records with the
    Kafka source's columns (key, value, topic, partition, offset, timestamp,
    timestampType); ``file_name`` restricts the folder to matching files.
    """
    reader = spark.readStream
    if fmt == "kafka":
        reader = reader.format("kafka").option("subscribe", source)
        reader = reader.option("startingOffsets", starting_offsets)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*_COLUMNS)
    reader = reader.format(fmt).schema(REQUEST_RECORD_SCHEMA)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source).select(*_COLUMNS)


def read_request_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The request topic as a bounded table (for audits and batch answers)."""
    return spark.read.format(fmt).schema(REQUEST_RECORD_SCHEMA).load(path).select(*_COLUMNS)

"""Keyed string messages: the response topic or a folder sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.schemas import KEYED_MESSAGE_SCHEMA


def write_keyed_messages(
    messages: DataFrame,
    target: str,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append ``key string, value string`` rows to a topic or folder.

    ``fmt="kafka"``: ``target`` is the topic and ``options`` holds the broker
    settings.  Otherwise ``target`` is a folder written in ``fmt`` (Parquet by
    default, which keeps null and empty strings apart and long values whole).
    Always appends: an existing sink is never overwritten.
    """
    rows = messages.select("key", "value")
    if fmt == "kafka":
        writer = rows.write.format("kafka").option("topic", target)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    writer = rows.write.mode("append").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target)


def read_keyed_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder sink back as ``key, value``."""
    return spark.read.format(fmt).schema(KEYED_MESSAGE_SCHEMA).load(path)

"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result as a Parquet table in the shared checkpoint folder, so a
lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.line_dedup import drop_repeated_lines
from reelrank.llm.packing import pack_documents
from reelrank.llm.quality_outliers import judge_quality
from reelrank.llm.similar_texts import link_similar
from reelrank.llm.template_leaks import find_leaks
from reelrank.operators.frames import broadcast_if_bounded
from reelrank.settings import scratch_path
from reelrank.sources.tables import read_table

TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs`` without the ids of ``unwanted``: all rows with such an id go, and rows without an id stay."""
    ids = unwanted.select("doc_id").distinct().checkpoint()  # found once, then counted and joined
    return docs.join(broadcast_if_bounded(ids, 16, MAX_BROADCAST_BYTES), "doc_id", "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents that break the quality rules or are outliers in their language and source."""
    judged = judge_quality(docs.select("doc_id", "text", "lang", "source"))
    return _without(docs, judged.where("not kept")).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves each line that ten or more documents share to the first of them.

    A document that loses all its lines held nothing of its own, and goes too.
    """
    kept = drop_repeated_lines(docs, min_docs=10, keep_first=True).where("n_dropped < n_lines")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    groups = link_similar(docs.select("doc_id", "text"), width=5, percent=80)
    return _without(docs, groups.where("component_id != id").withColumnRenamed("id", "doc_id")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also one with other names and numbers."""
    return _without(docs, find_leaks(docs.select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the tokens of all documents into sequences of 1024."""
    return pack_documents(docs, TOKENIZER).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Corpus jobs over a folder of tables.

Each job takes a session and the folder that holds ``documents``, ``pages``,
``benchmark``, ``labels`` and ``embeddings``, each ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.archives import read_archives, write_archives
from reelrank.llm.language_spans import label_languages, learn_languages
from reelrank.llm.line_dedup import drop_repeated_lines
from reelrank.llm.nearest_vectors import search_nearest
from reelrank.llm.packing import pack_documents
from reelrank.llm.perplexity import judge_by_perplexity
from reelrank.llm.quality_outliers import COUNTS, judge_quality
from reelrank.llm.credentials import KINDS, scan_secrets
from reelrank.llm.similar_texts import link_similar
from reelrank.llm.template_leaks import find_leaks
from reelrank.llm.uniform_shards import shuffle_into_shards
from reelrank.operators.frames import broadcast_if_bounded
from reelrank.settings import scratch_path
from reelrank.sources.tables import read_table

TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def remove_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as line counts and a hash."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, min_docs=10, min_chars=1)
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as web archives that store each payload once, and lists the records read back."""
    pages = read_table(spark, tables_dir, "pages")
    path = scratch_path(spark, "archives")
    write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType
    return read_archives(spark, path, with_payload=False).select(
        F.col("id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    labelled = label_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return labelled.select("doc_id", "held_out", "lang_pred", "score", "spans")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, as they are or with other values."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict on every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select("doc_id", *COUNTS, "base_failed", "kept", "distance")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in uniformly random order, in 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return link_similar(docs, width=3, percent=90).withColumnRenamed("id", "doc_id")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good and not toxic, and the verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    good = F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(good)
    judged = judge_by_perplexity(docs.join(broadcast_if_bounded(labels, 16, MAX_BROADCAST_BYTES), "doc_id", "left"), "good")
    return judged.select("doc_id", "lang", "perplexity", "limit", "contrast", "contrast_limit", "kept")


def list_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, and how many of them only one owner has."""
    return secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``, also where ids are missing or repeat: its credentials as counts, hash and list."""
    # Rows with the same id and text have the same spans, which are collected as a set.
    row_key = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))
    docs = docs.withColumn("row_key", row_key)
    kind_order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.struct("start", kind_order.alias("order"), "kind", "end", (F.col("verdict") == "owner_specific").alias("owned"))
    found = scan_secrets(docs, id_col="row_key").groupBy("id").agg(F.array_sort(F.collect_set(span)).alias("found"))
    rows = docs.join(found.withColumnRenamed("id", "row_key"), "row_key", "left").withColumn("found", F.coalesce("found", F.array()))

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(field: str, value) -> F.Column:
        return F.size(F.filter("found", lambda s: s[field] == value)).cast("long")

    return rows.select(
        "doc_id",
        *[number("kind", kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.filter("found", lambda s: s["order"] <= 3)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        number("owned", True).alias("n_owner_specific"),
    )


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens in sequences of 1024, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), TOKENIZER)
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return search_nearest(vectors, vectors.where("vec_id % 20 = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")

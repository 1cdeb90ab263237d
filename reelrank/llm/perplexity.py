"""Quality by perplexity under a model of trusted text.

The model predicts each word from the one before it, with interpolated
modified Kneser-Ney smoothing.  A count is the number of documents that hold a
word pair, so copies within a text don't add up.

The logarithm of a text's chance is a sum over its words and word pairs.  So
the model is one table with a term for each of them.  It is joined with the words and
pairs of every document: in memory while its counted size is bounded, and by a
shuffle beyond that.

Perplexity finds text that is unlike the trusted text throughout.  A few
telltale words hardly change it.  They are found by their contrast: how much
likelier rejected text makes a word than trusted text does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from reelrank.llm.arrow_text import add_columns, raw_texts, small_parts
from reelrank.operators.frames import broadcast_if_bounded
from reelrank.settings import ensure_checkpoint_dir, scratch_path

# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.  Each character is a word.
_BLOCKS = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF)]
UNSPACED = "".join(f"{chr(first)}-{chr(last)}" for first, last in _BLOCKS)
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+|[^\w\s]+")
# What stands before the first word and after the last.
START, END = 1, 2
# Unseen words are taken as equally likely among so many.
WORDS_IN_ALL = 2**24
# Terms sent to every task at once, of 20 bytes each; larger models are joined by a shuffle.
MAX_BROADCAST_TERMS = 8_000_000
# Words whose terms a task looks up together; a longer text goes alone.
WORDS_AT_ONCE = 200_000
# Limits of all languages, or chances of all words, sent to every task, so that
# a common language or word doesn't meet in one.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# One trusted document in so many isn't learned from, and sets the limits.
HELD_OUT = 5
# Share of a language's held-out documents that each limit lets through.
TRUSTED_SHARE = 0.99
# Room above that share's perplexity, since a limit may come from few texts.
ROOM = 1.3
# Languages with fewer held-out documents share one limit.
MIN_TRUSTED_DOCS = 20


def word_hashes(text: bytes) -> np.ndarray:
    """The words of a text in order, in lower case, between ``START`` and ``END``."""
    found = WORD.finditer(text.decode("utf-8", "replace").lower())
    words = np.fromiter((xxhash.xxh3_64_intdigest(m[0]) for m in found), np.uint64)
    return np.concatenate([[np.uint64(START)], words, [np.uint64(END)]]).view(np.int64)


def pair_keys(words: np.ndarray) -> np.ndarray:
    """One number for each two neighbouring words; ``_pair_key`` gives the same."""
    first = words[:-1].view(np.uint64)
    return ((first << np.uint64(1)) | (first >> np.uint64(63))).view(np.int64) ^ words[1:]


def _pair_key(first: str, second: str) -> Column:
    turned = F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63))
    return turned.bitwiseXOR(F.col(second))


def _count_pairs(labelled: DataFrame) -> DataFrame:
    """Word pairs with the number of trusted and of rejected documents that hold them.

    ``labelled`` has the columns text and trusted; the others are rejected.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            firsts, seconds, good = [], [], []
            for text, trusted in zip(raw_texts(batch.column(0)), batch.column(1).to_pylist()):
                words = word_hashes(text)
                _, at = np.unique(pair_keys(words), return_index=True)
                firsts.append(words[at])
                seconds.append(words[at + 1])
                good.append(np.full(len(at), trusted))
            first, second, trusted = (np.concatenate(x) for x in (firsts, seconds, good))
            order = np.lexsort((second, first))
            first, second, trusted = first[order], second[order], trusted[order]
            new = np.flatnonzero(np.r_[True, (np.diff(first) != 0) | (np.diff(second) != 0)])
            n_good = np.add.reduceat(trusted.astype(np.int64), new)
            n_all = np.diff(np.r_[new, len(first)])
            columns = [pa.array(x) for x in (first[new], second[new], n_good, n_all - n_good)]
            yield pa.RecordBatch.from_arrays(columns, names=["first", "second", "good", "bad"])

    counted = labelled.mapInArrow(count, "first long, second long, good long, bad long")
    return counted.groupBy("first", "second").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


@dataclass(frozen=True)
class Discounts:
    """How much is taken off a count of 1, 2, and 3 or more, by Chen and Goodman."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, n1: int, n2: int, n3: int, n4: int) -> Discounts:
        """From how many counts are 1, 2, 3 and 4."""
        n1, n2, n3, n4 = (max(1, n or 0) for n in (n1, n2, n3, n4))
        y = n1 / (n1 + 2 * n2)
        return cls(*(min(i, max(0.1, i - (i + 1) * y * b / a)) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))))

    def left(self, count: Column) -> Column:
        """What is left of a count."""
        return F.when(count >= 3, count - self.more).when(count == 2, 2 - self.two).when(count == 1, 1 - self.one).otherwise(0.0)

    def taken(self, n1, n2, more):
        """The sum taken off, from how many counts are 1, 2 and more."""
        return n1 * self.one + n2 * self.two + more * self.more


def _numbers_of(count: str, name: str) -> list[Column]:
    """How many counts are 1, 2, 3, 4, and 3 or more."""
    exact = [F.count_if(F.col(count) == i).alias(f"{name}{i}") for i in range(1, 5)]
    return [*exact, F.count_if(F.col(count) >= 3).alias(f"{name}_more")]


def _chance(count: str, totals: Row, name: str) -> tuple[Column, float]:
    """A word's chance by how many different words it follows, and that of an unseen word."""
    n = [totals[f"{name}{i}"] for i in range(1, 5)]
    discounts, total = Discounts.of(*n), max(1, totals[name] or 0)
    unseen = (discounts.taken(n[0], n[1], totals[f"{name}_more"]) / total or 1.0) / WORDS_IN_ALL
    return discounts.left(F.coalesce(count, F.lit(0))) / total + unseen, unseen


@dataclass(frozen=True)
class WordModel:
    """``terms`` (key, term, contrast) of words and pairs; every predicted word adds ``unseen`` as well."""

    terms: DataFrame
    unseen: float


def learn_words(labelled: DataFrame) -> WordModel:
    """A model of the trusted documents of ``labelled`` (text, trusted), contrasted with the others."""
    spark = labelled.sparkSession
    pairs = _count_pairs(labelled)
    # All three parts use the same columns, so the pairs are shuffled once.
    both = [F.sum("good").alias("total"), F.sum("bad").alias("total_bad")]
    parts = [
        pairs.groupBy(F.col("first").alias("word")).agg(*both, *_numbers_of("good", "n")),
        pairs.groupBy(F.col("second").alias("word")).agg(
            F.count_if(F.col("good") > 0).alias("after"), F.count_if(F.col("bad") > 0).alias("after_bad")
        ),
        pairs.where("good > 0").select("first", "second", "good", "bad"),
    ]
    path = scratch_path(spark, "word-counts")
    gathered = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    gathered.write.parquet(path)
    counts = spark.read.parquet(path)

    names = ("after", "after_bad")
    totals = counts.agg(
        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(1, 5)],
        *[F.sum(name).alias(name) for name in names],
        *[column for name in names for column in _numbers_of(name, name)],
    ).first()
    discounts = Discounts.of(*[totals[f"n{i}"] for i in range(1, 5)])
    chance, unseen = _chance("after", totals, "after")
    chance_bad, _ = _chance("after_bad", totals, "after_bad")
    contrast = F.log(chance_bad / chance) if totals["after_bad"] else F.lit(0.0)
    # A single use doesn't tell rejected from trusted text.
    telling = ~F.col("word").isin(START, END) & ((F.col("after") > 1) | (F.col("after_bad") > 1))
    ensure_checkpoint_dir(spark)
    words = (
        counts.where("word is not null and (total > 0 or after > 0 or after_bad > 1)")
        .groupBy("word")
        .agg(*[F.max(c).alias(c) for c in ("total", "n1", "n2", "n_more", *names)])
        .withColumn("chance", chance)
        .withColumn("weight", F.coalesce(discounts.taken(F.col("n1"), F.col("n2"), F.col("n_more")) / F.col("total"), F.lit(1.0)))
        .withColumn("contrast", F.when(telling, contrast))
        .checkpoint()
    )
    alone = words.select(F.col("word").alias("key"), F.log(F.col("chance") / unseen * F.col("weight")).alias("term"), "contrast")
    lower = F.col("weight") * F.coalesce("chance", F.lit(unseen))
    uses = words.select(F.col("word").alias("first"), F.col("total").alias("uses"), "weight")
    chances = words.select(F.col("word").alias("second"), "chance")
    together = (
        counts.where("first is not null")
        .select("first", "second", "good")
        .join(broadcast_if_bounded(uses, 24, MAX_BROADCAST_BYTES), "first")
        .join(broadcast_if_bounded(chances, 16, MAX_BROADCAST_BYTES), "second", "left")
        .select(_pair_key("first", "second").alias("key"), F.log(1 + discounts.left(F.col("good")) / F.col("uses") / lower).alias("term"))
    )
    path = scratch_path(spark, "word-model")
    alone.unionByName(together, allowMissingColumns=True).write.parquet(path)
    return WordModel(spark.read.parquet(path), unseen)


SCORES = [StructField("perplexity", DoubleType()), StructField("contrast", DoubleType())]


def score_texts(docs: DataFrame, model: WordModel, text_col: str = "text", max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """``docs`` without its text, with ``perplexity`` (by word) and ``contrast`` (the highest of any word).

    Words that neither the trusted nor the rejected texts taught have a contrast of 0.
    Texts without words, null and empty ones among them, have neither.
    """
    if model.terms.count() > max_broadcast_terms:
        return _score_by_shuffle(docs, model, text_col)
    found = model.terms.orderBy("key").toArrow()
    table = [found[name].to_numpy() for name in ("key", "term", "contrast")]
    shared = docs.sparkSession.sparkContext.broadcast([table[0], *(x.astype(np.float32) for x in table[1:])])
    text_at, unseen = docs.columns.index(text_col), model.unseen

    def score_together(texts: list[np.ndarray]) -> list[tuple]:
        keys, terms, contrasts = shared.value
        if not len(keys):
            return [(None, None) if len(words) < 3 else (1 / unseen, 0.0) for words in texts]
        # Looked up in order and once each, neighbouring keys are near each other in memory.
        held, back = np.unique(np.concatenate([x for words in texts for x in (words, pair_keys(words))]), return_inverse=True)
        at = np.minimum(np.searchsorted(keys, held), len(keys) - 1)
        known = keys[at] == held
        sizes = np.array([len(words) for words in texts])
        starts = np.r_[0, np.cumsum(2 * sizes - 1)[:-1]]
        totals = np.add.reduceat(np.where(known, terms[at], 0).astype(np.float64)[back], starts)
        highest = np.fmax(np.fmax.reduceat(np.where(known, contrasts[at], np.nan)[back], starts), 0)
        perplexities = np.exp(-totals / (sizes - 1) - np.log(unseen))
        return [(None, None) if n < 3 else (float(p), float(h)) for n, p, h in zip(sizes, perplexities, highest)]

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        out: list[tuple] = []
        waiting: list[np.ndarray] = []
        for text in raw_texts(batch.column(text_at)):
            waiting.append(word_hashes(text))
            if sum(map(len, waiting)) > WORDS_AT_ONCE:
                out += score_together(waiting)
                waiting = []
        out += score_together(waiting) if waiting else []
        return [pa.array(column, pa.float64()) for column in zip(*out)]

    return add_columns(docs, SCORES, score, (text_col,))


def _score_by_shuffle(docs: DataFrame, model: WordModel, text_col: str) -> DataFrame:
    """The same scores; words and pairs, counted in each text, meet the model's terms in a join."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            for i, text in enumerate(raw_texts(batch.column(2))):
                words = word_hashes(text)
                if len(words) > 2:
                    keys, n = np.unique(np.concatenate([words, pair_keys(words)]), return_counts=True)
                    ids = [pa.array(np.full(len(keys), batch.column(c)[i].as_py())) for c in (0, 1)]
                    columns = [*ids, pa.array(np.full(len(keys), len(words) - 1)), pa.array(keys), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, names=["__a", "__b", "size", "key", "n"])

    # Copies of a text are summed together.  Each holds END once, so its number is how many there are.
    marked = docs.withColumn("__a", F.xxhash64(text_col)).withColumn("__b", F.xxhash64(F.lit(1), text_col))
    held = marked.select("__a", "__b", text_col).mapInArrow(count, "__a long, __b long, size long, key long, n long")
    copies = F.sum(F.when(F.col("key") == END, F.col("n")))
    total = F.coalesce(F.sum(F.col("n") * F.col("term")), F.lit(0.0)) / copies / F.first("size") + float(np.log(model.unseen))
    scores = held.join(model.terms, "key", "left").groupBy("__a", "__b").agg(
        F.exp(-total).alias("perplexity"), F.greatest(F.max("contrast"), F.lit(0.0)).alias("contrast")
    )
    return marked.drop(text_col, "perplexity", "contrast").join(scores, ["__a", "__b"], "left").drop("__a", "__b")


def judge_by_perplexity(
    docs: DataFrame,
    trusted_col: str,
    text_col: str = "text",
    language_col: str = "lang",
    trusted_share: float = TRUSTED_SHARE,
    min_trusted_docs: int = MIN_TRUSTED_DOCS,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """``docs`` without its text, with ``perplexity``, ``contrast``, a limit for each, and ``kept``.

    The model learns from rows where ``trusted_col`` is true, and from those
    where it is false what to tell them from; null rows teach nothing.  One trusted text in
    ``HELD_OUT`` is left out of that.  The limits are what ``trusted_share`` of
    a language's held-out texts don't exceed, for perplexity times ``ROOM``.  A row is kept when it exceeds neither.

    Texts without words, null and empty ones among them, have no perplexity and aren't kept.
    Without held-out text nothing can be judged, and all other rows stay.
    Repeated rows and ids are judged row by row.  Columns of ``docs`` with the name of a result are replaced.
    """
    docs = docs.drop("limit", "contrast_limit", "kept")
    held_out = F.pmod(F.xxhash64(text_col), F.lit(HELD_OUT)) == 0
    labelled = docs.where(F.col(trusted_col).isNotNull() & ~(F.col(trusted_col) & held_out))
    model = learn_words(labelled.select(text_col, trusted_col))
    language = F.coalesce(F.col(language_col).cast("string"), F.lit(""))
    marked = docs.withColumn("__sets_limit", F.coalesce(F.col(trusted_col) & held_out, F.lit(False))).withColumn("__language", language)
    path = scratch_path(docs.sparkSession, "perplexity")
    score_texts(marked, model, text_col, max_broadcast_terms).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)

    def highest(score: str) -> Column:
        return F.percentile_approx(score, trusted_share, 10_000)

    trusted = scored.where(F.col("__sets_limit") & F.col("perplexity").isNotNull())
    limits = ((ROOM * highest("perplexity")).alias("limit"), highest("contrast").alias("contrast_limit"))
    overall = trusted.agg(*limits).first()
    own = trusted.groupBy("__language").agg(*limits, F.count("*").alias("__n")).where(F.col("__n") >= min_trusted_docs).drop("__n").checkpoint()
    judged = scored.join(broadcast_if_bounded(own, 64 + F.octet_length("__language"), MAX_BROADCAST_BYTES), "__language", "left")
    for name in ("limit", "contrast_limit"):
        judged = judged.withColumn(name, F.coalesce(name, F.lit(float("inf") if overall[name] is None else overall[name])))
    within = (F.col("perplexity") <= F.col("limit")) & (F.col("contrast") <= F.col("contrast_limit"))
    return judged.withColumn("kept", F.coalesce(within, F.lit(False))).drop("__language", "__sets_limit")

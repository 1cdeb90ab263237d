"""Quality rules: fixed limits first, then outliers from what is usual.

Each text gets a few statistics.  For every language and source a robust
centre and covariance say which combinations of them are usual, and documents
too far off are rejected.  The estimate is the minimum covariance determinant:
the mean and covariance of the three quarters of a group that lie closest
together, found by repeated concentration steps, so that junk can't shift
what counts as usual.

Texts are read once.  The steps run as aggregations over a narrow table of
statistics, so a group of any size is summed in parallel.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from reelrank.llm.arrow_text import WHITE_SPACE, add_columns, raw_texts
from reelrank.operators.frames import broadcast_if_bounded

SYMBOLS = b"#*$%&|<>"
LATER_BYTES = bytes(range(0x80, 0xC0))  # bytes that continue a code point
CAPITALS = string.ascii_uppercase.encode()
LETTERS = string.ascii_letters.encode()
PUNCTUATION = b"!?.,;:\"'()[]{}-_/=+~^`@\\"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Spread that each statistic has at least, so that a group of nearly equal
# documents doesn't reject all others: log of mean word length, and square
# roots of the shares of symbols, capitals and punctuation.
LEAST_SPREAD = (0.03, 0.05, 0.04, 0.03)
CENTRAL_SHARE = 0.75
STEPS = 3
# Smaller groups are judged with the rest of their language, or of the corpus.
MIN_GROUP_ROWS = 100
# Chance that an ordinary document lies beyond the limit.
FALSE_REJECTS = 1e-6
# Tables with a row for each group up to this size are sent to all tasks, so that no group meets in one task.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def chi_square_quantile(dims: int, probability: float) -> float:
    """Wilson and Hilferty's approximation."""
    part = 2 / (9 * dims)
    return dims * (1 - part + NormalDist().inv_cdf(probability) * part**0.5) ** 3


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice, its first copy included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def text_statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the vector that outliers are judged by."""

    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()  # of bytes: at ASCII white space only
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    chars = len(text.translate(None, WHITE_SPACE + LATER_BYTES))
    symbols = count(SYMBOLS)
    counts = [len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)]
    shares = [symbols / max(1, chars), count(CAPITALS) / max(1, count(LETTERS)), count(PUNCTUATION) / max(1, chars)]
    return counts, [float(np.log(max(1, chars) / max(1, len(words)))), *np.sqrt(shares).tolist()]


def squared_distance(dims: int) -> Column:
    """Squared Mahalanobis distance of ``vector`` from ``center`` under ``precision``."""
    i, j = f"k div {dims}", f"k % {dims}"
    term = f"precision[k] * (vector[{i}] - center[{i}]) * (vector[{j}] - center[{j}])"
    return F.expr(f"aggregate(sequence(0, {dims * dims - 1}), 0D, (total, k) -> total + {term})")


def _per_group(table: DataFrame, *names: str) -> DataFrame:
    """``table``, stored and marked for broadcast if it is small; ``names`` are its texts."""
    stored = table.checkpoint()
    return broadcast_if_bounded(stored, 256 + sum(F.coalesce(F.octet_length(name), F.lit(0)) for name in names), MAX_BROADCAST_BYTES)


def fit_usual(points: DataFrame, least_spread: tuple[float, ...] = LEAST_SPREAD, steps: int = STEPS) -> DataFrame:
    """Robust centre and precision of ``vector`` for each ``group``.

    Returns ``group``, ``center array<double>`` and ``precision array<double>``
    (the inverse covariance, row by row).
    """
    dims = len(least_spread)
    floor = np.diag(np.square(least_spread))
    quartiles = [F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(dims)]
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(s)) for i, s in enumerate(least_spread)]
    zero = F.lit(0.0)
    diagonal = [1 / (spread[i] * spread[i]) if i == j else zero for i in range(dims) for j in range(dims)]
    model = (
        points.groupBy("group")
        .agg(*quartiles)
        .select("group", F.array(*[F.col(f"q{i}")[1] for i in range(dims)]).alias("center"), F.array(*diagonal).alias("precision"))
    )

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            n = frame["n"].to_numpy(float)[:, None]
            center = np.stack(frame["sums"]).astype(float) / n
            second = np.empty((len(frame), dims, dims))
            second[:, upper[0], upper[1]] = np.stack(frame["products"]).astype(float) / n
            second[:, upper[1], upper[0]] = second[:, upper[0], upper[1]]
            covariance = second - center[:, :, None] * center[:, None, :]
            precision = np.linalg.inv(covariance + floor).reshape(len(frame), -1)
            yield pd.DataFrame({"group": frame["group"], "center": list(center), "precision": list(precision)})

    distance = squared_distance(dims)
    sums = [F.expr(f"sum(vector[{i}])") for i in range(dims)]
    upper = np.triu_indices(dims)
    products = [F.expr(f"sum(vector[{i}] * vector[{j}])") for i, j in zip(*upper)]
    for _ in range(steps):
        placed = points.join(_per_group(model, "group"), "group").select("group", "vector", distance.alias("distance"))
        limits = placed.groupBy("group").agg(F.percentile_approx("distance", CENTRAL_SHARE).alias("limit"))
        moments = (
            placed.join(_per_group(limits, "group"), "group")
            .where("distance <= limit")
            .groupBy("group")
            .agg(F.count("*").alias("n"), F.array(*sums).alias("sums"), F.array(*products).alias("products"))
        )
        model = moments.mapInPandas(invert, "group string, center array<double>, precision array<double>")
    model = _per_group(model, "group")
    # The central part understates the spread; the median distance gives the scale back.
    median = F.percentile_approx(distance, 0.5) / chi_square_quantile(dims, 0.5)
    scales = points.join(model, "group").groupBy("group").agg(F.greatest(median, F.lit(1.0)).alias("scale"))
    scaled = F.transform("precision", lambda p: p / F.col("scale"))
    return model.join(scales, "group").select("group", "center", scaled.alias("precision"))


def _with_groups(points: DataFrame, language_col: str, source_col: str, min_rows: int) -> DataFrame:
    """Adds ``group``: language and source, or a wider group where that one is small."""
    language, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (language_col, source_col))
    named = points.withColumn("__fine", F.to_json(F.array(language, source))).withColumn("__wide", F.to_json(F.array(language)))
    fine = named.groupBy("__fine", "__wide").agg(F.count("*").alias("n_fine"))
    wide = fine.where(F.col("n_fine") < min_rows).groupBy("__wide").agg(F.sum("n_fine").alias("n_wide"))
    group = (
        F.when(F.col("n_fine") >= min_rows, F.col("__fine"))
        .when(F.col("n_wide") >= min_rows, F.col("__wide"))
        .otherwise("[]")
    )
    groups = fine.join(wide, "__wide", "left").select("__fine", group.alias("group"))
    return named.join(_per_group(groups, "__fine", "group"), "__fine").drop("__fine", "__wide")


def judge_quality(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    source_col: str = "source",
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    min_group_rows: int = MIN_GROUP_ROWS,
    false_rejects: float = FALSE_REJECTS,
) -> DataFrame:
    """``docs`` without its text, with the counts of ``COUNTS``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` percent of them in repeated 3-word windows.
    ``kept``: not ``base_failed``, and no outlier among its language and
    source.  ``distance`` is the squared distance from what is usual there,
    null where ``base_failed``.

    A null text counts as empty and fails.  Null languages and sources form
    groups of their own; groups too small for an estimate are pooled by
    language, then over the corpus.  Columns with the names of added ones are
    replaced, and others named ``group``, ``center`` or ``precision`` left out.
    """
    at = docs.columns.index(text_col)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, vectors = zip(*[text_statistics(t) for t in raw_texts(batch.column(at))])
        return [pa.array(c, pa.int64()) for c in zip(*counts)] + [pa.array(vectors, pa.list_(pa.float64()))]

    fields = [StructField(c, LongType()) for c in COUNTS] + [StructField("vector", ArrayType(DoubleType()))]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    # Written once, without the texts: every step below reads it again.
    measured = add_columns(docs, fields, compute, (text_col, *{"group", "center", "precision"} - {language_col, source_col})).withColumn("base_failed", failed).checkpoint()
    passed = _with_groups(measured.where("not base_failed"), language_col, source_col, min_group_rows).checkpoint()
    limit = chi_square_quantile(len(LEAST_SPREAD), 1 - false_rejects)
    distance = squared_distance(len(LEAST_SPREAD))
    judged = passed.join(_per_group(fit_usual(passed.select("group", "vector")), "group"), "group").withColumn("distance", distance)
    out = judged.withColumn("kept", F.col("distance") <= limit).drop("group", "center", "precision")
    rejected = measured.where("base_failed").withColumn("distance", F.lit(None).cast("double")).withColumn("kept", F.lit(False))
    return out.unionByName(rejected).drop("vector")

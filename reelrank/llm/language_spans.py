"""Languages of texts, and of the parts of texts that mix them.

Words are scored by their letter triples under each language.  The script of
a word decides which languages are candidates at all.  A Viterbi path over
the words of a text then labels them, where each change of language costs a
penalty, so that a single borrowed word doesn't start a new span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from reelrank.llm.arrow_text import add_columns, text_blocks

# First and last code points of scripts; letters outside form one more script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
TRIPLES = 2**16  # hash values of letter triples
UNKNOWN = "und"
# A language is a candidate for a script that makes up this share of its letters.
MIN_SCRIPT_SHARE = 0.01
# Cost of changing the language between two words, in nats.
SWITCH_PENALTY = 12.0


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its script (0: no letter), and its lower-case form."""
    script = np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000) * np.uint8(len(SCRIPTS) + 1)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            part = script[first : last + 1]
            part[part > 0] = number
    lower = np.arange(0x110000, dtype=np.uint32)
    for i in np.flatnonzero(script[:0x20000]):
        form = chr(i).lower()
        if len(form) == 1:
            lower[i] = ord(form)
    return script, lower


@dataclass
class Words:
    """The letters of some texts, and where their words lie."""

    triples: np.ndarray  # one hash for each letter
    scripts: np.ndarray  # of each letter
    first: np.ndarray  # each word's first letter, as a position in ``triples``
    start: np.ndarray  # each word's start and end in its text, in code points
    end: np.ndarray
    bounds: np.ndarray  # each text's first word, and the number of all words


def split_words(texts: list[str]) -> Words:
    """Maximal runs of letters in each text."""
    script, lower = _letters()
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = script[points]
    letter = kind > 0
    code = np.where(letter, lower[points], 0).astype(np.uint64)
    mixed = code * np.uint64(0x9E3779B1) + np.roll(code, 1) * np.uint64(0x85EBCA77C2B2) + np.roll(code, -1) * np.uint64(0xC2B2AE3D27D4)
    triples = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48))[letter].astype(np.int64)
    change = np.diff(letter.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    bounds = np.searchsorted(starts, text_starts)
    shift = np.repeat(text_starts[:-1], np.diff(bounds))
    first = (np.cumsum(letter) - 1)[starts]
    return Words(triples, kind[letter], first, starts - shift, ends - shift, bounds)


@dataclass
class LanguageModel:
    """Log chances of letter triples, and the scripts, of each language."""

    languages: list[str]
    triples: np.ndarray  # (TRIPLES, languages)
    scripts: np.ndarray  # (scripts, languages), true where a language uses a script

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.add.reduceat(self.triples[words.triples], words.first, axis=0)
        allowed = self.scripts[words.scripts[words.first]]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, -1e9)


def learn_languages(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Counts letter triples over all texts with a language.

    What reaches the driver is bounded by the number of languages, not by the
    texts.  Rows with a null text or language teach nothing.
    """
    n_scripts = len(SCRIPTS) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, languages = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for language in set(languages):
                own = [texts[i] for i in np.flatnonzero(languages == language)]
                total = totals.setdefault(language, np.zeros(TRIPLES + n_scripts, np.int64))
                for start, end in text_blocks(own):
                    words = split_words(own[start:end])
                    total[:TRIPLES] += np.bincount(words.triples, minlength=TRIPLES)
                    total[TRIPLES:] += np.bincount(words.scripts, minlength=n_scripts)
        for language, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at), pa.array(total[at])], names=["language", "at", "n"])

    usable = docs.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull())
    counted = usable.select(text_col, F.col(language_col).cast("string")).mapInArrow(count, "language string, at long, n long")
    table = counted.groupBy("language", "at").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table["language"].to_pylist()))
    counts = np.zeros((TRIPLES + n_scripts, len(languages)))
    columns = np.searchsorted(languages, table["language"].to_pylist()) if languages else []
    counts[table["at"].to_numpy(), columns] = table["n"].to_numpy()
    triples, scripts = counts[:TRIPLES], counts[TRIPLES:]
    chances = (triples + 0.5) / (triples.sum(axis=0) + 0.5 * TRIPLES)
    return LanguageModel(languages, np.log(chances).astype(np.float32), scripts >= MIN_SCRIPT_SHARE * scripts.sum(axis=0).clip(1))


def viterbi(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, where a change between words costs ``penalty``."""
    total = scores.sum(axis=0)
    main = int(total.argmax())
    others = np.delete(scores, main, axis=1)
    if not others.shape[1]:
        return np.zeros(len(scores), np.int64)
    # A span in other languages pays at most the largest gain of any run of words.
    gain = np.concatenate([[0.0], np.cumsum(others.max(axis=1).astype(float) - scores[:, main])])
    if (gain - np.minimum.accumulate(gain)).max() <= penalty:
        return np.full(len(scores), main)
    best, back = scores[0].astype(float), np.empty(scores.shape, np.int32)
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(best.argmax())
        switch = best[top] - penalty
        back[i] = np.where(best >= switch, stay, top)
        best = np.maximum(best, switch) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = best.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def label_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """``docs`` without its text, with ``lang_pred``, ``score`` and ``spans``.

    ``spans`` has the language, start and end (exclusive, in code points) of
    each run of words in one language.  ``lang_pred`` is the language of most
    letters, and ``score`` its share of them.  Texts that are null or have no
    letter get ``und``, a score of 0 and no spans, as does every text if the
    model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        texts = [t or "" for t in batch.column(at).to_pylist()]
        predicted, shares, spans = [], [], []
        for low, high in text_blocks(texts):
            words = split_words(texts[low:high])
            scores = model.word_scores(words) if len(words.first) and model.languages else None
            letters = words.end - words.start
            for a, b in zip(words.bounds, words.bounds[1:]):
                if a == b or scores is None:
                    predicted.append(UNKNOWN)
                    shares.append(0.0)
                    spans.append([])
                    continue
                path = viterbi(scores[a:b], penalty)
                weight = np.bincount(path, weights=letters[a:b])
                predicted.append(model.languages[int(weight.argmax())])
                shares.append(float(weight.max() / weight.sum()))
                runs = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [b - a]])
                spans.append(
                    [
                        {"lang": model.languages[path[i]], "start": int(words.start[a + i]), "end": int(words.end[a + j - 1])}
                        for i, j in zip(runs, runs[1:])
                    ]
                )
        span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return [pa.array(predicted, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, pa.list_(span))]

    span = StructType([StructField("lang", StringType()), StructField("start", LongType()), StructField("end", LongType())])
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("spans", ArrayType(span))]
    return add_columns(docs, fields, compute, (text_col,))

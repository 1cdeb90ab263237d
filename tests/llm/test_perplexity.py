"""Word perplexity against a plain version of the same formulas."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm.perplexity import WORDS_IN_ALL, judge_by_perplexity, learn_words, score_texts


def words(text):
    return re.findall(r"[一-龥]|[a-z]+|[^\w\s]+", (text or "").lower())


def discounts(counts):
    """What is taken off each count."""
    n = [max(1, sum(c == i for c in counts)) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    off = [0, *(min(i, max(0.1, i - (i + 1) * y * n[i] / n[i - 1])) for i in (1, 2, 3))]
    return lambda c: off[min(c, 3)]


class PlainModel:
    def __init__(self, texts):
        self.pairs = Counter()
        for text in texts:
            found = ["<", *words(text), ">"]
            self.pairs.update(set(zip(found, found[1:])))
        self.after = Counter(second for _, second in self.pairs)
        self.off, self.off_word = discounts(self.pairs.values()), discounts(self.after.values())

    def alone(self, word):
        total = sum(self.after.values())
        rest = sum(map(self.off_word, self.after.values())) / total
        n = self.after[word]
        return (n - self.off_word(n)) / total + rest / WORDS_IN_ALL

    def chance(self, first, second):
        own = [n for (a, _), n in self.pairs.items() if a == first]
        if not own:
            return self.alone(second)
        n = self.pairs[first, second]
        return (n - self.off(n) + sum(map(self.off, own)) * self.alone(second)) / sum(own)

    def perplexity(self, text):
        found = ["<", *words(text), ">"]
        return math.exp(-sum(math.log(self.chance(*p)) for p in zip(found, found[1:])) / (len(found) - 1))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    vocabulary = ["the", "cat", "saw", "a", "dog", "and", "ran", ",", "home", "我", "们", "Tree"]
    return [" ".join(vocabulary[i] for i in rng.geometric(0.2, 12) % 12) for _ in range(60)]


@pytest.mark.parametrize("max_broadcast_terms", [10**6, 0])
def test_scores_follow_the_formulas(spark, texts, max_broadcast_terms):
    good, bad = PlainModel(texts[:30]), PlainModel(texts[30:] + ["bah dog bah", "a bah", "the bah cat"])
    labelled = [(t, i < 30) for i, t in enumerate(texts)] + [("bah dog bah", False), ("a bah", False), ("the bah cat", False)]
    model = learn_words(spark.createDataFrame(labelled, "text string, trusted boolean"))
    asked = [*texts[::7], texts[0], "bah", "never seen", "我们 dog", " \n", "", None, "cat " * 200_000]
    docs = spark.createDataFrame(list(enumerate(asked)), "id int, text string")
    got = {r.id: r for r in score_texts(docs, model, max_broadcast_terms=max_broadcast_terms).collect()}
    assert len(got) == len(asked)
    for i, text in enumerate(asked):
        if not words(text):
            assert got[i].perplexity is None and got[i].contrast is None
            continue
        known = [w for w in words(text) if good.after[w] > 1 or bad.after[w] > 1]
        highest = max([0, *(math.log(bad.alone(w) / good.alone(w)) for w in known)])
        assert got[i].contrast == pytest.approx(highest, abs=1e-4)
        if len(text) < 1000:
            assert got[i].perplexity == pytest.approx(good.perplexity(text), rel=1e-4)


def test_telltale_words_are_found(spark, texts):
    # Made up for this test: "bah" stands for an insult.
    insults = [t.replace("saw", "bah").replace("cat", "bah") for t in texts]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(100 + i, t, False) for i, t in enumerate(insults[:30])]
    rows += [(200 + i, t, None) for i, t in enumerate(insults[30:])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, good boolean")
    docs = docs.withColumn("lang", F.lit(None)).withColumn("perplexity", F.lit("x")).withColumn("word", F.lit("y")).withColumn("kept", F.lit(1))
    got = {r.doc_id: r for r in judge_by_perplexity(docs, "good").collect()}
    assert len(got) == len(rows) and all(r.word == "y" for r in got.values())
    assert sum(got[i].kept for i in range(60)) >= 55
    assert not any(got[200 + i].kept for i, t in enumerate(insults[30:]) if "bah" in t)


def test_no_rows_and_no_labels(spark):
    empty = spark.createDataFrame([], "doc_id int, text string, lang string, good boolean")
    assert judge_by_perplexity(empty, "good").count() == 0
    unlabelled = spark.createDataFrame([(1, "some words", "en", None), (1, "", None, None)], empty.schema)
    assert sorted(r.kept for r in judge_by_perplexity(unlabelled, "good").collect()) == [False, True]

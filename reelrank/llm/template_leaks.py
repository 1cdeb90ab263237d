"""Benchmark items that leaked into documents, also with changed numbers and names.

Numbers, names and units become typed placeholders, so that a question asked
again with other values has the same template.  Short windows of the
templates' words are hashed and joined.  A document's text beside a shared
window is then held against the whole item, past words added or left out: most
of the template must agree, and each value of the item must have become one and
the same value throughout.

In scripts written without spaces each character counts as a word.  They have no
capitals, so names there are ordinary words, and a changed name uses up part of
what may differ.

Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.frames import broadcast_if_bounded

NUMBER, NAME, UNIT = "#", "@", "%"
UNITS = """mm cm m km ft mi mg g kg lb oz ml l s min h hr hrs ms minute minutes hour hours day days week weeks
    meter meters metre metres mile miles gram grams pound pounds liter liters litre litres dollar dollars euro euros
    cent cents percent inch inches foot feet yard yards second seconds month months year years ton tons tonne tonnes
    gallon gallons degree degrees""".split()
# Scripts written without spaces between words.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
WINDOW = 5
# Words of a window that aren't placeholders; fewer tell nothing.
MIN_LITERALS = 3
MIN_SHARE = 0.8
# The item's words may lie this far off their places beside a shared window, or a tenth of the item if that is more.
MAX_DRIFT = 5
# Names next to a matched name that may belong to it, on either side.
NAME_REACH = 2
# Benchmark windows sent to all tasks at once; more are handled in several passes.
MAX_WINDOWS = 500_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _words(text: Column) -> Column:
    """Words and numbers separated by single blanks; points and commas stay inside numbers.

    A character of an unspaced script is a word, with the marks that follow it.
    """
    # The range comes first, since it rules out most characters without a look at their script.
    character = rf"([\x{{0E00}}-\x{{3FFFF}}&&[{UNSPACED}]&&[\p{{L}}]]\p{{M}}*+)"
    gap = r"(?:[^\p{L}\p{M}\p{N}.,]|[.,](?!\p{Nd})|(?<!\p{Nd})[.,])+"
    return F.trim(F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), character, " $1 "), gap, " "))


def _template(words: Column) -> Column:
    """``words`` with placeholders, in lower case; the number of words stays the same."""
    numbers = F.regexp_replace(words, r"(?<![^ ])\p{Nd}[^ ]*", NUMBER)
    names = F.lower(F.regexp_replace(numbers, r"(?<![^ ])\p{Lu}\p{Ll}+(?![^ ])", NAME))
    # Grouped by first letter, so that most words are told apart from all units at once.
    units = [f"{first}(?:{'|'.join(unit[1:] for unit in own)})" for first, own in groupby(sorted(UNITS), lambda unit: unit[0])]
    return F.regexp_replace(names, rf"(?<![^ ])(?:{'|'.join(units)})(?![^ ])", UNIT)


def _with_words(table: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """``name``_id with the words and the template of its text, as arrays."""
    words = table.select(F.col(id_col).alias(f"{name}_id"), _words(F.col(text_col)).alias("words"))
    return words.select(
        f"{name}_id", F.split("words", " ").alias(f"{name}_words"), F.split(_template(F.col("words")), " ").alias(f"{name}_template")
    )


def _width_of_item() -> Column:
    """Bytes that an item's words and template take: each word is padded to 8 bytes and has a place of 8 bytes."""
    arrays = ("item_words", "item_template")
    return 128 + sum(F.octet_length(F.array_join(name, " ")) + 16 * F.size(name) for name in arrays)


def _window(template: str, at: str) -> Column:
    """A hash of the ``WINDOW`` words from ``at`` on."""
    return F.xxhash64(*[F.get(template, F.col(at) + i) for i in range(WINDOW)])


def _item_windows(items: DataFrame) -> DataFrame:
    starts = F.sequence(F.lit(0), F.size("item_template") - WINDOW)
    windows = items.where(F.size("item_template") >= WINDOW).select("item_id", F.size("item_template").alias("n_words"), "item_template", F.explode(starts).alias("item_at"))
    window = F.slice("item_template", F.col("item_at") + 1, WINDOW)
    literals = F.size(F.filter(window, lambda w: ~w.isin(NUMBER, NAME, UNIT)))
    return windows.where(literals >= MIN_LITERALS).select("item_id", "item_at", "n_words", _window("item_template", "item_at").alias("window"))


def _once(value: Column, name: str) -> Column:
    """``value`` as a generated column, so that no later condition computes it again."""
    return F.explode_outer(F.array(value)).alias(name)


def _turns(drift: Column) -> Column:
    """How far the item's words lie off their places: each place in the item from which on another drift holds.

    The best way through the item has the most agreeing words, less one for each change of drift.
    """

    def with_best(ways: Column) -> Column:
        return F.get(F.transform(F.array(ways), lambda w: F.struct(w.alias("ways"), F.array_max(w).alias("best"))), F.lit(0))

    def step(state: Column, i: Column) -> Column:
        def go_on(way: Column, k: Column) -> Column:
            off = k - drift
            same = F.get("doc_template", i + F.col("offset") + off) == F.get("item_template", i)
            gain = F.when(same, 1).otherwise(0)
            best, turn = state["best"], F.array(F.struct(i.alias("at"), off.alias("off")))
            return F.when(
                way["score"] >= best["score"] - 1, F.struct((way["score"] + gain).alias("score"), way["turns"].alias("turns"))
            ).otherwise(F.struct((best["score"] - 1 + gain).alias("score"), F.concat(best["turns"], turn).alias("turns")))

        return with_best(F.transform(state["ways"], go_on))

    start = F.transform(
        F.sequence(-drift, drift), lambda off: F.struct(F.lit(0).alias("score"), F.array(F.struct(F.lit(0).alias("at"), off.alias("off"))).alias("turns"))
    )
    return F.aggregate(F.sequence(F.lit(0), F.col("n_words") - 1), with_best(start), step, lambda state: state["best"]["turns"])


def _matches() -> Column:
    """The item's words that agree: ``at`` in the document's part, ``slot``, ``item``, and ``doc``, the values it may have there."""

    def match(slot: Column, i: Column) -> Column:
        at = i + F.col("offset") + F.element_at(F.filter("turns", lambda t: t["at"] <= i), -1)["off"]
        return F.struct(at.alias("at"), slot.alias("slot"), F.get("item_words", i).alias("item"))

    def values(m: Column) -> Column:
        def belongs(at: Column) -> Column:
            between = F.sequence(F.least(at, m["at"]), F.greatest(at, m["at"]))
            return F.forall(between, lambda j: F.coalesce(F.get("doc_template", j) == NAME, F.lit(False)))

        near = F.filter(F.sequence(m["at"] - NAME_REACH, m["at"] + NAME_REACH), belongs)
        # Where words were added, a name may have become one of several words.
        several = (F.size("turns") > 1) & (m["slot"] == NAME)
        return F.when(several, F.transform(near, lambda j: F.get("doc_words", j))).otherwise(F.array(F.get("doc_words", m["at"])))

    agreeing = F.filter(F.transform("item_template", match), lambda m: F.get("doc_template", m["at"]) == m["slot"])
    return F.transform(agreeing, lambda m: F.struct(m["at"].alias("at"), m["slot"].alias("slot"), m["item"].alias("item"), values(m).alias("doc")))


def _values() -> Column:
    """Each value of the item, with what it has become at all its places."""
    slots = F.filter("same", lambda m: m["slot"].isin(NUMBER, NAME, UNIT))

    def become(item: Column) -> Column:
        own = F.transform(F.filter(slots, lambda m: m["item"] == item), lambda m: m["doc"])
        return F.struct(item.alias("item"), F.aggregate(own, F.get(own, F.lit(0)), F.array_intersect).alias("doc"))

    return F.transform(F.array_distinct(F.transform(slots, lambda m: m["item"])), become)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_share: float = MIN_SHARE,
    max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``share`` (of the item's template found
    in order), ``n_changed`` (distinct values replaced by others) and
    ``first_word`` (where the item begins, counted in words from 0; below 0 if
    its beginning is missing).

    Null and empty texts match nothing, and neither do items of fewer than
    ``WINDOW`` words or without ``MIN_LITERALS`` ordinary words in any window.
    """
    items = _with_words(benchmark, item_id_col, item_text_col, "item").checkpoint()
    windows = _item_windows(items)
    n_passes = max(1, math.ceil(windows.count() / max_windows))
    worded = _with_words(docs, id_col, text_col, "doc").select("*", F.posexplode_outer("doc_template").alias("at", "word"))
    placed = worded.where(F.col("at") <= F.size("doc_template") - WINDOW).withColumn("window", _window("doc_template", "at"))

    drift = F.greatest(F.lit(MAX_DRIFT), F.ceil(F.col("n_words") / 10).cast("int"))

    def meet(part: int) -> DataFrame:
        own = windows.where(F.pmod("window", F.lit(n_passes)) == part)
        shift = F.col("at") - F.col("item_at")
        begin = F.greatest(shift - drift, F.lit(0))
        return placed.join(F.broadcast(own), "window").select(
            "doc_id",
            "item_id",
            shift.alias("shift"),
            (shift - begin).alias("offset"),
            F.slice("doc_words", begin + 1, F.col("n_words") + 2 * drift).alias("doc_words"),
            F.slice("doc_template", begin + 1, F.col("n_words") + 2 * drift).alias("doc_template"),
        )

    met = reduce(DataFrame.union, [meet(part) for part in range(n_passes)])
    parts = [F.first(c).alias(c) for c in ("offset", "doc_words", "doc_template")]
    beside = met.groupBy("doc_id", "item_id", "shift").agg(*parts)
    present = F.size(F.filter("item_template", lambda word: F.array_contains("doc_template", word)))
    return (
        beside.join(broadcast_if_bounded(items, _width_of_item(), MAX_BROADCAST_BYTES), "item_id")
        .withColumn("n_words", F.size("item_template"))
        .where(present >= min_share * F.col("n_words"))
        .select("*", _once(_turns(drift), "turns"))
        .select("*", _once(_matches(), "same"))
        .withColumn("share", F.size(F.array_distinct(F.col("same.at"))) / F.col("n_words"))
        .where(F.col("share") >= min_share)
        .select("*", _once(_values(), "values"))
        .where(F.forall("values", lambda v: F.size(v["doc"]) > 0))
        .withColumn("n_changed", F.size(F.filter("values", lambda v: ~F.array_contains(v["doc"], v["item"]))))
        .withColumn("first_word", F.col("shift") + F.get("turns", F.lit(0))["off"])
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("share", -F.col("n_changed"), -F.col("first_word"))).alias("best"))
        .select("doc_id", "item_id", "best.share", (-F.col("best.col2")).alias("n_changed"), (-F.col("best.col3")).alias("first_word"))
    )

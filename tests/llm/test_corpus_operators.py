"""Text operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.archives import read_archives, write_archives
from reelrank.llm.credentials import scan_secrets
from reelrank.llm.jobs import score_quality
from reelrank.llm.language_spans import label_languages, learn_languages
from reelrank.llm.line_dedup import drop_repeated_lines
from reelrank.llm.packing import pack_documents
from reelrank.llm.perplexity import judge_by_perplexity
from reelrank.llm.quality_outliers import judge_quality
from reelrank.llm.similar_texts import group_keys, link_similar, shingle_set
from reelrank.llm.template_leaks import find_leaks
from reelrank.llm.uniform_shards import hypergeometric, shuffle_into_shards

SCHEMA = "doc_id long, text string, lang string, source string"
ODD = [None, "", " \n\t ", "one", "ends in a break\n", "😀 ünï 漢字".encode("utf-16", "surrogatepass").decode("utf-16")]


def words(rng: np.random.Generator, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{i}" for i in rng.integers(0, vocabulary, n)]


def table(spark, texts, lang="en", source="a"):
    rows = [(i, t, lang if i % 7 else None, source if i % 5 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("max_broadcast_lines", [1000, 0])
@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go(spark, keep_first, max_broadcast_lines):
    texts = ODD + [f"own {i}\n Shared LINE \nshared line\n\nend {i % 9}" for i in range(12)] + ["x" * 200_000]
    out = drop_repeated_lines(
        table(spark, texts), min_docs=3, keep_first=keep_first, max_broadcast_lines=max_broadcast_lines
    )
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()}
    counts: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        for key in {line.strip(" \t").lower() for line in (text or "").split("\n")}:
            counts.setdefault(key, []).append(i)
    for i, text in enumerate(texts):
        kept, taken = [], set()
        for line in (text or "").split("\n"):
            key = line.strip(" \t").lower()
            shared = key and len(counts[key]) >= 3
            if not shared or (keep_first and min(counts[key]) == i and key not in taken):
                kept.append(line)
            taken.add(key)
        n = (text or "").count("\n") + 1
        assert got[i] == (text if text is None else "\n".join(kept), n, n - len(kept))


def test_archives_round_trip(spark, tmp_path):
    payloads = [None, "", "same\r\n\r\nWARC/1.1\r\n", "other ü", "same\r\n\r\nWARC/1.1\r\n", "", "z" * 100_000]
    pages = spark.createDataFrame([(i, f"http://a/{i}\nx" if i else None, p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "warc"))
    got = {int(r.id): r for r in read_archives(spark, str(tmp_path / "warc")).collect()}
    assert len(got) == len(payloads)
    for i, payload in enumerate(payloads):
        first = next(j for j, p in enumerate(payloads) if (p or "") == (payload or ""))
        assert got[i].record_type == ("response" if first == i else "revisit")
        assert got[i].refers_to == (None if first == i else str(first))
        assert bytes(got[first].payload) == (payload or "").encode()
        assert got[i].payload_bytes == len((payload or "").encode())


def test_mixed_languages_are_told_apart(spark):
    english, french = "the cat sat on the mat with that thing", "le chat est sur le tapis avec cette chose"
    rows = [(i, t, lang, "a") for i, (t, lang) in enumerate([(english, "en"), (french, "fr")] * 20)]
    model = learn_languages(spark.createDataFrame(rows, SCHEMA))
    texts = [*ODD, "123 456", f"{english} {english}. {french} {french} {french}"]
    got = {r.doc_id: r for r in label_languages(table(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 6)] == ["und"] * 4
    assert got[7].lang_pred == "fr" and [s.lang for s in got[7].spans] == ["en", "fr"]
    nothing = learn_languages(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in label_languages(table(spark, texts), nothing).collect()} == {"und"}


def test_leaks_with_other_values_are_found(spark):
    item = "Anna buys 12 apples for 3 dollars each and gives 12 of them to her old neighbour Peter"
    again = item.replace("Anna", "Maria").replace("12", "40").replace("Peter", "Otto")
    uneven = item.replace("12 apples", "40 apples")
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [*ODD, f"before it. {item} After it.", f"so {again}", uneven, "a plain text about apples and her old neighbour"]
    for max_windows in (500_000, 4):
        found = {(r.doc_id, r.item_id): r.n_changed for r in find_leaks(table(spark, texts), benchmark, max_windows=max_windows).collect()}
        assert found == {(6, 1): 0, (7, 1): 3}


def test_leaks_with_words_added_or_left_out_are_found(spark):
    item = "Anna buys 12 apples for 3 dollars each and gives 12 of them to her old neighbour Peter before Anna walks home again"
    edits = [("each and", "each and then"), ("each and", "and"), ("Anna", "Maria Lopez"), ("of them to", "of all them right to"), ("Peter", "the man")]
    texts = ["so it was. " + item.replace(*edit) + " After it" for edit in edits]
    texts.append(texts[0].replace("12 apples", "40 apples"))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.n_changed for r in find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {0: 0, 1: 0, 2: 1, 3: 0, 4: 0}


@pytest.mark.parametrize("item", ["rivers carry sand downhill slowly", "old rivers carry sand downhill slowly"])
def test_short_leaks_are_found_wherever_they_begin(spark, item):
    texts = [" ".join(["so"] * before + [item]) for before in range(6)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.first_word for r in find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {before: before for before in range(6)}


@pytest.mark.parametrize(
    ("item", "changed", "uneven"),
    [
        ("小明买了12个苹果,每个3元,然后把12个苹果都送给了他的老邻居。", [("12", "40"), ("3元", "5元")], ("12个苹果,", "40个苹果,")),
        ("太郎はりんごを12個買って、その12個を全部となりの人にあげました。", [("12", "４０")], ("12個買", "40個買")),
        ("เขาซื้อแอปเปิล 12 ลูก แล้วให้เพื่อนบ้านทั้ง 12 ลูก", [("12", "40")], ("12 ลูก แล้ว", "40 ลูก แล้ว")),
    ],
)
def test_leaks_in_scripts_without_spaces_are_found(spark, item, changed, uneven):
    again = item
    for values in changed:
        again = again.replace(*values)
    texts = [f"前文{item}后文", f"前文。{again}", item.replace(*uneven), item[:8], "今天天气很好，我们一起去公园散步吧。" * 3]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.n_changed for r in find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {0: 0, 1: len(changed)}


def test_outliers_are_rejected_and_usual_texts_stay(spark):
    rng = np.random.default_rng(1)
    good = [" ".join(words(rng, 200)) + "." for _ in range(300)]
    junk = [" ".join(w + "$$$" for w in words(rng, 200)) for _ in range(20)]
    out = {r.doc_id: r for r in judge_quality(table(spark, good + junk + ODD + ["again and " * 100])).collect()}
    assert len(out) == 321 + len(ODD)
    assert all(out[i].kept for i in range(300)) and not any(out[i].kept for i in range(300, len(out)))
    assert out[320].base_failed and out[320].n_words == 0
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_have_exact_sizes_and_even_odds(spark):
    rows = spark.createDataFrame([(i % 50, "x", i) for i in range(1003)], "doc_id long, slot string, n int").repartition(5)
    got = shuffle_into_shards(rows, 4).collect()
    assert sorted(r.n for r in got) == list(range(1003))
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (250, 251)
    assert shuffle_into_shards(rows.limit(0), 4).count() == 0
    rng = np.random.default_rng(0)
    draws = [hypergeometric(rng, 30, 100, 20) for _ in range(20_000)]
    assert abs(np.mean(draws) - 6) < 0.05 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.1


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_match_brute_force(spark, width, percent):
    rng = np.random.default_rng(width)
    texts = list(ODD)
    for size in [4, 9, 12, 20, 40, 80, 200, 600, 2500]:
        for _ in range(4):
            base = words(rng, size)
            texts.append(" ".join(base))
            for edits in range(8):
                copy = list(base)
                for at in rng.integers(0, size, 1 + edits * size // 150):
                    copy[at] = "new%d" % rng.integers(0, 10**6)
                texts.append(" ".join(copy) + (" end" if edits % 2 else ""))
    texts += texts[5:40]
    sets = [set(shingle_set((t or "").encode(), width).tolist()) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            if sets[a] != sets[b]:
                keys = [set(group_keys(np.array(sorted(sets[i]), np.uint64), percent, 3 if width < 5 else 1).tolist()) for i in (a, b)]
                assert keys[0] & keys[1]
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.id: (r.n_shingles, r.component_id) for r in link_similar(table(spark, texts), width=width, percent=percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert link_similar(spark.createDataFrame([], SCHEMA)).count() == 0


def test_unlike_text_has_high_perplexity(spark):
    rng = np.random.default_rng(2)
    syllables = ["ba", "ton", "li", "re", "mos"]

    def prose():
        return " ".join("".join(rng.choice(syllables, 3)) for _ in range(80))

    texts = [prose() for _ in range(200)] + ["#$ %& " * 60, None, ""]
    docs = table(spark, texts).withColumn("good", F.when(F.col("doc_id") < 100, True))
    got = {r.doc_id: r for r in judge_by_perplexity(docs, "good").collect()}
    assert all(got[i].kept for i in range(200)) and not any(got[i].kept for i in (200, 201, 202))
    assert got[200].perplexity > 3 * got[0].perplexity and got[201].perplexity is None


def test_toxic_texts_are_not_trusted(spark, tmp_path):
    # Made up for this test: the second half stands for toxic texts.
    rng = np.random.default_rng(4)
    texts = [" ".join("".join(rng.choice(syllables, 3)) for _ in range(80)) for syllables in [["ba", "ton", "li"]] * 60 + [["xyz", "quk", "wvj"]] * 60]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") >= 60).cast("int").alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert {r.doc_id for r in score_quality(spark, str(tmp_path)).where("kept").collect()} == set(range(60))


def test_copied_credentials_are_told_from_owned_ones(spark):
    # Made up for this test; none of these opens anything.
    example, owned, opaque = "password=examplepass1", "token: 'zzzzyyyy9999'", "Qm7xT2kLp9VbN4wRz8HsY3cJd6Fg"
    rows = [(i, f"see {example} é", None, f"owner{i}") for i in range(5)]
    rows += [(5, f"é {owned} and {opaque}", None, "me"), (6, None, None, None), (7, "secret: short", None, "me")]
    got = {(r.id, r.kind): (r.start, r.end, r.verdict) for r in scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0, "assign"] == (4, 25, "copied") and got[5, "assign"] == (2, 2 + len(owned) - 1, "owner_specific")
    assert (5, "opaque") in got and len(got) == 7


def test_packing_holds_every_token_once(spark):
    rng = np.random.default_rng(3)
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD, *(" ".join(words(rng, int(n))) for n in rng.integers(1, 900, 60)), "it's <|endoftext|>  two\n\n blanks"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = pack_documents(table(spark, texts), "$TOKENIZER_DIR/byte_bpe_50k.tiktoken", capacity=256).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces["id"] == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert set(own["doc_tokens"]) == {len(ids)}
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 256

"""Quality rules, near-duplicates, repeated passages and toxicity against plain versions, on texts made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from raidlens.llm import quality, repeats, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, measures string"


def prose(seed, n):
    make = np.random.default_rng(seed)
    return " ".join("".join(make.choice(list("aeioubcdlmnrst"), make.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = prose(1, 60)
    texts = [
        None, "", " \t\n", "one", "one", "two words", prose(2, 80), prose(2, 80), prose(3, 40) + passage, "é" + passage + prose(4, 40),
        passage[:199], "ab " * 150, prose(5, 3000), prose(5, 2990) + " end", "line\nline\nother\n\nline", "a b c a b c a b c d", "## ** " * 60,
    ]
    return spark.createDataFrame([(i, t, "en", None, "clash") for i, t in enumerate(texts)], SCHEMA)


def test_quality_counts(docs):
    for r in quality.judge(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (r["text"] or "").split("\n") if x.strip(quality.BLANKS)]
        m = r["measures"]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert m["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_covering_masks_miss_no_pair():
    masks = simhash.covering_masks()
    make = np.random.default_rng(0)
    for _ in range(2000):
        change = sum(1 << int(b) for b in make.choice(64, 3, replace=False))
        assert any(not change & m for m in masks)


def test_near_duplicates_equal_all_pairs(docs):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in rows.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r["component_id"] for i, r in rows.items()} == group
    assert prints[0] == prints[1] == 0 and group[7] == 6


def test_dense_buckets_lose_no_group(monkeypatch):
    make = np.random.default_rng(3)
    values = np.unique(np.array([sum(1 << int(b) for b in make.choice(40, 2)) for _ in range(300)], np.uint64))

    def groups():
        root = {int(v): int(v) for v in values}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in simhash.linked(values):
            root[max(find(a), find(b))] = min(find(a), find(b))
        return {v: find(v) for v in root}

    whole = groups()
    monkeypatch.setattr(simhash, "DENSE_BUCKET", 8)
    assert groups() == whole


def test_repeated_passages_equal_brute_force(docs):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    counts = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in repeats.without_repeats(docs).collect():
        text = texts[r["doc"]["doc_id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(r["kept"]) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert sum(x["end"] - x["start"] for x in r["removed"]) == gone.sum()


def test_long_texts_are_cut_into_slices_without_loss(spark, monkeypatch):
    text = prose(8, 400)
    docs = spark.createDataFrame([(1, text), (2, "x" + text[700:1500])], "doc_id long, text string")
    parts = [text.encode(), text[700:1500].encode()]
    whole = repeats.anchored(parts, 200, 80)
    assert whole[4].sum() == sum(len(p) - 199 for p in parts)  # every string has one anchor
    kept = {r["doc"]["doc_id"]: bytes(r["kept"]).decode() for r in repeats.without_repeats(docs).collect()}
    assert kept == {1: text[:700] + text[1500:], 2: "x"}


def test_toxicity_on_held_out_texts(spark):
    insults = ["grobul", "grobax", "zilter"]  # made-up words that only the toxic texts hold
    rows = [(i, prose(i, 60) + (" " + insults[i % 3] + prose(i, 1)[:2] if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.scored(docs, labels, F.col("doc_id") < 200).collect()}
    assert len(found) == 402 and found[-1]["score"] == found[-2]["score"] < 0.5
    right = [found[i]["predicted"] == int(i % 4 == 0) for i in range(200, 400)]
    assert np.mean(right) > 0.95


def test_words_found_in_toxic_texts_by_chance_mark_nothing(spark):
    make = np.random.default_rng(6)
    words = np.array([w for w in dict.fromkeys(prose(7, 9000).split()) if len(w) > 5])

    def text(n, end=""):
        return " ".join(make.choice(words, n)) + end

    # Made-up texts: half are toxic, and only "grobul" tells which.
    rows = [(i, text(60, " grobul" if i % 2 else ""), i % 2) for i in range(300)] + [(i, text(900), 0) for i in range(300, 340)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.scored(df, df, F.col("doc_id") < 300).where("doc_id >= 300")
    assert found.agg(F.sum("predicted")).first()[0] == 0


def test_entries_are_counted_over_all_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "ENTRIES_PER_TASK", 50)
    rows = [(prose(i % 9, 12), int(i % 4 == 0)) for i in range(200)]
    want = {0: Counter(), 1: Counter()}
    for text, toxic in rows:
        want[toxic].update([*toxicity.entries_of(text), (-1, "")])
    got = toxicity.entry_counts(spark.createDataFrame(rows, "text string, toxic int")).collect()
    assert {(r["kind"], r["entry"]): (r["hits"], r["misses"]) for r in got} == {k: (want[1][k], want[0][k]) for k in want[0] | want[1]}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality.judge(none).count() == simhash.near_duplicates(none).count() == repeats.without_repeats(none).count() == 0

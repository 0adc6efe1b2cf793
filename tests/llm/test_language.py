"""Language identification on held-out texts of made-up languages."""

import numpy as np
from pyspark.sql import functions as F

from raidlens.llm import language

SYLLABLES = {"aa": "ka lo mi tu ra".split(), "bb": "sch ung ein tz ö".split(), "cc": "zhi xian é wo qu".split()}


def prose(lang, seed, n):
    make = np.random.default_rng(seed)
    return " ".join("".join(make.choice(SYLLABLES[lang], make.integers(1, 4))) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    langs = list(SYLLABLES)
    rows = [(i, prose(langs[i % 3], i, [1, 4, 30, 900][i % 4]), langs[i % 3], "clash") for i in range(480)]
    odd = [(None, prose("aa", 7, 40), None, ""), (-1, None, "aa", ""), (-2, "", "bb", ""), (-3, "12 34 !", "cc", ""), (-4, prose("bb", 8, 40), None, "")]
    docs = spark.createDataFrame(rows + odd * 2, "doc_id long, text string, lang string, found string")
    found = language.identified(docs, F.col("doc_id") < 240).collect()
    assert len(found) == len(rows) + 2 * len(odd) and all(0 <= r["score"] <= 1 for r in found)
    right = [r["language"] == r["doc"]["lang"] for r in found if (r["doc"]["doc_id"] or 0) >= 240]
    assert np.mean(right) > 0.95
    named = {r["doc"]["doc_id"]: r["language"] for r in found}
    assert (named[None], named[-1], named[-2], named[-3], named[-4]) == ("aa", "und", "und", "und", "bb")


def test_windows_cover_every_run_of_bytes():
    text = bytes(np.random.default_rng(2).integers(65, 90, 5000, np.uint8))
    runs = {bytes(w[i : i + 4]) for w in language.windows(text) for i in range(language.WINDOW - 3)}
    assert {text[i : i + 4] for i in range(len(text) - 3)} <= runs


def test_pairs_of_bytes_respond_like_single_bytes():
    network = language.Network(2)
    x = np.random.default_rng(5).integers(0, 256, (3, language.WINDOW), np.uint8)
    want = sum(network.taps[k][x[:, k : language.WINDOW - 3 + k]] for k in range(4)).max(axis=1)
    assert np.allclose(network.pooled(x), want, atol=1e-5)


def test_nothing_to_learn_from_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, lang string")
    assert [(r["language"], r["score"]) for r in language.identified(docs, F.lit(True)).collect()] == [("und", 0.0)]
    assert language.identified(docs.limit(0), F.lit(True)).collect() == []

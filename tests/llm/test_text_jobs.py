"""Packing, mixing, scoring, extraction, search and revisits, on small tables made up for the tests."""

import math
import zlib
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from raidlens.llm import attention, html_text, lm, mixing, nearest, packing, revisits, tokens

LONG = "A long paragraph, made up for the test, that says what the page is about. " * 3 + "End."
TEXTS = [None, "", "one two, three", "one two, three", "Éa b\tc\n\nd!!!", "<|endoftext|> x", "word " * 5000, "don't 1234 stop", "ß İ ﬁ"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", "clash") for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, domain string")


def test_ids_equal_the_tokenizers_own():
    path = tokens.vocabulary_path()
    whole = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, tokens.WordEncoder(path, remember=3)(TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packing_is_a_round_trip(docs):
    rows = packing.packed(docs, shard_pieces=10).collect()
    encode = tokens.WordEncoder(tokens.vocabulary_path())
    ids = {r["doc_id"]: encode([r["text"]])[0] + bytes(4) for r in docs.collect()}
    sequences = {}
    for r in rows:
        part = ids[r["doc_id"]][4 * r["start"] : 4 * (r["start"] + r["length"])]
        assert r["ids_crc32"] == zlib.crc32(part) and len(part) == 4 * r["length"]
        assert r["start"] == 2048 * r["piece"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values())) // 4
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 2048


def test_local_search_packs_close_to_the_bound():
    lengths = np.random.default_rng(1).integers(1, 1400, 800).tolist()
    packed = packing.pack(lengths)
    assert sorted(i for x in packed for i in x) == list(range(800))
    assert max(sum(lengths[i] for i in x) for x in packed) <= 2048
    assert len(packed) <= math.ceil(sum(lengths) / 2048) + 2


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", "1", 10.0), ("a", "x", "2", 500.0), ("a", "y", "3", 500.0), ("b", "z", "4", 100.0)]
    df = spark.createDataFrame(leaves, "domain string, language string, source string, capacity double")
    got = {r["source"]: r["budget"] for r in mixing.budgets(df, F.lit(400), {}).collect()}
    # b has only half of its 200, so a gets 300; 1 has only 10 of its 75, which goes to 2, not to 3.
    assert got == pytest.approx({"1": 10, "2": 140, "3": 150, "4": 100})


def test_mix_meets_budgets_and_repeats_only_small_sources(spark):
    rows = [(i, "w " * 10, "en", "big" if i < 900 else "small") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mix = mixing.mixed(docs, F.lit("d"), {}, share=0.6, max_epochs=4)
    tokens_by = {r["source"]: r["n"] for r in mix.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert tokens_by == {"big": 3000, "small": 3000}
    assert mix.where("source = 'small'").groupBy("doc.doc_id").count().agg(F.min("count"), F.max("count")).first() == (3, 3)
    assert mixing.mixed(docs.limit(0), F.lit("d"), {}).count() == 0


def test_gradient_and_probabilities_of_the_model():
    make = np.random.default_rng(2)
    table = make.integers(0, 5, (12, 12))
    classes, prior, within = attention.tables(table, 4)
    w = {k: v.astype(np.float64) + 0.05 for k, v in attention.start(12, prior.shape[1]).items()}
    windows = make.integers(0, 12, (3, attention.CONTEXT + attention.SCORED))
    wanted = make.integers(0, prior.shape[1], (3, attention.SCORED))
    _, found = attention.gradient(w, prior, windows, wanted)
    for name, at in (("match", (1, 2)), ("out", (3, 1)), ("row", (int(windows[0, 9]), 4)), ("place", (10, 3))):
        ends = []
        for step in (1e-4, -1e-4):
            moved = {k: v.copy() for k, v in w.items()}
            moved[name][at] += step
            ends.append(attention.gradient(moved, prior, windows, wanted)[0])
        assert found[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-4, rel=1e-3, abs=1e-6)
    model = attention.Model(np.arange(12), classes, prior, within, np.zeros(12, np.float32), w)
    texts = [np.array([3, 1, 2] * 9 + [x]) for x in range(12)]  # all continuations of one text
    assert np.exp(model.log_probabilities(texts) - model.log_probabilities([texts[0][:-1]])).sum() == pytest.approx(1, rel=1e-3)


def test_model_learns_from_every_place_of_a_text():
    make = np.random.default_rng(4)
    classes = np.arange(12) % 5
    table = np.zeros((12, 5), np.float32)
    model = attention.Model(np.arange(12), classes, table, table, np.zeros(12, np.float32), attention.start(12, 5))
    texts = [make.integers(0, 11, n) for n in (1, 3, attention.SCORED, 700)]
    windows, wanted = model.lessons(texts)
    assert wanted[wanted >= 0].tolist() == classes[np.concatenate(texts)].tolist()
    # Each wanted place comes right after the last row its window shows it.
    last = np.concatenate([[11, *t[:-1]] for t in texts])
    assert windows[:, attention.CONTEXT :][wanted >= 0].tolist() == last.tolist()


def test_model_learns_from_short_texts(spark):
    # Made up for the test: short texts, which a model that only takes long windows would not learn from.
    docs = spark.createDataFrame([(i, "red green blue") for i in range(8)], "doc_id long, text string")
    coded = lm.encoded(docs.withColumn("held_out", F.lit(False)), tokens.vocabulary_path(None, lm.VOCABULARY))
    model = lm.fitted(lm.gathered(coded), coded)
    assert np.abs(model.weights["out"]).max() > 0


def test_base_score_and_counts(spark):
    texts = ["The cat sat", "the dog  sat", None, "the bird"] * 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in lm.scored(docs, F.col("doc_id") % 4 == 3).collect()}
    total, kinds = 10 * (4 + 4 + 1), 5  # the, cat, sat, dog and the end
    assert rows[3]["train_tokens"] == total and (rows[3]["n_tokens"], rows[3]["n_known"]) == (3, 2)
    want = math.log10(21) + math.log10(1) + math.log10(31) - 3 * math.log10(total + kinds + 1)
    assert rows[3]["base_score"] == pytest.approx(want)
    assert all(r["score"] < 0 for r in rows.values())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("<nav>Home</nav><article><h1>A &amp; B</h1><p>Wo<b>rd</b>s  of\nit.<br>More<p>Of.</article><footer>x</footer>", "A & B Words of it. More Of."),
        ("<main><p>Long text that stands here.</p><div class='post-comments'><p>Nice!</p></div><p>End.</p></main>", "Long text that stands here. End."),
        ("<nav><a>Menu</a><article><p>Body after a menu that never ends.</p></article>", "Body after a menu that never ends."),
        (f"<div><p>{LONG}</p><p>{LONG}</p></div><article><h3><a>More</a></h3><p>A card.</p></article>", f"{LONG} {LONG}"),
        (f"<article><p>A card.</p></article><article><p>{LONG}</p><p>Yes.</p></article><div><a>Top</a></div>", f"{LONG} Yes."),
        (f"<article><p>{LONG}</p></article><article class='comment-body'><p>{LONG} I agree!</p></article>", LONG),
        (f"<article class='post category-discussion'><p>{LONG}</p><section id='comments'><article><p>{LONG}</p></article></section></article>", LONG),
        (f"<aside><p>Read on</p><article><p>{LONG} A card.</p></article><p>All</p></aside><article><p>{LONG}</p><p>Yes.</p></article>", f"{LONG} Yes."),
        (f"<div class='related'><article class='teaser'>{LONG}</article></div><div><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG} {LONG}"),
        (
            f"<div><p>Welcome</p></div><div><h1>A title</h1><p>By me.</p><p>In May.</p><p>{LONG}</p><p>{LONG}</p><p>One.</p><p>Two.</p><p>Three.</p>"
            "<p><a>Top</a></p></div><div><p>All rights reserved</p></div>",
            f"A title By me. In May. {LONG} {LONG} One. Two. Three.",
        ),
        ("<script>var t='</p>';</script><div>Only text without any article here.</div><aside>Ad</aside>", "Only text without any article here."),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_nearest_equals_brute_force(spark):
    make = np.random.default_rng(4)
    v = make.normal(size=(300, 8)).round(1)
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (950, [1.0, None]), (951, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(256 * v.astype(np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, nearest.top_k(df, F.col("vec_id") % 50 == 0).collect())) == want
    assert nearest.top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_rows_that_share_an_id_and_empty_vectors_are_searched_too(spark):
    rows = [(50, [1.0, 0.0]), (50, [1.0, 0.0]), (50, [0.0, 1.0]), (1, [2.0, -1.0]), (2, []), (3, [-1.0, -1.0]), (100, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    want = []
    for i, (q, v) in enumerate(rows):
        others = [(-int(65536 * sum(a * b for a, b in zip(v, w))), c) for j, (c, w) in enumerate(rows) if j != i]
        if q % 50 == 0:
            want += [(q, k + 1, c, -s) for k, (s, c) in enumerate(sorted(others)[:5])]
    assert sorted(map(tuple, nearest.top_k(df, F.col("vec_id") % 50 == 0).collect())) == sorted(want)


def test_revisits(spark):
    noon = datetime(2026, 5, 1, 12)

    def row(i, kind, hours, url="http://www.a.org/p?b=2&a=1", **headers):
        return i, kind, url, noon + timedelta(hours=hours), {k.replace("_", "-"): v for k, v in headers.items()}, f"body {i}" if kind == "response" else None

    rows = [
        row(1, "response", 0, ETag="x", Content_Length="6"),
        row(2, "response", 5, ETag="y", Content_Length="6", Age="0"),
        row(3, "revisit", 1, ETag="W/x"),
        row(4, "revisit", 30, url="HTTPS://A.org:443/p/?a=1&b=2&utm_source=q#f", etag="y", content_length="0", age="9"),
        row(5, "revisit", 6, ETag="x"),
        row(6, "revisit", 0, ETag="x"),
        row(7, "revisit", 8),
        row(8, "revisit", 8, url=None),
    ]
    df = spark.createDataFrame(rows, "record_id long, type string, url string, date timestamp, headers map<string,string>, payload string")
    got = {r["record_id"]: r for r in revisits.resolved(df).collect()}
    assert {i: (r["status"], r["source_id"]) for i, r in got.items()} == {
        3: ("resolved", 1), 4: ("resolved", 2), 5: ("changed", None), 6: ("missing", None), 7: ("unverified", 2), 8: ("missing", None),
    }
    assert got[4]["headers"] == {"etag": "y", "content-length": "6", "age": "9"} and got[4]["payload"] == "body 2"


def test_word_scores_equal_add_one_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "KNOWN_WORDS", 3)  # so that most words are looked up by the join
    make = np.random.default_rng(9)
    words = [f"Wort{i}" for i in range(40)]
    texts = [None, "", " \t", *[" ".join(make.choice(words[: 10 + i], 1 + 7 * i)) for i in range(30)], "never seen é"]
    rows = [(2**53 + 2 * i + 1, t) for i, t in enumerate(texts)] + [(None, "wort1 wort1"), (2**53 + 1, "wort2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def held_out(i):
        return i is not None and i % 5 == 0

    def tokens_of(t):
        return [*(t or "").lower().split(), None]

    def order(r):
        return r[0] or 0, r[2], r[4]

    counts = Counter(w for i, t in rows if not held_out(i) for w in tokens_of(t))
    least = math.log10(counts.total() + len(counts) + 1)
    want = [
        (i, held_out(i), len(tokens_of(t)), sum(counts[w] > 0 for w in tokens_of(t)), sum(math.log10(counts[w] + 1) - least for w in tokens_of(t)))
        for i, t in rows
    ]
    found = lm.scored(docs, F.col("doc_id") % 5 == 0).collect()
    got = [(r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["base_score"]) for r in found]
    for a, b in zip(sorted(want, key=order), sorted(got, key=order), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4])
    assert {r["train_tokens"] for r in found} == {counts.total()} and all(r["score"] < 0 for r in found)
    assert lm.scored(docs.limit(0), F.lit(False)).collect() == []

"""Stages of the corpus pipeline, on small tables made up for the tests."""

import numpy as np

import corpus_pipeline


def prose(seed, n=80):
    make = np.random.default_rng(seed)
    return " ".join("".join(make.choice(list("aeioubcdlmnrst"), make.integers(2, 9))) for _ in range(n))


def test_each_group_of_near_duplicates_leaves_one_row(spark):
    a, b, c, d = map(prose, range(4))
    rows = [(None, a), (None, a), (1, b), (1, b), (2, b), (3, c), (4, c), (4, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert {tuple(r) for r in left.collect()} == {(None, a), (1, b), (3, c), (4, d)} and left.count() == 4


def test_a_mix_that_has_its_target_weights_stays_whole(spark):
    shares = {"src0": 0.5, "src10": 0.2, "src14": 0.3}
    languages = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
    leaves = [(s, x) for s, n in shares.items() for x, m in languages.items() for _ in range(round(2000 * n * m))]
    rows = [(i, "some words of text", x, s) for i, (s, x) in enumerate(leaves)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.source_mix(spark, docs, "").collect()) == list(range(2000))

"""Scoring texts with a language model that learns from the corpus itself.

Texts are turned into numbers once: hashes of their words, and subword ids. A pass over the numbers of the
training texts counts words and pairs of neighbouring ids. The attention model (see ``attention``) learns
from every id of every training text, in parallel tasks whose weights are averaged: one half of the texts
is learned from in a first round, the other in a second, slower one. A last pass scores every whole text. Beside the model's score stands a plain one from word counts, to compare it with:
frequent words are looked up in memory, the rest by a join, so no count is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from raidlens.llm import attention
from raidlens.llm.tokens import spaced_words, vocabulary_path
from raidlens.session import stored

VOCABULARY = "byte_bpe_50k.tiktoken"
END_ID = 50256
IDS = 50257
# The most frequent ids have rows of their own in the model, the most frequent words are kept in memory.
MODEL_ROWS = 2047
KNOWN_WORDS = 200_000
# A task remembers so many words at once, and counts so many ids before it hands the counts on.
WORDS_HELD, IDS_HELD = 400_000, 1_000_000
# Windows a training task learns from in one round, about, and how fast each round learns.
WINDOWS_PER_TASK = 200_000
RATES = (0.01, 0.004)
# A task mixes the windows of so many steps. One with fewer learns from them again, up to so many times.
REPEATS, STEPS = 8, 400
END_WORD = 0


def words_of(text: str | None) -> list[str]:
    """Words between ASCII white space, with A-Z in lower case."""
    joined = b" ".join((text or "").encode("utf-8", "replace").lower().split()).decode("utf-8")
    return joined.split(" ") if joined else []


class Words(dict):
    """The ids and the key of each word, as bytes; new words are encoded together. Emptied when it is full."""

    def __init__(self, path: str):
        super().__init__()
        self.encode = spaced_words(path)

    def of(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        try:
            return [self[w] for w in words]
        except KeyError:
            if len(self) > WORDS_HELD:
                self.clear()
            new = list({w for w in words if w not in self})
            keys = [xxh64_intdigest(w.encode("utf-8")).to_bytes(8, "little") for w in new]
            self.update(zip(new, zip([np.frombuffer(i, np.uint32).astype(np.uint16).tobytes() for i in self.encode(new)], keys)))
            return [self[w] for w in words]


@lru_cache(maxsize=1)
def known_words(path: str) -> Words:
    """One memory of words per Python worker, kept between tasks."""
    return Words(path)


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, held_out, ``words`` and ``ids`` of every text: a 64-bit hash for each word and the end, 16 bits for each id.

    Texts are taken apart only here. All later steps read these numbers.
    """

    @F.pandas_udf("words binary, ids binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        known = known_words(path)
        found = [known.of(words_of(text)) for text in texts]
        ids = [b"".join([i for i, _ in f]) + END_ID.to_bytes(2, "little") for f in found]
        words = [b"".join([k for _, k in f]) + bytes(8) for f in found]
        return pd.DataFrame({"words": pd.Series(words, dtype=object), "ids": pd.Series(ids, dtype=object)})

    return docs.select("doc_id", "held_out", encode("text").alias("coded")).select("doc_id", "held_out", "coded.*")


def gathered(texts: DataFrame) -> DataFrame:
    """Counts of words (word, n) and id pairs (pair, n) of each part of the corpus."""
    none = np.zeros((2, 0), np.int64)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, new, held = {"word": none, "pair": none}, {"word": [], "pair": []}, 0

        def rows(least: int) -> Iterator[pd.DataFrame]:
            """Adds up what is held, and hands on tables of more than ``least`` counts."""
            for name, keys in new.items():
                if keys:
                    counts[name] = added(counts[name], *np.unique(np.concatenate(keys), return_counts=True))
                    keys.clear()
                if counts[name].shape[1] > least:
                    yield pd.DataFrame({"word": None, "pair": None} | {name: counts[name][0], "n": counts[name][1]})
                    counts[name] = none

        for batch in batches:
            for words, coded in zip(batch["words"], batch["ids"]):
                ids = np.concatenate([[IDS], np.frombuffer(coded, "<u2")]).astype(np.int64)  # IDS: before the first id
                new["word"].append(np.frombuffer(words, "<i8"))
                new["pair"].append(ids[:-1] << 32 | ids[1:])
                held += len(ids)
                if held > IDS_HELD:
                    yield from rows(IDS_HELD)
                    held = 0
        yield from rows(0)

    return texts.select("words", "ids").mapInPandas(gather, "word long, pair long, n long")


def added(pairs: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts by key (keys, counts) with more counts added."""
    every, own = np.unique(np.concatenate([pairs[0], keys]), return_inverse=True)
    return np.stack([every, np.bincount(own, np.concatenate([pairs[1], counts]), len(every)).astype(np.int64)])


def fitted(parts: DataFrame, texts: DataFrame) -> attention.Model:
    """The model learned from the training texts and what ``gathered`` found in them."""
    pairs = parts.where("pair is not null").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.select(F.shiftright("pair", 32).alias("a"), F.expr("pair & 4294967295").alias("b"), "n"), "id_pairs")
    total = pairs.groupBy("b").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(IDS + 1, np.int64)
    counts[total["b"].to_numpy()] = total["n"].to_numpy()
    counts[END_ID] += 1
    top = np.argsort(-counts, kind="stable")[:MODEL_ROWS]
    top = top[counts[top] > 0]
    last = len(top)
    places = np.full(IDS + 1, last, np.int32)
    places[top] = np.arange(last)

    # At most (MODEL_ROWS + 1) squared sums reach the driver, however large the corpus is.
    rows = F.broadcast(parts.sparkSession.createDataFrame(list(enumerate(top.tolist())), "row int, id long"))
    named = pairs.join(rows.toDF("x", "a"), "a", "left").join(rows.toDF("y", "b"), "b", "left")
    cells = named.groupBy(F.coalesce("x", F.lit(last)).alias("x"), F.coalesce("y", F.lit(last)).alias("y")).agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((last + 1, last + 1), np.int64)
    table[cells["x"].to_numpy(), cells["y"].to_numpy()] = cells["n"].to_numpy()
    classes, prior, within = attention.tables(table, attention.CLASSES)
    unusual = np.where(places[:IDS] == last, counts[:IDS] + 1, 0)
    rare = np.log(np.maximum(unusual, 1) / unusual.sum()).astype(np.float32)
    model = attention.Model(places, classes, prior, within, rare, attention.start(last + 1, prior.shape[1]))

    tasks = math.ceil(counts.sum() / (attention.SCORED * WINDOWS_PER_TASK * len(RATES)))
    for turn, rate in enumerate(RATES):
        half = texts.where(F.pmod(F.xxhash64("ids"), F.lit(len(RATES))) == turn)
        model.weights = trained(half.select("ids").coalesce(tasks), model, rate)
    return model


def trained(texts: DataFrame, model: attention.Model, rate: float) -> dict[str, np.ndarray]:
    """The weights after one round: each task learns from every id of its own texts, then all are averaged by their windows."""
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = sent.value
        training = attention.Training(now.weights, now.prior, rate)
        held, size, n = [], 0, 0

        def mixed(repeats: int) -> None:
            windows, wanted = (np.concatenate(part) for part in zip(*held))
            for again in range(repeats):
                order = np.random.default_rng(n + again).permutation(len(windows))
                training.learn(windows[order], wanted[order])

        for batch in batches:
            coded = [np.frombuffer(ids, "<u2") for ids in batch["ids"]]
            ends = np.cumsum([len(ids) for ids in coded]) // IDS_HELD
            for part in np.split(np.arange(len(coded)), np.flatnonzero(np.diff(ends)) + 1):
                if len(part):
                    held.append(now.lessons([coded[i] for i in part]))
                    size += len(held[-1][0])
                if size >= attention.TRAINED * STEPS:
                    mixed(1)
                    n += size
                    held, size = [], 0
        if size:
            mixed(1 if n else min(REPEATS, math.ceil(attention.TRAINED * STEPS / size)))
        if n + size:
            for name, value in training.weights.items():
                yield pd.DataFrame({"name": name, "place": np.arange(value.size), "n": n + size, "value": value.ravel()})

    # Averaged where they are: one set of weights reaches the driver, however many tasks there are.
    every = texts.mapInPandas(learn, "name string, place int, n long, value double").groupBy("name", "place")
    found = every.agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("value")).toArrow().to_pandas()
    sent.unpersist()
    weights = {k: v.copy() for k, v in model.weights.items()}
    for name, own in found.groupby("name"):
        weights[name].flat[own["place"].to_numpy()] = own["value"].to_numpy()
    return weights


def scored(docs: DataFrame, held_out: Column, vocabulary: str | None = None) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every text.

    Only texts that are not ``held_out`` (null: not) are learned from. Tokens are words and one end
    per text, so an empty or null text has one token. ``score`` is the model's log10 probability of
    the lower-cased words; ``base_score`` that of add-one word counts. Repeated rows are scored once
    each. With no training text every word is unknown.
    """
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = stored(encoded(marked, vocabulary_path(vocabulary, VOCABULARY)), "encoded_texts", compression="zstd")
    learned = texts.where("not held_out")
    parts = stored(gathered(learned), "text_counts")
    words = stored(parts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    least = math.log10(size["n"] + size["v"] + 1)
    frequent = words.where(F.col("word") != END_WORD).orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow().sort_by("word")
    known = frequent["word"].to_numpy(), np.log10(frequent["n"].to_numpy() + 1.0)
    sent = docs.sparkSession.sparkContext.broadcast((fitted(parts, learned), known))

    @F.pandas_udf("n_tokens long, n_known long, known_score double, rest array<long>, score double")
    def score(words: pd.Series, coded: pd.Series) -> pd.DataFrame:
        model, (keys, values) = sent.value
        rows, ids, held, scores = [], [], 0, []
        for w, i in zip(words, coded):
            own = np.frombuffer(w, "<i8")[:-1]
            at = np.searchsorted(keys, own)
            hit = keys.take(at, mode="clip") == own if len(keys) else np.zeros(len(own), bool)
            rows.append((len(own) + 1, int(hit.sum()), float(values[at[hit]].sum()), own[~hit]))
            ids.append(np.frombuffer(i, "<u2"))
            held += len(ids[-1])
            if held > 100_000:
                scores.append(model.log_probabilities(ids))
                ids, held = [], 0
        if ids:
            scores.append(model.log_probabilities(ids))
        out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "known_score", "rest"])
        return out.assign(score=np.concatenate(scores) / math.log(10) if scores else 0.0)

    found = texts.select("doc_id", "held_out", score("words", "ids").alias("found")).select("doc_id", "held_out", "found.*")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "scores")
    ends = words.where(F.col("word") == END_WORD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rest = (
        found.select("row", F.explode("rest").alias("word"))
        .join(words, "word")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_score"))
    )
    return found.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(size["n"]).cast("long").alias("train_tokens"),
        (F.col("known_score") + F.coalesce("more_score", F.lit(0.0)) + math.log10(ends + 1) - F.col("n_tokens") * least).alias("base_score"),
        "score",
    )

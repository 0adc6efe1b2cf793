"""Language identification by a small convolutional network over bytes.

A text is read as UTF-8 bytes in windows of fixed length. Filters of two, three and four bytes slide over
a window, each keeps its highest response, and a softmax layer turns these into probabilities of the
languages. The network is trained in numpy on windows of labelled texts; every window of every text is
then scored, and a text gets the language with the highest total over its windows.

A filter's response is a sum of one weight per byte, so the weights of every pair of bytes are added up
beforehand, and a response takes two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bytes in a window, and by how many the next one overlaps, so that no run of four bytes is lost.
WINDOW = 256
OVERLAP = 3
# How many filters of each width there are.
FILTERS = {2: 8, 3: 8, 4: 16}
# Labelled texts for each language, and windows of each, that the network is trained on.
TEXTS_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 4
# Windows scored at a time.
BLOCK = 8
UNKNOWN = "und"


def windows(text: bytes) -> np.ndarray:
    """The windows of a text, one per row, the last one filled up with zeros; white space counts as one space."""
    data = np.frombuffer(b" ".join((b"", *text.split(), b"")), np.uint8)
    n = max(1, -(-(len(data) - OVERLAP) // (WINDOW - OVERLAP)))
    out = np.zeros((n - 1) * (WINDOW - OVERLAP) + WINDOW, np.uint8)
    out[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(out, WINDOW)[:: WINDOW - OVERLAP]


class Network:
    """Weights per (place in the filter, byte, filter), and the layer above."""

    def __init__(self, classes: int, seed: int = 0):
        make = np.random.default_rng(seed)
        widths = np.repeat(list(FILTERS), list(FILTERS.values()))
        self.used = (np.arange(4)[:, None] < widths).astype(np.float32)  # a filter of two bytes has no third weight
        self.taps = make.normal(0, 0.1, (4, 256, len(widths))).astype(np.float32) * self.used[:, None]
        self.out = make.normal(0, 0.1, (len(widths), classes)).astype(np.float32)
        self.bias = np.zeros(classes, np.float32)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The responses to the first two and to the last two bytes of a filter, by pair of bytes."""
        a, b, c, d = self.taps
        return tuple((x[:, None] + y[None]).reshape(1 << 16, -1) for x, y in ((a, b), (c, d)))

    def pooled(self, x: np.ndarray) -> np.ndarray:
        """Every filter's highest response in every window."""
        pair = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
        seen = self.pairs[0].take(pair[:, :-2], axis=0)
        seen += self.pairs[1].take(pair[:, 2:], axis=0)
        return seen.max(axis=1)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.out + self.bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def scored(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of the classes for each window."""
        return np.concatenate([self.probabilities(self.pooled(x[i : i + BLOCK])) for i in range(0, len(x), BLOCK)])

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.01, seed: int = 1) -> None:
        """Lowers the cross-entropy of ``y`` by Adam; only the place of a filter's highest response learns."""
        make = np.random.default_rng(seed)
        weights = [self.taps, self.out, self.bias]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step, steps = 0, epochs * -(-len(x) // batch)
        for _ in range(epochs):
            order = make.permutation(len(x))
            for i in range(0, len(x), batch):
                rows = order[i : i + batch]
                seen = self.taps[0].take(x[rows, : WINDOW - 3], axis=0)
                for k in (1, 2, 3):
                    seen += self.taps[k].take(x[rows, k : WINDOW - 3 + k], axis=0)
                at = seen.argmax(axis=1)
                pooled = np.take_along_axis(seen, at[:, None], axis=1)[:, 0]
                wrong = self.probabilities(pooled)
                wrong[np.arange(len(rows)), y[rows]] -= 1
                wrong *= weight[rows, None] / len(rows)
                back = (wrong @ self.out.T) * (pooled > 0)
                taps = np.zeros_like(self.taps)
                for k in range(4):
                    np.add.at(taps[k], (x[rows[:, None], at + k], np.arange(at.shape[1])), back)
                slopes = [taps * self.used[:, None], np.maximum(pooled, 0).T @ wrong, wrong.sum(axis=0)]
                step += 1
                for w, g, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def examples(docs: DataFrame, may_learn: Column, texts: int, per_text: int) -> pd.DataFrame:
    """``lang`` and ``window`` of labelled texts: for each language ``texts`` chosen by hash, ``per_text`` windows spread over each."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"]):
                all_windows = windows(bytes(text))
                chosen = np.unique(np.linspace(0, len(all_windows) - 1, per_text).astype(int))
                rows += [(lang, all_windows[i].tobytes(), 1 / len(chosen)) for i in chosen]
            yield pd.DataFrame(rows, columns=["lang", "window", "weight"])

    known = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return pd.DataFrame({"lang": [], "window": [], "weight": []})
    # A hash thins every language to a few times the texts needed, however large it is; the first of these are taken.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 3 * texts / n))])
    draw = F.xxhash64("doc_id", "text", F.lit(12))
    thinned = known.withColumn("draw", draw).where(F.pmod("draw", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    thinned = thinned.where(F.col("text").rlike(r"\p{L}")).select("lang", "text", "draw")
    ranked = thinned.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
    chosen = ranked.where(F.col("place") <= texts).select("lang", F.col("text").cast("binary").alias("text"))
    return chosen.mapInPandas(pick, "lang string, window binary, weight float").toPandas()


def identified(
    docs: DataFrame, may_learn: Column, texts: int = TEXTS_PER_LANGUAGE, per_text: int = WINDOWS_PER_TEXT
) -> DataFrame:
    """``doc`` (the whole row), ``language`` and ``score`` of every row.

    The network learns from ``text`` and ``lang`` where ``may_learn`` holds, from at most ``texts`` texts per language
    and ``per_text`` windows of each; a prediction depends on the text alone. ``score`` is the mean probability of
    the language over all windows. A text that is null or without a letter is ``und`` with score 0, and so is
    every text if there is nothing to learn from.
    """
    learned = examples(docs, may_learn, texts, per_text)
    names = sorted(learned["lang"].unique())
    network = Network(len(names))
    if names:
        x = np.frombuffer(b"".join(learned["window"]), np.uint8).reshape(-1, WINDOW)
        network.fit(x, learned["lang"].map(names.index).to_numpy(), learned["weight"].to_numpy())

    @F.pandas_udf("language string, score double")
    def predicted(column: pd.Series) -> pd.DataFrame:
        language, score, held, rows = [], [], [], 0

        def score_held() -> None:
            found = network.scored(np.concatenate(held))
            starts = np.cumsum([0, *map(len, held)])[:-1]
            mean = np.add.reduceat(found, starts) / np.array([len(h) for h in held])[:, None]
            language.extend(names[i] for i in mean.argmax(axis=1))
            score.extend(mean.max(axis=1).clip(0, 1))

        for text in column:
            held.append(windows(bytes(text or b"")))
            rows += len(held[-1])
            if rows >= 128 * BLOCK:
                score_held()
                held, rows = [], 0
        if held:
            score_held()
        return pd.DataFrame({"language": language, "score": np.array(score, float)})

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(names))
    found = docs.select(F.struct("*").alias("doc"), known.alias("known"), F.col("text").cast("binary").alias("text"))
    if names:
        found = found.withColumn("found", predicted("text"))
    else:
        found = found.withColumn("found", F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score")))
    return found.select(
        "doc",
        F.when(F.col("known"), F.col("found.language")).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("known"), F.col("found.score")).otherwise(0.0).alias("score"),
    )

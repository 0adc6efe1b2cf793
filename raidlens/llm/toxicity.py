"""Toxicity by weak supervision: many unsure voters, one label model, one linear classifier.

Voters are word lists and word-start patterns: a fixed list of insults and lists found in labelled
texts. No voter is trusted as it is. A generative model estimates from their votes how often each
one is right, and how much voters repeat each other, and gives every text a probability. A linear
classifier learned from these probabilities scores the corpus in one pass, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidlens.session import stored

# Insults that make a voter of their own, whatever the labelled texts hold.
INSULTS = frozenset("idiot moron stupid scum trash loser clown pathetic disgusting worthless".split())
# Lengths of the word starts that are tried as patterns; 0 stands for the whole word.
STARTS = (0, 4, 5, 6)
# Learned lists are dealt into so many voters for each kind.
VOTERS_PER_KIND = 5
# Labelled texts per class that the two models are fitted on, and learned entries kept.
LABELLED_PER_CLASS = 10_000
ENTRIES = 4_000
# Part of the learned entries that may be there by chance.
CHANCE = 0.05
# A task hands on its counts when it holds so many different entries.
ENTRIES_PER_TASK = 500_000

WORD = re.compile(r"[^\W\d_]+")


def entries_of(text: str | None) -> set[tuple[int, str]]:
    """The whole words and the word starts of a text, as (kind, characters)."""
    words = set(WORD.findall((text or "").lower()))
    return {(k, w[:k] if k else w) for w in words for k in STARTS if len(w) > k}


def labelled(labels: DataFrame, may_learn: Column) -> DataFrame:
    """doc_id and toxic of every labelled text that may be learned from; toxic if any of its labels says so."""
    known = labels.where(may_learn & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    return known.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def sampled(known: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled texts of each class, chosen by hash."""
    order = F.xxhash64("doc_id", F.lit(3))
    parts = [known.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(per_class) for t in (0, 1)]
    return parts[0].union(parts[1])


def entry_counts(texts: DataFrame) -> DataFrame:
    """``hits`` and ``misses``, the toxic and clean texts that hold it, of every (kind, entry).

    Kind -1 counts the texts themselves. ``texts`` has text and toxic.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter, Counter] = Counter(), Counter()

        def table() -> pd.DataFrame:
            keys = list(found[0].keys() | found[1].keys())
            entry = pd.Series([e for _, e in keys], dtype=object)
            return pd.DataFrame(
                {"kind": [k for k, _ in keys], "entry": entry, "hits": [found[1][k] for k in keys], "misses": [found[0][k] for k in keys]}
            )

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update(entries_of(text))
                found[toxic][-1, ""] += 1
            if len(found[0]) + len(found[1]) > ENTRIES_PER_TASK:
                yield table()
                found = Counter(), Counter()
        yield table()

    counts = texts.select("text", "toxic").mapInPandas(count, "kind int, entry string, hits long, misses long")
    return counts.groupBy("kind", "entry").agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))


def learned_entries(counts: DataFrame, toxic: int, clean: int) -> dict[tuple[int, str], int]:
    """Entries that mark toxic texts, with the voter each is dealt to, from the ``entry_counts`` of so many texts.

    An entry must be found thirty times as often in toxic texts as in clean ones, and more often than
    chance explains. ``chance`` is the logarithm of Chernoff's bound on finding it in so many toxic
    texts if it had nothing to do with toxicity. The bound an entry must meet falls with the number of entries
    tried (Benjamini and Hochberg), so that at most a part of ``CHANCE`` of those taken is expected to be accidental.
    """
    if not toxic:
        return {}
    share, found = toxic / (toxic + clean), F.col("hits") + F.col("misses")
    tried = counts.where((F.col("kind") >= 0) & (found >= 3))

    def term(n: str, part: float) -> Column:
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (found * F.lit(max(part, 1e-9))))).otherwise(0.0)

    telling = tried.where((F.col("hits") >= 3) & (F.col("hits") / toxic >= 30 * F.col("misses") / max(1, clean)))
    telling = telling.withColumn("chance", -term("hits", share) - term("misses", 1 - share))
    rows = telling.orderBy("chance", F.desc("hits"), "kind", "entry").limit(ENTRIES).collect()
    bound = np.log(CHANCE * np.arange(1, len(rows) + 1) / max(1, tried.count()))
    met = np.flatnonzero(np.array([r["chance"] for r in rows]) <= bound)
    rows = rows[: met[-1] + 1] if len(met) else []
    return {(r["kind"], r["entry"]): 1 + STARTS.index(r["kind"]) * VOTERS_PER_KIND + i % VOTERS_PER_KIND for i, r in enumerate(rows)}


def votes(text: str | None, entries: dict[tuple[int, str], int]) -> np.ndarray:
    """One number per voter: 1 if something on its list is in the text. Then the log of all distinct hits."""
    out = np.zeros(2 + len(STARTS) * VOTERS_PER_KIND, np.float32)
    hits = 0
    for w in set(WORD.findall((text or "").lower())):
        hit = w in INSULTS
        out[0] += hit
        for k in STARTS:
            if len(w) > k and (voter := entries.get((k, w[:k] if k else w))) is not None:
                out[voter] = 1
                hit = True
        hits += hit
    out[0] = min(out[0], 1)
    out[-1] = np.log1p(hits)
    return out


def label_model(v: np.ndarray, prior: float, stands_for: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each text is toxic, from votes (texts, voters) alone.

    Expectation-maximization over how often each voter speaks up in toxic and in clean texts. Voters
    that agree beyond what the classes explain share their weight, so copies of one voter count once.
    ``stands_for`` says how many texts each row counts as.
    """
    p = np.where(v.any(axis=1), 0.95, 0.02)
    weight = np.ones(v.shape[1])
    for _ in range(rounds):
        toxic, clean = stands_for * p, stands_for * (1 - p)
        hit = (toxic @ v + 0.5) / (toxic.sum() + 1)
        false = (clean @ v + 0.05) / (clean.sum() + 1)
        rest = v - np.outer(p, hit) - np.outer(1 - p, false)
        spread = np.sqrt(stands_for @ (rest * rest) / stands_for.sum()) + 1e-6
        together = (rest.T * stands_for) @ rest / stands_for.sum() / np.outer(spread, spread)
        weight = np.clip(np.clip(together, 0, 1).sum(axis=1), 1, None) ** -0.5
        says = v @ (weight * np.log(hit / false)) + (1 - v) @ (weight * np.log((1 - hit) / (1 - false)))
        p = 1 / (1 + np.exp(-np.clip(says + np.log(prior / (1 - prior)), -30, 30)))
    return p


def linear(x: np.ndarray, p: np.ndarray, stands_for: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights and intercept of a logistic regression on probabilities, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([0.1] * (x.shape[1] - 1) + [1e-6])
    for _ in range(rounds):
        now = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = stands_for * (now * (1 - now) + 1e-9)
        step = np.linalg.solve((x.T * slope) @ x + ridge, x.T @ (stands_for * (p - now)) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def scored(docs: DataFrame, labels: DataFrame, may_learn: Column, threshold: float = 0.7, per_class: int = LABELLED_PER_CLASS) -> DataFrame:
    """doc_id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) of every text.

    Labels are read only where ``may_learn`` holds. All of them choose the learned entries and give the
    share of toxic texts; the two models are fitted on at most ``per_class`` texts of each class, weighed
    to that share. The score depends on the text alone. Null and empty texts get the score of a text without hits;
    repeated rows are scored once each; rows without doc_id are scored but never learned from.
    Without toxic examples only the fixed list votes.
    """
    known = stored(labelled(labels, may_learn), "labelled")
    texts = docs.select("doc_id", "text")
    counts = stored(entry_counts(texts.join(known.hint("shuffle_hash"), "doc_id")), "entry_counts")
    size = counts.where("kind = -1").first()
    clean, toxic = (size["misses"], size["hits"]) if size else (0, 0)
    entries = learned_entries(counts, toxic, clean)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"v": [votes(t, entries) for t in batch["text"]], "toxic": batch["toxic"]})

    sample = texts.join(F.broadcast(sampled(known, per_class)), "doc_id")  # bounded by per_class
    rows = sample.mapInPandas(vote, "v array<float>, toxic int").toPandas()
    # An example that the fixed list knows keeps the classifier defined without any labels.
    fixed = np.stack([votes(None, entries), votes("idiot", entries)])
    v = np.concatenate([fixed, np.array(rows["v"].tolist(), np.float32).reshape(len(rows), -1)]) if len(rows) else fixed
    share = toxic / (toxic + clean) if toxic + clean else 0.5
    drawn = rows["toxic"].mean() if len(rows) else 0.5
    stands_for = np.where(rows["toxic"] == 1, share / max(drawn, 1e-9), (1 - share) / max(1 - drawn, 1e-9))
    stands_for = np.concatenate([np.ones(len(fixed)), stands_for])
    p = label_model(v[:, :-1].astype(float), float(np.clip(share, 1e-6, 1 - 1e-6)), stands_for)
    weights = linear(v.astype(float), p, stands_for)

    @F.pandas_udf("score double, predicted int")
    def score(texts: pd.Series) -> pd.DataFrame:
        x = np.array([votes(t, entries) for t in texts], np.float64).reshape(len(texts), len(weights) - 1)
        s = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
        return pd.DataFrame({"score": s, "predicted": (s >= threshold).astype(np.int32)})

    return docs.select("doc_id", score("text").alias("found")).select("doc_id", "found.*")

"""Rotation mining: runs of adjacent casts an actor repeats within a fight.

A cast is a SPELL_DAMAGE event in an encounter's line slice. Casts are
renumbered densely per (encounter, actor), so other events never break
adjacency. A pattern of length n is the spells of casts i .. i+n-1; its
support counts starting positions, overlaps included.

Every window is partitioned by (log_id, encounter_no, source): one actor's
casts in one fight, bounded by the fight, whatever the size of the log.
Counting is a grouped count with partial aggregation. A run is never more
frequent than its prefix, so counting all lengths directly gives the same
answer as growing only frequent prefixes.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The grouped-map helper below runs on Python workers; ship it by value so
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACTOR_KEY = ["log_id", "encounter_no", "source"]
PATTERN_SEPARATOR = " > "
DEFAULT_SUPPORT = 6


def spell_casts(fight_by_line: DataFrame, player: str | None = None, match: str = "source") -> DataFrame:
    """Direct damage casts inside each encounter's line slice.

    ``match='source'``: each cast is attributed to its source (only ``player``
    when given). ``match='line'``: rows whose raw line contains ``player``
    anywhere, attributed to ``player`` whoever cast them.
    """
    rows = fight_by_line.where(
        (F.col("event_type") == "SPELL_DAMAGE")
        & F.col("spell").isNotNull()
        & F.col("source").isNotNull()
        & ~F.col("source").contains(F.col("boss"))
    )
    if match == "source":
        if player is not None:
            rows = rows.where(F.col("source") == F.lit(player))
        actor = F.col("source")
    elif match == "line":
        if player is None:
            raise ValueError("match='line' needs a player")
        if "line" not in fight_by_line.columns:
            raise ValueError("match='line' needs slice rows that carry the raw line")
        rows = rows.where(F.col("line").contains(F.lit(player)))
        actor = F.lit(player)
    else:
        raise ValueError("match must be 'source' or 'line'")
    return rows.select("log_id", "encounter_no", actor.alias("source"), "line_no", "spell")


def cast_sequences(casts: DataFrame) -> DataFrame:
    """Adds cast_no 0, 1, 2, ... per (encounter, actor) in line order."""
    w = Window.partitionBy(*ACTOR_KEY).orderBy("line_no")
    return casts.withColumn("cast_no", (F.row_number().over(w) - 1).cast("bigint")).select(
        *ACTOR_KEY, "cast_no", "line_no", "spell"
    )


def _ahead(sequences: DataFrame, k: int) -> DataFrame:
    """Adds ``_run``: the spells of this cast and the next ``k - 1`` casts (nulls past the end)."""
    w = Window.partitionBy(*ACTOR_KEY).orderBy("cast_no")
    nexts = [F.lead("spell", i).over(w) for i in range(1, k)]
    return sequences.withColumn("_run", F.array(F.col("spell"), *nexts))


def cast_successors(sequences: DataFrame, depth: int = 4) -> DataFrame:
    """Each cast with the spells of the next ``depth`` casts of the same actor."""
    w = Window.partitionBy(*ACTOR_KEY).orderBy("cast_no")
    nexts = {f"next_{i}": F.lead("spell", i).over(w) for i in range(1, depth + 1)}
    return sequences.withColumns(nexts).select(*ACTOR_KEY, "cast_no", "spell", *nexts)


def run_starts(sequences: DataFrame, min_len: int = 2, max_len: int = 5) -> DataFrame:
    """Every complete run of min_len..max_len casts: key, cast_no, n, pattern."""
    runs = _ahead(sequences, max_len).withColumn("n", F.explode(F.sequence(F.lit(min_len), F.lit(max_len))))
    runs = runs.where(F.element_at("_run", F.col("n").cast("int")).isNotNull())
    return runs.select(
        *ACTOR_KEY, "cast_no", F.col("n").cast("bigint").alias("n"), F.slice("_run", 1, F.col("n").cast("int")).alias("pattern")
    )


def count_runs(runs: DataFrame, min_support: int = DEFAULT_SUPPORT) -> DataFrame:
    """Support per (actor, pattern); keeps support >= min_support."""
    return (
        runs.groupBy(*ACTOR_KEY, "n", "pattern")
        .agg(F.count("*").cast("bigint").alias("support"))
        .where(F.col("support") >= min_support)
        .withColumn("pattern_text", F.array_join("pattern", PATTERN_SEPARATOR))
        .select(*ACTOR_KEY, "n", "pattern", "pattern_text", "support")
    )


def frequent_rotations(
    sequences: DataFrame, min_len: int = 2, max_len: int = 5, min_support: int = DEFAULT_SUPPORT
) -> DataFrame:
    """Every run of min_len..max_len adjacent casts repeated at least min_support times."""
    return count_runs(run_starts(sequences, min_len, max_len), min_support)


def rotation_occurrences(sequences: DataFrame, patterns: DataFrame, max_len: int = 5) -> DataFrame:
    """Cast positions at which one of the actor's frequent patterns starts."""
    runs = run_starts(sequences, 2, max_len)
    keys = patterns.select(*ACTOR_KEY, "n", "pattern", "pattern_text")
    return runs.join(keys, [*ACTOR_KEY, "n", "pattern"]).select(*ACTOR_KEY, "cast_no", "n", "pattern_text")


def rotation_payoff(sequences: DataFrame, dps: DataFrame) -> DataFrame:
    """Per player and encounter: casts, how many of them a frequent run covers, their share, and the DPS.

    A cast is covered if a run that started at it or before it reaches it. Only players in ``dps``
    who cast anything are returned.
    """
    starts = rotation_occurrences(sequences, frequent_rotations(sequences))
    reach = starts.groupBy(*ACTOR_KEY, "cast_no").agg(F.max(F.col("cast_no") + F.col("n") - 1).alias("_end"))
    so_far = Window.partitionBy(*ACTOR_KEY).orderBy("cast_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    casts = sequences.join(reach, [*ACTOR_KEY, "cast_no"], "left").withColumn("_end", F.max("_end").over(so_far))
    covered = casts.groupBy(*ACTOR_KEY).agg(
        F.count("*").alias("casts"), F.count_if(F.col("_end") >= F.col("cast_no")).alias("in_rotation")
    )
    return dps.join(covered, ACTOR_KEY).select(
        *ACTOR_KEY, "boss", "casts", "in_rotation", (F.col("in_rotation") / F.col("casts")).alias("share"), "rate"
    )


def longest_rotation(patterns: DataFrame) -> DataFrame:
    """Per actor and encounter: the largest n with a frequent pattern and how many patterns have it."""
    per_n = patterns.groupBy(*ACTOR_KEY, "n").agg(F.count("*").alias("_k"))
    best = per_n.groupBy(*ACTOR_KEY).agg(F.max_by(F.struct("n", "_k"), F.col("n")).alias("_b"))
    return best.select(
        *ACTOR_KEY, F.col("_b.n").cast("bigint").alias("n"), F.col("_b._k").cast("bigint").alias("patterns")
    )


MAXIMAL_SCHEMA = (
    "log_id long, encounter_no long, source string, n long, pattern array<string>, "
    "pattern_text string, support long"
)

# Two large primes and bases for the double rolling hash of runs of casts.
_HASH_PRIMES = (2147483647, 2147483629)
_HASH_BASES = (1000003, 999983)


def _longest_frequent_runs(spells: list, min_support: int):
    """The frequent runs of greatest length in one cast sequence.

    A run of n+1 casts occurs at least as often as its n-cast prefix, so
    "some run of length n is frequent" holds for all n up to a limit; the
    limit is found by binary search, testing a length with a rolling hash of
    all its runs (two moduli). The runs at the limit are then counted exactly
    by their spell tuples, so hash collisions cannot change the answer.
    """
    import numpy as np

    size = len(spells)
    if size < min_support:
        return 0, []
    _, codes = np.unique(np.asarray(spells, dtype=object), return_inverse=True)
    codes = codes.astype(np.int64) + 1
    prefixes, powers = [], []
    for p, b in zip(_HASH_PRIMES, _HASH_BASES):
        h = np.zeros(size + 1, dtype=np.int64)
        pw = np.ones(size + 1, dtype=np.int64)
        for i in range(size):
            h[i + 1] = (h[i] * b + codes[i]) % p
            pw[i + 1] = (pw[i] * b) % p
        prefixes.append(h)
        powers.append(pw)

    def run_keys(n):
        keys = []
        for p, h, pw in zip(_HASH_PRIMES, prefixes, powers):
            keys.append((h[n:] - (h[: size + 1 - n] * pw[n]) % p) % p)
        return keys[0] * _HASH_PRIMES[1] + keys[1]

    def frequent(n):
        _, counts = np.unique(run_keys(n), return_counts=True)
        return counts.max() >= min_support

    lo, hi = 1, size - min_support + 1
    if not frequent(1):
        return 0, []
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if frequent(mid):
            lo = mid
        else:
            hi = mid - 1
    keys = run_keys(lo)
    values, counts = np.unique(keys, return_counts=True)
    candidates = set(values[counts >= min_support].tolist())
    exact: dict = {}
    for start, key in enumerate(keys.tolist()):
        if key in candidates:
            run = tuple(spells[start : start + lo])
            exact[run] = exact.get(run, 0) + 1
    return lo, [(list(run), c) for run, c in exact.items() if c >= min_support]


def maximal_rotations(sequences: DataFrame, min_support: int = DEFAULT_SUPPORT) -> DataFrame:
    """Each actor's frequent runs of the greatest length, with no length cap.

    Where no two casts in a row repeat often enough, these are single casts that do.

    Spark groups the casts by (log_id, encounter_no, source): one actor in one
    fight, a group bounded by the fight. Each group is searched in one
    vectorised pass (see ``_longest_frequent_runs``); a per-level loop of Spark
    jobs would need as many jobs as the longest run, which reaches the
    hundreds for pets that repeat one spell.
    """
    import pandas as pd

    def per_actor(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cast_no")
        n, runs = _longest_frequent_runs(pdf["spell"].tolist(), min_support)
        first = pdf.iloc[0]
        rows = [
            (first["log_id"], first["encounter_no"], first["source"], n, run, PATTERN_SEPARATOR.join(run), support)
            for run, support in runs
        ]
        return pd.DataFrame(rows, columns=["log_id", "encounter_no", "source", "n", "pattern", "pattern_text", "support"])

    cols = sequences.select(*ACTOR_KEY, "cast_no", "spell")
    out = cols.groupBy(*ACTOR_KEY).applyInPandas(per_actor, MAXIMAL_SCHEMA)
    return out

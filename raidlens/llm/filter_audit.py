"""How filters interact: what each one removes under every order they could be applied in.

A filter that seems to remove much may only be the first in line. For five filters there are 120 orders
of five steps, so 600 places at which a document may be removed. Which filters a document fails, its
mask, decides all of them at once. For every mask there is one wide integer with a 64-bit field for each
place; the integers of a part of the corpus are added up, and each field then holds its total.
Spark counts documents by mask first, so what is added up has at most 128 rows for each part.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
FIELDS = len(ORDERS) * len(FILTERS)
# Bytes of a field. No count of rows reaches 2 ** 64, so no field runs over into the next.
FIELD_BYTES = 8

UPPER = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
# The bytes of UTF-8 that don't start a character.
CONTINUING = bytes(range(0x80, 0xC0))

COLUMNS = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def failures(text: bytes) -> int:
    """The filters that a text fails by itself: bit 0 for A to bit 3 for D.

    A: under 200 words. B: under half of its words are distinct. C: more than 3 % capital letters. D: holds a symbol.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, UPPER))
    characters = len(text.translate(None, CONTINUING))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 3 * characters) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def masks(texts: pa.Array) -> pa.Array:
    return pa.array([failures(t.as_py()) for t in texts], pa.int32())


def wide(outcome: Callable[[int, str, int], bool]) -> list[int]:
    """For every mask the integer whose fields are 1 where ``outcome`` of (mask, order, step) holds."""
    out = []
    for mask in range(1 << len(FILTERS)):
        held = [outcome(mask, order, step) for order in ORDERS for step in range(len(FILTERS))]
        out.append(sum(1 << 8 * FIELD_BYTES * i for i, x in enumerate(held) if x))
    return out


def fails(mask: int, name: str) -> bool:
    return bool(mask >> FILTERS.index(name) & 1)


def removed_before(mask: int, order: str, step: int) -> bool:
    return any(fails(mask, name) for name in order[:step])


KEPT = wide(lambda mask, order, step: not removed_before(mask, order, step + 1))
REMOVED = wide(lambda mask, order, step: fails(mask, order[step]) and not removed_before(mask, order, step))
REDUNDANT = wide(lambda mask, order, step: fails(mask, order[step]) and removed_before(mask, order, step))
ALONE = wide(lambda mask, order, step: mask == 1 << FILTERS.index(order[step]))


def fields(total: int) -> np.ndarray:
    """The totals in a sum of wide integers, by order and step."""
    return np.frombuffer(total.to_bytes(FIELDS * FIELD_BYTES, "little"), "<u8").astype(np.int64)


def tallied(counts: pd.DataFrame) -> pd.DataFrame:
    """One row per order and step from a part's documents counted by (mask, good, toxic)."""

    def total(table: list[int], rows: pd.DataFrame = counts) -> np.ndarray:
        return fields(sum(int(n) * table[mask] for mask, n in zip(rows["mask"], rows["n"])))

    removed = total(REMOVED)
    letters = np.array(list("".join(ORDERS)))
    return pd.DataFrame(
        {
            "part": counts["part"].iloc[0],
            "filter_order": np.repeat(ORDERS, len(FILTERS)),
            "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)),
            "kept": total(KEPT),
            "removed": removed,
            "redundant": total(REDUNDANT),
            "unique_fails": total(ALONE),
            "good_lost": total(REMOVED, counts[counts["good"]]),
            "toxic_lost": total(REMOVED, counts[counts["toxic"]]),
            "shapley": [{f: removed[letters == f].sum() for f in FILTERS}[x] for x in letters],
        }
    )


def mask_counts(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """``n`` documents for each (part, mask, good, toxic).

    Filter E fails a text that a smaller doc_id holds too. Copies share a text's other failures, so each text is counted
    by part and label, and only the rows of its smallest doc_id pass; no task gets the copies themselves.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    own = F.arrow_udf(masks, "int")(text)
    # Rows without doc_id match no label. The second key spreads them over the tasks.
    spread = F.when(F.col("doc_id").isNull(), F.pmod(F.monotonically_increasing_id(), F.lit(1 << 20))).otherwise(0)
    judged = docs.select(
        "doc_id", spread.alias("spread"), F.coalesce(part, F.lit("")).alias("part"), own.alias("mask"), F.sha2(text, 256).alias("same")
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = judged.join(marks.withColumn("spread", F.lit(0).cast("long")), ["doc_id", "spread"], "left")
    kind = ["part", "mask", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    rows = judged.groupBy("doc_id", "spread", "same", *kind).agg(F.count("*").alias("n"))
    kind = ["part", "mask", "good", "toxic"]
    copies = rows.groupBy("same", *kind).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("first"),
        F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"),
    )
    smallest = F.min("first").over(Window.partitionBy("same"))
    passing = F.when(F.col("first") == smallest, F.col("n_first")).otherwise(0) + F.col("n_unnamed")
    copies = copies.withColumn("passing", passing)
    split = F.inline(
        F.array(
            F.struct(F.col("mask").alias("whole"), F.col("passing").alias("count")),
            F.struct(F.col("mask").bitwiseOR(F.lit(16)).alias("whole"), (F.col("n") - F.col("passing")).alias("count")),
        )
    )
    found = copies.select("part", "good", "toxic", split).where("count > 0")
    return found.groupBy("part", F.col("whole").alias("mask"), "good", "toxic").agg(F.sum("count").alias("n"))


def audited(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """600 rows per part: what happens at every step of every order of the filters A to E.

    ``kept`` counts documents left after the step, ``removed`` those it takes, ``redundant`` those it would take had
    an earlier step not done so, ``unique_fails`` those that fail only its filter. ``good_lost`` and ``toxic_lost``
    are the removed documents that ``labels`` (doc_id, quality, toxic) marks so in any row. ``shapley`` is what the filter removes
    over all orders. Every row counts as a document: rows that repeat a doc_id don't fail E by each other, nor do
    rows without one. Null texts are empty, a null part is the empty string, and no documents give no rows.
    """
    counts = mask_counts(docs, labels, part)
    return counts.groupBy("part").applyInPandas(tallied, f"part string, filter_order string, step int, {COLUMNS}")

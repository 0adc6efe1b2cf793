"""Mixing sources to target weights through a tree of domains, languages and sources.

A token budget flows from the root to the leaves by weight. A node that has too little text
takes all it has, and its siblings share the rest by their weights; only what a whole family
cannot use goes back to its parent's siblings. Each leaf then takes a prefix of its documents,
in an order shuffled anew for every epoch. All of it is DataFrame work: sums per leaf, windows
over the small table of nodes, and one filter of the documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidlens.session import stored

LEVELS = ("domain", "language", "source")
# Each leaf's documents are summed in so many ranges of their shuffled order; only one range is read row by row.
RANGES = 4096

Weights = Mapping[str, Mapping[str, float]]


def words_in(text: Column) -> Column:
    """Words of a text, the token count used when none is given."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def node_weight(level: str, weights: Weights) -> Column:
    """The weight of the node named in column ``level``; one not listed counts as 1."""
    listed = weights.get(level) or {}
    if not listed:
        return F.lit(1.0)
    pairs = [F.lit(x) for name, weight in listed.items() for x in (name, float(weight))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(level)), F.lit(1.0))


def budgets(leaves: DataFrame, total: Column, weights: Weights) -> DataFrame:
    """``leaves`` (the levels and ``capacity``) with ``budget``, their share of ``total`` tokens.

    At every level the children of a node get min(capacity, weight * x), with the same x for all,
    chosen so that the parent's budget is used up. Sorted by capacity / weight, x is the largest
    of (budget - capacity of those before) / (weight of the rest).
    """
    df = leaves.withColumn("budget", F.least(total.cast("double"), F.sum("capacity").over(Window.partitionBy(F.lit(0)))))
    for depth, level in enumerate(LEVELS):
        path, parent = list(LEVELS[: depth + 1]), [F.lit(0), *LEVELS[:depth]]
        nodes = (
            df.groupBy(*path)
            .agg(F.sum("capacity").alias("room"), F.first("budget").alias("given"))
            .withColumn("weight", F.greatest(node_weight(level, weights), F.lit(1e-9)))
        )
        order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), level)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("x", (F.col("given") - before) / rest)
        x = F.max("x").over(Window.partitionBy(*parent))
        nodes = nodes.select(*path, F.greatest(F.least(F.col("room"), F.col("weight") * x), F.lit(0.0)).alias("budget"))
        df = df.drop("budget").join(nodes, path)
    return df


def place(seed: int, epoch: Column) -> Column:
    """Where a document stands in the shuffled order of an epoch."""
    return F.xxhash64(F.col("doc_id"), F.lit(seed), epoch)


def mixed(
    docs: DataFrame,
    domain: Column,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 17,
    tokens: Column | None = None,
) -> DataFrame:
    """The chosen documents, one row per document and epoch: ``doc`` (all columns), ``epoch``, ``n_tokens`` and the levels.

    ``share`` is the size of the mix as a part of all tokens. A leaf may be used up to
    ``max_epochs`` times. The document in which a leaf's budget ends is taken whole. A null domain,
    language or source is the node "unknown". Documents without tokens cost nothing and go with
    their place in the order; repeated rows, and rows without doc_id, share one place and go together.
    """
    names = (domain, F.col("lang"), F.col("source"))
    leaf = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for c, n in zip(names, LEVELS)]
    counted = (words_in(F.col("text")) if tokens is None else F.coalesce(tokens.cast("long"), F.lit(0))).alias("n_tokens")
    slim = stored(docs.select("doc_id", *leaf, counted), "leaf_tokens")
    sums = slim.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("available"))
    every = Window.partitionBy(F.lit(0))
    leaves = sums.withColumns(
        {"capacity": F.col("available") * F.lit(float(max_epochs)), "total": F.sum("available").over(every) * share}
    )
    whole = F.when(F.col("available") > 0, F.floor(F.col("budget") / F.col("available") + 1e-9)).otherwise(max_epochs)
    # Rounded, so that a budget of just all tokens doesn't start another epoch.
    part = F.greatest(F.round(F.col("budget") - F.col("whole") * F.col("available"), 3), F.lit(0.0))
    plan = budgets(leaves, F.col("total"), weights).withColumn("whole", whole)
    plan = plan.select(*LEVELS, "whole", F.when(F.col("available") > 0, part).otherwise(0.0).alias("part"))
    plan = stored(plan, "leaf_budgets")

    # The epoch that is taken in part: find the range of the order in which the budget ends, then the document.
    last = slim.join(plan.where(F.col("whole") < max_epochs), list(LEVELS)).withColumn("at", place(seed, F.col("whole")))
    last = last.withColumn("range", F.floor((F.col("at") / F.lit(2.0**64) + 0.5) * RANGES))
    ranges = last.groupBy(*LEVELS, "range", "part").agg(F.sum("n_tokens").alias("held"))
    order = Window.partitionBy(*LEVELS).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("held").over(order), F.lit(0)))
    ends = ranges.where((F.col("before") < F.col("part")) & (F.col("before") + F.col("held") >= F.col("part")))
    rows = last.join(ends.select(*LEVELS, "range", "before"), [*LEVELS, "range"])
    within = Window.partitionBy(*LEVELS).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    cuts = rows.where(F.col("start") < F.col("part")).groupBy(*LEVELS).agg(F.max("at").alias("cut"))
    plan = stored(plan.join(cuts, list(LEVELS), "left"), "leaf_cuts")

    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    whole = docs.select(F.struct("*").alias("doc"), "doc_id", *leaf, counted)
    chosen = whole.join(plan, list(LEVELS)).withColumn("epoch", epochs)
    taken = (F.col("epoch") < F.col("whole")) | (
        (F.col("epoch") == F.col("whole")) & (place(seed, F.col("whole")) <= F.col("cut"))
    )
    return chosen.where(taken).select("doc", "epoch", "n_tokens", *LEVELS)

"""Exact nearest vectors by inner product, with a pivot table that rules candidates out.

Vectors are lifted onto a sphere, where a larger inner product is a smaller distance. The
distance of every vector to a few pivots is stored once. For a query, the triangle inequality
over each pivot bounds the distance of a candidate from below, hence its score from above;
candidates are scored in the order of that bound until none left can enter the top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidlens.session import stored

PIVOTS = 32
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 16_384


def scaled(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, ``row`` (a number of its own for every row) and ``v``, each component x as floor(scale * x).

    Rows whose id or vector is null or whose vector holds a null or non-finite component are left out.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & whole).select(
        "vec_id", F.monotonically_increasing_id().alias("row"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")
    )


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of integers; a shorter vector counts as ending in zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, v in enumerate(rows):
        out[i, : len(v)] = v
    return out


def lifted_distances(vectors: np.ndarray, pivots: np.ndarray, top: float, query: bool = False) -> np.ndarray:
    """Distances to the lifted pivots. A query keeps a last coordinate of zero, all others end on the sphere."""
    v, p = vectors.astype(float), pivots.astype(float)
    height = np.zeros(len(v)) if query else np.sqrt(np.maximum(top - (v * v).sum(1), 0))
    at = np.sqrt(np.maximum(top - (p * p).sum(1), 0))
    square = (v * v).sum(1)[:, None] + (p * p).sum(1) - 2 * v @ p.T + (height[:, None] - at) ** 2
    return np.sqrt(np.maximum(square, 0))


def search(queries: pd.DataFrame, found: pd.DataFrame, pivots: np.ndarray, top: float, k: int) -> list[tuple]:
    """The ``k`` best candidates of this block for each query: (row, query_id, vec_id, score)."""
    ids, rows = found["vec_id"].to_numpy(), found["row"].to_numpy()
    c, q = matrix(found["v"], pivots.shape[1]), matrix(queries["v"], pivots.shape[1])
    table = np.array(found["to_pivots"].tolist(), np.float32)
    own = lifted_distances(q, pivots, top, query=True).astype(np.float32)
    out = []
    for row, query_id, vector, distances in zip(queries["row"].to_numpy(), queries["vec_id"].to_numpy(), q, own):
        gap = np.zeros(len(c), np.float32)
        for p in range(len(distances)):
            np.maximum(gap, np.abs(table[:, p] - distances[p]), out=gap)
        # Half a unit and a part in 10,000 cover the rounding of 32-bit distances.
        gap = np.maximum(gap * (1 - 1e-4) - 1e-4 * math.sqrt(top), 0).astype(float)
        bound = (float(vector @ vector) + top - gap * gap) / 2 + 0.5
        order = np.argsort(-bound)
        at, step = 0, 256
        best: list[tuple] = []
        while at < len(c) and (len(best) < k or bound[order[at]] >= -best[-1][0]):
            some = order[at : at + step]
            some = some[rows[some] != row]
            best = sorted(best + list(zip((-(c[some] @ vector)).tolist(), ids[some].tolist())))[:k]
            at, step = at + step, 2 * step
        out += [(row, query_id, i, -s) for s, i in best]
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` highest inner products of each query against all other vectors.

    ``is_query`` is the condition that makes a row a query. Returns query_id, rank (from 1),
    vec_id and score; equal scores go to the smaller vec_id. Rows that share a vec_id are told apart:
    each is a query and a candidate of its own, and only a query's own row is no candidate for it.
    An empty vector counts as all zeros. No usable vectors: no rows.
    """
    out = "query_id long, rank int, vec_id long, score long"
    usable = stored(scaled(vectors, scale), "vectors")
    size = usable.agg(
        F.count("*").alias("n"),
        F.count_if(is_query).alias("queries"),
        F.max(F.size("v")).alias("width"),
        F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("top"),
    ).first()
    if not size["queries"]:
        return vectors.sparkSession.createDataFrame([], out)
    width, top = size["width"], size["top"] or 1.0
    chosen = matrix(pd.Series([r["v"] for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]), width)
    blocks = math.ceil(size["n"] / CANDIDATE_BLOCK)
    query_blocks = math.ceil(size["queries"] / QUERY_BLOCK)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            far = lifted_distances(matrix(rows["v"], width), chosen, top).astype(np.float32)
            yield rows.assign(to_pivots=list(far))

    table = usable.mapInPandas(measure, "vec_id long, row long, v array<bigint>, to_pivots array<float>")

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("row", F.lit(n)), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = usable.where(is_query).select("vec_id", "row", "v", block(query_blocks).alias("q"), every(blocks).alias("c"))
    right = table.select("*", block(blocks).alias("c"), every(query_blocks).alias("q"))

    def pairs(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows = search(queries, found, chosen, top, k) if len(queries) and len(found) else []
        return pd.DataFrame(rows, columns=["row", "query_id", "vec_id", "score"])

    found = "row long, query_id long, vec_id long, score long"
    best = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(pairs, found)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

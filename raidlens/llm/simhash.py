"""SimHash near-duplicates: 64-bit fingerprints, covering bit masks, connected groups.

Two texts are linked when their fingerprints differ in at most three bits. Fifteen bit masks
are built so that any two such fingerprints agree on all bits of at least one mask: give
each bit position a vector of four binary digits, and let mask v keep the positions whose
vector has an odd number of digits in common with v. Three differing positions leave some v
that is orthogonal to all three vectors, so its mask ignores them. Linking inside the masks'
buckets therefore finds every pair, without comparing all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidlens.session import stored

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
# Buckets with more fingerprints than this are split by further masks.
DENSE_BUCKET = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a text: each bit is the majority of that bit over its shingles' hashes."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):  # a very long text needs no more memory than this
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the signed 64-bit ``fingerprint`` of every text."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", hashed("text").alias("fingerprint"))


def covering_masks(radius: int = RADIUS, positions: tuple[int, ...] = tuple(range(64))) -> list[int]:
    """Bit masks such that any two numbers differing in at most ``radius`` of ``positions`` agree on one of them."""
    size = 1 << (radius + 1)
    masks = [0] * size
    for k, position in enumerate(positions):
        for v in range(1, size):
            if ((k % size) & v).bit_count() % 2:
                masks[v] |= 1 << position
    return masks[1:]


def linked(values: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links that connect the distinct unsigned ``values`` exactly as all pairs within ``radius`` would.

    Every value is compared once, with those not yet reached, so a bucket of similar values
    gives one link per value. A bucket holds each fingerprint once, so its size is bounded by the
    fingerprints that share half their bits, not by the number of copies. A dense bucket is first split by masks over the bits in which
    its values differ.
    """
    if len(values) > DENSE_BUCKET:
        differing = int(np.bitwise_or.reduce(values ^ values[0]))
        positions = tuple(i for i in range(64) if differing >> i & 1)
        if len(positions) >= 2 << radius:  # then every mask tells some of the values apart
            links = []
            for mask in covering_masks(radius, positions):
                keys = values & np.uint64(mask)
                order = np.argsort(keys, kind="stable")
                for part in np.split(values[order], np.flatnonzero(np.diff(keys[order])) + 1):
                    links += linked(part, radius)
            return links
    links, rest = [], values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        root = int(reached[0])
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= radius
            links += [(root, int(x)) for x in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def links_between(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between different fingerprints that give the same groups as all pairs within ``radius``."""
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    keyed = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key"),
    )
    buckets = keyed.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("values")).where(F.size("values") > 1)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for values in batch["values"] for x in linked(np.asarray(values).view(np.uint64), radius)]
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return buckets.select("values").mapInPandas(link, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node in ``links`` (a, b).

    Each step points all neighbours of a node at the smallest one, first the larger neighbours,
    then the smaller ones, until nothing changes; links only ever get fewer. Every step is
    written to the shared folder, so a lost executor costs no earlier step.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(smallest, "a")
        smaller = joined.select("a", F.col("m").alias("b")).union(joined.select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = stored(smaller.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id it is linked to.

    Texts without words share the fingerprint zero and are linked like any other. Copies are
    merged before linking, so a large group of copies costs one row. A null doc_id gets a
    fingerprint and a group but never names one; repeated rows are returned once each.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = components(links_between(distinct, radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

"""Repeated passages: every byte covered by a long string that also starts elsewhere in the corpus.

Suffixes are compared by merging, in the way shards' Burrows-Wheeler transforms are merged: an
interleave of all suffixes is refined by one symbol at a time, blocks that split at step n have a
common prefix of n, and blocks that are whole at the full length are the repeated intervals. No
suffix is sorted anew: a step needs only the blocks of the step before and one symbol of each.

Merging whole shards takes as many passes over the corpus as the string has bytes. So the merge
starts from anchors instead of single symbols. Every string of ``length`` bytes has an anchor, the
80 bytes inside it with the smallest hash; equal strings have equal anchors at equal places. Only
anchors that occur twice are kept, with the strings around them, and strings are merged only with
those of the same anchor. Surroundings that are equal as a whole are merged once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidlens.session import stored

LENGTH = 200
ANCHOR = 80
# Bytes hashed at once, and surroundings merged by one task.
SLICE = 1 << 20
SHARD = 50_000

BASE = 0x9E3779B97F4A7C15
PLACES = 21  # low bits of a window's minimum that hold its place


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class Hasher:
    """Rolling hashes modulo 2**64 of all strings in a buffer."""

    up = powers(BASE, 0)
    down = up

    def __init__(self, data: np.ndarray):
        if len(Hasher.up) <= len(data):
            size = 2 * max(len(data), SLICE)
            Hasher.up, Hasher.down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * Hasher.up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        places = start if isinstance(start, np.ndarray) else slice(start.start, start.stop)
        h = (self.sums[end] - self.sums[start]) * Hasher.down[places]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchored(parts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The runs of strings that share an anchor: part, anchor hash, hash of the whole run, start, strings, anchor's offset."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    hashes = Hasher(data)
    n = len(data) - anchor + 1
    grams = hashes(slice(0, n), slice(anchor, None))
    low = np.uint64((1 << PLACES) - 1)
    least = sliding_min((grams & ~low) | (low - np.arange(n, dtype=np.uint64)), length - anchor + 1)
    place = (low - (least & low)).astype(np.int64)
    part = np.repeat(np.arange(len(parts)), sizes)[: len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + length <= (first + sizes)[part])
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(place[inside]) != 0) | (np.diff(part[inside]) != 0)
    begin = np.flatnonzero(new)
    start, count = inside[begin], np.diff(np.append(begin, len(inside)))
    at, own = place[start], part[start]
    whole = hashes(start, start + count + (length - 1)) + (at - start).astype(np.uint64) * np.uint64(BASE)
    return own, grams[at], whole, start - first[own], count, at - start


def anchors(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """One row per anchor and place: key, gram, around (hash), start, strings, offset."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, keys, starts, held = [], [], [], 0
            for key, text in zip(batch["key"], batch["text"]):
                for at in range(0, len(text) - length + 1, SLICE):  # a long text in slices that share length - 1 bytes
                    parts.append(text[at : at + SLICE + length - 1])
                    keys.append(key)
                    starts.append(at)
                    held += len(parts[-1])
                    if held >= SLICE - length:
                        yield rows(parts, keys, starts)
                        parts, keys, starts, held = [], [], [], 0
            if parts:
                yield rows(parts, keys, starts)

    def rows(parts: list[bytes], keys: list[int], starts: list[int]) -> pd.DataFrame:
        own, gram, around, start, count, offset = anchored(parts, length, anchor)
        return pd.DataFrame(
            {
                "key": np.array(keys)[own],
                "gram": gram.view(np.int64),
                "around": around.view(np.int64),
                "start": start + np.array(starts)[own],
                "strings": count,
                "offset": offset,
            }
        )

    return docs.where(F.length("text") >= length).mapInPandas(
        find, "key long, gram long, around long, start long, strings int, offset int"
    )


def refined(blocks: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The next step of the interleave: blocks split by one more symbol, numbered in order."""
    return np.unique(blocks * 257 + symbols, return_inverse=True)[1]


def merged(rows: pd.DataFrame, length: int, anchor: int) -> list[list[int]]:
    """For each run (gram, offset, strings, copies, text), its repeated strings as [from, to, from, to, ...]."""
    side = length - anchor
    n = len(rows)
    offset, strings = rows["offset"].to_numpy(np.int64), rows["strings"].to_numpy(np.int64)
    copies = rows["copies"].to_numpy(np.int64)
    text = np.full((n, 2 * side + anchor), 256, np.int64)  # 256: beyond the run
    for i, (t, o) in enumerate(zip(rows["text"], offset)):
        text[i, side - o : side - o + len(t)] = np.frombuffer(t, np.uint8)
    blocks = np.unique(rows["gram"].to_numpy(), return_inverse=True)[1]
    for k in range(side, side + anchor):  # equal hashes are not yet equal anchors
        blocks = refined(blocks, text[:, k])
    right = [blocks]
    for k in range(side + anchor, 2 * side + anchor):
        right.append(refined(right[-1], text[:, k]))
    repeated = np.zeros((n, side + 2), bool)
    for left in range(side + 1):  # strings that start ``left`` bytes before the anchor
        if left:
            blocks = refined(blocks, text[:, side - left])
        has = np.flatnonzero((left <= offset) & (left > offset - strings))
        if len(has):
            same = np.unique(blocks[has] * n + right[side - left][has], return_inverse=True)[1]
            repeated[has, offset[has] - left + 1] = np.bincount(same, copies[has])[same] > 1
    edges = np.diff(repeated, axis=1, append=False)
    return [np.flatnonzero(e).tolist() for e in edges]


def spans(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """key and ``spans``, the removed ranges [start, end) of each text (key, text) that has any; they may overlap."""
    found = stored(anchors(docs, length, anchor), "anchors")
    twice = found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    shared = stored(found.join(twice, "gram"), "shared_anchors")
    buckets = math.ceil(shared.count() / SHARD) or 1

    # One text per different surrounding, and only where some surrounding of the anchor is alone.
    kinds = shared.groupBy("gram", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "strings", "offset")).alias("at")
    )
    kinds = stored(kinds, "surroundings")
    alone = kinds.groupBy("gram").agg(F.min("copies").alias("least")).where("least = 1").select("gram")
    asked = kinds.join(alone, "gram").groupBy(F.col("at.key").alias("key")).agg(
        F.collect_list(F.struct("gram", "around", "copies", "at.start", "at.strings", "at.offset")).alias("runs")
    )
    cut = docs.join(asked, "key").select("text", F.explode("runs").alias("run"))
    cut = cut.select("run.*", F.expr(f"substring(text, int(run.start + 1), int(run.strings + {length - 1}))").alias("text"))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[["gram", "around"]].assign(edges=merged(rows, length, anchor))

    compared = (
        cut.withColumn("bucket", F.pmod(F.xxhash64("gram"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandas(merge, "gram long, around long, edges array<int>")
    )
    # A surrounding that was not compared has copies: all its strings repeat.
    edges = F.coalesce("edges", F.array(F.lit(0), F.col("strings")))
    ranges = F.transform(
        F.filter(edges, lambda x, i: i % 2 == 0),
        lambda x, i: F.struct(
            (F.col("start") + x).alias("start"), (F.col("start") + F.get(edges, 2 * i + 1) + length - 1).alias("end")
        ),
    )
    return (
        shared.join(compared, ["gram", "around"], "left")
        .select("key", F.explode(ranges).alias("span"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def without_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``doc`` (the document's columns but its text), ``n_bytes``, ``removed`` (the maximal removed ranges) and ``kept`` (the other bytes).

    Texts count as UTF-8 bytes; matches never cross documents, but may lie in one document and may
    overlap. Strings are judged on the input, not on what is left. A null text is empty. Repeated
    rows are copies of each other, so their texts go. Rows are told apart by a 64-bit hash of
    doc_id and text.
    """
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    others = F.struct(*[c for c in docs.columns if c != "text"])
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), others.alias("doc"), body.alias("text"))
    found = spans(keyed.select("key", "text"), length, anchor)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, kept = [], []
            for text, ranges in zip(batch.pop("text"), batch.pop("spans")):
                runs: list[list[int]] = []
                for r in ranges if ranges is not None else ():
                    if runs and r["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], r["end"])
                    else:
                        runs.append([r["start"], r["end"]])
                ends = [0, *(e for _, e in runs)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(s for s, _ in runs), len(text)])))
                removed.append([{"start": s, "end": e} for s, e in runs])
            yield batch.assign(removed=removed, kept=kept)

    joined = keyed.join(found, "key", "left").select("doc", F.length("text").cast("long").alias("n_bytes"), "text", "spans")
    ranges = F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    schema = joined.select("doc", "n_bytes", ranges.alias("removed"), F.lit(None).cast("binary").alias("kept")).schema
    return joined.mapInPandas(cut, schema)

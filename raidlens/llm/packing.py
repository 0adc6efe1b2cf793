"""Packing tokenized documents into sequences of a fixed length with as little waste as possible.

A document becomes its subword ids and an end id; only a document longer than a sequence is
cut. Pieces are dealt by hash into shards of bounded size, and each shard is packed by
best-fit and then improved by local search: pieces move between sequences that are not full,
alone, one for one or one for two, whenever that raises the sum of squared fills, until the
emptiest sequences are gone. Only lengths travel between machines, never texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidlens.llm.tokens import encoder, vocabulary_path
from raidlens.session import stored

CAPACITY = 2048
END_ID = 0
# Pieces packed together by one task.
SHARD_PIECES = 50_000


def pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32."""
    path = vocabulary_path(vocabulary)
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"].tolist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # Pandas would turn numbers beside a null into floats, so an id travels as text.
    texts = docs.select(F.col("doc_id").cast("string"), "text")
    found = texts.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


class Bins:
    """Sequences being filled, with an index of what would fit where."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[int]] = []
        self.free: list[int] = []
        self.by_free: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.open = 0  # bit f is set if some sequence has exactly f places left

    def _file(self, b: int, free: int) -> None:
        old = self.free[b]
        self.by_free[old].discard(b)
        if not self.by_free[old]:
            self.open &= ~(1 << old)
        self.free[b] = free
        self.by_free[free].add(b)
        self.open |= 1 << free

    def fit(self, length: int, but: int = -1) -> int:
        """The fullest sequence with room for ``length``, or -1."""
        rest = self.open >> length
        while rest:
            low = length + (rest & -rest).bit_length() - 1
            for b in self.by_free[low]:
                if b != but and self.items[b]:
                    return b
            rest = (self.open >> (low + 1)) << (low + 1 - length)
        return -1

    def put(self, b: int, item: int, length: int) -> int:
        if b < 0:
            b = len(self.items)
            self.items.append([])
            self.free.append(self.capacity)
            self.by_free[self.capacity].add(b)
        self.items[b].append(item)
        self._file(b, self.free[b] - length)
        return b

    def take(self, b: int, item: int, length: int) -> None:
        self.items[b].remove(item)
        self._file(b, self.free[b] + length)


def pack(lengths: list[int], capacity: int = CAPACITY, tries: int = 400) -> list[list[int]]:
    """Positions in ``lengths`` by sequence. Every length is from 1 to ``capacity``.

    Best-fit, longest first, then local search on the emptiest sequences. ``tries`` bounds how
    many partners one piece is compared with; it limits the search, not what is packed.
    """
    bins = Bins(capacity)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bins.put(bins.fit(lengths[item]), item, lengths[item])
    best = math.ceil(sum(lengths) / capacity) if lengths else 0
    used = len(bins.items)
    for b in sorted(range(len(bins.items)), key=lambda b: -bins.free[b]):
        if used <= best:
            break
        if not bins.free[b]:  # an earlier move has filled it
            continue
        moved = True
        while moved and bins.items[b]:
            moved = any(_improve(bins, b, item, lengths, tries) for item in sorted(bins.items[b], key=lambda i: -lengths[i]))
        used -= not bins.items[b]
    return [x for x in bins.items if x]


def _improve(bins: Bins, b: int, item: int, lengths: list[int], tries: int) -> bool:
    """Move ``item`` out of ``b``, alone or against one or two shorter pieces, if a fuller sequence gains."""
    size = lengths[item]
    if (to := bins.fit(size, b)) >= 0:
        bins.take(b, item, size)
        bins.put(to, item, size)
        return True
    seen, chosen = 0, None
    rest = bins.open & ~1  # the sequences that are not full
    while rest and seen < tries:
        free = (rest & -rest).bit_length() - 1
        rest &= rest - 1
        for to in bins.by_free[free]:
            if to == b or bins.free[to] > bins.free[b] or not bins.items[to]:
                continue
            seen += 1
            # Pieces of equal length are alike, so one or two of each length stand for all.
            alike: dict[int, list[int]] = {}
            for i in bins.items[to]:
                alike.setdefault(lengths[i], []).append(i)
            own = [i for same in alike.values() for i in same[:2]]
            for out in (*((i,) for i in own), *combinations(own, 2)):
                back = sum(lengths[i] for i in out)
                if size - free <= back < size and (chosen is None or free + back - size < chosen[0]):
                    chosen = (free + back - size, to, out)
            if seen >= tries or chosen and not chosen[0]:
                break
        if chosen and not chosen[0]:
            break
    if chosen is None:
        return False
    _, to, out = chosen
    for i in out:
        bins.take(to, i, lengths[i])
    bins.take(b, item, size)
    bins.put(to, item, size)
    for i in out:
        bins.put(b, i, lengths[i])
    return True


def packed(
    docs: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES, vocabulary: str | None = None
) -> DataFrame:
    """Every piece with the sequence that holds it and its place there (sequence_id, offset).

    A null or empty text is one piece holding the end id. Repeated rows are packed once each,
    also if their doc_id is equal or null. An empty table gives an empty result.
    """
    cut = stored(pieces(docs, capacity, vocabulary), "pieces")
    shards = max(1, math.ceil(cut.count() / shard_pieces))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = [0] * len(rows), [0] * len(rows)
        for k, items in enumerate(pack(lengths, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = k, at
                at += lengths[i]
        base = int(rows["shard"].iloc[0]) << 32
        return rows.drop(columns="shard").assign(sequence_id=[base + k for k in sequence], offset=offset)

    # The seeded numbers depend only on the stored table, so a repeated task deals the same shards.
    spread = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.rand(7)), F.lit(shards))
    found = (
        cut.select(F.col("doc_id").cast("string"), "piece", "start", "length", "ids_crc32", spread.alias("shard"))
        .groupBy("shard")
        .applyInPandas(fill, "doc_id string, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))

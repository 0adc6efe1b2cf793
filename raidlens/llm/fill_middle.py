"""Fill-in-the-middle examples: a text cut at two places and put together in another order.

A model trained on them learns to write what stands between a given beginning and end. Texts are cut
between tokens: a word with the white space before it, or white space that ends the text. The tokens
of a whole Arrow column are found at once, eight bytes at a time: the UTF-8 bytes are read as 64-bit
words, arithmetic on a word marks the bytes that end a token, and marks are counted per word. A cut is
then one search in the running counts and one selection inside the word found. Python sees only where
to cut; Spark puts the parts together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")

# Eight equal bytes in a word.
EACH = np.uint64(0x0101010101010101)
TOP = EACH * np.uint64(0x80)


def each(byte: int) -> np.uint64:
    return EACH * np.uint64(byte)


def token_ends(data: np.ndarray) -> np.ndarray:
    """Bytes as 64-bit words in which 0x80 marks each byte that is not white space but stands before white space.

    White space is a space or one of the five control characters from tab to carriage return.
    """
    words = np.zeros(len(data) // 8 + 1, "<u8")
    words.view(np.uint8)[: len(data)] = data
    low = words & each(0x7F)
    # Adding to seven bits sets the top bit of a byte exactly if it reaches a bound, and never carries.
    blank = ((low ^ each(0x20)) + each(0x7F)) ^ TOP
    blank |= (low + each(0x80 - 0x09)) & ~(low + each(0x80 - 0x0E))
    blank &= ~words & TOP
    following = blank >> np.uint64(8)
    following[:-1] |= blank[1:] << np.uint64(56)
    return following & ~blank


class Marks:
    """Counts and finds the marked bytes of many words."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.counts = np.bitwise_count(words).astype(np.int64)
        self.upto = np.cumsum(self.counts)

    def before(self, place: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each place."""
        word, byte = place // 8, (place % 8).astype(np.uint64)
        part = self.words[word] & ((np.uint64(1) << (np.uint64(8) * byte)) - np.uint64(1))
        return self.upto[word] - self.counts[word] + np.bitwise_count(part)

    def place(self, rank: np.ndarray) -> np.ndarray:
        """Where the marked byte of each rank lies, counted from 1."""
        word = np.searchsorted(self.upto, rank)
        inside = (rank - self.upto[word] + self.counts[word]).astype(np.uint64)
        # Byte i of the product counts the marks in bytes 0 to i; those that reach the rank lie at or after it.
        running = (self.words[word] >> np.uint64(7)) * EACH
        reached = ((running | TOP) - inside * EACH) & TOP
        return 8 * word + 8 - np.bitwise_count(reached)


def cut_places(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """How many tokens each text has, and the two byte offsets that two numbers choose, the smaller first.

    A number chooses the cut after as many tokens as it leaves when divided by the number of cuts.
    """
    texts = texts.cast(pa.large_binary())
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)[places[0] : places[-1]]
    places = places - places[0]
    start, end = places[:-1], places[1:]
    ends = token_ends(data)
    ends.view(np.uint8)[end[end > start] - 1] = 0x80  # the last byte of a text ends a token, whatever follows
    marks = Marks(ends)
    before = marks.before(start)
    n = marks.before(end) - before

    def cut(numbers: pa.Array) -> np.ndarray:
        after = numbers.to_numpy(zero_copy_only=False) % (n + 1)
        out = np.zeros(len(n), np.int64)
        some = after > 0
        out[some] = marks.place((before + after)[some]) + 1 - start[some]
        return out

    a, b = cut(one), cut(other)
    return pa.StructArray.from_arrays([pa.array(x) for x in (n, np.minimum(a, b), np.maximum(a, b))], ["n_tokens", "first", "second"])


def transformed(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc`` (the whole row), ``n_tokens``, ``form``, ``prefix``, ``middle`` and ``output`` of every row.

    ``rate`` per cent of the texts are cut; of these, ``suffix_first`` per cent get the form ``spm``
    (suffix, prefix, middle), the others ``psm``. The choice depends only on ``seed`` and doc_id, so repeated
    rows get equal outputs; rows without doc_id are drawn alike. Texts that are empty, or hold a marker
    themselves, stay ``plain``: their output is the text and their parts are null. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    plain = (text == "") | (h[2] % 100 >= rate)
    for marker in MARKERS:
        plain = plain | text.contains(marker)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    places = F.arrow_udf(cut_places, "n_tokens long, first long, second long")
    cut = docs.select(F.struct("*").alias("doc"), text.alias("text"), form.alias("form"), h[0].alias("one"), h[1].alias("other"))
    cut = cut.withColumn("at", places(F.col("text").cast("binary"), "one", "other"))

    def part(start: Column, length: Column) -> Column:
        data = F.col("text").cast("binary")
        return F.when(F.col("form") != "plain", F.substring(data, (start + 1).cast("int"), length.cast("int")).cast("string"))

    first, second = F.col("at.first"), F.col("at.second")
    parts = {
        "prefix": part(F.lit(0), first),
        "middle": part(first, second - first),
        "suffix": part(second, F.octet_length("text") - second),
    }
    cut = cut.withColumns(parts)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
        .otherwise(F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
    )
    return cut.select("doc", F.col("at.n_tokens").alias("n_tokens"), "form", "prefix", "middle", output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""

    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substring_index(output, right, 1), left, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    return F.when(form == "spm", spm).when(form == "psm", psm).otherwise(output)

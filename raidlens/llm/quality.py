"""Quality rules: a threshold table compiled into one projection of Spark expressions.

Each rule bounds one measure of a text. ``judge`` turns the whole table into columns
of a single projection, so a corpus is judged in one pass over its scan, without a
shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidlens.operators.events import barrier

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on with be by as are this from or an at not have "
    "der die das und ist in zu den mit von ein eine nicht auf für sich dem des im auch als "
    "le la les de des et un une du en est que qui dans pour sur pas au par avec "
    "el los las y del que en un una por con para es se no lo su al más como"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``low`` and ``high`` (a missing bound is open)."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "mean_word_length", 2.0, 14.0),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("exclamations", "exclamations_per_word", high=0.2),
    Rule("stop_words", "n_stop_words", low=2),
    Rule("duplicate_lines", "duplicate_line_ratio", high=0.5),
)


def count_of(text: Column, characters: str) -> Column:
    """How many of ``characters`` the text holds."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(words: Column, grams: Column) -> Column:
    """Words inside a window of three that occurs twice or more in the text.

    ``grams`` holds the 64-bit hash of each window. Only a text with equal hashes is sorted:
    the positions of repeated windows, in order, then each add the words that the one before
    does not cover.
    """
    positions = F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ordered = F.sort_array(positions)
    # The window array is bound once by a one-element transform, so the filter reads it without computing it again.
    starts = F.transform(
        F.array(ordered),
        lambda o: F.sort_array(
            F.transform(
                F.filter(
                    o,
                    lambda x, k: F.coalesce(x["h"] == F.get(o, k - 1)["h"], F.lit(False))
                    | F.coalesce(x["h"] == F.get(o, k + 1)["h"], F.lit(False)),
                ),
                lambda x: x["i"],
            )
        ),
    )[0]
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(covered).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``measures``; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    split = F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "")
    df = docs.withColumn("measures", F.struct(split.alias("words")))
    words = F.col("measures")["words"]
    grams = F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split(body, "\n"), lambda x: F.translate(x, BLANKS, "") != "")
    stop = F.array(*[F.lit(w) for w in sorted(set(STOP_WORDS))])
    df = df.withColumn("measures", F.struct(words.alias("words"), grams.alias("grams"), lines.alias("lines")))
    m = F.col("measures")
    counts = {
        "n_words": F.size(m["words"]).cast("long"),
        "word_chars": F.length(F.translate(body, BLANKS, "")).cast("long"),
        "n_symbols": count_of(body, SYMBOLS),
        "n_exclamations": count_of(body, "!"),
        "n_lines": F.size(m["lines"]).cast("long"),
        "n_dup_lines": (F.size(m["lines"]) - F.size(F.array_distinct(m["lines"]))).cast("long"),
        "n_repeat_words": repeated_words(m["words"], m["grams"]),
        "n_stop_words": F.size(F.array_intersect(F.transform(m["words"], F.lower), stop)).cast("long"),
    }
    df = df.withColumn("measures", F.struct(*[c.alias(k) for k, c in counts.items()]))
    ratios = {
        "mean_word_length": F.try_divide(m["word_chars"], m["n_words"]),
        "symbols_per_word": F.try_divide(m["n_symbols"], m["n_words"]),
        "exclamations_per_word": F.try_divide(m["n_exclamations"], m["n_words"]),
        "duplicate_line_ratio": F.try_divide(m["n_dup_lines"], m["n_lines"]),
    }
    df = df.withColumn("measures", F.struct("measures.*", *[F.coalesce(c, F.lit(0.0)).alias(k) for k, c in ratios.items()]))
    # A filter on a verdict stays above the barrier, so no measure is computed again for it.
    return barrier(df, [c for c in docs.columns if c != "measures"], ["measures"])


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, min_words: int = 50) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed``, ``failed_rules`` (their names) and ``kept``.

    The base check rejects texts of fewer than ``min_words`` words and texts of which more than
    half the words repeat; then every rule of the table must hold. Rows are judged one by one:
    repeated rows get equal verdicts, an empty or null text fails the base check. The added
    columns replace columns of the same names.
    """
    m = F.col("measures")
    broken = []
    for rule in rules:
        value = m[rule.measure]
        out = F.lit(False)
        if rule.low is not None:
            out = out | (value < rule.low)
        if rule.high is not None:
            out = out | (value > rule.high)
        broken.append(F.when(out, F.lit(rule.name)))
    base = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return (
        measured(docs, text)
        .withColumns({"base_failed": base, "failed_rules": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )

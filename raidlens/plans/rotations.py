"""Rotation mining jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.operators import events as ev_ops
from raidlens.operators import prediction, rotations, search
from raidlens.plans.base import LogTables
from raidlens.session import stored


def sequences_of(t: LogTables) -> DataFrame:
    return rotations.cast_sequences(rotations.spell_casts(t.fight_by_line))


def spell_casts(spark: SparkSession, folder: str, player: str | None = None, match: str = "source") -> DataFrame:
    """Each actor's direct damage casts inside every encounter's line slice.

    With ``player``, only that player's; with ``match='line'`` too, all casts on lines that mention the player.
    """
    t = LogTables(spark, folder)
    fight = t.fight_by_line
    if match == "line" and player is not None:
        naming = ev_ops.distinct_lines(t.lines.where(F.col("line").contains(player)))
        fight = fight.join(naming, ["log_id", "line_no"])
    return rotations.spell_casts(fight, player, match)


def player_rotation_search(spark: SparkSession, folder: str, max_len: int = 5, min_support: int = rotations.DEFAULT_SUPPORT) -> DataFrame:
    """For each name search, the runs of spells repeated on the fight lines that mention the name, whoever cast them.

    Searches for the same text in a log are worked on once.
    """
    t = LogTables(spark, folder)
    # Every cast's line holds the event name, so other lines need no search.
    lines = ev_ops.distinct_lines(t.lines.where(F.col("line").contains("SPELL_DAMAGE")))
    naming = search.lines_with_names(lines, t.lookups)
    casts = rotations.spell_casts(t.fight_by_line).drop("source").join(naming, ["log_id", "line_no"])
    found = rotations.frequent_rotations(rotations.cast_sequences(casts.withColumnRenamed("name", "source")), 2, max_len, min_support)
    searches = t.lookups.select("lookup_id", "log_id", F.col("name").alias("source"))
    return searches.join(found, ["log_id", "source"]).select("lookup_id", "log_id", "encounter_no", "n", "pattern_text", "support")


def cast_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Casts numbered densely per actor and encounter."""
    return sequences_of(LogTables(spark, folder))


def cast_successors(spark: SparkSession, folder: str) -> DataFrame:
    """Every cast lined up with the actor's next four casts."""
    return rotations.cast_successors(sequences_of(LogTables(spark, folder)), 4)


def frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of consecutive spells repeated at least six times."""
    return rotations.frequent_rotations(sequences_of(LogTables(spark, folder)), 2, 2)


def frequent_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three consecutive spells repeated at least six times."""
    return rotations.frequent_rotations(sequences_of(LogTables(spark, folder)), 3, 3)


def frequent_rotations(spark: SparkSession, folder: str, max_len: int = 5, min_support: int = rotations.DEFAULT_SUPPORT) -> DataFrame:
    """Every run of two to ``max_len`` adjacent casts repeated at least ``min_support`` times."""
    return rotations.frequent_rotations(sequences_of(LogTables(spark, folder)), 2, max_len, min_support)


def rotation_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Cast positions where one of the actor's frequent rotations starts."""
    seq = sequences_of(LogTables(spark, folder))
    return rotations.rotation_occurrences(seq, rotations.frequent_rotations(seq, 2, 5), 5)


def longest_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """The longest frequent rotation length per actor and encounter."""
    return rotations.longest_rotation(rotations.frequent_rotations(sequences_of(LogTables(spark, folder)), 2, 5))


def maximal_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Each actor's longest repeated runs, grown with no length cap."""
    return rotations.maximal_rotations(sequences_of(LogTables(spark, folder)))


def next_cast_prediction(spark: SparkSession, folder: str, split: str = "2026-12-28 00:00:00") -> DataFrame:
    """The spell each player was expected to cast next, beside the one really cast, in encounters from ``split`` (UTC) on."""
    t = LogTables(spark, folder)
    return prediction.next_cast_prediction(stored(sequences_of(t), "cast_sequences"), t.encounters, split)

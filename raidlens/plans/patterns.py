"""Pattern mining jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raidlens.operators import patterns, rotations
from raidlens.plans.base import LogTables
from raidlens.plans.rotations import sequences_of


def distinct_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct spells each actor used in damage events per encounter."""
    return patterns.distinct_spells(LogTables(spark, folder).fight_by_time)


def gapped_spell_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Spell orders, gaps allowed, found in at least a tenth of cast sequences."""
    return patterns.gapped_spell_sequences(sequences_of(LogTables(spark, folder)), 0.1, 3)


def spell_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Spell sets used together in at least a tenth of actor-fights."""
    return patterns.spell_sets(patterns.distinct_spells(LogTables(spark, folder).fight_by_time), 0.1)


def recurring_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Rotations a player repeats often in at least three encounters."""
    pats = rotations.frequent_rotations(sequences_of(LogTables(spark, folder)), 2, 5)
    return patterns.recurring_rotations(pats, 3)

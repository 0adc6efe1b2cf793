"""Timeline jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raidlens.operators import timelines
from raidlens.plans.base import LogTables


def damage_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Raid-wide damage per second of each encounter, all sources included."""
    return timelines.damage_timeline(LogTables(spark, folder).fight_by_time)


def healing_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Raid-wide healing per second of each encounter, all sources included."""
    return timelines.healing_timeline(LogTables(spark, folder).fight_by_time)


def active_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct seconds of each encounter's time slice holding any event."""
    return timelines.active_seconds(LogTables(spark, folder).fight_by_time)


def raid_series(spark: SparkSession, folder: str) -> DataFrame:
    """Damage and Heal per second on the seconds-since-first-damage axis."""
    fight = LogTables(spark, folder).fight_by_time
    return timelines.raid_series(timelines.damage_timeline(fight), timelines.healing_timeline(fight))


def rolling_raid_dps(spark: SparkSession, folder: str) -> DataFrame:
    """Each encounter's raid damage smoothed with a trailing five-second average."""
    return timelines.rolling_raid_dps(timelines.damage_timeline(LogTables(spark, folder).fight_by_time), 5)


def peak_damage_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each encounter's ten-second burst window with the most raid damage."""
    return timelines.peak_damage_window(timelines.damage_timeline(LogTables(spark, folder).fight_by_time), 10)

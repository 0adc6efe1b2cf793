"""Cross-log statistics jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raidlens.operators import meters, stats
from raidlens.plans.base import LogTables


def _meters(t: LogTables):
    return meters.dps_meter(t.fight_by_time), meters.hps_meter(t.fight_by_time)


def boss_fight_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per boss: encounters, logs, shortest, mean and longest duration, and zone."""
    t = LogTables(spark, folder)
    return stats.boss_fight_stats(t.encounters, t.bosses)


def raid_size_per_fight(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct players, healers and damage dealers in each encounter."""
    t = LogTables(spark, folder)
    return stats.raid_size_per_fight(t.encounters, t.fight_by_time)


def spell_damage_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's encounter damage broken down by spell, with shares."""
    rows = meters.player_rows(LogTables(spark, folder).fight_by_time, "DAMAGE")
    return stats.spell_damage_share(rows).drop("boss")


def top_spells_by_boss(spark: SparkSession, folder: str) -> DataFrame:
    """The ten spells with the most player damage against each boss."""
    rows = meters.player_rows(LogTables(spark, folder).fight_by_time, "DAMAGE")
    return stats.top_spells_by_boss(stats.spell_damage_share(rows), 10)


def player_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per player across all logs: fights, damage, healing and best DPS."""
    dps, hps = _meters(LogTables(spark, folder))
    return stats.player_career_summary(dps, hps)


def boss_top_players(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best single-fight DPS performances against each boss."""
    dps, _ = _meters(LogTables(spark, folder))
    return stats.boss_top_players(dps, 10)


def boss_dps_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's fight DPS as a percentile among fights against the same boss."""
    dps, _ = _meters(LogTables(spark, folder))
    return stats.boss_dps_percentiles(dps)


def approx_dps_quantiles_by_boss(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate DPS median, p90 and p99 per boss."""
    dps, _ = _meters(LogTables(spark, folder))
    return stats.approx_dps_quantiles_by_boss(dps)


def approx_distinct_players_by_boss(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct players per boss, exact fights."""
    dps, hps = _meters(LogTables(spark, folder))
    return stats.approx_distinct_players_by_boss(dps, hps)


def pull_over_pull_dps(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's DPS change from the previous pull of the same boss in a log."""
    dps, _ = _meters(LogTables(spark, folder))
    return stats.pull_over_pull_dps(dps)


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, logs, players and player damage per calendar day."""
    t = LogTables(spark, folder)
    dps, hps = _meters(t)
    return stats.daily_activity(t.encounters, dps, hps)


def log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One overview row per uploaded log file."""
    t = LogTables(spark, folder)
    dps, hps = _meters(t)
    return stats.log_summary(t.log_files, t.encounters, dps, hps, t.combat_events)

"""Jobs for reviewing a raid night and comparing guilds, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raidlens.operators import events as ev_ops
from raidlens.operators import audit, harm, meters, pulls, rotations, slicing, timers
from raidlens.plans.base import LogTables
from raidlens.plans.rotations import sequences_of
from raidlens.session import stored


def _suffered(t: LogTables) -> DataFrame:
    """Time-slice rows with the target of each event."""
    events = t.events.select(*ev_ops.EVENT_COLUMNS, "target")
    return slicing.slice_by_time(events, t.encounters)


def pull_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Each log's pulls of each boss in order, with duration and whether the boss died."""
    t = LogTables(spark, folder)
    return pulls.pulls(t.encounters, t.lines).select(
        "log_id", "encounter_no", "boss", "pull_no", "start_ts", "duration_s", "kill"
    )


def guild_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Which guilds beat each boss at each difficulty, after how many pulls, and who was first."""
    t = LogTables(spark, folder)
    return pulls.guild_progress(pulls.pulls(t.encounters, t.lines), t.log_files)


def difficulty_split_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Players ranked only against fights of the same boss, difficulty and group size."""
    t = LogTables(spark, folder)
    fight = t.fight_by_time
    return pulls.difficulty_split_meters(meters.hps_meter(fight), meters.dps_meter(fight), pulls.pulls(t.encounters, t.lines))


def damage_taken(spark: SparkSession, folder: str) -> DataFrame:
    """The damage each player took in every encounter, by attacker and spell."""
    return harm.damage_taken(_suffered(LogTables(spark, folder)))


def death_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every player death, the time since the pull and the last damage taken before it."""
    t = LogTables(spark, folder)
    return harm.death_log(_suffered(t), t.encounters)


def rotation_payoff(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each player's casts that belong to repeated runs, beside their damage per second."""
    t = LogTables(spark, folder)
    sequences = stored(sequences_of(t), "cast_sequences")
    return rotations.rotation_payoff(sequences, meters.dps_meter(t.fight_by_time))


def raid_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a guild's pulls each player took part in, across all its logs, and when last."""
    t = LogTables(spark, folder)
    return pulls.raid_attendance(t.fight_by_time, t.encounters, t.log_files)


def boss_ability_timers(spark: SparkSession, folder: str) -> DataFrame:
    """When each boss first uses an ability and how long it takes to use it again, learned from all pulls."""
    t = LogTables(spark, folder)
    return timers.boss_ability_timers(t.fight_by_time, pulls.pulls(t.encounters, t.lines))


def ranking_audit(spark: SparkSession, folder: str, factor: int = audit.FACTOR) -> DataFrame:
    """Players whose ranking rests on single amounts over ``factor`` times what the spell normally does.

    Every such event is written to a table of its own, with the spell's usual amount.
    """
    rows = stored(audit.meter_rows(LogTables(spark, folder).fight_by_time), "meter_rows")
    return audit.ranking_audit(rows, stored(audit.suspect_events(rows, factor), "suspect_events"))

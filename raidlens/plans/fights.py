"""Jobs that parse logs and find and slice encounters, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raidlens.operators import encounters as enc_ops
from raidlens.operators import events as ev_ops
from raidlens.operators import slicing
from raidlens.plans.base import LogTables


def combat_events(spark: SparkSession, folder: str, year: int = ev_ops.DEFAULT_YEAR) -> DataFrame:
    """Every raw line parsed into one typed event; copies count once. ``year`` is that of logs without metadata."""
    return LogTables(spark, folder, year).combat_events


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The 26 quote-aware positional fields of every well-formed line."""
    return ev_ops.split_fields(LogTables(spark, folder).lines)


def event_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Date, time-of-day and event name texts of each line's first field."""
    return ev_ops.event_prefix(LogTables(spark, folder).lines)


def event_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Full timestamp (year rolled over at New Year) and second of each event."""
    return ev_ops.event_timestamps(LogTables(spark, folder).events)


def amount_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The amount field under the 64-bit, zero-for-bad and decimal rules."""
    return ev_ops.amount_rules(LogTables(spark, folder).events)


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that give no event, with the first reason that rules them out."""
    return LogTables(spark, folder).quarantine


def encounter_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Every encounter start and end marker."""
    return enc_ops.encounter_markers(LogTables(spark, folder).combat_events)


def encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Every boss encounter: a start marker paired with the next marker, an end."""
    return LogTables(spark, folder).encounters


def first_encounter(spark: SparkSession, folder: str, by: str = "line") -> DataFrame:
    """The single-fight rule: first start and first end of each log, independently, ``by`` 'line' or 'time'."""
    return enc_ops.first_encounter(LogTables(spark, folder).combat_events, by)


def unpaired_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Markers that belong to no encounter."""
    t = LogTables(spark, folder)
    return enc_ops.unpaired_markers(t.combat_events, t.encounters)


def fight_events_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Events strictly between each encounter's marker timestamps."""
    return LogTables(spark, folder).fight_by_time


def fight_events_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Events strictly between each encounter's marker lines."""
    return LogTables(spark, folder).fight_by_line.select(*slicing.FIGHT_COLUMNS)


def fight_chronology(spark: SparkSession, folder: str) -> DataFrame:
    """Time-slice events of each encounter with their position in time order."""
    return slicing.chronology(LogTables(spark, folder).fight_by_time)


def fight_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` events of every encounter in time order."""
    return slicing.preview(LogTables(spark, folder).fight_by_time, n)


def slice_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Events inside an encounter by line position but not by time, or the reverse."""
    t = LogTables(spark, folder)
    return slicing.slice_disagreements(t.fight_by_line, t.fight_by_time)

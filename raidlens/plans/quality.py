"""Validation jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.operators import encounters as enc_ops
from raidlens.operators import events as ev_ops
from raidlens.operators import quality, search
from raidlens.plans.base import LogTables


def duplicate_line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Line positions stored more than once."""
    return quality.duplicate_line_copies(LogTables(spark, folder).lines)


def out_of_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Late lines: events earlier than some lower line of the same log."""
    return quality.out_of_order_lines(LogTables(spark, folder).combat_events)


def event_type_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Events by log and type, inside and outside encounters."""
    t = LogTables(spark, folder)
    return quality.event_type_histogram(t.combat_events, t.fight_by_time)


def log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per log: copies, lines by defect, late lines, unpaired markers, catalogue presence."""
    t = LogTables(spark, folder)
    reasons = t.quarantine.select("log_id", "line_no", "reason").unionByName(
        t.events.select("log_id", "line_no", F.lit(None).cast("string").alias("reason"))
    )
    late = quality.out_of_order_lines(t.combat_events)
    unpaired = enc_ops.unpaired_markers(t.combat_events, t.encounters)
    return quality.log_quality_report(t.lines, reasons, t.combat_events, late, unpaired, t.log_files)


def term_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each user search text, the lines of its log containing it (case-sensitive)."""
    t = LogTables(spark, folder)
    return search.term_line_counts(t.lookups, ev_ops.distinct_lines(t.lines))

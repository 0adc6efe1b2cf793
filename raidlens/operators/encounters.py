"""Boss encounters: start and end markers paired in line order.

Markers are a tiny share of all lines, but a log that is never rotated can
still hold millions of them, so the pairing uses the range-split scans of
``raidlens.operators.scan`` instead of one window per log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidlens.operators import scan

ENCOUNTER_COLUMNS = [
    "log_id",
    "encounter_no",
    "boss",
    "start_line",
    "end_line",
    "start_ts",
    "end_ts",
    "duration_s",
    "minutes",
    "seconds",
]


def encounter_markers(events: DataFrame) -> DataFrame:
    """Every encounter start and end marker: log_id, line_no, ts, kind, boss.

    A name containing ENCOUNTER_START is a start (it wins over END); one
    containing ENCOUNTER_END is an end. Case-sensitive.
    """
    is_start = F.col("event_type").contains("ENCOUNTER_START")
    is_end = F.col("event_type").contains("ENCOUNTER_END")
    return events.where(is_start | is_end).select(
        "log_id",
        "line_no",
        "ts",
        F.when(is_start, "start").otherwise("end").alias("kind"),
        F.col("source").alias("boss"),
    )


def with_duration(enc: DataFrame) -> DataFrame:
    """Adds duration_s (both ends truncated to the second first), minutes, seconds."""
    duration = (F.unix_seconds("end_ts") - F.unix_seconds("start_ts")).cast("bigint")
    return (
        enc.withColumn("duration_s", duration)
        .withColumn("minutes", F.expr("duration_s div 60").cast("bigint"))
        .withColumn("seconds", (F.col("duration_s") % 60).cast("bigint"))
    )


def encounters(events: DataFrame, bucket: int = scan.DEFAULT_BUCKET) -> DataFrame:
    """Each start marker paired with the next marker when that is an end.

    encounter_no numbers a log's encounters 1, 2, ... in line order. Other
    markers (a start after a disconnect, a stray end) are skipped.
    """
    markers = encounter_markers(events)
    paired = scan.with_next(markers, ["kind", "ts"], bucket)
    pairs = paired.where((F.col("kind") == "start") & (F.col("_next.kind") == "end")).select(
        "log_id",
        "line_no",
        "boss",
        F.col("line_no").alias("start_line"),
        F.col("_next.line_no").alias("end_line"),
        F.col("ts").alias("start_ts"),
        F.col("_next.ts").alias("end_ts"),
    )
    numbered = scan.with_rank(pairs, bucket).withColumn("encounter_no", F.col("position") + 1)
    return with_duration(numbered).select(*ENCOUNTER_COLUMNS)


def first_encounter(events: DataFrame, by: str = "line") -> DataFrame:
    """The first start marker and the first end marker of each log, chosen independently.

    ``by='line'`` orders by line_no; ``by='time'`` by ts, then line_no. The
    end may precede the start. A log missing either kind gives no row.
    """
    if by not in ("line", "time"):
        raise ValueError("by must be 'line' or 'time'")
    markers = encounter_markers(events)
    order = F.col("line_no") if by == "line" else F.struct("ts", "line_no")
    row = F.struct("line_no", "ts", "boss")
    is_start = F.col("kind") == "start"
    firsts = markers.groupBy("log_id").agg(
        F.min_by(row, F.when(is_start, order)).alias("_s"),
        F.min_by(row, F.when(~is_start, order)).alias("_e"),
        F.count_if(is_start).alias("_ns"),
        F.count_if(~is_start).alias("_ne"),
    )
    enc = firsts.where((F.col("_ns") > 0) & (F.col("_ne") > 0)).select(
        "log_id",
        F.lit(1).cast("bigint").alias("encounter_no"),
        F.col("_s.boss").alias("boss"),
        F.col("_s.line_no").alias("start_line"),
        F.col("_e.line_no").alias("end_line"),
        F.col("_s.ts").alias("start_ts"),
        F.col("_e.ts").alias("end_ts"),
    )
    return with_duration(enc).select(*ENCOUNTER_COLUMNS)


def unpaired_markers(events: DataFrame, enc: DataFrame | None = None) -> DataFrame:
    """Markers that are neither the start nor the end line of an encounter."""
    if enc is None:
        enc = encounters(events)
    used = enc.select("log_id", F.explode(F.array("start_line", "end_line")).alias("line_no"))
    return encounter_markers(events).join(used, ["log_id", "line_no"], "left_anti")

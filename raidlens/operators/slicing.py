"""Slicing a log into its encounters: interval joins done as equi-joins.

An event belongs to an encounter of its log when it lies strictly between the
two markers, by time or by line position. Joining on ``log_id`` alone and
filtering would compare every event of a log with every encounter of that log
and put the largest log in one task. Instead each encounter is expanded into
the fixed-width bins (minutes, or blocks of lines) that it overlaps, each
event gets its single bin, and the join is an equi-join on (log_id, bin)
followed by the exact bound test. The expanded encounter table is small
(a few rows per fight); adaptive execution broadcasts it while it fits and
shuffles on (log_id, bin) when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a time bin in milliseconds, and of a line bin in lines.
TIME_BIN_MS = 60_000
LINE_BIN = 4096

FIGHT_COLUMNS = [
    "log_id",
    "encounter_no",
    "boss",
    "duration_s",
    "line_no",
    "ts",
    "event_type",
    "source",
    "spell",
    "amount",
]


def _binned_encounters(enc: DataFrame, lo, hi, width: int) -> DataFrame:
    bins = F.when(hi > lo, F.sequence(F.floor(lo / width), F.floor(hi / width)))
    return enc.select(
        "log_id",
        "encounter_no",
        "boss",
        "duration_s",
        "start_line",
        "end_line",
        "start_ts",
        "end_ts",
        F.explode(bins).alias("_bin"),
    )


def _slice(events: DataFrame, enc: DataFrame, event_bin, lo, hi, width: int, inside) -> DataFrame:
    binned = _binned_encounters(enc, lo, hi, width)
    ev = events.withColumn("_bin", F.floor(event_bin / width))
    joined = ev.join(binned, ["log_id", "_bin"]).where(inside)
    extra = [c for c in events.columns if c not in FIGHT_COLUMNS]
    return joined.select(*FIGHT_COLUMNS, *extra)


def slice_by_time(events: DataFrame, enc: DataFrame, bin_ms: int = TIME_BIN_MS) -> DataFrame:
    """Events with start_ts < ts < end_ts, to the millisecond, per encounter."""
    return _slice(
        events,
        enc,
        F.unix_millis("ts"),
        F.unix_millis("start_ts"),
        F.unix_millis("end_ts"),
        bin_ms,
        (F.col("ts") > F.col("start_ts")) & (F.col("ts") < F.col("end_ts")),
    )


def slice_by_line(events: DataFrame, enc: DataFrame, bin_lines: int = LINE_BIN) -> DataFrame:
    """Events with start_line < line_no < end_line, whatever their ts."""
    return _slice(
        events,
        enc,
        F.col("line_no"),
        F.col("start_line"),
        F.col("end_line"),
        bin_lines,
        (F.col("line_no") > F.col("start_line")) & (F.col("line_no") < F.col("end_line")),
    )


def chronology(fight: DataFrame) -> DataFrame:
    """Time-slice events with position 1, 2, ... per encounter by (ts, line_no)."""
    w = Window.partitionBy("log_id", "encounter_no").orderBy("ts", "line_no")
    return fight.withColumn("position", F.row_number().over(w).cast("bigint")).select(
        "log_id", "encounter_no", "position", "line_no", "ts", "event_type", "source", "spell", "amount"
    )


def preview(fight: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` events of every encounter in time order.

    The filter on a row number is planned as a per-group limit, so each
    encounter keeps only ``n`` rows before the final window.
    """
    return chronology(fight).where(F.col("position") <= n)


def slice_disagreements(by_line: DataFrame, by_time: DataFrame) -> DataFrame:
    """Events inside an encounter by one slicing rule but not the other."""
    key = ["log_id", "encounter_no", "line_no"]
    a = by_line.select(*key, "ts", F.lit(True).alias("_l"))
    b = by_time.select(*key, F.col("ts").alias("_ts_t"), F.lit(True).alias("_t"))
    j = a.join(b, key, "full_outer")
    return j.where(F.col("_l").isNull() | F.col("_t").isNull()).select(
        *key,
        F.when(F.col("_t").isNull(), "line_only").otherwise("time_only").alias("side"),
        F.coalesce("ts", "_ts_t").alias("ts"),
    )

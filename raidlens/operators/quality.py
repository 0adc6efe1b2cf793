"""Validation of uploaded logs: copies, late lines, event counts, defects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidlens.operators import scan


def z(name: str):
    """A count column, 0 where the log had no such rows."""
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def duplicate_line_copies(lines: DataFrame) -> DataFrame:
    """(log_id, line_no) stored more than once, with the copy count and whether all texts agree."""
    g = lines.groupBy("log_id", "line_no").agg(
        F.count("*").alias("copies"),
        F.count("line").alias("_non_null"),
        F.min("line").alias("_lo"),
        F.max("line").alias("_hi"),
    )
    same = (F.col("_non_null") == 0) | ((F.col("_non_null") == F.col("copies")) & (F.col("_lo") == F.col("_hi")))
    return g.where(F.col("copies") > 1).select(
        "log_id", "line_no", F.col("copies").cast("bigint"), same.alias("same_text")
    )


def out_of_order_lines(events: DataFrame, bucket: int = scan.DEFAULT_BUCKET) -> DataFrame:
    """Events whose ts is earlier than that of some lower line of the same log."""
    d = scan.with_prior_max(events.select("log_id", "line_no", "ts"), "ts", "prior_max_ts", bucket)
    return d.where(F.col("ts") < F.col("prior_max_ts")).select(
        "log_id",
        "line_no",
        "ts",
        "prior_max_ts",
        (F.unix_millis("prior_max_ts") - F.unix_millis("ts")).cast("bigint").alias("lag_ms"),
    )


def event_type_histogram(events: DataFrame, fight: DataFrame) -> DataFrame:
    """Events by (log, type): total, inside at least one time slice, and with an amount."""
    inside = fight.select("log_id", "line_no").distinct().withColumn("_in", F.lit(True))
    e = events.join(inside, ["log_id", "line_no"], "left")
    return e.groupBy("log_id", "event_type").agg(
        F.count("*").cast("bigint").alias("events"),
        F.count_if(F.col("_in").isNotNull()).cast("bigint").alias("in_fights"),
        F.count("amount").cast("bigint").alias("with_amount"),
    )


def log_quality_report(
    lines: DataFrame,
    reasons: DataFrame,
    events: DataFrame,
    late: DataFrame,
    unpaired: DataFrame,
    log_files: DataFrame,
) -> DataFrame:
    """Per log: copies and distinct lines, lines by defect, late events, unpaired markers.

    ``reasons`` is one row per distinct line with its malformation reason
    (null for an event line).
    """
    raw = lines.groupBy("log_id").agg(F.count("*").alias("_rows"))
    kinds = reasons.groupBy("log_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("reason") == "blank").alias("blank"),
        F.count_if(F.col("reason") == "header").alias("header"),
        F.count_if(F.col("reason").isNull()).alias("events"),
    )
    amount_kind = F.col("event_type").contains("DAMAGE") | F.col("event_type").contains("HEAL")
    bad = events.groupBy("log_id").agg(F.count_if(amount_kind & F.col("amount").isNull()).alias("bad_amount"))
    late_n = late.groupBy("log_id").agg(F.count("*").alias("late"))
    unpaired_n = unpaired.groupBy("log_id").agg(F.count("*").alias("unpaired_markers"))
    known = log_files.select("log_id").distinct().withColumn("in_catalog", F.lit(True))
    out = raw.join(kinds, "log_id", "left")
    for extra in (bad, late_n, unpaired_n, known):
        out = out.join(extra, "log_id", "left")
    return out.select(
        "log_id",
        (F.col("_rows") - F.col("lines")).cast("bigint").alias("copies"),
        z("lines").alias("lines"),
        z("blank").alias("blank"),
        z("header").alias("header"),
        z("events").alias("events"),
        (z("lines") - z("blank") - z("header") - z("events")).alias("malformed"),
        z("bad_amount").alias("bad_amount"),
        z("late").alias("late"),
        z("unpaired_markers").alias("unpaired_markers"),
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
    )

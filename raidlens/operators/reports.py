"""Report tables: the text lines behind the console and chart output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENC_KEY = ["log_id", "encounter_no"]
REPORT_COLUMNS = [*ENC_KEY, "section", "position", "text"]


def rate_text(rate):
    """A rate to two decimals, halves away from zero; 'n/a' when null."""
    return F.when(rate.isNull(), F.lit("n/a")).otherwise(F.format_string("%.2f", F.round(rate, 2)))


def encounter_report(enc: DataFrame, hps_board: DataFrame, dps_board: DataFrame, patterns: DataFrame) -> DataFrame:
    """Duration, each player's HPS and DPS, and each frequent rotation, as report lines."""
    duration = enc.select(
        *ENC_KEY,
        F.lit("duration").alias("section"),
        F.lit(1).cast("bigint").alias("position"),
        F.format_string("%d min %d s", "minutes", "seconds").alias("text"),
    )

    def board(rows: DataFrame, section: str) -> DataFrame:
        return rows.select(
            *ENC_KEY,
            F.lit(section).alias("section"),
            F.col("rank").cast("bigint").alias("position"),
            F.concat(F.col("source"), F.lit(": "), rate_text(F.col("rate"))).alias("text"),
        )

    order = Window.partitionBy(*ENC_KEY).orderBy(
        F.col("support").desc(), F.col("n").desc(), F.col("source").asc(), F.col("pattern_text").asc()
    )
    rotation = patterns.select(
        *ENC_KEY,
        F.lit("rotation").alias("section"),
        F.row_number().over(order).cast("bigint").alias("position"),
        F.format_string("%s: %s x%d", "source", "pattern_text", "support").alias("text"),
    )
    return duration.unionByName(board(hps_board, "hps")).unionByName(board(dps_board, "dps")).unionByName(rotation)

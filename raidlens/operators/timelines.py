"""Second-by-second raid output of each encounter.

Timelines count every source (boss, pets, non-players), so they need not add
up to the meters. Each is a grouped sum on (log_id, encounter_no, second);
the windows below are partitioned by encounter, never by whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidlens.functions.times import second_of

ENC_KEY = ["log_id", "encounter_no"]


def _timeline(fight: DataFrame, kind: str, out: str) -> DataFrame:
    rows = fight.where(F.lower(F.col("event_type")).contains(kind))
    return rows.groupBy(*ENC_KEY, second_of(F.col("ts")).alias("second")).agg(F.sum("amount").alias(out))


def damage_timeline(fight: DataFrame) -> DataFrame:
    """Raid damage per second: rows whose lower-case event name contains 'damage'."""
    return _timeline(fight, "damage", "dps")


def healing_timeline(fight: DataFrame) -> DataFrame:
    """Raid healing per second: rows whose lower-case event name contains 'heal'."""
    return _timeline(fight, "heal", "hps")


def active_seconds(fight: DataFrame) -> DataFrame:
    """Distinct seconds of each encounter's slice that hold any event."""
    return fight.select(*ENC_KEY, second_of(F.col("ts")).alias("second")).distinct()


def raid_series(damage: DataFrame, healing: DataFrame) -> DataFrame:
    """Damage and Heal per second on one axis: seconds since the first damage second.

    elapsed_s is negative for healing before the first damage and null for
    every row of an encounter without damage.
    """
    d = damage.select(*ENC_KEY, F.lit("Damage").alias("series"), "second", F.col("dps").alias("value"))
    h = healing.select(*ENC_KEY, F.lit("Heal").alias("series"), "second", F.col("hps").alias("value"))
    both = d.unionByName(h)
    w = Window.partitionBy(*ENC_KEY)
    origin = F.min(F.when(F.col("series") == "Damage", F.col("second"))).over(w)
    return both.withColumn(
        "elapsed_s", (F.unix_seconds("second") - F.unix_seconds(origin)).cast("bigint")
    ).select(*ENC_KEY, "series", "second", "elapsed_s", "value")


def rolling_raid_dps(damage: DataFrame, width_s: int = 5) -> DataFrame:
    """Trailing ``width_s``-second average of raid damage; empty seconds count as 0."""
    w = (
        Window.partitionBy(*ENC_KEY)
        .orderBy(F.unix_seconds("second"))
        .rangeBetween(-(width_s - 1), 0)
    )
    total = F.sum(F.coalesce(F.col("dps"), F.lit(0))).over(w)
    return damage.select(*ENC_KEY, "second", (total / F.lit(float(width_s))).alias("rolling_dps"))


def peak_damage_window(damage: DataFrame, width_s: int = 10) -> DataFrame:
    """Each encounter's ``width_s``-second window with the most raid damage.

    Candidate windows start at each timeline second t and cover t .. t+width-1;
    ties go to the earliest start.
    """
    w = Window.partitionBy(*ENC_KEY).orderBy(F.unix_seconds("second")).rangeBetween(0, width_s - 1)
    sums = damage.withColumn("window_damage", F.sum(F.coalesce(F.col("dps"), F.lit(0))).over(w).cast("bigint"))
    best = Window.partitionBy(*ENC_KEY).orderBy(F.col("window_damage").desc(), F.col("second").asc())
    return (
        sums.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select(*ENC_KEY, F.col("second").alias("window_start"), "window_damage")
    )

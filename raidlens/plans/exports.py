"""Whole jobs that write their results to files, and export round trips.

Output goes to a fresh folder inside the session's checkpoint folder; the
folder each writer produces is kept as Spark wrote it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.operators import anonymize, meters, reports, rotations, timelines
from raidlens.plans.base import LogTables
from raidlens.plans.rotations import sequences_of
from raidlens.session import scratch_path, stored
from raidlens.sources import writers

# A bound query over the published views: players at or above a DPS rate.
FIGHT_VIEWS_QUERY = """
SELECT f.log_id, f.encounter_no, f.boss, f.source,
       CAST(SUM(f.amount) AS BIGINT) AS total,
       try_divide(CAST(SUM(f.amount) AS DOUBLE), CAST(MAX(f.duration_s) AS DOUBLE)) AS rate
FROM fights f
WHERE endswith(f.event_type, 'DAMAGE') AND contains(f.source, '-') AND f.source <> f.boss
GROUP BY f.log_id, f.encounter_no, f.boss, f.source
HAVING try_divide(CAST(SUM(f.amount) AS DOUBLE), CAST(MAX(f.duration_s) AS DOUBLE)) >= :min_rate
"""


def _boards(fight: DataFrame, top: int) -> tuple[DataFrame, DataFrame]:
    return meters.leaderboard(meters.hps_meter(fight), top), meters.leaderboard(meters.dps_meter(fight), top)


def _series(hps: DataFrame, dps: DataFrame) -> DataFrame:
    return hps.withColumn("series", F.lit("Heal")).unionByName(dps.withColumn("series", F.lit("Damage")))


def _timeline_series(fight: DataFrame) -> DataFrame:
    d = timelines.damage_timeline(fight).select("log_id", "encounter_no", F.lit("Damage").alias("series"), "second", F.col("dps").alias("value"))
    h = timelines.healing_timeline(fight).select("log_id", "encounter_no", F.lit("Heal").alias("series"), "second", F.col("hps").alias("value"))
    return d.unionByName(h)


def _stored_by_log(df: DataFrame, path: str) -> DataFrame:
    """``df`` written with one folder per log, each log's rows gathered first, and read back."""
    df.hint("rebalance", F.col("log_id")).write.partitionBy("log_id").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def register_views(t: LogTables) -> list[str]:
    """Publish the event, encounter and fight tables as temporary views."""
    t.combat_events.createOrReplaceTempView("events")
    t.encounters.createOrReplaceTempView("encounters")
    t.fight_by_time.createOrReplaceTempView("fights")
    return ["events", "encounters", "fights"]


def sql_fight_views(spark: SparkSession, folder: str, min_rate: float = 0.0) -> DataFrame:
    """Views for ad-hoc SQL, queried with a bound parameter (no text pasting)."""
    t = LogTables(spark, folder)
    register_views(t)
    return t.spark.sql(FIGHT_VIEWS_QUERY, args={"min_rate": float(min_rate)})


def leaderboard_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """HPS and DPS leaderboards written as 'name,rate' text files and read back."""
    t = LogTables(spark, folder)
    hps, dps = _boards(t.fight_by_time, 1000)
    path = scratch_path(t.spark, "leaderboards")
    writers.write_leaderboards(_series(hps, dps), path)
    return writers.read_leaderboards(t.spark, path)


def timeline_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Damage and healing timelines written as CSV per series and log, read back."""
    t = LogTables(spark, folder)
    path = scratch_path(t.spark, "timelines")
    writers.write_timelines(_timeline_series(t.fight_by_time), path)
    return writers.read_timelines(t.spark, path)


def delimited_table_export(
    spark: SparkSession, folder: str, table: str = "combat_events", sep: str = ",", header: bool = True
) -> DataFrame:
    """A whole table (combat_events, encounters or fight_by_time) written as delimited text and read back."""
    t = LogTables(spark, folder)
    df = {"combat_events": lambda: t.combat_events, "encounters": lambda: t.encounters, "fight_by_time": lambda: t.fight_by_time}[table]()
    path = scratch_path(t.spark, "delimited")
    writers.write_delimited(df, path, sep, header)
    return writers.read_delimited(t.spark, path, df.schema, sep, header)


def raid_meter_report(spark: SparkSession, folder: str, top: int = 1000) -> DataFrame:
    """The meters job: both leaderboards per encounter, with files and views as side outputs."""
    t = LogTables(spark, folder)
    # Events are sliced and summed once; everything below reads these sums.
    totals = stored(meters.fight_totals(t.fight_by_time), "fight_totals")
    hps, dps = (meters.leaderboard(meters.meter_of(totals, kind), top) for kind in ("heal", "damage"))
    columns = ["log_id", "encounter_no", "boss", "series", "rank", "source", "total", "rate"]
    boards = stored(_series(hps, dps).select(columns), "leaderboards")
    out = scratch_path(t.spark, "raid-meter")
    writers.write_leaderboards(boards, os.path.join(out, "leaderboards"))
    heal, damage = (meters.seconds_of(totals, kind) for kind in ("heal", "damage"))
    writers.write_timelines(_series(heal, damage), os.path.join(out, "timelines"))
    register_views(t)
    return boards


def actor_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """The totals job: Heal and Damage per actor over line slices, written as a table."""
    t = LogTables(spark, folder)
    totals = meters.actor_totals(t.fight_by_line)
    return _stored_by_log(totals, scratch_path(t.spark, "actor-totals"))


def rotation_mining_report(spark: SparkSession, folder: str) -> DataFrame:
    """The rotation job: frequent rotations and the longest per actor, both written as tables."""
    t = LogTables(spark, folder)
    pats = rotations.frequent_rotations(sequences_of(t), 2, 5)
    out = scratch_path(t.spark, "rotations")
    stored = _stored_by_log(pats, os.path.join(out, "patterns"))
    _stored_by_log(rotations.longest_rotation(stored), os.path.join(out, "longest"))
    return stored.select("log_id", "encounter_no", "source", "n", "pattern_text", "support")


def encounter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text report of every encounter, also written as text with one folder per log."""
    t = LogTables(spark, folder)
    hps, dps = _boards(t.fight_by_time, 1000)
    pats = rotations.frequent_rotations(sequences_of(t), 2, 5)
    report = reports.encounter_report(t.encounters, hps, dps, pats)
    writers.write_report(report, scratch_path(t.spark, "report"))
    return report.select(*reports.REPORT_COLUMNS)


def anonymized_log_export(spark: SparkSession, folder: str, secret: str = "for trials only") -> DataFrame:
    """All event lines with stand-ins for players, also written as one text file per log.

    Equal names get equal stand-ins for the same ``secret``. Publish logs only with a secret of your own: who knows it can
    test which name a stand-in belongs to.
    """
    t = LogTables(spark, folder)
    lines = t.lines.join(t.combat_events.select("log_id", "line_no"), ["log_id", "line_no"], "left_semi")
    found = stored(anonymize.anonymized(lines, t.bosses, secret), "anonymized_lines")
    writers.write_logs(found, scratch_path(t.spark, "anonymized-logs"))
    return found

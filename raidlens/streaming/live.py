"""Live outputs kept up to date by the ingest stream.

Each builder maps the typed events of the logs a batch touched (with raw
lines) to the rows of one output table; the ingest stream replaces those
logs' partitions. An encounter appears once both of its markers are in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidlens.operators import encounters as enc_ops
from raidlens.operators import events as ev_ops
from raidlens.operators import meters, slicing, timelines


def _fights(events: DataFrame):
    typed = events.select(*ev_ops.EVENT_COLUMNS)
    enc = enc_ops.encounters(typed)
    return enc, slicing.slice_by_time(typed, enc)


def meter_rows(events: DataFrame) -> DataFrame:
    """Heal and Damage totals and rates per (encounter, player)."""
    _, fight = _fights(events)
    cols = ["log_id", "encounter_no", "series", "source", "total", "rate"]
    heal = meters.hps_meter(fight).withColumn("series", F.lit("Heal")).select(*cols)
    damage = meters.dps_meter(fight).withColumn("series", F.lit("Damage")).select(*cols)
    return heal.unionByName(damage)


def encounter_rows(events: DataFrame) -> DataFrame:
    """The paired encounters of the touched logs."""
    enc, _ = _fights(events)
    return enc.drop("minutes", "seconds")


def damage_timeline_rows(events: DataFrame) -> DataFrame:
    """Raid damage per second of the touched logs' encounters."""
    _, fight = _fights(events)
    return timelines.damage_timeline(fight)

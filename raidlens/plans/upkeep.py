"""Upkeep of the store of parsed logs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.plans.base import LogTables
from raidlens.session import scratch_path
from raidlens.sources.store import EventStore

CUTOFF = datetime(2027, 1, 1, tzinfo=timezone.utc)


def event_store_refresh(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF, root: str | None = None) -> DataFrame:
    """A store filled with the logs uploaded before ``cutoff``, then brought in step with all of them.

    The second refresh parses only what is new or changed. Returns one row per log: the refresh that last parsed
    it, its events and encounters, and when it begins and ends. ``root`` is the store's folder, a new one by default.
    """
    t = LogTables(spark, folder)
    store = EventStore(t.spark, root or scratch_path(t.spark, "event-store"))
    early = t.log_files.where(F.col("uploaded_at") < F.lit(cutoff)).select("log_id").distinct()
    store.refresh(t.lines.join(early, "log_id", "left_semi"), t.log_files, t.year)
    store.refresh(t.lines, t.log_files, t.year)
    return store.logs()

"""A store of parsed logs: typed events, encounters and quarantined lines, kept in step with the uploads.

Reports read these tables instead of raw text. A refresh compares every log with what was stored of it
and parses only new and changed ones. It adds their rows as a new part and never touches older
files; last it writes the list of logs, which says which part holds which log. Readers go by the newest
list that was written completely, so a refresh that stops half-way changes nothing for them.

Layout under the store's folder: ``events``, ``encounters`` and ``quarantine`` hold one folder ``part=<id>`` per refresh,
``refreshes`` one list of logs. The number of folders doesn't grow with the number of logs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.operators import encounters as enc_ops
from raidlens.operators import events as ev_ops
from raidlens.session import configure, stored
from raidlens.sources.tables import read_folders

EVENTS = (
    "log_id bigint, line_no bigint, ts timestamp, event_type string, source string, spell string, amount bigint, "
    "target string, raw_amount string, has_heal_token boolean, has_damage_token boolean"
)
ENCOUNTERS = (
    "log_id bigint, encounter_no bigint, boss string, start_line bigint, end_line bigint, start_ts timestamp, end_ts timestamp, "
    "duration_s bigint, minutes bigint, seconds bigint"
)
TABLES = {"events": EVENTS, "encounters": ENCOUNTERS, "quarantine": "log_id bigint, line_no bigint, reason string, line string"}

# ``live`` is false for rows that only say that a log's rows in an older part no longer count.
LOGS = (
    "log_id bigint, live boolean, part string, refresh_no bigint, n_lines bigint, text_a bigint, text_b bigint, start_year int, "
    "events bigint, encounters bigint, first_ts timestamp, last_ts timestamp"
)
SIGNATURE = ["n_lines", "text_a", "text_b", "start_year"]


def signatures(lines: DataFrame, log_files: DataFrame | None, year: int) -> DataFrame:
    """What tells whether a log changed: its distinct lines, as a count and two sums of hashes, and its start year.

    Copies of a line and the order of rows make no difference. Only hashes are shuffled, not the text.
    """
    text = F.coalesce("line", F.lit("\0"))
    hashes = [F.xxhash64("line_no", text).alias("a"), F.xxhash64(text, "line_no", F.lit(1)).alias("b")]
    one = lines.select("log_id", "line_no", *hashes).groupBy("log_id", "line_no").agg(F.min("a").alias("a"), F.min("b").alias("b"))
    logs = one.groupBy("log_id").agg(F.count("*").alias("n_lines"), F.bit_xor("a").alias("text_a"), F.bit_xor("b").alias("text_b"))
    if log_files is None:
        return logs.withColumn("start_year", F.lit(year))
    years = log_files.select("log_id", F.col("start_year").cast("int"))
    return logs.join(years, "log_id", "left").withColumn("start_year", F.coalesce("start_year", F.lit(year)))


class EventStore:
    """The parsed logs under ``root``, a folder that only this class writes to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def refreshes(self) -> list[str]:
        """The lists of logs that were written completely, oldest first."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        done = hadoop.Path(f"{self.root}/refreshes/*/_SUCCESS")
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        return sorted(f.getPath().getParent().toString() for f in found or [])

    def listed(self) -> DataFrame:
        """Every row of the newest list of logs."""
        done = self.refreshes()
        return self.spark.read.schema(LOGS).parquet(done[-1]) if done else self.spark.createDataFrame([], LOGS)

    def logs(self) -> DataFrame:
        """One row per stored log: the refresh that last parsed it, its events and encounters, and when it begins and ends."""
        return self.listed().where("live").select("log_id", "refresh_no", "events", "encounters", "first_ts", "last_ts")

    def read(self, name: str) -> DataFrame:
        """The stored ``events``, ``encounters`` or ``quarantine`` of all logs."""
        listed = self.listed()
        parts = {r["part"]: r["live"] for r in listed.groupBy("part").agg(F.max("live").alias("live")).collect()}  # one per refresh
        folder = os.path.join(self.root, name)
        paths = [f"{folder}/part={part}" for part, live in parts.items() if live]
        schema = TABLES[name]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = read_folders(self.spark, paths, "part", schema)
        gone = listed.where(~F.col("live") & F.col("part").isin([p for p, live in parts.items() if live])).select("log_id", "part")
        if not gone.isEmpty():
            rows = rows.join(gone, ["log_id", "part"], "left_anti")
        return rows.drop("part")

    def refresh(self, lines: DataFrame, log_files: DataFrame | None = None, year: int = ev_ops.DEFAULT_YEAR) -> bool:
        """Makes the store hold exactly the logs in ``lines``. Returns whether anything had changed.

        Logs whose lines and start year are as stored are not parsed; logs that are gone leave the store.
        """
        now = signatures(lines, log_files, year)
        before, number = self.listed(), len(self.refreshes()) + 1
        old = before.where("live").select("log_id", F.struct(*SIGNATURE).alias("was"), F.col("part").alias("old_part"))
        compared = now.select("log_id", F.struct(*SIGNATURE).alias("now")).join(old, "log_id", "full_outer")
        changed = stored(compared.where(~F.col("now").eqNullSafe(F.col("was"))), "changed_logs")
        if changed.isEmpty():
            return False
        part = uuid.uuid4().hex
        fresh = changed.where("now is not null").select("log_id", "now.*")
        if number > 1:
            lines = lines.join(fresh.select("log_id"), "log_id", "left_semi")
        parsed = ev_ops.parse_lines(lines, log_files, year)
        events = self.write("events", part, parsed.where("reason is null"))
        self.write("quarantine", part, parsed.where("reason is not null"))
        fights = self.write("encounters", part, enc_ops.encounters(events))
        spans = events.groupBy("log_id").agg(F.count("*").alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        counts = fights.groupBy("log_id").agg(F.count("*").alias("encounters"))
        none = F.lit(0).cast("long")
        new = fresh.join(spans, "log_id", "left").join(counts, "log_id", "left").withColumns(
            {
                "events": F.coalesce("events", none),
                "encounters": F.coalesce("encounters", none),
                "live": F.lit(True),
                "part": F.lit(part),
                "refresh_no": F.lit(number).cast("long"),
            }
        )
        replaced = changed.where("old_part is not null").select("log_id", F.lit(False).alias("live"), F.col("old_part").alias("part"))
        listed = before.where("live").join(replaced.select("log_id"), "log_id", "left_anti").unionByName(before.where("not live"))
        for rows in (new, replaced):
            listed = listed.unionByName(rows, allowMissingColumns=True)
        columns = [c.split()[0] for c in LOGS.split(", ")]
        listed.select(columns).write.parquet(f"{self.root}/refreshes/{number:06d}-{part}")
        return True

    def write(self, name: str, part: str, rows: DataFrame) -> DataFrame:
        """Adds the rows of a part and returns them. They are written as they lie: parsed lines come grouped by log."""
        columns = [c.split()[0] for c in TABLES[name].split(", ")]
        path = f"{self.root}/{name}/part={part}"
        rows.select(columns).write.parquet(path)
        return self.spark.read.schema(TABLES[name]).parquet(path)

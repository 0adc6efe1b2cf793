"""The shared chain of a job over one folder of stored tables.

``LogTables`` gives the DataFrames most jobs start from: typed events, quarantined lines, encounters,
and the two slices of each encounter. They come from a store of parsed logs (see ``sources.store``)
that all jobs of a session share. The first job fills it; later ones parse nothing unless the
input files have changed, and then only the logs that did.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.operators import events as ev_ops
from raidlens.operators import slicing
from raidlens.session import configure, scratch_path
from raidlens.sources import tables
from raidlens.sources.store import EventStore

# Per session, folder and year: the store and the state of the input files it was last compared with.
_shared: dict[tuple[str, str, int], tuple[EventStore, tuple]] = {}


class LogTables:
    """Lazily built DataFrames over the tables stored in ``folder``.

    ``year`` is that of logs without a log_files row. ``store`` is a store of one's own to keep and read
    instead of the session's.
    """

    def __init__(self, spark: SparkSession, folder: str, year: int = ev_ops.DEFAULT_YEAR, store: EventStore | None = None):
        self.spark = configure(spark)
        self.folder = folder
        self.year = year
        self.own_store = store

    @cached_property
    def lines(self) -> DataFrame:
        return tables.combat_log(self.spark, self.folder)

    @cached_property
    def log_files(self) -> DataFrame:
        return tables.log_files(self.spark, self.folder)

    @cached_property
    def lookups(self) -> DataFrame:
        return tables.name_lookups(self.spark, self.folder)

    @cached_property
    def bosses(self) -> DataFrame:
        return tables.boss_catalog(self.spark, self.folder)

    def input_state(self) -> tuple:
        """Changes whenever an input file is added, removed or written again. Reads no file's content."""
        paths = [tables.table_path(self.folder, name) for name in ("combat_log", "log_files")]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
        state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length")))
        return tuple(state.first())

    @cached_property
    def store(self) -> EventStore:
        """The store of parsed logs, in step with the input."""
        if self.own_store:
            self.own_store.refresh(self.lines, self.log_files, self.year)
            return self.own_store
        key = (self.spark.sparkContext.applicationId, self.folder, self.year)
        now = self.input_state()
        store, last = _shared.get(key) or (EventStore(self.spark, scratch_path(self.spark, "event-store")), None)
        if now != last:
            store.refresh(self.lines, self.log_files, self.year)
            _shared[key] = store, now
        return store

    @cached_property
    def events(self) -> DataFrame:
        """Typed events with their target, the text of their amount and the line-token flags."""
        return self.store.read("events")

    @cached_property
    def combat_events(self) -> DataFrame:
        return self.events.select(*ev_ops.EVENT_COLUMNS)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Lines that give no event, with the reason."""
        return self.store.read("quarantine")

    @cached_property
    def encounters(self) -> DataFrame:
        return self.store.read("encounters")

    @cached_property
    def fight_by_time(self) -> DataFrame:
        return slicing.slice_by_time(self.combat_events, self.encounters)

    @cached_property
    def fight_by_line(self) -> DataFrame:
        """Line-slice rows, with the line-token flags."""
        return slicing.slice_by_line(self.events.select(*ev_ops.EVENT_COLUMNS, *ev_ops.LINE_TOKENS.values()), self.encounters)

"""Shared fixtures: a local Spark session and small hand-built combat logs."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="raidlens-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("raidlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def render(ts: str, event: str, source=None, spell=None, amount=None, target="Dummy", spaces=2, date="12/16"):
    """One log line in the client's layout: c2 source, c6 target, c10 spell, c25 amount."""
    head = f"{date} {ts}{' ' * spaces}{event}"
    if spell is None and amount is None:
        return f'{head},0,"{source}"'
    fields = ["0"] * 26
    fields[0] = head
    fields[2] = f'"{source}"'
    fields[6] = f'"{target}"'
    fields[10] = f'"{spell}"' if spell is not None else "0"
    if amount is None:
        return ",".join(fields[:11])
    fields[25] = str(amount)
    return ",".join(fields)


# One fight against a boss whose name has a hyphen (times on 2016-12-16).
MINI = [
    ("20:00:00.100", "SPELL_DAMAGE", "Ana-Realm", "Strike", 999),
    ("20:00:00.900", "ENCOUNTER_START", "Ur-Boss", None, None),
    ("20:00:00.900", "SPELL_DAMAGE", "Ana-Realm", "Strike", 10),
    ("20:00:01.100", "SPELL_HEAL", "Cy-Realm", "Mend", 50),
    ("20:00:02.000", "SPELL_DAMAGE", "Ana-Realm", "Strike", 100),
    ("20:00:02.500", "SPELL_PERIODIC_DAMAGE", "Ana-Realm", "Burn", 200),
    ("20:00:02.700", "SPELL_DAMAGE", "Ur-Boss", "Smash", 1000),
    ("20:00:04.000", "SPELL_DAMAGE", "Wolf", "Bite", 40),
    ("20:00:04.200", "SWING_DAMAGE_LANDED", "Bo-Realm", None, 7),
    ("20:00:05.000", "SPELL_DAMAGE", "Bo-Realm", "Blast", 500),
    ("20:00:05.500", "SPELL_PERIODIC_HEAL", "Cy-Realm", "Renew", 70),
    ("20:00:06.000", "SPELL_HEAL_ABSORBED", "Cy-Realm", "Mend", 5),
    ("20:00:07.000", "SPELL_CAST_SUCCESS", "Bo-Realm", "Blast", None),
    ("20:00:10.100", "ENCOUNTER_END", "Ur-Boss", None, None),
    ("20:00:11.000", "SPELL_HEAL", "Cy-Realm", "Mend", 999),
]


def mini_lines(rows=MINI, log_id=1, **kw):
    out = []
    for i, (ts, event, source, spell, amount) in enumerate(rows):
        target = "Ana-Realm" if (source, spell) in (("Ur-Boss", "Smash"), ("Bo-Realm", "Blast")) and amount else "Dummy"
        out.append((log_id, i, render(ts, event, source, spell, amount, target=target, **kw)))
    return out


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "log_id bigint, line_no bigint, line string")


def log_files_df(spark, years):
    """log_files rows made up for the test: (log_id, start_year)."""
    rows = [(lid, f"log{lid}.txt", "tester", None, None, y, None, None) for lid, y in years.items()]
    return spark.createDataFrame(
        rows,
        "log_id bigint, file_name string, uploader string, guild string, region string, "
        "start_year int, client_build string, uploaded_at timestamp",
    )

"""The store of parsed logs: what a refresh parses, replaces and leaves alone. All lines are made up for the tests."""

import os
import tempfile

import pytest
from conftest import lines_df
from raidlens.sources.store import EventStore


def test_no_logs(spark):
    store = EventStore(spark, os.path.join(tempfile.mkdtemp(prefix="raidlens-store-"), "s"))
    assert not store.refresh(lines_df(spark, []))
    assert store.read("events").count() == store.read("quarantine").count() == store.logs().count() == 0

"""Invariants over the stored tables: results do not depend on how work is split."""

import os
from collections import Counter

import pytest

from raidlens.operators import encounters as enc_ops
from raidlens.operators import quality, scan
from raidlens.plans.base import LogTables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return LogTables(spark, os.path.join(data_dir, "sf0.01"))


def test_encounters_independent_of_range_size(tables):
    events = tables.combat_events
    assert bag(enc_ops.encounters(events, bucket=64)) == bag(enc_ops.encounters(events))


def test_late_lines_independent_of_range_size(tables):
    events = tables.combat_events
    assert bag(quality.out_of_order_lines(events, bucket=50)) == bag(quality.out_of_order_lines(events))


def test_rank_matches_dense_line_order(tables):
    lines = tables.lines.dropDuplicates(["log_id", "line_no"]).select("log_id", "line_no")
    small = {(r["log_id"], r["line_no"]): r["position"] for r in scan.with_rank(lines, bucket=100).collect()}
    by_log = {}
    for (log, no) in small:
        by_log.setdefault(log, []).append(no)
    for log, nos in by_log.items():
        for pos, no in enumerate(sorted(nos)):
            assert small[(log, no)] == pos


def test_first_encounter_agrees_with_pairing_on_clean_logs(tables):
    enc = {r["log_id"]: r for r in tables.encounters.where("encounter_no = 1").collect()}
    first = {r["log_id"]: r for r in enc_ops.first_encounter(tables.combat_events).collect()}
    unpaired = {r["log_id"] for r in enc_ops.unpaired_markers(tables.combat_events, tables.encounters).collect()}
    for log, row in first.items():
        if log in enc and log not in unpaired:
            assert (row["start_line"], row["end_line"]) == (enc[log]["start_line"], enc[log]["end_line"])

"""Golden answers for one small fight, small enough to check by hand."""

import pytest
from conftest import lines_df, log_files_df, mini_lines

from raidlens.operators import encounters as enc_ops
from raidlens.operators import events as ev
from raidlens.operators import meters, slicing, timelines


@pytest.fixture(scope="module")
def mini(spark):
    lines = lines_df(spark, mini_lines())
    events = ev.events_with_line(lines, log_files_df(spark, {1: 2016}))
    enc = enc_ops.encounters(events)
    return events, enc, slicing.slice_by_time(events, enc), slicing.slice_by_line(events, enc)


def test_encounter(mini):
    _, enc, _, _ = mini
    (e,) = enc.collect()
    assert (e["boss"], e["start_line"], e["end_line"], e["duration_s"], e["minutes"], e["seconds"]) == ("Ur-Boss", 1, 13, 10, 0, 10)


def test_slices(mini):
    _, _, by_time, by_line = mini
    assert sorted(r["line_no"] for r in by_time.collect()) == list(range(3, 13))
    assert sorted(r["line_no"] for r in by_line.collect()) == list(range(2, 13))


def test_meters(mini):
    _, _, by_time, _ = mini
    heal = {r["source"]: (r["total"], r["rate"]) for r in meters.hps_meter(by_time).collect()}
    assert heal == {"Cy-Realm": (120, 12.0)}
    board = meters.leaderboard(meters.dps_meter(by_time)).orderBy("rank").collect()
    assert [(r["source"], r["total"], r["rate"], r["rank"]) for r in board] == [
        ("Bo-Realm", 500, 50.0, 1),
        ("Ana-Realm", 300, 30.0, 2),
    ]


def test_timelines(mini):
    _, _, by_time, _ = mini
    def sec(rows, col):
        return sorted((r["second"].second, r[col]) for r in rows.collect())

    assert sec(timelines.damage_timeline(by_time), "dps") == [(2, 1300), (4, 47), (5, 500)]
    assert sec(timelines.healing_timeline(by_time), "hps") == [(1, 50), (5, 70), (6, 5)]
    assert sorted(r["second"].second for r in timelines.active_seconds(by_time).collect()) == [1, 2, 4, 5, 6, 7]


def test_raid_series_negative_offset(mini):
    _, _, by_time, _ = mini
    s = timelines.raid_series(timelines.damage_timeline(by_time), timelines.healing_timeline(by_time))
    got = sorted((r["series"], r["elapsed_s"], r["value"]) for r in s.collect())
    assert got == [("Damage", 0, 1300), ("Damage", 2, 47), ("Damage", 3, 500), ("Heal", -1, 50), ("Heal", 3, 70), ("Heal", 4, 5)]


def test_line_totals(mini):
    _, _, _, by_line = mini
    heal = {r["source"]: r["total"] for r in meters.healing_totals_by_line(by_line).collect()}
    damage = {r["source"]: r["total"] for r in meters.damage_totals_by_line(by_line).collect()}
    assert heal == {"Cy-Realm": 125}
    assert damage == {"Ana-Realm": 310, "Bo-Realm": 507, "Wolf": 40}


def test_name_lookups(spark, mini):
    _, _, by_time, _ = mini
    # Searches made up for the test.
    lookups = spark.createDataFrame(
        [(1, 1, "cy"), (2, 1, "ana"), (3, 1, "bo"), (4, 1, "wolf"), (5, 1, ""), (6, 1, None)],
        "lookup_id bigint, log_id bigint, name string",
    )
    heal = {r["name"]: r["rate"] for r in meters.lookup_rates(lookups, by_time, "heal").collect()}
    damage = {r["name"]: r["rate"] for r in meters.lookup_rates(lookups, by_time, "damage").collect()}
    assert heal == {"cy": 12.5}
    assert damage == {"ana": 30.0, "bo": pytest.approx(150.7)}

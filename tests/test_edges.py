"""Edge cases: headers, spacing, New Year, unpaired markers, odd names, zero durations."""

from conftest import MINI, lines_df, log_files_df, mini_lines, render

from raidlens.functions.fields import HEADER_LINE
from raidlens.operators import encounters as enc_ops
from raidlens.operators import events as ev
from raidlens.operators import meters, slicing


def run(spark, rows, years=None):
    events = ev.events_with_line(lines_df(spark, rows), log_files_df(spark, years or {1: 2016}))
    enc = enc_ops.encounters(events)
    return events, enc, slicing.slice_by_time(events, enc)


def dps(fight):
    return {r["source"]: r["total"] for r in meters.dps_meter(fight).collect()}


def test_three_spaces_and_header(spark):
    rows = [(1, 0, HEADER_LINE)] + [(1, i + 1, line) for _, i, line in mini_lines(spaces=3)]
    _, enc, fight = run(spark, rows)
    (e,) = enc.collect()
    assert (e["start_line"], e["end_line"], e["duration_s"]) == (2, 14, 10)
    assert dps(fight) == {"Ana-Realm": 300, "Bo-Realm": 500}


def test_new_year_crossing(spark):
    rows = [
        (1, 0, render("23:59:58.000", "ENCOUNTER_START", "Ur-Boss", date="12/31")),
        (1, 1, render("23:59:59.500", "SPELL_DAMAGE", "Ana-Realm", "Strike", 100, date="12/31")),
        (1, 2, render("00:00:01.000", "SPELL_DAMAGE", "Ana-Realm", "Strike", 50, date="1/1")),
        (1, 3, render("00:00:08.000", "ENCOUNTER_END", "Ur-Boss", date="1/1")),
    ]
    events, enc, fight = run(spark, rows, {1: 2026})
    (e,) = enc.collect()
    assert e["duration_s"] == 10 and e["end_ts"].year == 2027
    assert dps(fight) == {"Ana-Realm": 150}


def test_missing_end_and_stray_end(spark):
    no_end = [r for r in mini_lines() if r[1] != 13]
    _, enc, _ = run(spark, no_end)
    assert enc.count() == 0
    stray = [(1, 0, render("19:00:00.000", "ENCOUNTER_END", "Ur-Boss"))] + [(1, i + 1, line) for _, i, line in mini_lines()]
    events, enc, _ = run(spark, stray)
    assert [(r["start_line"], r["end_line"]) for r in enc.collect()] == [(2, 14)]
    first = enc_ops.first_encounter(events).collect()[0]
    assert (first["start_line"], first["end_line"]) == (2, 0)
    assert [r["line_no"] for r in enc_ops.unpaired_markers(events, enc).collect()] == [0]


def test_two_fights(spark):
    second = [(ts.replace("20:", "21:", 1), e, s, sp, a) for ts, e, s, sp, a in MINI]
    rows = mini_lines() + [(1, 100 + i, line) for _, i, line in mini_lines(second)]
    events, enc, _ = run(spark, rows)
    assert sorted((r["encounter_no"], r["start_line"]) for r in enc.collect()) == [(1, 1), (2, 101)]
    assert enc_ops.first_encounter(events).count() == 1


def test_boss_name_with_comma_and_totem(spark):
    boss = "Gul'ra, the Ur-Boss"
    rows = [
        (1, 0, render("20:00:00.000", "ENCOUNTER_START", boss)),
        (1, 1, render("20:00:01.000", "SPELL_DAMAGE", boss, "Smash", 1000)),
        (1, 2, render("20:00:02.000", "SPELL_DAMAGE", "Gul'ra, the Ur-Boss Totem", "Zap", 30)),
        (1, 3, render("20:00:03.000", "SPELL_DAMAGE", "Ana-Realm", "Strike", 5)),
        (1, 4, render("20:00:04.000", "ENCOUNTER_END", boss)),
    ]
    _, enc, fight = run(spark, rows)
    assert enc.collect()[0]["boss"] == boss
    assert dps(fight) == {"Gul'ra, the Ur-Boss Totem": 30, "Ana-Realm": 5}
    events = ev.events_with_line(lines_df(spark, rows), None)
    by_line = slicing.slice_by_line(events, enc_ops.encounters(events))
    assert {r["source"] for r in meters.damage_totals_by_line(by_line).collect()} == {"Ana-Realm"}


def test_zero_duration_and_ties(spark):
    rows = [
        (1, 0, render("20:00:00.100", "ENCOUNTER_START", "Ur-Boss")),
        (1, 1, render("20:00:00.200", "SPELL_DAMAGE", "Bo-Realm", "Blast", 5)),
        (1, 2, render("20:00:00.300", "SPELL_DAMAGE", "Ana-Realm", "Strike", 5)),
        (1, 3, render("20:00:00.900", "ENCOUNTER_END", "Ur-Boss")),
    ]
    _, enc, fight = run(spark, rows)
    assert enc.collect()[0]["duration_s"] == 0
    board = meters.leaderboard(meters.dps_meter(fight), 1).collect()
    assert [(r["source"], r["rate"], r["rank"]) for r in board] == [("Ana-Realm", None, 1)]


def test_duplicate_copies_count_once(spark):
    rows = mini_lines() + mini_lines()[3:8]
    _, _, fight = run(spark, rows)
    assert dps(fight) == {"Ana-Realm": 300, "Bo-Realm": 500}

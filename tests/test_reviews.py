"""Pulls, guild progress, deaths and damage taken, on fights made up for the tests."""

import tempfile

import pytest
from conftest import lines_df, log_files_df, render
from pyspark.sql import functions as F

from raidlens.operators import encounters as enc_ops
from raidlens.operators import events as ev
from raidlens.operators import harm, meters, pulls, rotations, slicing
from raidlens.plans import exports, reviews


def marker(ts, kind, boss, *fields):
    return ",".join([f"12/16 {ts}  ENCOUNTER_{kind}", "1", f'"{boss}"', *map(str, fields)])


# Two pulls of one boss and one of another: a wipe, a kill, and one without a usable outcome.
LINES = [
    marker("20:00:00.000", "START", "Ur", 16, 20, 1),
    render("20:00:01.000", "SPELL_DAMAGE", "Ur", "Smash", 70, target="Ana-Realm"),
    render("20:00:02.000", "SWING_DAMAGE_LANDED", "Wolf", None, 5, target="Ana-Realm"),
    render("20:00:02.500", "UNIT_DIED", "nil", "nil", None, target="Ana-Realm"),
    render("20:00:03.000", "UNIT_DIED", "nil", "nil", None, target="Bo-Realm"),
    render("20:00:04.000", "SPELL_DAMAGE", "Bo-Realm", "Blast", 30, target="Ur"),
    marker("20:00:10.000", "END", "Ur", 16, 20, 0),
    marker("20:01:00.000", "START", "Ur", 16, 20, 0),
    render("20:01:01.000", "SPELL_DAMAGE", "Bo-Realm", "Blast", 80, target="Ur"),
    render("20:01:02.000", "SPELL_DAMAGE", "Ana-Realm", "Blast", 40, target="Ur"),
    marker("20:01:20.000", "END", "Ur", 16, 20, 1),
    marker("20:02:00.000", "START", "Mo", "x"),
    marker("20:02:20.000", "END", "Mo", 16, 20, "yes"),
]


@pytest.fixture(scope="module")
def night(spark):
    lines = lines_df(spark, [(log, i, line) for log in (1, 2, 3) for i, line in enumerate(LINES)])
    events = ev.events_with_target(lines, log_files_df(spark, {1: 2016, 2: 2015, 3: 2016}))
    enc = enc_ops.encounters(events)
    return slicing.slice_by_time(events, enc), enc, pulls.pulls(enc, lines)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_pulls(night):
    got = night[2].where("log_id = 1").select("encounter_no", "pull_no", "difficulty", "group_size", "kill")
    assert rows(got, "encounter_no") == [(1, 1, 16, 20, False), (2, 2, 16, 20, True), (3, 1, None, None, None)]


def test_guild_progress(spark, night):
    guilds = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "log_id bigint, guild string")
    got = pulls.guild_progress(night[2], guilds).drop("first_kill_ts")
    assert rows(got, "boss", "guild") == [
        ("A", "Mo", None, 1, 0, None, None, None),
        ("B", "Mo", None, 1, 0, None, None, None),
        ("A", "Ur", 16, 2, 1, 2, 20, 2),
        ("B", "Ur", 16, 2, 1, 2, 20, 1),
    ]


def test_meters_are_ranked_over_all_logs(night):
    fight, _, pulled = night
    got = pulls.difficulty_split_meters(meters.hps_meter(fight), meters.dps_meter(fight), pulled)
    want = [(log, no, who, rate) for rate, who, no in ((4.0, "Bo-Realm", 2), (3.0, "Bo-Realm", 1), (2.0, "Ana-Realm", 2)) for log in (1, 2, 3)]
    assert rows(got.select("log_id", "encounter_no", "source", "rate", "rank"), "rank") == [(*w, i) for i, w in enumerate(want, 1)]


def test_deaths_and_damage_taken(night):
    fight, enc, _ = (df.where("log_id = 1") for df in night)
    assert rows(harm.death_log(fight, enc), "line_no") == [
        (1, 1, 3, "Ana-Realm", 2500, 2, "Wolf", "0", 5),
        (1, 1, 4, "Bo-Realm", 3000, None, None, None, None),
    ]
    taken = harm.damage_taken(fight).select("player", "source", "hits", "damage")
    assert rows(taken, "source") == [("Ana-Realm", "Ur", 1, 70), ("Ana-Realm", "Wolf", 1, 5)]


def test_rotation_payoff(spark):
    spells = "ab" * 6 + "xyz"
    casts = [(1, 1, "P-R", i, s) for i, s in enumerate(spells)] + [(1, 1, "Q-R", 0, "a")]
    sequences = spark.createDataFrame(casts, "log_id bigint, encounter_no bigint, source string, cast_no bigint, spell string")
    dps = spark.createDataFrame([(1, 1, who, "Ur", 2.0) for who in ("P-R", "Q-R", "Z-R")], "log_id bigint, encounter_no bigint, source string, boss string, rate double")
    got = rotations.rotation_payoff(sequences, dps).select("source", "casts", "in_rotation", "share")
    assert rows(got, "source") == [("P-R", 15, 12, 0.8), ("Q-R", 1, 0, 0.0)]


@pytest.mark.parametrize(
    "job",
    [
        exports.actor_totals_report, exports.rotation_mining_report, exports.leaderboard_text_export,
        exports.timeline_csv_export, reviews.guild_progress, reviews.difficulty_split_meters, reviews.death_log,
    ],
)
def test_logs_without_fights_give_no_rows(spark, job):
    folder = tempfile.mkdtemp(prefix="raidlens-calm-")
    lines_df(spark, [(1, 0, LINES[1])]).write.parquet(f"{folder}/combat_log.parquet")
    log_files_df(spark, {1: 2016}).withColumn("guild", F.lit("A")).write.parquet(f"{folder}/log_files.parquet")
    assert job(spark, folder).collect() == []

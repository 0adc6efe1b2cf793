"""Cross-fight statistics checked against direct formulas on small inputs."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from raidlens.operators import stats


@pytest.fixture(scope="module")
def dps(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        boss = "Hot Boss" if i % 3 else f"Boss {i % 7}"
        rate = float(rng.randint(0, 400)) if i % 11 else None
        rows.append((i // 20, i % 20, boss, f"P{i % 97}-Realm", rate))
    rows.append((9999, 1, "Lonely", "Solo-Realm", 5.0))
    return spark.createDataFrame(rows, "log_id bigint, encounter_no bigint, boss string, source string, rate double")


def test_percentiles_match_percent_rank(dps):
    got = {(r["log_id"], r["encounter_no"]): r["pct"] for r in stats.boss_dps_percentiles(dps).collect()}
    w = Window.partitionBy("boss").orderBy("rate")
    want = dps.where("rate is not null").withColumn("p", F.percent_rank().over(w)).collect()
    assert len(got) == len(want)
    for r in want:
        assert got[(r["log_id"], r["encounter_no"])] == pytest.approx(r["p"])


def test_approx_quantiles_within_tolerance(dps):
    rates = {}
    for r in dps.where("rate is not null").collect():
        rates.setdefault(r["boss"], []).append(r["rate"])
    for r in stats.approx_dps_quantiles_by_boss(dps).collect():
        values = rates[r["boss"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            at_or_below = sum(1 for x in values if x <= v)
            assert abs(at_or_below - q * n) <= max(1, 0.01 * n) + sum(1 for x in values if x == v)


def test_top_players_per_boss(dps):
    got = stats.boss_top_players(dps, 3).where("boss = 'Hot Boss'").orderBy("rank").collect()
    rated = sorted(
        (r for r in dps.where("boss = 'Hot Boss' and rate is not null").collect()),
        key=lambda r: (-r["rate"], r["source"], r["log_id"], r["encounter_no"]),
    )[:3]
    assert [(r["log_id"], r["encounter_no"]) for r in got] == [(r["log_id"], r["encounter_no"]) for r in rated]

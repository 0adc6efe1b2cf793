"""Predicted casts depend on nothing that comes later and beat the plain rule."""

from collections import Counter, defaultdict
from datetime import datetime
from os.path import join

from pyspark.sql import functions as F

from raidlens.operators.prediction import next_cast_prediction
from raidlens.plans import rotations
from raidlens.plans.base import LogTables

SPLIT = "2026-12-28 00:00:00"
KEYS = "log_id long, encounter_no long"


def predicted(spark, past: str, now: str) -> str:
    """The spells expected from the second cast of ``now`` on; one letter is one spell."""
    rows = [(log, 1, "Ana-Realm", i, i, s) for log, letters in ((1, past), (2, now)) for i, s in enumerate(letters)]
    casts = spark.createDataFrame(rows, f"{KEYS}, source string, cast_no long, line_no long, spell string")
    enc = spark.createDataFrame([(1, 1, datetime(2026, 12, 1)), (2, 1, datetime(2026, 12, 28))], f"{KEYS}, start_ts timestamp")
    return "".join(r["predicted"] for r in next_cast_prediction(casts, enc, SPLIT).orderBy("cast_no").collect())


def test_the_fight_so_far_goes_before_past_fights(spark):
    # Past fights say y after x and x after everything unknown; the fight itself soon says otherwise.
    assert predicted(spark, "xyxyx", "xzxzx") == "yxzx"
    assert predicted(spark, "", "abab") == "abb"


def test_later_casts_change_nothing(spark):
    now = "abcabdabcabcaab"
    whole = predicted(spark, "abba", now)
    for end in (3, 7, 12):
        assert predicted(spark, "abba", now[:end] + "zzz")[:end] == whole[: end - 1] + predicted(spark, "abba", now[:end] + "b")[end - 1]


def test_better_than_the_most_frequent_follower(spark, data_dir):
    folder = join(data_dir, "sf0.01")
    starts = {(r[0], r[1]): r[2] for r in LogTables(spark, folder).encounters.select("log_id", "encounter_no", "start_ts").collect()}
    spells = {tuple(r[:4]): r[4] for r in rotations.cast_sequences(spark, folder).select("log_id", "encounter_no", "source", "cast_no", "spell").collect()}
    follows = defaultdict(Counter)
    for (log, enc, source, i), spell in spells.items():
        if i and starts[log, enc] < datetime(2026, 12, 28):
            follows[spells[log, enc, source, i - 1]][spell] += 1
    rows = rotations.next_cast_prediction(spark, folder).where(F.col("predicted").isNotNull()).collect()
    assert len(rows) == sum(i > 0 and starts[log, enc] >= datetime(2026, 12, 28) for log, enc, _, i in spells)
    plain = 0
    for r in rows:
        known = follows[spells[r["log_id"], r["encounter_no"], r["source"], r["cast_no"] - 1]]
        plain += not known or min(known, key=lambda s: (-known[s], s)) != r["spell"]
    assert sum(r["predicted"] != r["spell"] for r in rows) <= 0.8 * plain

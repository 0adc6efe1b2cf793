"""Report lines, sums from one pass, and log files read as delimited text. All rows are made up for the tests."""

import os
import tempfile
from raidlens.operators import reports


def test_report_lines(spark):
    enc = spark.createDataFrame([(1, 1, 2, 5), (1, 2, 0, 0)], "log_id bigint, encounter_no bigint, minutes bigint, seconds bigint")
    board = "log_id bigint, encounter_no bigint, rank bigint, source string, rate double"
    hps = spark.createDataFrame([(1, 1, 1, "Cy-Realm", 0.125), (1, 1, 2, "Ana-Realm", 12.0)], board)
    dps = spark.createDataFrame([(1, 2, 1, "Bo-Realm", None), (1, 1, 1, "Bo-Realm", 1234567.891)], board)
    runs = [(1, 1, "Bo-Realm", 2, "A > B", 6), (1, 1, "Ana-Realm", 2, "B > A", 6), (1, 1, "Bo-Realm", 3, "A > B > A", 6), (1, 1, "Cy-Realm", 2, "C > C", 9)]
    patterns = spark.createDataFrame(runs, "log_id bigint, encounter_no bigint, source string, n bigint, pattern_text string, support bigint")
    got = reports.encounter_report(enc, hps, dps, patterns).collect()
    assert sorted((r["encounter_no"], r["section"], r["position"], r["text"]) for r in got) == [
        (1, "dps", 1, "Bo-Realm: 1234567.89"),
        (1, "duration", 1, "2 min 5 s"),
        (1, "hps", 1, "Cy-Realm: 0.13"),
        (1, "hps", 2, "Ana-Realm: 12.00"),
        (1, "rotation", 1, "Cy-Realm: C > C x9"),
        (1, "rotation", 2, "Bo-Realm: A > B > A x6"),
        (1, "rotation", 3, "Ana-Realm: B > A x6"),
        (1, "rotation", 4, "Bo-Realm: A > B x6"),
        (2, "dps", 1, "Bo-Realm: n/a"),
        (2, "duration", 1, "0 min 0 s"),
    ]

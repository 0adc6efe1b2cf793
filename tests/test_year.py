"""The year of events around New Year, and the spread of one large log. All lines are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from conftest import lines_df, log_files_df
from raidlens.operators.events import combat_events


def years(spark, lines, start):
    df = lines_df(spark, [(1, i, line) for i, line in enumerate(lines)])
    return [r["ts"].year for r in combat_events(df, log_files_df(spark, {1: start})).orderBy("line_no").collect()]


@pytest.mark.parametrize(
    ("lines", "start", "want"),
    [
        (['"12/31 23:59:59.000  A",0', '"1/1 00:00:01.000  B",0'], 2026, [2026, 2027]),
        (["2/30 10:00:00.000  A,0", "1/1 00:00:01.000  B,0"], 2026, [2026]),
        (["2/29 10:00:00.000  A,0", "1/1 00:00:01.000  B,0"], 2026, [2026]),
        (["2/29 10:00:00.000  A,0", "1/1 00:00:01.000  B,0"], 2028, [2028, 2029]),
        (['12/31 23:59:59.000  A,"cut o', "1/1 00:00:01.000  B,0"], 2026, [2026]),
    ],
)
def test_year_follows_the_first_valid_line(spark, lines, start, want):
    assert years(spark, lines, start) == want


def test_a_large_log_is_parsed_by_many_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    kept = {k: spark.conf.get(k) for k in settings}
    lines = lines_df(spark, [(1, i, f"12/16 20:00:00.{i % 1000:03d}  EVENT,{i}") for i in range(20_000)]).repartition(8)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        events = combat_events(lines, log_files_df(spark, {1: 2026}))
        sizes = events.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert len([r for r in sizes if r["count"]]) > 1

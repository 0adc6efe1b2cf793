"""Tables kept by the ingest stream: what they cost must not grow with the number of logs or files."""

from __future__ import annotations

import tempfile
from collections import Counter

from conftest import lines_df, log_files_df, mini_lines

from raidlens.operators import events as ev
from raidlens.sources.tables import read_folders

LOGS = range(1, 41)


def bag(df):
    return Counter(map(tuple, df.collect()))


def folders(spark, path):
    """How many folders hold the files of a table."""
    return spark.read.parquet(path).selectExpr("regexp_replace(_metadata.file_path, '/[^/]*$', '') AS folder").distinct().count()


def many_logs(spark):
    return lines_df(spark, [row for log_id in LOGS for row in mini_lines(log_id=log_id)]), log_files_df(spark, {i: 2016 for i in LOGS})


def test_line_text_is_not_sorted_before_it_is_dealt_out(spark):
    lines, _ = many_logs(spark)
    doubled = ev.distinct_lines(lines.unionByName(lines))
    plan = doubled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.split("Exchange")[1]
    assert bag(doubled) == bag(lines)


def test_folders_that_are_divided_further_are_read_beside_others(spark):
    root = tempfile.mkdtemp(prefix="raidlens-parts-")
    spark.range(3).write.parquet(f"{root}/part=a")
    spark.range(3, 6).selectExpr("id", "id % 2 AS log_group").write.partitionBy("log_group").parquet(f"{root}/part=b")
    found = read_folders(spark, [f"{root}/part=a", f"{root}/part=b"], "part", "id bigint")
    assert sorted(map(tuple, found.collect())) == [(i, "a" if i < 3 else "b") for i in range(6)]

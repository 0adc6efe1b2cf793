"""Plan shape: no Python in the hot path, no nested-loop or cartesian joins in slicing."""

import os

from raidlens.operators import meters
from raidlens.plans.base import LogTables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_meter_plan_is_jvm_only_and_equi_joined(spark, data_dir):
    t = LogTables(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(meters.leaderboard(meters.dps_meter(t.fight_by_time)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    assert "PartialAggregate" in plan or "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    t = LogTables(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(t.log_files.select("log_id", "start_year"))
    assert "ReadSchema: struct<log_id:bigint,start_year:int>" in plan

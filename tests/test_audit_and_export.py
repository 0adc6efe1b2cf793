"""Exact medians of skewed amounts, and logs without names that give the same meters."""

import random
from pyspark.sql import functions as F

from raidlens.operators import events, encounters, meters
from raidlens.operators.audit import lower_medians


def test_lower_medians_equal_sorting(spark):
    draw = random.Random(5)
    values = {
        "many": [draw.choice([-7, 0, 3, draw.randrange(10**12)]) for _ in range(999)],
        "even": [1, 2, 3, 2**62],
        "below zero": [-100, -99, -98, -1],
        "one": [4],
        None: [5, 5, 6],
    }
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v long").select(F.struct("k").alias("g"), "v")
    got = {r["g"]["k"]: r["usual"] for r in lower_medians(df, "g", "v").collect()}
    assert got == {k: sorted(v)[(len(v) - 1) // 2] for k, v in values.items()}

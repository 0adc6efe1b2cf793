"""Order-dependent work within a log without putting a whole log in one task.

One uploaded file may hold a large share of all lines, so a window
partitioned by ``log_id`` alone would send that file to a single task.
These helpers cut each log into ranges of ``line_no`` (``bucket`` lines
each), do the ordered work inside each range with a window partitioned by
(log_id, range), and then carry what crosses range borders with a second,
much smaller window over one summary row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lines per range. Ordinary files fit in one range; a huge file is spread.
DEFAULT_BUCKET = 1 << 20


def _ranged(df: DataFrame, bucket: int) -> DataFrame:
    return df.withColumn("_rng", F.floor(F.col("line_no") / F.lit(bucket)).cast("bigint"))


def with_next(df: DataFrame, payload: list[str], bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Adds ``_next``: a struct of ``payload`` from the next row in line order.

    Null on the log's last row. Rows are assumed unique in (log_id, line_no).
    """
    d = _ranged(df, bucket)
    row = F.struct(*[F.col(c) for c in ["line_no", *payload]])
    inside = Window.partitionBy("log_id", "_rng").orderBy("line_no")
    d = d.withColumn("_next", F.lead(row).over(inside))
    heads = d.groupBy("log_id", "_rng").agg(F.min_by(row, F.col("line_no")).alias("_head"))
    across = Window.partitionBy("log_id").orderBy("_rng")
    heads = heads.withColumn("_next_head", F.lead("_head").over(across)).select("log_id", "_rng", "_next_head")
    d = d.join(heads, ["log_id", "_rng"], "left")
    return d.withColumn("_next", F.coalesce("_next", "_next_head")).drop("_rng", "_next_head")


def with_rank(df: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Adds ``position``: 0-based rank of the row's line_no within its log."""
    d = _ranged(df, bucket)
    inside = Window.partitionBy("log_id", "_rng").orderBy("line_no")
    d = d.withColumn("_local", F.row_number().over(inside) - 1)
    sizes = d.groupBy("log_id", "_rng").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("log_id").orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        "log_id", "_rng", "_offset"
    )
    d = d.join(sizes, ["log_id", "_rng"], "left")
    return d.withColumn("position", (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_rng", "_local", "_offset"
    )


def with_prior_max(df: DataFrame, value: str, out: str, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Adds ``out``: the largest ``value`` among rows of the log with smaller line_no."""
    d = _ranged(df, bucket)
    inside = Window.partitionBy("log_id", "_rng").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local_max", F.max(value).over(inside))
    tops = d.groupBy("log_id", "_rng").agg(F.max(value).alias("_top"))
    before = Window.partitionBy("log_id").orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("_carry", F.max("_top").over(before)).select("log_id", "_rng", "_carry")
    d = d.join(tops, ["log_id", "_rng"], "left")
    return d.withColumn(out, F.greatest("_local_max", "_carry")).drop("_rng", "_local_max", "_carry")

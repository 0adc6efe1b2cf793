"""Session settings and the shared checkpoint folder.

Jobs run on whatever session the caller gives them. ``configure`` sets the
options the operators rely on: UTC as the session time zone (event times are
wall-clock times read as UTC) and adaptive execution with skew handling, so a
log holding a large share of all lines is split at shuffle joins.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent in a single-process session (``local[...]``, as in
    tests) a fresh folder is made under the system temporary folder and recorded
    in the session. On a cluster every executor would write to its own disk
    there, so the missing setting is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set spark.checkpoint.dir to a folder all executors share (master is {master})")
        current = tempfile.mkdtemp(prefix="raidlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for one run's output."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str, **options) -> DataFrame:
    """``df`` written once to a fresh Parquet table in the shared folder and read back.

    Cuts the lineage: a lost executor never forces the steps before it to run
    again. ``options`` go to the Parquet writer.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

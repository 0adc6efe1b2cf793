"""Readers for the stored Parquet tables.

A table folder holds ``combat_log``, ``log_files``, ``name_lookups`` and
``boss_catalog`` (and possibly other tables), one Parquet dataset each.
Only the columns a job uses are read: Catalyst prunes the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def combat_log(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines: log_id, line_no, line."""
    return read_table(spark, folder, "combat_log")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """One metadata row per uploaded file."""
    return read_table(spark, folder, "log_files")


def name_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """User searches for a character in a log."""
    return read_table(spark, folder, "name_lookups")


def boss_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed catalogue of bosses."""
    return read_table(spark, folder, "boss_catalog")


def read_folders(spark: SparkSession, paths: list[str], column: str, schema: str | None = None) -> DataFrame:
    """The Parquet files in and below the folders ``<column>=<name>``, with that name as ``column``.

    Folders may be divided further or not, each in its own way.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    rows = (reader.schema(schema) if schema else reader).parquet(*paths)
    name = F.substring_index(F.substring_index("_metadata.file_path", f"{column}=", -1), "/", 1)
    return rows.select("*", name.alias(column))

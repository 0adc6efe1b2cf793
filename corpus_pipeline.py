"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and read
again as the next stage's documents, so a failed stage can be run again on its own. All stages but
the last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.llm import mixing, packing, quality, queries, repeats, simhash
from raidlens.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge(docs.select(F.struct("*").alias("doc"), "text"))
    return judged.where("kept").select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest doc_id, a row without one only if none has one.

    Rows are told apart by a stored number, so copies that share a doc_id, or have none, leave one row too.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    named = rows.select("row", F.col("doc.doc_id").alias("doc_id")).join(groups, "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = named.groupBy("group").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that repeat; those of which no word is left go."""
    found = repeats.without_repeats(docs)
    # A cut may fall inside a character: its loose bytes are dropped.
    raw = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(raw), raw).otherwise(F.replace(F.make_valid_utf8(raw), F.lit("\ufffd"), F.lit("")))
    columns = {c: F.col("doc")[c] for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return found.select([columns[c].alias(c) for c in docs.columns]).where(F.translate("text", quality.BLANKS, "") != "")


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A mix as large as the documents with the target weights: only what exceeds a target goes.

    Documents of small sources come up to four times, once per epoch.
    """
    return mixing.mixed(docs, queries.domain(), queries.WEIGHTS, share=1.0, max_epochs=4).select("doc.*")


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, packed into sequences."""
    return packing.packed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs

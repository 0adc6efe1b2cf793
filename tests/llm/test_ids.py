"""Ids come back as they were, also large ones beside a null."""

import pytest
from pyspark.sql import functions as F

from raidlens.llm import html_text, lm, packing, simhash, toxicity

LARGE = 2**53 + 1  # the first whole number that a double can't hold


@pytest.mark.parametrize(
    "job",
    [
        packing.packed,
        simhash.near_duplicates,
        lambda docs: lm.scored(docs, F.lit(False)),
        lambda docs: toxicity.scored(docs, docs.select("doc_id", F.lit(0).alias("toxic")), F.lit(True)),
        lambda docs: html_text.extracted(docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))),
    ],
    ids=["packing", "near-duplicates", "scores", "toxicity", "pages"],
)
def test_large_ids_beside_a_null(spark, job):
    docs = spark.createDataFrame([(LARGE, "some words here"), (None, "other words there"), (-3, None)], "doc_id long, text string").coalesce(1)
    found = job(docs)
    assert found.schema[0].dataType.simpleString() == "bigint"
    assert {r[0] for r in found.collect()} == {LARGE, None, -3}

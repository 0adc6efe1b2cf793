"""Jobs over a folder of stored tables, each applying one operator of this package with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.llm import fill_middle, filter_audit, html_text, language, lm, mixing, nearest, packing, quality, repeats, simhash, toxicity

# Which domain a source belongs to, and what part of the mix each domain and language should be.
DOMAINS = {
    "web": [f"src{i}" for i in range(10)],
    "forum": [f"src{i}" for i in range(10, 14)],
    "books": [f"src{i}" for i in range(14, 20)],
}
WEIGHTS = {
    "domain": {"web": 0.5, "forum": 0.2, "books": 0.3},
    "language": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """The fold of a document: CRC-32 of its doc_id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def domain() -> Column:
    out = F.lit("other")
    for name, sources in DOMAINS.items():
        out = F.when(F.col("source").isin(sources), name).otherwise(out)
    return out


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as possible."""
    return packing.packed(table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the language model finds each document; a seventh of them is held out of training."""
    return lm.scored(table(spark, folder, "documents"), fold(7) == 2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extracted(table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all others."""
    return nearest.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix as large as the corpus with the target weights; small sources are used up to four times."""
    mix = mixing.mixed(table(spark, folder, "documents"), domain(), WEIGHTS, share=1.0, max_epochs=4)
    return mix.select("doc.doc_id", "epoch", "n_tokens", *mixing.LEVELS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that start anywhere else too."""
    found = repeats.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc.doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; labels of a third of them are held out."""
    docs = table(spark, folder, "documents")
    found = toxicity.scored(docs, table(spark, folder, "labels"), fold(3) != 1)
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document and whether it passes the quality rules."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.judge(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"measures.{c}" for c in counts], "base_failed", "kept", "failed_rules")


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut into a fill-in-the-middle example, with digests of the output and of the text rebuilt from it."""
    made = fill_middle.transformed(table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc.doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; labels of a fifth of them are held out."""
    found = language.identified(table(spark, folder, "documents").select("doc_id", "text", "lang"), fold(5) != 0)
    held_out = F.coalesce(fold(5, "doc.doc_id") == 0, F.lit(False))
    return found.select("doc.doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language under every order they could be applied in."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return filter_audit.audited(docs, table(spark, folder, "labels"), F.col("lang"))

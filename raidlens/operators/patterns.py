"""Pattern mining across fights with Spark MLlib's distributed miners.

* Gapped spell orders: ``PrefixSpan`` over each actor's cast sequence in a
  fight; a pattern counts once per sequence that contains it in order.
* Spell sets: ``FPGrowth`` over the set of spells each actor used in a fight.
* Recurring rotations: adjacent-run patterns frequent in many fights.

Both miners derive their count threshold as ceil(min_support * n) in floating
point, which can round up past an exact fraction (0.1 * 30 is a little above
3). They run with a threshold a hair lower and the exact rule
``count / n >= min_support`` is applied afterwards on Spark.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTOR_KEY = ["log_id", "encounter_no", "source"]
_SLACK = 1e-9


def _with_total(df: DataFrame, counted: DataFrame) -> DataFrame:
    """Attach the one-row total of ``counted`` to every row of ``df``."""
    total = counted.agg(F.count("*").alias("_total")).withColumn("_k", F.lit(1))
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")


def gapped_spell_sequences(sequences: DataFrame, min_support: float = 0.1, max_len: int = 3) -> DataFrame:
    """Spell orders (gaps allowed) contained in at least ``min_support`` of all cast sequences."""
    seqs = sequences.groupBy(*ACTOR_KEY).agg(
        F.array_sort(F.collect_list(F.struct("cast_no", "spell"))).alias("_casts")
    )
    seqs = seqs.select(F.transform("_casts", lambda c: F.array(c["spell"])).alias("sequence"))
    miner = PrefixSpan(minSupport=max(min_support - _SLACK, 0.0), maxPatternLength=max_len, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(seqs)
    found = _with_total(found, seqs)
    spells = F.flatten("sequence")
    return found.where(F.col("freq") / F.col("_total") >= min_support).select(
        F.array_join(spells, " > ").alias("pattern_text"),
        F.size(spells).cast("bigint").alias("n"),
        F.col("freq").cast("bigint").alias("sequences"),
        (F.col("freq") / F.col("_total")).alias("support"),
    )


def distinct_spells(fight: DataFrame) -> DataFrame:
    """Distinct spells each actor used in damage events (any case of 'damage') per encounter."""
    rows = fight.where(
        F.lower(F.col("event_type")).contains("damage") & F.col("source").isNotNull() & F.col("spell").isNotNull()
    )
    return rows.select(*ACTOR_KEY, "spell").distinct()


def spell_sets(spells: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Sets of spells used together in at least ``min_support`` of actor-fights."""
    baskets = spells.groupBy(*ACTOR_KEY).agg(F.collect_set("spell").alias("items")).select("items")
    miner = FPGrowth(itemsCol="items", minSupport=max(min_support - _SLACK, 0.0), minConfidence=1.0)
    found = miner.fit(baskets).freqItemsets
    found = _with_total(found, baskets)
    return found.where(F.col("freq") / F.col("_total") >= min_support).select(
        F.array_join(F.array_sort("items"), " + ").alias("items_text"),
        F.size("items").cast("bigint").alias("n_items"),
        F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.col("_total")).alias("support"),
    )


def recurring_rotations(patterns: DataFrame, min_fights: int = 3) -> DataFrame:
    """Rotations an actor repeats often in at least ``min_fights`` encounters."""
    g = patterns.groupBy("source", "pattern_text").agg(
        F.first("n").alias("n"),
        F.countDistinct("log_id", "encounter_no").alias("fights"),
        F.sum("support").alias("total_support"),
    )
    return g.where(F.col("fights") >= min_fights).select(
        "source", "pattern_text", F.col("n").cast("bigint"), F.col("fights").cast("bigint"), F.col("total_support").cast("bigint")
    )

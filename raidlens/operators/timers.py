"""Boss timers learned from past pulls: when an ability first comes, and how soon it comes again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def boss_ability_timers(fight: DataFrame, pulled: DataFrame) -> DataFrame:
    """Per boss, difficulty and spell: the median times to the first use and from one use to the next.

    Events of one spell at one moment are one use: several players were hit at once. Medians are exact. They are taken from
    counts of distinct milliseconds, of which there are no more than in the longest fight.
    """
    key = ["log_id", "encounter_no"]
    hits = fight.where((F.col("event_type") == "SPELL_DAMAGE") & (F.col("source") == F.col("boss")) & F.col("spell").isNotNull())
    uses = hits.select(*key, "spell", "ts").distinct().join(pulled.select(*key, "boss", "difficulty", "start_ts"), key)
    before = F.lag("ts").over(Window.partitionBy(*key, "spell").orderBy("ts"))
    uses = uses.withColumn("_before", before)
    since = F.unix_millis("ts") - F.unix_millis(F.coalesce("_before", "start_ts"))
    uses = uses.withColumns({"_first": F.when(F.col("_before").isNull(), since), "_gap": F.when(F.col("_before").isNotNull(), since)})
    timed = uses.groupBy("boss", "difficulty", "spell").agg(
        F.count("_first").alias("pulls_used"),
        F.count("*").alias("uses"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _first)").cast("bigint").alias("first_ms"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _gap)").cast("bigint").alias("gap_ms"),
    )
    pulls = pulled.groupBy(F.col("boss").alias("_boss"), F.col("difficulty").alias("_difficulty")).agg(F.count("*").alias("pulls"))
    same = (F.col("boss") == F.col("_boss")) & F.col("difficulty").eqNullSafe(F.col("_difficulty"))
    return timed.join(pulls, same).select("boss", "difficulty", "spell", "pulls", "pulls_used", "uses", "first_ms", "gap_ms")

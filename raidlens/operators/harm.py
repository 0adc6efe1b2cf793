"""What players suffered: damage taken and deaths, from the target of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidlens.functions.names import lower_text

ENC_KEY = ["log_id", "encounter_no"]


def player_targets(fight: DataFrame) -> DataFrame:
    """Slice rows (with ``target``) that hit a player, with ``player`` and whether they deal damage (``hurts``)."""
    is_boss = F.coalesce(F.col("target") == F.col("boss"), F.lit(False))
    rows = fight.where(F.col("target").contains("-") & ~is_boss)
    return rows.withColumns({"player": F.col("target"), "hurts": lower_text(F.col("event_type")).contains("damage")})


def damage_taken(fight: DataFrame) -> DataFrame:
    """Each player's damage taken per encounter, by attacker and spell; damage is null if no amount is known."""
    return (
        player_targets(fight)
        .where("hurts")
        .groupBy(*ENC_KEY, "player", "source", "spell")
        .agg(F.count("*").alias("hits"), F.sum("amount").alias("damage"))
    )


def death_log(fight: DataFrame, enc: DataFrame) -> DataFrame:
    """Every player death with the time since the pull and the last hit before it, whoever dealt it.

    The window holds what one player suffered in one fight.
    """
    died = F.col("event_type") == "UNIT_DIED"
    before = Window.partitionBy(*ENC_KEY, "player").orderBy("ts", "line_no").rowsBetween(Window.unboundedPreceding, -1)
    hit = F.when(F.col("hurts"), F.struct("line_no", "source", "spell", "amount"))
    rows = player_targets(fight).where(died | F.col("hurts")).withColumn("hit", F.last(hit, ignorenulls=True).over(before))
    return rows.where(died).join(enc.select(*ENC_KEY, "start_ts"), ENC_KEY).select(
        *ENC_KEY,
        "line_no",
        "player",
        (F.unix_millis("ts") - F.unix_millis("start_ts")).alias("since_pull_ms"),
        *[F.col("hit")[c].alias(f"hit_{c}") for c in ("line_no", "source", "spell", "amount")],
    )

"""Statistics across logs and fights: bosses, players, days and uploads.

Per-boss rankings keep only a top-k per boss, which Spark plans as a
per-task group limit ahead of the shuffle, so a popular boss never brings all
of its rows to one task. Percentile ranks are computed in value ranges (see
``rank_in_groups``) for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENC_KEY = ["log_id", "encounter_no"]


def boss_fight_stats(enc: DataFrame, bosses: DataFrame) -> DataFrame:
    """Per boss: fights, logs, shortest, mean and longest duration, and its zone."""
    stats = enc.groupBy("boss").agg(
        F.count("*").alias("fights"),
        F.countDistinct("log_id").alias("logs"),
        F.min("duration_s").alias("min_s"),
        F.avg("duration_s").alias("mean_s"),
        F.max("duration_s").alias("max_s"),
    )
    zones = bosses.select(F.col("boss_name").alias("boss"), "zone")
    return stats.join(zones, "boss", "left").select(
        "boss", "zone", F.col("fights").cast("bigint"), F.col("logs").cast("bigint"), "min_s", "mean_s", "max_s"
    )


def raid_size_per_fight(enc: DataFrame, fight: DataFrame) -> DataFrame:
    """Distinct players, healers and damage dealers per encounter (0s when none)."""
    rows = fight.where(F.col("source").contains("-") & (F.col("source") != F.col("boss")))
    heal = F.col("event_type").endswith("HEAL")
    damage = F.col("event_type").endswith("DAMAGE")
    sizes = rows.groupBy(*ENC_KEY).agg(
        F.countDistinct("source").alias("players"),
        F.countDistinct(F.when(heal, F.col("source"))).alias("healers"),
        F.countDistinct(F.when(damage, F.col("source"))).alias("damagers"),
    )
    out = enc.select(*ENC_KEY).join(sizes, ENC_KEY, "left")
    return out.select(*ENC_KEY, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("players", "healers", "damagers")])


def spell_damage_share(player_damage_rows: DataFrame) -> DataFrame:
    """Each player's encounter damage by spell, with each spell's share of the player's total."""
    per_spell = player_damage_rows.groupBy(*ENC_KEY, "boss", "source", "spell").agg(
        F.count("*").cast("bigint").alias("events"),
        F.sum("amount").alias("damage"),
    )
    total = F.sum("damage").over(Window.partitionBy(*ENC_KEY, "source"))
    return per_spell.withColumn(
        "share", F.try_divide(F.col("damage").cast("double"), total.cast("double"))
    ).select(*ENC_KEY, "source", "spell", "events", "damage", "share", "boss")


def top_spells_by_boss(shares: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` spells by player damage against each boss, across all logs."""
    per = (
        shares.where(F.col("spell").isNotNull())
        .groupBy("boss", "spell")
        .agg(F.sum("damage").alias("damage"), F.countDistinct(*ENC_KEY).alias("encounters"))
    )
    w = Window.partitionBy("boss").orderBy(F.col("damage").desc_nulls_last(), F.col("spell").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= top)
        .select("boss", "rank", "spell", F.col("damage").cast("bigint"), F.col("encounters").cast("bigint"))
    )


def meter_players(dps: DataFrame, hps: DataFrame) -> DataFrame:
    """(log_id, encounter_no, boss, source) of every dps or hps meter row, once."""
    cols = [*ENC_KEY, "boss", "source"]
    return dps.select(*cols).unionByName(hps.select(*cols)).distinct()


def player_career_summary(dps: DataFrame, hps: DataFrame) -> DataFrame:
    """Per player: fights, total damage and healing, and the best DPS with where it happened."""
    fights = meter_players(dps, hps).groupBy("source").agg(F.count("*").cast("bigint").alias("fights"))
    best_key = F.when(
        F.col("rate").isNotNull(), F.struct(F.col("rate"), -F.col("log_id"), -F.col("encounter_no"))
    )
    dmg = dps.groupBy("source").agg(
        F.sum("total").alias("damage"),
        F.max("rate").alias("best_dps"),
        F.max_by(F.struct("log_id", "encounter_no"), best_key).alias("_best"),
    )
    heal = hps.groupBy("source").agg(F.sum("total").alias("healing"))
    out = fights.join(dmg, "source", "left").join(heal, "source", "left")
    return out.select(
        "source",
        "fights",
        F.col("damage").cast("bigint"),
        F.col("healing").cast("bigint"),
        "best_dps",
        F.when(F.col("best_dps").isNotNull(), F.col("_best.log_id")).alias("best_log_id"),
        F.when(F.col("best_dps").isNotNull(), F.col("_best.encounter_no")).alias("best_encounter_no"),
    )


def boss_top_players(dps: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` single-fight DPS performances against each boss."""
    w = Window.partitionBy("boss").orderBy(
        F.col("rate").desc(), F.col("source").asc(), F.col("log_id").asc(), F.col("encounter_no").asc()
    )
    return (
        dps.where(F.col("rate").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= top)
        .select("boss", "rank", "source", "log_id", "encounter_no", "rate")
    )


def rank_in_groups(df: DataFrame, group: str, value: str, ranges: int = 256) -> DataFrame:
    """Adds ``_smaller`` (rows of the group with a smaller value) and ``_m`` (group size).

    A window over a whole group would send a large group to one task. The
    values of each group are cut into ranges at approximate quantiles; ranks
    are counted inside each (group, range) and offset by the sizes of the
    group's lower ranges, a small table. Equal values always share a range,
    so ties share a rank exactly.
    """
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.groupBy(group).agg(
        F.percentile_approx(value, probs, 1000).alias("_cuts"), F.count("*").alias("_m")
    )
    d = df.join(cuts, group).withColumn(
        "_range", F.size(F.array_distinct(F.filter("_cuts", lambda c: c < F.col(value))))
    )
    inside = Window.partitionBy(group, "_range").orderBy(value)
    d = d.withColumn("_local", F.rank().over(inside) - 1)
    sizes = d.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    d = d.join(sizes, [group, "_range"])
    return d.withColumn("_smaller", F.col("_offset") + F.col("_local")).drop("_cuts", "_range", "_local", "_offset")


def boss_dps_percentiles(dps: DataFrame) -> DataFrame:
    """Every player's fight DPS as a percentile among all fights against the same boss."""
    rated = dps.where(F.col("rate").isNotNull())
    ranked = rank_in_groups(rated, "boss", "rate")
    pct = F.when(F.col("_m") == 1, F.lit(0.0)).otherwise(F.col("_smaller") / (F.col("_m") - 1))
    return ranked.select(*ENC_KEY, "source", "boss", "rate", pct.cast("double").alias("pct"))


def approx_dps_quantiles_by_boss(dps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of player DPS per boss (mergeable sketch)."""
    q = F.percentile_approx("rate", [0.5, 0.9, 0.99], accuracy)
    out = dps.where(F.col("rate").isNotNull()).groupBy("boss").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select(
        "boss", F.col("n").cast("bigint"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_players_by_boss(dps: DataFrame, hps: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct players per boss (HyperLogLog++), with the exact fight count."""
    rows = meter_players(dps, hps)
    return rows.groupBy("boss").agg(
        F.countDistinct(*ENC_KEY).cast("bigint").alias("fights"),
        F.approx_count_distinct("source", rsd).cast("bigint").alias("players"),
    )


def pull_over_pull_dps(dps: DataFrame) -> DataFrame:
    """Each player's DPS against the previous pull of the same boss in the same log."""
    w = Window.partitionBy("log_id", "boss", "source").orderBy("encounter_no")
    prev = F.lag(F.struct("encounter_no", "rate")).over(w)
    return dps.withColumn("_p", prev).select(
        *ENC_KEY,
        "source",
        "boss",
        "rate",
        F.col("_p.encounter_no").alias("prev_encounter_no"),
        F.col("_p.rate").alias("prev_rate"),
        (F.col("rate") - F.col("_p.rate")).alias("change"),
    )


def daily_activity(enc: DataFrame, dps: DataFrame, hps: DataFrame) -> DataFrame:
    """Per calendar day of encounter starts: encounters, logs, players and player damage."""
    days = enc.select(*ENC_KEY, F.to_date("start_ts").alias("day"))
    base = days.groupBy("day").agg(
        F.count("*").cast("bigint").alias("encounters"), F.countDistinct("log_id").cast("bigint").alias("logs")
    )
    players = (
        meter_players(dps, hps)
        .join(days, ENC_KEY)
        .groupBy("day")
        .agg(F.countDistinct("source").cast("bigint").alias("players"))
    )
    damage = dps.join(days, ENC_KEY).groupBy("day").agg(F.sum("total").cast("bigint").alias("damage"))
    out = base.join(players, "day", "left").join(damage, "day", "left")
    return out.select("day", "encounters", "logs", F.coalesce("players", F.lit(0)).cast("bigint").alias("players"), "damage")


def log_summary(log_files: DataFrame, enc: DataFrame, dps: DataFrame, hps: DataFrame, events: DataFrame) -> DataFrame:
    """One overview row per uploaded log file."""
    e = enc.groupBy("log_id").agg(
        F.count("*").cast("bigint").alias("encounters"), F.countDistinct("boss").cast("bigint").alias("bosses")
    )
    p = meter_players(dps, hps).groupBy("log_id").agg(F.countDistinct("source").cast("bigint").alias("players"))
    t = events.groupBy("log_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    out = log_files.select("log_id", "file_name", "uploader", "region").join(e, "log_id", "left")
    out = out.join(p, "log_id", "left").join(t, "log_id", "left")
    return out.select(
        "log_id",
        "file_name",
        "uploader",
        "region",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("encounters", "bosses", "players")],
        "first_ts",
        "last_ts",
    )

"""Pulls: encounters with what their marker lines tell about difficulty and outcome.

A start marker names the difficulty (c3) and group size (c4), an end marker whether the boss
died (c5). Only marker lines are split into fields, and that small table is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidlens.functions.fields import amount_as_long
from raidlens.operators import events as ev_ops
from raidlens.operators.stats import rank_in_groups
from raidlens.session import stored

ENC_KEY = ["log_id", "encounter_no"]


def pulls(enc: DataFrame, lines: DataFrame) -> DataFrame:
    """``enc`` with pull_no, difficulty, group_size and kill.

    pull_no counts a log's pulls of one boss. kill is null unless the end marker says 1 or 0;
    difficulty and group_size are null unless they are integers.
    """
    fields = ev_ops.split_fields(lines.where(F.col("line").contains("ENCOUNTER_")))
    fields = stored(fields.select("log_id", "line_no", "c3", "c4", "c5"), "marker_fields")
    start = fields.select(
        "log_id",
        F.col("line_no").alias("start_line"),
        amount_as_long(F.col("c3")).alias("difficulty"),
        amount_as_long(F.col("c4")).alias("group_size"),
    )
    kill = F.when(F.col("c5") == "1", True).when(F.col("c5") == "0", False)
    end = fields.select("log_id", F.col("line_no").alias("end_line"), kill.alias("kill"))
    order = Window.partitionBy("log_id", "boss").orderBy("encounter_no")
    found = enc.join(start, ["log_id", "start_line"], "left").join(end, ["log_id", "end_line"], "left")
    return found.withColumn("pull_no", F.row_number().over(order).cast("bigint"))


def guild_progress(pulled: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per guild, boss and difficulty: pulls, kills and the first kill, ranked by who was first.

    Logs without a guild don't count. The windows hold one guild's pulls of one boss, and one row
    per guild.
    """
    key = ["guild", "boss", "difficulty"]
    guilds = log_files.where(F.col("guild").isNotNull()).select("log_id", "guild")
    moment = F.struct("start_ts", "log_id", "encounter_no")
    rows = pulled.join(guilds, "log_id").withColumn("first", F.min(F.when(F.col("kill"), moment)).over(Window.partitionBy(*key)))
    duration = F.when(F.col("kill") & (F.col("duration_s") >= 0), F.col("duration_s"))
    found = rows.groupBy(*key).agg(
        F.count("*").alias("pulls"),
        F.count_if("kill").alias("kills"),
        F.count_if(moment <= F.col("first")).alias("until"),
        F.max(F.when(moment == F.col("first"), F.col("end_ts"))).alias("first_kill_ts"),
        F.min(duration).alias("best_kill_s"),
    )
    order = Window.partitionBy("boss", "difficulty").orderBy(F.col("first_kill_ts").asc_nulls_last(), "guild")
    won = F.col("kills") > 0
    return found.select(
        *key,
        "pulls",
        "kills",
        F.when(won, F.col("until")).alias("pulls_to_kill"),
        "first_kill_ts",
        "best_kill_s",
        F.when(won, F.row_number().over(order)).cast("bigint").alias("rank"),
    )


def raid_attendance(fight: DataFrame, enc: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per guild and player: the guild's pulls in which the player acted, their share of all its pulls, and when.

    Each log counts by itself, and logs without a guild don't count. Events are reduced to one row per
    player and pull before anything else.
    """
    acting = F.col("source").contains("-") & ~F.col("source").eqNullSafe(F.col("boss"))
    present = fight.where(acting).select(*ENC_KEY, F.col("source").alias("player")).distinct()
    guilds = log_files.where(F.col("guild").isNotNull()).select("log_id", "guild")
    pulled = enc.select(*ENC_KEY, "start_ts").join(guilds, "log_id")
    per_log = present.join(pulled, ENC_KEY).groupBy("guild", "player", "log_id").agg(
        F.count("*").alias("_n"), F.min("start_ts").alias("_first"), F.max("start_ts").alias("_last")
    )
    found = per_log.groupBy("guild", "player").agg(
        F.sum("_n").alias("attended"), F.count("*").alias("logs"), F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts")
    )
    found = found.join(pulled.groupBy("guild").agg(F.count("*").alias("guild_pulls")), "guild")
    share = F.col("attended") / F.col("guild_pulls")
    return found.select("guild", "player", "attended", "guild_pulls", share.alias("share"), "logs", "first_ts", "last_ts")


def difficulty_split_meters(hps: DataFrame, dps: DataFrame, pulled: DataFrame) -> DataFrame:
    """Every meter row ranked among all fights of the same boss, difficulty and group size.

    A popular boss may hold a large share of all rows, so ranks are counted in ranges of the rate;
    equal rates are then ordered by source, log and encounter.
    """
    rows = hps.withColumn("series", F.lit("Heal")).unionByName(dps.withColumn("series", F.lit("Damage")))
    rows = rows.join(pulled.select(*ENC_KEY, "difficulty", "group_size"), ENC_KEY)
    # Structs compare with nulls as equal; a missing rate stands behind every other.
    group = F.struct("series", "boss", "difficulty", "group_size")
    rows = rows.withColumns({"_group": group, "_slow": F.coalesce(-F.col("rate"), F.lit(float("inf")))})
    ranked = rank_in_groups(stored(rows, "split_meters"), "_group", "_slow")
    ties = Window.partitionBy("_group", "_smaller").orderBy("source", *ENC_KEY)
    return ranked.withColumn("rank", (F.col("_smaller") + F.row_number().over(ties)).cast("bigint")).select(
        *ENC_KEY, "series", "source", "boss", "difficulty", "group_size", "total", "duration_s", "rate", "rank"
    )

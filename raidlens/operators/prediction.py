"""Which spell a player casts next, judged by the fight so far and by past fights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidlens.operators.rotations import ACTOR_KEY

# Longest run of preceding casts that is looked for earlier in the fight.
LONGEST_CONTEXT = 3


def seen_before(size: int) -> Column:
    """The spell that most often followed the last ``size`` spells earlier in the fight; equal counts: the one that reached it last.

    Every cast carries how often its spell has followed these spells by then. The highest such number
    among earlier casts belongs to the most frequent follower, so no cast is compared with all others.
    """
    before = F.col(f"_last_{size}")
    same = Window.partitionBy(*ACTOR_KEY, before).orderBy("cast_no").rowsBetween(Window.unboundedPreceding, -1)
    most = F.max(F.struct(f"_times_{size}", "cast_no", "spell")).over(same)
    return F.when(before.isNotNull(), most["spell"])


def next_cast_prediction(sequences: DataFrame, enc: DataFrame, split: str) -> DataFrame:
    """Every cast after an actor's first, in encounters from ``split`` on, beside the spell expected in its place.

    Expected is what followed the actor's last three spells most often earlier in the same encounter, else the last two,
    else the last one; failing that, what follows the last spell in encounters before ``split``, then
    the most frequent spell there, then the last spell again.
    """
    key = ["log_id", "encounter_no"]
    order = Window.partitionBy(*ACTOR_KEY).orderBy("cast_no")
    past = F.col("start_ts") < F.lit(split).cast("timestamp")
    casts = sequences.join(enc.select(*key, past.alias("_past")), key).withColumn("_last", F.lag("spell").over(order))

    trained = casts.where("_past").groupBy("_last", "spell").agg(F.count("*").alias("_n"))
    followers = trained.where("_last IS NOT NULL").groupBy("_last").agg(F.min(F.struct(-F.col("_n"), "spell"))["spell"].alias("_follower"))
    common = trained.groupBy("spell").agg(F.sum("_n").alias("_n")).orderBy(F.desc("_n"), "spell").first()

    new = casts.where("NOT _past")
    sizes = range(LONGEST_CONTEXT, 0, -1)
    for size in sizes:
        spells = F.array(*[F.lag("spell", i).over(order) for i in range(size, 0, -1)])
        new = new.withColumn(f"_last_{size}", F.when(F.col("cast_no") >= size, spells))
    for size in sizes:
        times = F.row_number().over(Window.partitionBy(*ACTOR_KEY, f"_last_{size}", "spell").orderBy("cast_no"))
        new = new.withColumn(f"_times_{size}", times)
    new = new.withColumns({f"_seen_{size}": seen_before(size) for size in sizes}).where("cast_no >= 1").join(followers, "_last", "left")
    expected = F.coalesce(*[F.col(f"_seen_{size}") for size in sizes], "_follower", F.lit(common and common["spell"]), "_last")
    return new.select(*ACTOR_KEY, "cast_no", "spell", expected.alias("predicted"))

"""Rankings that rest on amounts far beyond what a spell normally does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidlens.operators.meters import ENC_KEY, player_rows, rate_of
from raidlens.session import stored

FACTOR = 100


def lower_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group`` and ``usual``, the ceil(m/2)-th smallest of the m non-null whole numbers in ``value``.

    Equal values are counted first. A window then finds the square root that the median has, rounded down, and a second one
    the median among the values with that root. So each window holds about the root of a group's
    values at most, however many rows a spell has.
    """
    root = F.signum(value) * F.floor(F.sqrt(F.abs(F.col(value).cast("double"))))
    counted = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n")).withColumn("_root", root)
    counted = stored(counted, "counted_values")
    whole = Window.partitionBy(group)
    upto = whole.orderBy("_root").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    roots = counted.groupBy(group, "_root").agg(F.sum("_n").alias("_n"))
    roots = roots.withColumns({"_upto": F.sum("_n").over(upto), "_half": F.ceil(F.sum("_n").over(whole) / 2)})
    holding = roots.where((F.col("_upto") >= F.col("_half")) & (F.col("_upto") - F.col("_n") < F.col("_half")))
    holding = holding.select(group, "_root", (F.col("_half") - F.col("_upto") + F.col("_n")).alias("_place"))
    near = counted.join(holding, [group, "_root"])
    so_far = F.sum("_n").over(whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = near.withColumn("_upto", so_far).where(F.col("_upto") >= F.col("_place"))
    return reached.groupBy(group).agg(F.min(value).alias("usual"))


def meter_rows(fight: DataFrame) -> DataFrame:
    """The slice rows that the healing and damage meters sum, with their ``series`` and ``spell_group``."""
    kinds = {"Heal": "HEAL", "Damage": "DAMAGE"}
    heal, damage = (player_rows(fight, kind).withColumn("series", F.lit(series)) for series, kind in kinds.items())
    # Structs compare with nulls as equal, so events without a spell form one group.
    return heal.unionByName(damage).withColumn("spell_group", F.struct("series", "spell"))


def suspect_events(rows: DataFrame, factor: int = FACTOR) -> DataFrame:
    """The ``meter_rows`` whose amount is more than ``factor`` times the ``usual`` amount of their spell."""
    usual = lower_medians(rows, "spell_group", "amount").where("usual > 0")
    limit = F.col("usual").cast("decimal(20,0)") * F.lit(factor)
    return rows.join(usual, "spell_group").where(F.col("amount").cast("decimal(20,0)") > limit).drop("spell_group")


def ranking_audit(rows: DataFrame, suspects: DataFrame) -> DataFrame:
    """Players with suspect amounts: their rank in the meter, and the rank if nobody's suspect amounts counted."""
    key = [*ENC_KEY, "series", "source"]
    meter = rows.groupBy(*key, "boss", "duration_s").agg(F.sum("amount").alias("total"), F.count("amount").alias("_amounts"))
    found = suspects.groupBy(*key).agg(F.count("*").alias("suspects"), F.sum("amount").alias("_beyond"))
    rest = F.when(F.col("_amounts") > F.coalesce("suspects", F.lit(0)), F.col("total") - F.coalesce("_beyond", F.lit(0)))
    meter = meter.join(found, key, "left").withColumn("clean_total", rest)
    meter = meter.withColumns(
        {"rate": rate_of(F.col("total"), F.col("duration_s")), "clean_rate": rate_of(F.col("clean_total"), F.col("duration_s"))}
    )

    def place(rate: str):
        order = Window.partitionBy(*ENC_KEY, "series").orderBy(F.col(rate).desc_nulls_last(), "source")
        return F.row_number().over(order).cast("bigint")

    ranked = meter.withColumns({"rank": place("rate"), "clean_rank": place("clean_rate")})
    return ranked.where("suspects > 0").select(
        *key, "boss", "suspects", "total", "rate", "rank", "clean_total", "clean_rate", "clean_rank"
    )

"""Healing and damage meters, leaderboards and name-search lookups.

Meters are grouped sums over an encounter's slice, planned as partial
aggregation before the shuffle. Rates divide by the whole fight's duration,
not the player's active time; a zero duration gives a null rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidlens.functions.names import lower_text, substrings_of_length
from raidlens.operators.events import LINE_TOKENS

METER_COLUMNS = ["log_id", "encounter_no", "boss", "source", "total", "duration_s", "rate"]
ENC_KEY = ["log_id", "encounter_no"]


def rate_of(total, duration):
    """total / duration as a double; null when either is null or duration is 0."""
    return F.try_divide(total.cast("double"), duration.cast("double"))


def player_rows(fight: DataFrame, kind: str) -> DataFrame:
    """Slice rows of players (a hyphen in the name), not the boss, whose event name ends in ``kind``."""
    return fight.where(
        F.col("event_type").endswith(kind)
        & F.col("source").contains("-")
        & (F.col("source") != F.col("boss"))
    )


def meter(fight: DataFrame, kind: str) -> DataFrame:
    """Per (encounter, player): total of non-null amounts and the rate.

    boss and duration_s are fixed per encounter, so grouping by them too keeps
    the aggregate hash-based (no sort) without changing the groups.
    """
    rows = player_rows(fight, kind)
    agg = rows.groupBy(*ENC_KEY, "boss", "duration_s", "source").agg(F.sum("amount").alias("total"))
    return agg.withColumn("rate", rate_of(F.col("total"), F.col("duration_s"))).select(*METER_COLUMNS)


def fight_totals(fight: DataFrame) -> DataFrame:
    """All sums behind the meters and timelines, from one pass over the slice.

    Rows of ``part`` 'player' hold one source's sums, those of ``part`` 'second' one second's. Each sum comes with the
    number of its events, since a player or second without any has no row in a meter or timeline.
    """
    event = F.lower("event_type")
    player = F.col("source").contains("-") & (F.col("source") != F.col("boss"))
    kinds = {
        "heal_player": F.col("event_type").endswith("HEAL") & player,
        "damage_player": F.col("event_type").endswith("DAMAGE") & player,
        "heal_second": event.contains("heal"),
        "damage_second": event.contains("damage"),
    }
    sums = [F.sum(F.when(kind, F.col("amount"))).alias(name) for name, kind in kinds.items()]
    events = [F.count_if(kind).alias(f"{name}_events") for name, kind in kinds.items()]
    fixed = [F.col(c) for c in (*ENC_KEY, "boss", "duration_s")]
    rows = fight.withColumn("second", F.date_trunc("second", "ts"))
    source, second = F.col("source"), F.col("second")
    # The fixed columns are in every set, so the id is 1 where the seconds are summed over.
    found = rows.groupingSets([[*fixed, source], [*fixed, second]], *fixed, source, second).agg(F.grouping("second").alias("_over"), *sums, *events)
    return found.withColumn("part", F.when(F.col("_over") == 1, "player").otherwise("second")).drop("_over")


def meter_of(totals: DataFrame, kind: str) -> DataFrame:
    """The 'heal' or 'damage' meter from ``fight_totals``; equals ``hps_meter`` and ``dps_meter``."""
    rows = totals.where((F.col("part") == "player") & (F.col(f"{kind}_player_events") > 0))
    total = F.col(f"{kind}_player")
    return rows.withColumns({"total": total, "rate": rate_of(total, F.col("duration_s"))}).select(*METER_COLUMNS)


def seconds_of(totals: DataFrame, kind: str) -> DataFrame:
    """The 'heal' or 'damage' timeline from ``fight_totals``, as ``second`` and ``value``."""
    rows = totals.where((F.col("part") == "second") & (F.col(f"{kind}_second_events") > 0))
    return rows.select(*ENC_KEY, "second", F.col(f"{kind}_second").alias("value"))


def hps_meter(fight: DataFrame) -> DataFrame:
    """Healing per second of each player in each encounter (event names ending HEAL)."""
    return meter(fight, "HEAL")


def dps_meter(fight: DataFrame) -> DataFrame:
    """Damage per second of each player in each encounter (event names ending DAMAGE)."""
    return meter(fight, "DAMAGE")


def leaderboard(meter_rows: DataFrame, top: int = 1000) -> DataFrame:
    """Adds rank 1, 2, ... per encounter by rate descending (nulls last), then source.

    Ties in rate never share a rank. Keeps rank <= top; the filter on the row
    number becomes a per-encounter limit ahead of the window.
    """
    w = Window.partitionBy(*ENC_KEY).orderBy(F.col("rate").desc_nulls_last(), F.col("source").asc())
    return meter_rows.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top)


def rate_bars(hps: DataFrame, dps: DataFrame, top: int = 100) -> DataFrame:
    """The Heal and Damage rate bars of each encounter, at most ``top`` players each."""
    cols = [*ENC_KEY, "series", "rank", "source", "rate"]
    heal = leaderboard(hps, top).withColumn("series", F.lit("Heal")).select(*cols)
    damage = leaderboard(dps, top).withColumn("series", F.lit("Damage")).select(*cols)
    return heal.unionByName(damage)


def totals_by_line(fight_by_line: DataFrame, token: str) -> DataFrame:
    """Per (encounter, actor) sum over line-slice rows whose raw line contains ``token``.

    Uses the stored flag for ``token`` when the rows carry one, else the raw line.

    The actor must not contain the boss's name (adds named after the boss
    drop out). Players, pets and other units all count.
    """
    flag = LINE_TOKENS.get(token)
    has_token = F.col(flag) if flag in fight_by_line.columns else F.col("line").contains(token)
    rows = fight_by_line.where(
        has_token
        & F.col("source").isNotNull()
        & ~F.col("source").contains(F.col("boss"))
    )
    return rows.groupBy(*ENC_KEY, "source").agg(F.sum("amount").alias("total"))


def healing_totals_by_line(fight_by_line: DataFrame) -> DataFrame:
    return totals_by_line(fight_by_line, "_HEAL")


def damage_totals_by_line(fight_by_line: DataFrame) -> DataFrame:
    return totals_by_line(fight_by_line, "_DAMAGE")


def actor_totals(fight_by_line: DataFrame) -> DataFrame:
    """Heal and Damage totals per actor over each encounter's line slice."""
    heal = healing_totals_by_line(fight_by_line).withColumn("series", F.lit("Heal"))
    damage = damage_totals_by_line(fight_by_line).withColumn("series", F.lit("Damage"))
    cols = [*ENC_KEY, "series", "source", "total"]
    return heal.select(*cols).unionByName(damage.select(*cols))


# --- name searches -----------------------------------------------------------


def search_texts(lookups: DataFrame) -> DataFrame:
    """Lookups with a non-empty name, plus its lower-case form ``needle``."""
    return lookups.where(F.col("name").isNotNull() & (F.length("name") > 0)).withColumn(
        "needle", lower_text(F.col("name"))
    )


def name_index(actors: DataFrame, needles: DataFrame) -> DataFrame:
    """(log_id, needle, source): substrings of each lower-case actor name, at searched lengths.

    ``actors`` holds distinct (log_id, source) and ``needles`` distinct
    (log_id, needle). Only the lengths searched in a log are expanded, and
    only for logs that have searches, so the index grows with the searches.
    Joining searches on (log_id, needle) then finds every actor whose name
    contains the search text without testing every search against every actor.
    """
    sizes = needles.select("log_id", F.length("needle").alias("_size")).distinct()
    sized = actors.join(sizes, "log_id")
    subs = substrings_of_length(lower_text(F.col("source")), F.col("_size"))
    return sized.select("log_id", "source", F.explode(F.array_distinct(subs)).alias("needle"))


def matching_actors(lookups: DataFrame, actors: DataFrame) -> DataFrame:
    """(lookup_id, log_id, source) for each search and each actor of its log it matches."""
    needles = search_texts(lookups).select("lookup_id", "log_id", "needle")
    distinct_needles = needles.select("log_id", "needle").distinct()
    hits = distinct_needles.join(name_index(actors, distinct_needles), ["log_id", "needle"])
    return needles.join(hits, ["log_id", "needle"]).select("lookup_id", "log_id", "source")


def lookup_rates(lookups: DataFrame, fight: DataFrame, kind: str) -> DataFrame:
    """Merged rate of every actor matching each search, per encounter of its log.

    Events are those whose lower-case name contains ``kind`` ('heal' or
    'damage'). Matching actors merge, boss and pets included. A row only when
    more than one event matches.
    """
    rows = fight.where(lower_text(F.col("event_type")).contains(kind) & F.col("source").isNotNull())
    per_actor = rows.groupBy(*ENC_KEY, "source").agg(
        F.count("*").alias("_n"), F.sum("amount").alias("_total"), F.first("duration_s").alias("duration_s")
    )
    actors = per_actor.select("log_id", "source").distinct()
    needles = search_texts(lookups).select("log_id", "needle").distinct()
    hits = needles.join(name_index(actors, needles), ["log_id", "needle"])
    merged = (
        hits.join(per_actor, ["log_id", "source"])
        .groupBy("log_id", "needle", "encounter_no")
        .agg(
            F.sum("_n").alias("n_events"),
            F.sum("_total").alias("total"),
            F.first("duration_s").alias("duration_s"),
        )
        .where(F.col("n_events") > 1)
    )
    searches = search_texts(lookups).select("lookup_id", "log_id", "name", "needle")
    return searches.join(merged, ["log_id", "needle"]).select(
        "lookup_id",
        "log_id",
        "encounter_no",
        "name",
        F.col("n_events").cast("bigint").alias("n_events"),
        F.col("total").cast("bigint").alias("total"),
        rate_of(F.col("total"), F.col("duration_s")).alias("rate"),
    )


def actor_event_lookup(lookups: DataFrame, fight: DataFrame) -> DataFrame:
    """The heal and damage events behind each search, per encounter, one row per kind."""
    et = lower_text(F.col("event_type"))
    rows = fight.where(F.col("source").isNotNull()).withColumn(
        "kind",
        F.explode(
            F.array_compact(
                F.array(F.when(et.contains("heal"), F.lit("heal")), F.when(et.contains("damage"), F.lit("damage")))
            )
        ),
    )
    actors = rows.select("log_id", "source").distinct()
    matched = matching_actors(lookups, actors)
    return matched.join(rows, ["log_id", "source"]).select(
        "lookup_id", "log_id", "encounter_no", "kind", "line_no", "source", "event_type", "amount"
    )

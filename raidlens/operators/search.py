"""Finding the raw lines that hold a text users searched for, upper and lower case told apart.

Searches are listed per log by the few characters they begin with. A line is tested for these
beginnings, and only where one occurs for the whole texts behind it. There are no more beginnings than
the alphabet allows, however many searches a log has. The list of a log with very many searches is split, and
each line meets every part of it in some task, so neither lines nor searches of a log have to fit into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters in a beginning, and about how many searches a part of a log's list holds.
BEGINNING = 3
SEARCHES_PER_PART = 1000


def search_lists(searches: DataFrame, per_part: int = SEARCHES_PER_PART) -> DataFrame:
    """(log_id, texts): the distinct non-empty names searched in each log, by their beginning, in parts of about ``per_part``."""
    names = searches.where(F.length("name") > 0).select("log_id", "name").distinct()
    parts = names.groupBy("log_id").agg(F.ceil(F.count("*") / per_part).alias("_parts"))
    dealt = names.join(parts, "log_id").withColumn("_part", F.pmod(F.xxhash64("name"), F.col("_parts")))
    beginnings = dealt.groupBy("log_id", "_part", F.substring("name", 1, BEGINNING).alias("beginning")).agg(F.collect_list("name").alias("names"))
    return beginnings.groupBy("log_id", "_part").agg(F.collect_list(F.struct("beginning", "names")).alias("texts")).drop("_part")


def lines_with_names(lines: DataFrame, searches: DataFrame, per_part: int = SEARCHES_PER_PART) -> DataFrame:
    """(log_id, line_no, name) for each searched name and each line of its log that contains it as plain text.

    ``lines`` holds each line once. Empty and null names, and null lines, give no rows.
    """
    line = F.col("line")
    begun = F.filter("texts", lambda x: F.contains(line, x["beginning"]))
    held = F.flatten(F.transform(begun, lambda x: F.filter(x["names"], lambda name: F.contains(line, name))))
    listed = lines.where(line.isNotNull()).join(search_lists(searches, per_part), "log_id")
    return listed.select("log_id", "line_no", F.explode(held).alias("name"))


def term_line_counts(searches: DataFrame, lines: DataFrame) -> DataFrame:
    """Per search with a name: how many lines of its log contain it. The empty name is in every line that is not null.

    Lines are counted in the task that tests them; only these counts are shuffled.
    """
    counts = lines_with_names(lines, searches).groupBy("log_id", "name").agg(F.count("*").alias("n"))
    every = lines.where("line is not null").groupBy("log_id").agg(F.count("*").alias("n")).withColumn("name", F.lit(""))
    named = searches.where("name is not null").select("lookup_id", "log_id", "name")
    found = named.join(counts.unionByName(every), ["log_id", "name"], "left")
    return found.select("lookup_id", "log_id", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_lines"))

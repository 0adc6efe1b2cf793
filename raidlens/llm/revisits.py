"""Web archive records: giving "not modified" revisits the response they stand for.

A crawler that is told "304 Not Modified" stores a revisit record without a body. Its content
is that of the latest earlier full response of the same page, if the validators agree, with
the headers that a 304 may renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or one connection; a 304 must not replace them.
FIXED_HEADERS = (
    "connection content-encoding content-length content-range content-type keep-alive proxy-authenticate "
    "proxy-authorization te trailer transfer-encoding upgrade"
).split()
# Query parameters that only track visitors.
TRACKING = r"(utm_[a-z]+|gclid|fbclid|ref)"


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, "www.", default port, fragment, tracking parameters or last slash; sorted parameters."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z]+://", "")
    place, query = F.substring_index(bare, "?", 1), F.when(F.instr(bare, "?") > 0, F.regexp_extract(bare, r"\?(.*)$", 1))
    host = F.regexp_replace(F.lower(F.substring_index(place, "/", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(place, r"^[^/]*(/.*)$", 1), r"/+$", "")
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(rf"^{TRACKING}(=|$)"))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.sort_array(kept), "&"))).otherwise(""))


def lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; of several spellings of one name the last in order of spelling counts."""
    entries = F.sort_array(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(
        names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"])
    )


def renewed(old: Column, new: Column) -> Column:
    """``old`` headers with those of ``new`` that a 304 may renew."""
    allowed = F.map_filter(new, lambda k, v: ~k.isin(FIXED_HEADERS))
    return F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(allowed, k)), allowed)


def resolved(records: DataFrame, carried: tuple[str, ...] = ("payload",)) -> DataFrame:
    """Every revisit with its response: record_id, url, date, ``status``, source_id, source_date, headers and ``carried``.

    ``records`` has record_id (unique), type ("response" or "revisit"), url, date and headers.
    ``carried`` columns come from the response. Status is "resolved", "unverified" (no validator on
    both sides to compare), "changed" (the validators differ) or "missing" (no earlier response, or
    no url or date); the last two carry nothing and keep the revisit's own headers. Of responses at
    one moment the larger record_id counts; a response at the revisit's own moment isn't earlier.
    Repeated revisit rows are returned once each. Other record types take no part.

    Records are searched in hours: the latest response before a revisit is in its own hour or is
    the last one of an earlier hour. So the captures of a busy page are spread over many tasks, and
    bodies move only once their revisit is known.
    """
    known = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id", "type", "date", canonical_url(F.col("url")).alias("url"), F.date_trunc("hour", "date").alias("hour")
    )
    full = (F.col("type") == "response") & F.col("url").isNotNull() & F.col("date").isNotNull()
    response = F.when(full, F.struct("date", "record_id"))
    earlier = Window.partitionBy("url", "hour").orderBy(F.unix_micros("date")).rangeBetween(Window.unboundedPreceding, -1)
    here = known.withColumn("near", F.max(response).over(earlier)).where("type = 'revisit'")
    hours = known.where("url is not null and date is not null").groupBy("url", "hour").agg(F.max(response).alias("latest"))
    past = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("far", F.max("latest").over(past)).drop("latest")
    source = F.coalesce("near", "far")["record_id"]
    found = here.join(hours, ["url", "hour"], "left").select("record_id", "url", "date", source.alias("source_id"))

    own = records.where("type = 'revisit'").select("record_id", lower_keys(F.col("headers")).alias("own")).dropDuplicates(["record_id"])
    bodies = records.where("type = 'response'").select(
        F.col("record_id").alias("source_id"),
        F.col("date").alias("source_date"),
        lower_keys(F.col("headers")).alias("old"),
        F.struct(*carried).alias("body"),
    )
    df = found.join(own, "record_id", "left").join(bodies, "source_id", "left")

    def tag(headers: str, name: str) -> Column:
        return F.regexp_replace(F.try_element_at(F.col(headers), F.lit(name)), r"^W/", "")

    same = F.coalesce(tag("own", "etag") == tag("old", "etag"), tag("own", "last-modified") == tag("old", "last-modified"))
    status = (
        F.when(F.col("source_id").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    )
    df = df.withColumn("status", status)
    usable = F.col("status").isin("resolved", "unverified")
    return df.select(
        "record_id",
        "url",
        "date",
        "status",
        F.when(usable, F.col("source_id")).alias("source_id"),
        F.when(usable, F.col("source_date")).alias("source_date"),
        F.when(usable, renewed(F.col("old"), F.col("own"))).otherwise(F.col("own")).alias("headers"),
        *[F.when(usable, F.col("body")[c]).alias(c) for c in carried],
    )

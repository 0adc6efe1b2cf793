"""From raw log lines to typed events.

Lines are first dealt out in blocks of neighbouring lines, so the lines of a large log
are spread over many tasks, and copies are removed within a block. The raw text is read
once: the parsed lines are written, and the month of a log's first valid line, used
to roll the year over at New Year, is taken from them. It is a small per-log
table that is joined last. Adaptive execution broadcasts it while it is small
and splits the large log at the join when it is not.

Field positions: c2 acting unit, c6 its target, c10 spell, c25 amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidlens.functions.fields import (
    EVENT_PATTERN,
    FIELD_COUNT,
    HEADER_LINE,
    PREFIX_PATTERN,
    amount_as_double,
    amount_as_int32_ok,
    amount_as_long,
    field_tokens,
    fields_closed,
    is_blank,
    token_field,
)
from raidlens.session import stored

# Neighbouring lines of a log that are dealt to one task.
LINE_BLOCK = 1 << 14

# Year assumed for a log that has no metadata row.
DEFAULT_YEAR = 2026

SOURCE_FIELD = 2
TARGET_FIELD = 6
SPELL_FIELD = 10
AMOUNT_FIELD = 25

EVENT_COLUMNS = ["log_id", "line_no", "ts", "event_type", "source", "spell", "amount"]

# Text the line-slice totals look for anywhere in a raw line, and the flag
# column that records it, so the stored event table need not keep the line.
LINE_TOKENS = {"_HEAL": "has_heal_token", "_DAMAGE": "has_damage_token"}
FIELD_COLUMNS = [f"c{i}" for i in range(FIELD_COUNT)]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (log_id, line_no); stored copies of a line are identical.

    Lines are dealt out before copies are looked for: otherwise each task would first sort the text of a whole
    input split. An ordinary log stays together, in line order.
    """
    dealt = lines.withColumn("_block", F.floor(F.col("line_no") / LINE_BLOCK)).repartition("log_id", "_block")
    return dealt.dropDuplicates(["log_id", "_block", "line_no"]).drop("_block")


def tokenize(lines: DataFrame) -> DataFrame:
    """Adds the field tokens and whether all quotes are closed (narrow)."""
    return lines.withColumn("_tok", field_tokens(F.col("line"))).withColumn(
        "_closed", F.coalesce(fields_closed(F.col("line"), F.col("_tok")), F.lit(False))
    )


def with_fields(tokenized: DataFrame, positions=range(FIELD_COUNT)) -> DataFrame:
    """Adds c<i> for each requested position."""
    return tokenized.withColumns({f"c{i}": token_field(F.col("_tok"), i) for i in positions})


def classified(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Every distinct line with its fields, the parts of its timestamp and the line-token flags.

    ``reason`` says why a line gives no event, as far as that is known without the year. ``_form`` is true
    when c0 has the date, time and name form an event needs and the clock values are in range; the calendar
    date is checked later, once the year is known. ``line`` is kept where the line may give no event, or
    everywhere with ``keep_text``.

    The parse results leave through a generator (``inline``), which Catalyst
    does not push filters through; otherwise a later filter on any parsed
    column would be rewritten to re-run the whole tokenizer per reference.
    """
    df = with_fields(tokenize(distinct_lines(lines)), (0, SOURCE_FIELD, TARGET_FIELD, SPELL_FIELD, AMOUNT_FIELD))
    matched = F.col("_closed") & F.coalesce(F.col("c0").rlike(EVENT_PATTERN), F.lit(False))
    # Once the pattern matched, the parts sit at known places: cut, not re-match.
    date = F.substring_index("c0", " ", 1)
    clock = F.substring_index(F.substring_index("c0", " ", 2), " ", -1)
    rest = F.ltrim(F.expr("substr(c0, length(substring_index(c0, ' ', 2)) + 2)"))
    df = df.withColumns(
        {
            "_month": F.when(matched, F.substring_index(date, "/", 1).cast("int")),
            "_day": F.when(matched, F.substring_index(date, "/", -1).cast("int")),
            "_hour": F.when(matched, F.substring(clock, 1, 2).cast("int")),
            "_minute": F.when(matched, F.substring(clock, 4, 2).cast("int")),
            "_sec": F.when(matched, F.substring(clock, 7, 2).cast("int")),
            "_milli": F.when(matched, F.substring(clock, 10, 3).cast("int")),
            "event_type": F.when(matched, rest),
        }
    )
    in_range = (
        F.col("_month").between(1, 12)
        & F.col("_day").between(1, 31)
        & (F.col("_hour") < 24)
        & (F.col("_minute") < 60)
        & (F.col("_sec") < 60)
    )
    df = df.withColumn("_form", F.coalesce(matched & in_range, F.lit(False)))
    reason = F.when(
        ~F.col("_form"),
        F.when(is_blank(F.col("line")), "blank")
        .when(F.col("line") == HEADER_LINE, "header")
        .when(~F.col("_closed"), "unclosed_quote")
        .when(F.col("c0").isNull() | ~F.col("c0").rlike(PREFIX_PATTERN), "bad_prefix")
        .otherwise("bad_time"),
    )
    parsed = [
        F.col("_month"), F.col("_day"), F.col("_hour"), F.col("_minute"), F.col("_sec"), F.col("_milli"), F.col("_form"), reason.alias("reason"),
        F.col("event_type"), F.col(f"c{SOURCE_FIELD}").alias("source"), F.col(f"c{TARGET_FIELD}").alias("target"),
        F.col(f"c{SPELL_FIELD}").alias("spell"), F.col(f"c{AMOUNT_FIELD}").alias("raw_amount"),
        *[F.col("line").contains(token).alias(flag) for token, flag in LINE_TOKENS.items()],
    ]
    out = barrier(df, ["log_id", "line_no", "line"], parsed)
    # A month has 28 days at least: only later ones may turn out not to exist.
    return out if keep_text else out.withColumn("line", F.when(~F.col("_form") | (F.col("_day") > 28), F.col("line")))


def barrier(df: DataFrame, keep: list[str], computed: list) -> DataFrame:
    """Pass ``computed`` columns through a one-row generator.

    Filters above it that use these columns stay above it, so each expensive
    expression is evaluated once per row.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def log_year_basis(parsed: DataFrame, log_files: DataFrame | None, year: int) -> DataFrame:
    """Per log: its start year and the month of its first line with a valid timestamp.

    ``parsed`` comes from ``classified``. Whether 2/29 is a valid date depends on the start year, so the first
    month is kept for either kind of year until that is known.
    """
    month, day = F.col("_month"), F.col("_day")
    days = F.when(month == 2, 29).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    ok = F.col("_form") & (day <= days)
    found = parsed.select(
        "log_id", "line_no", F.when(ok, month).alias("_leap"), F.when(ok & ~((month == 2) & (day == 29)), month).alias("_common")
    )
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("line_no"))).alias(c) for c in ("_leap", "_common")]
    ref = found.groupBy("log_id").agg(*first)
    y = F.col("_start_year")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    chosen = F.when(leap, F.col("_leap")).otherwise(F.col("_common"))
    if log_files is None:
        return ref.withColumn("_start_year", F.lit(year)).select("log_id", "_start_year", chosen.alias("_ref_month"))
    years = log_files.select("log_id", F.col("start_year").cast("int").alias("_start_year"))
    return ref.join(years, "log_id", "left").withColumn(
        "_start_year", F.coalesce(F.col("_start_year"), F.lit(year))
    ).select("log_id", "_start_year", chosen.alias("_ref_month"))


def _with_timestamps(classified: DataFrame, basis: DataFrame) -> DataFrame:
    df = classified.join(basis, "log_id", "left")
    df = df.withColumn(
        "year",
        F.when(
            F.col("_form"),
            F.col("_start_year") + F.when(F.col("_month") < F.col("_ref_month"), 1).otherwise(0),
        ).cast("int"),
    )
    secs = (F.col("_sec") * 1000 + F.col("_milli")).cast("decimal(10,3)") / F.lit(1000)
    ts = F.try_make_timestamp(
        F.col("year"),
        F.col("_month"),
        F.col("_day"),
        F.col("_hour"),
        F.col("_minute"),
        secs.cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return df.withColumn("ts", F.when(F.col("_form"), ts))


def parse_lines(
    lines: DataFrame, log_files: DataFrame | None = None, year: int = DEFAULT_YEAR, keep_text: bool = False
) -> DataFrame:
    """Every distinct line with its parse; ``reason`` is null where it gives an event.

    Columns: log_id, line_no, year, ts, event_type, source, target, spell, amount, raw_amount, the flags
    of ``LINE_TOKENS``, reason and line (null on events unless ``keep_text``). Reasons, first that applies: blank,
    header, unclosed_quote, bad_prefix, bad_time.
    """
    parsed = stored(classified(lines, keep_text), "parsed_lines")
    # Written first: adaptive execution splits a large log only where both sides of the join are
    # dealt out for it, and a table just grouped by log would be used as it lies.
    basis = stored(log_year_basis(parsed, log_files, year), "log_years")
    return dated(parsed, basis, keep_text)


def dated(parsed: DataFrame, basis: DataFrame, keep_text: bool = False) -> DataFrame:
    """Lines from ``classified`` with the year that ``log_year_basis`` gives them; columns as in ``parse_lines``."""
    df = _with_timestamps(parsed, basis)
    reason = F.coalesce("reason", F.when(F.col("ts").isNull(), "bad_time"))
    return df.select(
        "log_id", "line_no", "year", "ts", "event_type", "source", "target", "spell",
        amount_as_long(F.col("raw_amount")).alias("amount"), "raw_amount", *LINE_TOKENS.values(),
        reason.alias("reason"), (F.col("line") if keep_text else F.when(reason.isNotNull(), F.col("line"))).alias("line"),
    )


def typed_events(lines: DataFrame, log_files: DataFrame | None, year: int, *extra: str, keep_text: bool = False) -> DataFrame:
    """The lines that give an event, with the ``extra`` columns of ``parse_lines``."""
    return parse_lines(lines, log_files, year, keep_text).where("reason is null").select(*EVENT_COLUMNS, *extra)


def events_with_line(lines: DataFrame, log_files: DataFrame | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Typed events plus the raw ``line`` they came from."""
    return typed_events(lines, log_files, year, "line", keep_text=True)


def events_with_tokens(lines: DataFrame, log_files: DataFrame | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Typed events plus one flag per entry of ``LINE_TOKENS`` (raw line contains it)."""
    return typed_events(lines, log_files, year, *LINE_TOKENS.values())


def events_with_target(lines: DataFrame, log_files: DataFrame | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Typed events plus ``target``, the unit each one happened to."""
    return typed_events(lines, log_files, year, "target")


def combat_events(lines: DataFrame, log_files: DataFrame | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """One typed event per distinct line that forms one.

    Columns: log_id, line_no, ts, event_type, source, spell, amount.
    """
    return typed_events(lines, log_files, year)


def split_fields(lines: DataFrame) -> DataFrame:
    """The 26 positional fields of every distinct, non-null, well-quoted line."""
    df = tokenize(distinct_lines(lines).where(F.col("line").isNotNull()))
    df = barrier(df, ["log_id", "line_no"], ["_tok", "_closed"]).where(F.col("_closed"))
    return with_fields(df).select("log_id", "line_no", *FIELD_COLUMNS)


def event_prefix(lines: DataFrame) -> DataFrame:
    """Date text, time-of-day text and event name of each line's first field."""
    fields = split_fields(lines).select("log_id", "line_no", "c0").where(F.col("c0").isNotNull())
    matched = F.col("c0").rlike(PREFIX_PATTERN)
    parts = {
        name: F.when(matched, F.regexp_extract("c0", PREFIX_PATTERN, i))
        for i, name in ((1, "date"), (2, "time_of_day"), (3, "event_type"))
    }
    return fields.withColumns(parts).select("log_id", "line_no", "date", "time_of_day", "event_type")


def event_timestamps(events: DataFrame) -> DataFrame:
    """Year, timestamp and one-second bucket of every event."""
    return events.select("log_id", "line_no", F.year("ts").alias("year"), "ts", F.date_trunc("second", "ts").alias("second"))


def amount_rules(events: DataFrame, strict: bool = False) -> DataFrame:
    """The amount field (``raw_amount``) typed three ways: 64-bit or null, zero for bad, and double.

    ``strict_ok`` tells whether the 32-bit rule accepts the value; with
    ``strict=True`` the job fails on the first row it rejects.
    """
    raw = F.col("raw_amount")
    ok = amount_as_int32_ok(raw)
    if strict:
        ok = F.when(ok, ok).otherwise(F.raise_error(F.concat(F.lit("amount is not a 32-bit integer: "), raw))).cast("boolean")
    return events.where(raw.isNotNull()).select(
        "log_id",
        "line_no",
        raw.alias("raw"),
        amount_as_long(raw).alias("as_long"),
        F.coalesce(amount_as_long(raw), F.lit(0).cast("bigint")).alias("as_zero"),
        amount_as_double(raw).alias("as_double"),
        ok.alias("strict_ok"),
    )


QUARANTINE_COLUMNS = ["log_id", "line_no", "reason", "line"]


def malformed_lines(lines: DataFrame, log_files: DataFrame | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """The quarantine: lines that give no event, with the first reason why."""
    return parse_lines(lines, log_files, year).where("reason is not null").select(*QUARANTINE_COLUMNS)

"""Positional field splitting and typing of the raw text of a log line.

A line is comma-separated. A field that starts with a double quote runs to the
next double quote, which must be followed by a comma or the end of the line;
the quotes are removed and commas inside are kept. A double quote anywhere
else is an ordinary character. Only the first ``FIELD_COUNT`` fields are kept.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of positional columns c0 .. c25 a line is split into.
FIELD_COUNT = 26

# The optional header some clients write as a file's first line: c0,c1,...,c25.
HEADER_LINE = ",".join(f"c{i}" for i in range(FIELD_COUNT))

# One field per match: a quoted run, an unquoted run, or nothing. Each match
# starts at a comma, so the line is prefixed with one before matching.
_TOKEN_PATTERN = r',("[^"]*"|[^",][^,]*|)'

# First field: date, one space, time of day, one or more spaces, event name.
PREFIX_PATTERN = r"^([^ ]+) ([^ ]+) +([^ ]+)$"

# First field of an event line: M/d, HH:mm:ss.SSS, one or more spaces, name.
EVENT_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{3}) +([^ ]+)$"

# An integer amount: optional minus and digits.
_INTEGER_PATTERN = r"^-?[0-9]+\z"

# A decimal amount: optional sign, digits with at most one point before, among or after them, optional exponent.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def field_tokens(line: Column) -> Column:
    """Array of the raw field texts of ``line``, quotes still attached."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_TOKEN_PATTERN), 1)


def fields_closed(line: Column, tokens: Column) -> Column:
    """True when every quoted field of ``line`` is properly closed.

    On a well-formed line the tokens join back to the line exactly; an
    unclosed quote makes the matcher skip characters, so the join differs.
    """
    return F.array_join(tokens, ",") == line


def token_field(tokens: Column, index: int) -> Column:
    """Field ``index`` (0-based) with its quotes removed; empty or missing is null."""
    tok = F.get(tokens, index)
    unquoted = F.when(tok.startswith('"'), tok.substr(F.lit(2), F.length(tok) - 2)).otherwise(tok)
    return F.nullif(unquoted, F.lit(""))


def is_blank(line: Column) -> Column:
    """Null, empty or white-space-only line."""
    return line.isNull() | line.rlike(r"^\s*$")


def amount_as_long(raw: Column) -> Column:
    """An optional minus and digits within 64 bits, else null."""
    return F.when(raw.rlike(_INTEGER_PATTERN), raw.try_cast("bigint"))


def amount_as_int32_ok(raw: Column) -> Column:
    """True when the text is an optional minus and digits within 32 bits."""
    return F.coalesce(raw.rlike(_INTEGER_PATTERN) & raw.try_cast("int").isNotNull(), F.lit(False))


def amount_as_double(raw: Column) -> Column:
    """The text read as a decimal number, else null; '12.0' gives 12.0."""
    return F.when(raw.rlike(_DECIMAL_PATTERN), raw.try_cast("double"))

"""Column expressions shared by the operators."""

from raidlens.functions.fields import (
    FIELD_COUNT,
    HEADER_LINE,
    amount_as_double,
    amount_as_int32_ok,
    amount_as_long,
    field_tokens,
    fields_closed,
    is_blank,
    token_field,
)
from raidlens.functions.times import second_of

__all__ = [
    "FIELD_COUNT",
    "HEADER_LINE",
    "amount_as_double",
    "amount_as_int32_ok",
    "amount_as_long",
    "field_tokens",
    "fields_closed",
    "is_blank",
    "second_of",
    "token_field",
]

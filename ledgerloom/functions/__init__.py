"""Column expressions shared by every plan."""

from ledgerloom.functions.nulls import NULL_TOKENS, is_null_token, null_if_token
from ledgerloom.functions.timestamps import month_start, with_parsed_timestamp
from ledgerloom.functions.amounts import parse_amount
from ledgerloom.functions.labels import (
    growth_class,
    money_label,
    percent_label,
    round_half_even,
)
from ledgerloom.functions.headers import normalize_column_name, normalize_name

__all__ = [
    "NULL_TOKENS",
    "is_null_token",
    "null_if_token",
    "with_parsed_timestamp",
    "month_start",
    "parse_amount",
    "growth_class",
    "money_label",
    "percent_label",
    "round_half_even",
    "normalize_column_name",
    "normalize_name",
]

"""Column expressions: parsing dirty text, labels, calendar parts and exact arithmetic."""

from tripmart.functions.calendar import calendar_parts, epoch_seconds, year_month
from tripmart.functions.labels import collapse, decode
from tripmart.functions.numeric import exact_percentage, to_cents, to_decimal, whole_int
from tripmart.functions.parsing import (
    file_version,
    is_plain_number,
    numeric_value,
    parse_number,
    parse_timestamp,
    time_format_class,
)

__all__ = [
    "calendar_parts",
    "collapse",
    "decode",
    "epoch_seconds",
    "exact_percentage",
    "file_version",
    "is_plain_number",
    "numeric_value",
    "parse_number",
    "parse_timestamp",
    "time_format_class",
    "to_cents",
    "to_decimal",
    "whole_int",
    "year_month",
]

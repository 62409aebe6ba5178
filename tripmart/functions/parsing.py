"""Column expressions that read dirty text: numbers, times and file versions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and never raises on bad input, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart import rules


def is_plain_number(c: Column, pattern: str = rules.PLAIN_NUMBER_PATTERN) -> Column:
    """True when the whole text is a plain number; NULL text gives NULL."""
    return c.rlike(pattern)


def parse_number(c: Column, default: float = 0.0, pattern: str = rules.PLAIN_NUMBER_PATTERN) -> Column:
    """Plain-number text to double; anything else, NULL included, to ``default``. Minus zero becomes zero."""
    return F.when(is_plain_number(c, pattern), c.try_cast("double") + F.lit(0.0)).otherwise(F.lit(default))


def _format_fit(c: Column, pattern: str, shape: str) -> Column:
    """The timestamp when the whole text has ``shape`` and is a real date and time, else NULL."""
    return F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(pattern)))


def parse_timestamp(c: Column, formats=rules.TIME_FORMATS) -> Column:
    """Text to timestamp by the first accepted format it fits; NULL when none does.

    The wall-clock text is read in the session time zone (UTC for trip data).
    """
    return F.coalesce(*[_format_fit(c, pattern, shape) for _, pattern, shape in formats])


def repair_number(c: Column, default: float = 0.0) -> Column:
    """Like ``parse_number``, but also reads the other styles that people and programs write, ignoring spaces around."""
    text = F.trim(c)
    loose = F.when(text.rlike(rules.LOOSE_NUMBER_PATTERN), text.try_cast("double"))
    comma = F.when(text.rlike(rules.COMMA_NUMBER_PATTERN), F.translate(text, ",", ".").try_cast("double"))
    return F.coalesce(loose, comma, F.lit(default)) + F.lit(0.0)


def repair_timestamp(c: Column) -> Column:
    """Like ``parse_timestamp``, but ignores spaces around, and takes a T before the time and a fraction of a second, which is dropped."""
    return parse_timestamp(F.regexp_replace(F.trim(c), rules.LOOSE_TIME_PATTERN, "$1 $2"))


def time_format_class(c: Column, formats=rules.TIME_FORMATS) -> Column:
    """Label of the first accepted format the text fits: 'null', a format label or 'unreadable'."""
    expr = F.when(c.isNull(), F.lit("null"))
    for label, pattern, shape in formats:
        expr = expr.when(_format_fit(c, pattern, shape).isNotNull(), F.lit(label))
    return expr.otherwise(F.lit("unreadable"))


def file_version(path: Column, pattern: str = rules.FILE_VERSION_PATTERN) -> Column:
    """Text between the version prefix and the last '.csv' of a path, or '' when absent."""
    return F.regexp_extract(path, pattern, 1)


def numeric_value(c: Column) -> Column:
    """Numeric reading of a code held as text or double: spaces ignored, NULL when unreadable."""
    return F.trim(c.cast("string")).try_cast("double")

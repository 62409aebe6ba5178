"""Exact arithmetic helpers: percentages, cents and declared-type casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 places, exactly, as decimal(27,2).

    Integer arithmetic avoids the double rounding that a decimal division at
    six places followed by ``round(.., 2)`` can cause. NULL when ``whole`` is 0
    or NULL. Exact while ``|part| * 20000`` fits in a long (below 4.6e14).
    """
    p = part.cast("long")
    w = whole.cast("long")
    numerator = F.abs(p) * F.lit(20000) + w
    denominator = F.lit(2) * w
    # Exact floor division: subtract the remainder, then divide as decimals with no fraction left.
    quotient = ((numerator - numerator % denominator).cast("decimal(38,0)") / denominator.cast("decimal(38,0)")).cast("long")
    value = (F.signum(p).cast("long") * quotient).cast("decimal(27,0)") / F.lit(100)
    return F.when(w != 0, value.cast("decimal(27,2)"))


def to_cents(c: Column) -> Column:
    """A dollar amount as an exact decimal of cents (its decimal form, half up)."""
    return c.try_cast("decimal(38,2)")


def whole_int(c: Column, text: bool = False) -> Column:
    """Integer value of a number (or of text, spaces ignored); NULL unless whole and in int range."""
    d = (F.trim(c) if text else c).try_cast("decimal(38,18)")
    in_range = (d >= F.lit(-2147483648)) & (d <= F.lit(2147483647))
    return F.when(in_range & (d == F.floor(d)), d.cast("int"))


def to_decimal(c: Column, precision: int, scale: int, text: bool = False) -> Column:
    """Value rounded half up on its decimal form to ``scale``; NULL when unreadable or too large."""
    return (F.trim(c) if text else c).try_cast(f"decimal({precision},{scale})")

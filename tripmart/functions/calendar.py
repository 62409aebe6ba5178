"""Calendar parts of a timestamp, read in the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day, hour, day of week (1 = Sunday), quarter and weekend flag."""
    dow = F.dayofweek(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_week": dow,
        "quarter": F.quarter(ts),
        "is_weekend": F.coalesce(dow.isin(1, 7), F.lit(False)),
    }


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, as bigint."""
    return F.unix_seconds(ts)


def year_month(ts: Column) -> Column:
    """'yyyy-MM' text of a timestamp."""
    return F.date_format(ts, "yyyy-MM")

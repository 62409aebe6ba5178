"""Derived trip columns: duration, pickup hour and a status class."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COMPARE = {">": operator.gt, "<": operator.lt, ">=": operator.ge, "<=": operator.le}


def derive_duration(df: DataFrame, start: str, end: str, name: str = "trip_duration_minutes") -> DataFrame:
    """Elapsed minutes from ``start`` to ``end``, rounded half up to 2 places; may be negative."""
    seconds = F.unix_seconds(F.col(end)) - F.unix_seconds(F.col(start))
    return df.withColumn(name, F.round(seconds / F.lit(60.0), 2))


def derive_hour(df: DataFrame, ts: str, name: str = "pickup_hour") -> DataFrame:
    """Hour of day, 0 to 23."""
    return df.withColumn(name, F.hour(F.col(ts)))


def classify(df: DataFrame, rules, default: str, name: str = "trip_status") -> DataFrame:
    """First rule that holds names the class; ``rules`` are (label, column, op, threshold)."""
    expr = None
    for label, c, op, threshold in rules:
        cond = _COMPARE[op](F.col(c), F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(name, expr.otherwise(F.lit(default)))

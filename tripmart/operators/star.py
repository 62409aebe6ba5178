"""Star-schema operators: dimensions from observed values, and a keyed fact."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import calendar_parts, epoch_seconds
from tripmart.functions.labels import decode

TIME_PARTS = ("year", "month", "day", "hour", "day_of_week", "quarter", "is_weekend")


def time_dimension(df: DataFrame, ts: str, key: str = "time_id") -> DataFrame:
    """One row per distinct value of ``ts`` with its calendar parts and a key.

    Distinct timestamps are taken first, so calendar parts are computed once per
    second and never become grouping keys. The key is the epoch second: unique
    per row, computable from the timestamp alone, so the fact needs no lookup
    join against a dimension that grows with every second of history.
    """
    parts = calendar_parts(F.col("timestamp"))
    return (
        df.select(F.col(ts).alias("timestamp"))
        .distinct()
        .select("timestamp", *[parts[p].alias(p) for p in TIME_PARTS], epoch_seconds(F.col("timestamp")).alias(key))
    )


def code_dimension(
    df: DataFrame,
    code: str,
    id_name: str,
    label_name: str,
    mapping: Mapping,
    default: str,
    key_value: Callable[[Column], Column] = lambda c: c,
) -> DataFrame:
    """Distinct observed codes (NULL counts as one) with their label.

    ``key_value`` turns the stored code into the value looked up in ``mapping``.
    """
    return (
        df.select(F.col(code).alias(id_name))
        .distinct()
        .withColumn(label_name, decode(key_value(F.col(id_name)), mapping, default))
    )


def keyed_fact(df: DataFrame, keys: Mapping[str, Column], carried: Sequence[str], id_name: str = "trip_id") -> DataFrame:
    """Projects foreign keys and carried columns and adds a unique generated id.

    The id is unique within one computation but neither dense nor stable
    across runs; write the fact before relying on it.
    """
    return df.select(
        *[c.alias(name) for name, c in keys.items()],
        *[F.col(c) for c in carried],
        F.monotonically_increasing_id().alias(id_name),
    )

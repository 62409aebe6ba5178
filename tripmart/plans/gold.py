"""Gold layer: the star schema (time, vendor and payment dimensions and the trip fact)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import rules
from tripmart.functions.calendar import epoch_seconds
from tripmart.functions.numeric import to_decimal, whole_int
from tripmart.functions.parsing import numeric_value
from tripmart.operators.star import code_dimension, keyed_fact, time_dimension

FACT_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_duration_minutes",
    "trip_status",
)
FACT_COORDINATES = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


@dataclass(frozen=True)
class Star:
    """The four gold tables."""

    d_time: DataFrame
    d_vendor: DataFrame
    d_payment_type: DataFrame
    f_trips: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Tables by name, dimensions before the fact that references them."""
        return {
            "d_time": self.d_time,
            "d_vendor": self.d_vendor,
            "d_payment_type": self.d_payment_type,
            "f_trips": self.f_trips,
        }


def build_dim_time(silver: DataFrame) -> DataFrame:
    """One row per distinct pickup second with calendar parts; ``time_id`` is the epoch second."""
    return time_dimension(silver, rules.PICKUP)


def build_dim_vendor(silver: DataFrame) -> DataFrame:
    """Each distinct vendor text seen (NULL included) with its name, read as a number ignoring spaces."""
    return code_dimension(
        silver, "VendorID", "vendor_id", "vendor_name", rules.VENDOR_NAMES, rules.VENDOR_DEFAULT, numeric_value
    )


def build_dim_payment(silver: DataFrame) -> DataFrame:
    """Each distinct parsed payment code with its name."""
    return code_dimension(
        silver, "payment_type", "payment_type_id", "payment_type_name", rules.PAYMENT_NAMES, rules.PAYMENT_DEFAULT
    )


def build_fact(silver: DataFrame) -> DataFrame:
    """One row per silver trip: three foreign keys, measures, status, coordinates as text and ``trip_id``.

    Every key is computed from the trip itself: ``time_id`` is the pickup's
    epoch second (the time dimension's key), ``vendor_id`` the vendor text and
    ``payment_type_id`` the parsed code, all values the dimensions hold by
    construction. No lookup join is needed, so a hot pickup second never meets
    a shuffle here.
    """
    keys = {
        "time_id": epoch_seconds(F.col(rules.PICKUP)),
        "vendor_id": F.col("VendorID"),
        "payment_type_id": F.col("payment_type"),
    }
    return keyed_fact(silver, keys, FACT_MEASURES + FACT_COORDINATES)


def build_star(silver: DataFrame, members: DataFrame | None = None) -> Star:
    """The star of silver trips.

    ``members`` may hold the same trips with repeats. The dimensions, which need
    only distinct values, are then read from it without removing copies first.
    """
    seen = silver if members is None else members
    return Star(build_dim_time(seen), build_dim_vendor(seen), build_dim_payment(seen), build_fact(silver))


def conform_gold_types(fact: DataFrame) -> DataFrame:
    """Casts the fact to its declared types: whole-number ints, half-up decimals, NULL when unreadable.

    Text columns (vendor code, coordinates) ignore surrounding spaces.
    """
    text = {f.name for f in fact.schema.fields if f.dataType.simpleString() == "string"}
    out = []
    for name in fact.columns:
        target = rules.GOLD_DECLARED_TYPES.get(name)
        if target is None:
            out.append(F.col(name))
        elif target == "int":
            out.append(whole_int(F.col(name), text=name in text).alias(name))
        else:
            precision, scale = (int(x) for x in target[len("decimal(") : -1].split(","))
            out.append(to_decimal(F.col(name), precision, scale, text=name in text).alias(name))
    return fact.select(*out)

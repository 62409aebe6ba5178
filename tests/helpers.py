"""Shared helpers: building small bronze frames and comparing results."""

from __future__ import annotations

import math

from pyspark.sql.types import StringType, StructField, StructType

from tripmart import rules

BRONZE_SCHEMA = StructType([StructField(c, StringType(), True) for c in rules.BRONZE_COLUMNS])

# A clean base trip (values made up for the tests): Sunday pickup, 15.5 minutes.
BASE = {
    "VendorID": "1",
    "tpep_pickup_datetime": "2024-01-07 10:00:00",
    "tpep_dropoff_datetime": "2024-01-07 10:15:30",
    "passenger_count": "2",
    "trip_distance": "3.20",
    "pickup_longitude": "-73.99",
    "pickup_latitude": "40.75",
    "RatecodeID": "1",
    "store_and_fwd_flag": "N",
    "dropoff_longitude": "-73.98",
    "dropoff_latitude": "40.76",
    "payment_type": "1",
    "fare_amount": "12.50",
    "extra": "0.5",
    "mta_tax": "0.5",
    "tip_amount": "1.50",
    "tolls_amount": "0",
    "improvement_surcharge": "0.3",
    "total_amount": "15.30",
    "source_file": "s3a://bucket/raw/yellow_tripdata_2024-01.csv",
    "file_version": "2024-01",
}


def trip(**changes):
    row = dict(BASE)
    row.update(changes)
    return tuple(row[c] for c in rules.BRONZE_COLUMNS)


def bronze_frame(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel):
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == ("f",) and b[:1] == ("f",) and len(a) == 2:
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((str(type(x)), str(x)) for x in row)


def assert_same_rows(actual, expected, rel=1e-9, ordered=False):
    """Compares row lists as multisets (or in order), doubles within a relative tolerance."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"

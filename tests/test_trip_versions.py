"""Redelivered, impossible and differently rated trips, with results worked out by hand from made-up rows."""

import math
from datetime import datetime

from tripmart.plans.quality import impossible_trips
from tripmart.plans.reports import rate_code_mix
from tripmart.plans.silver import build_silver, latest_trip_versions

from .helpers import bronze_frame, trip


def silver(spark, rows):
    return build_silver(bronze_frame(spark, rows))


def test_the_last_delivery_of_a_trip_stays(spark):
    rows = [
        trip(source_file="a", total_amount="10"),
        trip(source_file="b", total_amount="11"),
        trip(source_file="b", total_amount="12"),
        trip(source_file="a", VendorID=None, total_amount="20"),
        trip(source_file="c", VendorID=None, total_amount="21"),
        trip(source_file="a", pickup_latitude="40.750", total_amount="30"),
    ]
    landed = [("a", datetime(2024, 2, 1)), ("b", datetime(2024, 2, 2)), ("c", datetime(2024, 2, 1))]
    trips = silver(spark, rows)
    found = latest_trip_versions(trips, spark.createDataFrame(landed, "source_file string, landed_at timestamp"))
    assert found.columns == trips.columns
    assert sorted((r.source_file, r.total_amount) for r in found.collect()) == [("a", 30.0), ("b", 11.0), ("b", 12.0), ("c", 21.0)]


def test_impossible_trips(spark):
    far = {"pickup_latitude": "40", "dropoff_latitude": "41", "pickup_longitude": "-73", "dropoff_longitude": "-73"}
    back = {"pickup_latitude": "41", "dropoff_latitude": "40", "pickup_longitude": "-73", "dropoff_longitude": "-73"}
    rows = [
        trip(),
        trip(**far, VendorID="far"),
        trip(**back, VendorID="back"),
        trip(**far | {"pickup_longitude": "0"}, VendorID="no position"),
        trip(**far | {"pickup_latitude": "91"}, VendorID="no latitude"),
        trip(**far, VendorID="long", trip_distance="69.2"),
        trip(tpep_dropoff_datetime="2024-01-07 10:00:00", VendorID="still", pickup_latitude=None),
    ]
    found = {r.VendorID: r for r in impossible_trips(silver(spark, rows)).collect()}
    assert {k: (r.no_time, r.too_short) for k, r in found.items()} == {"far": (False, True), "back": (False, True), "still": (True, False)}
    assert found["far"].straight_miles == found["back"].straight_miles
    assert math.isclose(found["far"].straight_miles, 3958.8 * math.pi / 180, rel_tol=1e-9)
    assert found["still"].straight_miles is None


def test_rate_codes_by_pickup_month(spark):
    rows = [
        trip(RatecodeID="1", fare_amount="10", trip_distance="2"),
        trip(RatecodeID="1.0", fare_amount="20", trip_distance="4"),
        trip(RatecodeID="x", fare_amount="5"),
        trip(RatecodeID=None, fare_amount="7"),
        trip(RatecodeID="99", tpep_pickup_datetime="2023-12-31 23:59:59", tpep_dropoff_datetime="2024-01-01 00:10:00"),
    ]
    found = sorted((r.rate_code, r.pickup_month, r.trips, r.avg_fare, r.avg_distance) for r in rate_code_mix(silver(spark, rows)).collect())
    assert [r[:4] for r in found] == [(0.0, "2024-01", 2, 6.0), (1.0, "2024-01", 2, 15.0), (99.0, "2023-12", 1, 12.5)]
    assert found[1][4] == 3.0

"""Repaired trips, demand forecasts and fare estimates over small tables made up for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tripmart.functions.parsing import repair_number, repair_timestamp
from tripmart.plans.estimates import fare_estimates, hourly_demand_forecast
from tripmart.plans.silver import build_silver, repaired_trips

from .helpers import bronze_frame, trip


def test_other_number_styles_are_read(spark):
    values = {"+5": 5.0, ".57": 0.57, "5.": 5.0, "1e1": 10.0, "1E1": 10.0, "12,50": 12.5, "3,5": 3.5, " 3.2 ": 3.2, "-4": -4.0, "7": 7.0,
              "1,234": 0.0, "two": 0.0, ".": 0.0, "": 0.0, "1.2.3": 0.0, "NaN": 0.0, None: 0.0}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", repair_number(F.col("v")).alias("n")).collect()
    assert {r.v: r.n for r in rows} == values


def test_other_time_styles_are_read(spark):
    noon = datetime(2024, 1, 7, 12, 0, 5)
    values = {"2024-01-07T12:00:05": noon, "2024-01-07 12:00:05.999": noon, " 01/07/2024 12:00:05": noon, "2024-01-07": datetime(2024, 1, 7),
              "2024-02-30T12:00:00": None, "n/a": None, "2024-01-07T12:00": None, None: None}
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", repair_timestamp(F.col("v")).cast("string").alias("t")).collect()
    assert {r.v: r.t for r in rows} == {k: v and str(v) for k, v in values.items()}


def test_repaired_trips_are_new_and_were_rejected_for_their_style_only(spark):
    bronze = bronze_frame(spark, [
        trip(),                                    # in silver
        trip(fare_amount="12,50"),                 # the same trip in another style: silver has it
        trip(fare_amount="+13"), trip(fare_amount="13."),  # one new trip, twice
        trip(passenger_count="0", fare_amount="+14"),      # rejected for a readable value
        trip(tpep_pickup_datetime="2024-01-07T09:00:00"),
        trip(fare_amount="abc"),
    ])
    found = repaired_trips(bronze)
    assert sorted((r.fare_amount, r.pickup_hour) for r in found.collect()) == [(12.5, 9), (13.0, 10)]
    assert found.columns == build_silver(bronze).columns
    assert found.unionByName(build_silver(bronze)).distinct().count() == 3


@pytest.fixture(scope="module")
def trips(spark):
    """Fifteen weeks with two trips at each working hour of a weekday, four in the last eight weeks."""
    start, rows = datetime(2024, 1, 1), []
    for hour in range(15 * 168):
        at = start + timedelta(hours=hour)
        if at.weekday() < 5 and 9 <= at.hour < 17:
            for i in range(4 if hour >= 6 * 168 else 2):
                miles = 1.0 + i % 2 * 4
                rows.append((at + timedelta(minutes=i), at + timedelta(minutes=i + 10), miles, 1.0, 3.0 * miles, 10.0, "f", "1"))
    return spark.createDataFrame(rows, "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, RatecodeID double, "
                                       "fare_amount double, trip_duration_minutes double, source_file string, VendorID string")


def test_forecast_follows_the_week_and_the_latest_level(trips):
    begin = datetime(2024, 1, 1) + timedelta(weeks=14)
    out = hourly_demand_forecast(trips, datetime(2024, 1, 1), begin, begin + timedelta(weeks=1)).collect()
    assert len(out) == 168 and all(abs(r.forecast - r.actual) < 1e-9 for r in out) and sum(r.actual for r in out) == 160


def test_trips_to_forecast_or_estimate_have_no_influence(trips):
    begin = datetime(2024, 1, 1) + timedelta(weeks=14)
    end = begin + timedelta(weeks=1)
    late = F.col("tpep_pickup_datetime") >= F.lit(begin)
    fewer = trips.where(~late | (F.hour("tpep_pickup_datetime") == 9)).withColumn("fare_amount", F.when(late, 400.0).otherwise(F.col("fare_amount")))
    forecasts = [{r.hour_start: r.forecast for r in hourly_demand_forecast(t, datetime(2024, 1, 1), begin, end).collect()} for t in (trips, fewer)]
    assert forecasts[0] == forecasts[1]
    fares = [{(r.tpep_pickup_datetime, r.trip_distance): r.expected_fare for r in fare_estimates(t, begin, end).collect()} for t in (trips, fewer)]
    assert fares[1].items() <= fares[0].items() and len(fares[1]) == 20
    assert all(abs(fare - 3 * miles) < 0.5 for (_, miles), fare in fares[0].items())


def test_estimates_without_a_past(trips):
    begin = datetime(2024, 1, 1)
    assert {r.expected_fare for r in fare_estimates(trips, begin, begin + timedelta(days=1)).collect()} == {0.0}
    assert {r.forecast for r in hourly_demand_forecast(trips, begin, begin, begin + timedelta(days=1)).collect()} == {0.0}

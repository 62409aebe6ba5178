"""Reports over a handful of trips, with results worked out by hand."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from tripmart.plans import reports


def second(*parts):
    return int(datetime(*parts, tzinfo=timezone.utc).timestamp())


# Made-up trips: pickup, vendor, payment, distance, total, minutes. 7 January 2024 is a Sunday.
TRIPS = [
    (second(2024, 1, 7, 10), "1", 1.0, 2.0, 10.0, 10.0),
    (second(2024, 1, 7, 10, 59), "2", 3.0, 4.0, 30.0, 20.0),
    (second(2024, 1, 8, 0), " 1", 4.0, 6.0, 20.0, 60.0),
    (second(2024, 1, 8, 0, 0, 1), None, 9.0, 8.0, 5.0, 30.0),
]
SCHEMA = "time_id bigint, vendor_id string, payment_type_id double, trip_distance double, total_amount double, trip_duration_minutes double"


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(TRIPS, SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_hours(fact):
    assert rows(reports.hourly_distribution(fact)) == [(0, 2, 12.5, 45.0), (10, 2, 20.0, 15.0)]


def test_weekdays(fact):
    assert rows(reports.weekday_distribution(fact)) == [("Domingo", 2, 20.0, 15.0), ("Segunda", 2, 12.5, 45.0)]


def test_vendors_with_one_name_merge_and_missing_ones_drop_out(fact):
    expected = [("Creative Mobile Technologies", 2, 4.0, 15.0, 35.0), ("VeriFone Inc", 1, 4.0, 30.0, 20.0)]
    assert rows(reports.vendor_market_share(fact)) == rows(reports.trips_by_vendor(fact)) == expected


def test_time_view(fact):
    assert rows(reports.trips_by_time(fact)) == [(2024, 1, 0, False, 2, 7.0, 12.5, 45.0), (2024, 1, 10, True, 2, 3.0, 20.0, 15.0)]


def test_rare_payments_fold_into_others(fact):
    assert rows(reports.payment_distribution_grouped(fact)) == [
        ("Others", 2, Decimal("50.00"), 25.0), ("Credit card", 1, Decimal("25.00"), 10.0), ("Other", 1, Decimal("25.00"), 5.0)
    ]


def test_distance_bins_need_more_than_ten_trips(spark):
    trips = [(3.0, 6.0)] * 10 + [(4.04, 8.08)] * 6 + [(3.95, 7.9)] * 5 + [(0.99, 1.0)] * 20 + [(50.01, 1.0)] * 20
    out = rows(reports.distance_vs_value(spark.createDataFrame(trips, "trip_distance double, total_amount double")))
    assert [r[:2] for r in out] == [(4.0, 11)] and out[0][2] == pytest.approx((6 * 8.08 + 5 * 7.9) / 11) and out[0][3] == pytest.approx(2.0)

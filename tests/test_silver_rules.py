"""Boundary cases of typing, quality rules, deduplication and enrichment, on rows the tests build."""

import datetime as dt

import pytest

from tripmart.plans.gold import build_dim_payment, build_dim_time, build_dim_vendor, build_fact
from tripmart.plans.silver import build_silver, file_reconciliation, rejected_trips, type_trips

from .helpers import bronze_frame, trip


def silver_of(spark, *rows):
    return build_silver(bronze_frame(spark, list(rows))).collect()


def only(spark, **changes):
    rows = silver_of(spark, trip(**changes))
    return rows[0] if rows else None


def test_base_row_is_kept_and_enriched(spark):
    r = only(spark)
    assert r["trip_duration_minutes"] == 15.5
    assert r["pickup_hour"] == 10
    assert r["trip_status"] == "NORMAL"
    assert r["tpep_pickup_datetime"] == dt.datetime(2024, 1, 7, 10, 0, 0)
    assert r["fare_amount"] == 12.5 and r["passenger_count"] == 2.0


def test_us_format_pickup_equals_iso(spark):
    assert only(spark, tpep_pickup_datetime="01/07/2024 10:00:00")["trip_duration_minutes"] == 15.5


def test_date_only_pickup_is_midnight(spark):
    r = only(spark, tpep_pickup_datetime="2024-01-07")
    assert r["trip_duration_minutes"] == 615.5
    assert r["trip_status"] == "VERY_LONG"


@pytest.mark.parametrize(
    "text",
    [None, "n/a", "2024-02-30 10:00:00", "2024-01-07T10:00:00", "0000-00-00 00:00:00", "2024-01-07 10:00:00.000",
     "2024-1-7 10:00:00", " 2024-01-07 10:00:00", "2024-01-07 24:00:00", "12024-01-07 10:00:00"],
)
def test_unreadable_pickup_drops_row_without_error(spark, text):
    assert only(spark, tpep_pickup_datetime=text) is None


def test_dropoff_before_pickup_is_kept_negative(spark):
    r = only(spark, tpep_dropoff_datetime="2024-01-07 09:55:00")
    assert r["trip_duration_minutes"] == -5.0 and r["trip_status"] == "NORMAL"


@pytest.mark.parametrize("text", [".50", "5.", "+5", "1e1", None, " 3.2", "12,50", "abc", "3.2\n"])
def test_non_plain_distance_becomes_zero_and_drops(spark, text):
    typed = type_trips(bronze_frame(spark, [trip(trip_distance=text)])).collect()[0]
    assert typed["trip_distance"] == 0.0
    assert only(spark, trip_distance=text) is None


@pytest.mark.parametrize(
    "column, dropped, kept",
    [
        ("trip_distance", ["0", "100"], ["0.01", "99.99"]),
        ("fare_amount", ["0", "500"], ["499.99"]),
        ("total_amount", ["0", "1000"], ["999.99"]),
        ("passenger_count", ["0", "7"], ["6", "1.5"]),
    ],
)
def test_range_boundaries(spark, column, dropped, kept):
    for v in dropped:
        assert only(spark, **{column: v}) is None, v
    for v in kept:
        assert only(spark, **{column: v}) is not None, v


def test_unreadable_tip_is_zero_and_negative_tip_kept(spark):
    assert only(spark, tip_amount="abc")["tip_amount"] == 0.0
    assert only(spark, tip_amount="-1")["tip_amount"] == -1.0


@pytest.mark.parametrize(
    "changes, status",
    [
        ({"tpep_dropoff_datetime": "2024-01-07 13:00:00"}, "NORMAL"),
        ({"tpep_dropoff_datetime": "2024-01-07 13:00:01"}, "VERY_LONG"),
        ({"trip_distance": "1"}, "NORMAL"),
        ({"trip_distance": "0.99"}, "VERY_SHORT"),
        ({"total_amount": "200"}, "NORMAL"),
        ({"total_amount": "200.01"}, "EXPENSIVE"),
        ({"trip_distance": "0.5", "total_amount": "300"}, "VERY_SHORT"),
    ],
)
def test_status_first_rule_wins(spark, changes, status):
    assert only(spark, **changes)["trip_status"] == status


def test_dedup_equal_after_typing_within_file(spark):
    rows = silver_of(spark, trip(), trip(fare_amount="12.5"), trip())
    assert len(rows) == 1


def test_same_trip_in_two_files_stays_twice(spark):
    other = "s3a://bucket/raw/yellow_tripdata_2024-01_v2.csv"
    rows = silver_of(spark, trip(), trip(source_file=other, file_version="2024-01_v2"))
    assert len(rows) == 2


def test_coordinates_compare_as_text(spark):
    rows = silver_of(spark, trip(pickup_longitude="0"), trip(pickup_longitude="0.0"))
    assert len(rows) == 2


def test_rejected_rows_keep_text_and_first_reason(spark):
    rows = [
        trip(),
        trip(tpep_pickup_datetime="n/a", trip_distance="0"),
        trip(tpep_dropoff_datetime=None),
        trip(trip_distance=".50", fare_amount="0"),
        trip(fare_amount="500"),
        trip(total_amount="-3"),
        trip(passenger_count="two"),
    ]
    out = rejected_trips(bronze_frame(spark, rows)).collect()
    reasons = sorted(r["reject_reason"] for r in out)
    assert reasons == sorted(["pickup_time", "dropoff_time", "distance", "fare", "total", "passengers"])
    texts = {r["reject_reason"]: r["trip_distance"] for r in out}
    assert texts["distance"] == ".50"


def test_file_reconciliation_accounts_for_every_row(spark):
    other = "s3a://bucket/raw/yellow_tripdata_2024-02.csv"
    rows = [trip(), trip(), trip(fare_amount="12.5"), trip(passenger_count="0"), trip(source_file=other, file_version="2024-02")]
    out = {r["source_file"]: r for r in file_reconciliation(bronze_frame(spark, rows)).collect()}
    first = out["s3a://bucket/raw/yellow_tripdata_2024-01.csv"]
    assert (first["bronze_rows"], first["rejected_passengers"], first["duplicates_removed"], first["silver_rows"]) == (4, 1, 2, 1)
    assert out[other]["silver_rows"] == 1


def test_dimensions_and_fact_keys(spark):
    rows = [
        trip(VendorID="3"),
        trip(VendorID="4", tpep_pickup_datetime="2024-01-06 10:00:00"),
        trip(VendorID=" 2", tpep_pickup_datetime="2024-01-08 10:00:00"),
        trip(VendorID=None, tpep_pickup_datetime="2024-01-09 10:00:00"),
        trip(payment_type="CSH", tpep_pickup_datetime="2024-01-10 10:00:00"),
        trip(payment_type="6", tpep_pickup_datetime="2024-01-11 10:00:00"),
    ]
    silver = build_silver(bronze_frame(spark, rows))
    vendors = {r["vendor_id"]: r["vendor_name"] for r in build_dim_vendor(silver).collect()}
    assert vendors == {"3": "Unknown", "4": "Unknown", " 2": "VeriFone Inc", None: "Unknown", "1": "Creative Mobile Technologies"}
    payments = {r["payment_type_id"]: r["payment_type_name"] for r in build_dim_payment(silver).collect()}
    assert payments == {0.0: "Other", 1.0: "Credit card", 6.0: "Voided trip"}
    times = {r["timestamp"]: r for r in build_dim_time(silver).collect()}
    sunday = times[dt.datetime(2024, 1, 7, 10, 0)]
    saturday = times[dt.datetime(2024, 1, 6, 10, 0)]
    assert (sunday["day_of_week"], sunday["is_weekend"], sunday["quarter"]) == (1, True, 1)
    assert (saturday["day_of_week"], saturday["is_weekend"]) == (7, True)
    assert not times[dt.datetime(2024, 1, 8, 10, 0)]["is_weekend"]
    fact = build_fact(silver).collect()
    assert len(fact) == len(rows)
    assert len({r["trip_id"] for r in fact}) == len(rows)
    assert {r["time_id"] for r in fact} == {r["time_id"] for r in times.values()}

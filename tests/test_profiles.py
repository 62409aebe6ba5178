"""Approximate results against brute force, and the laws the profiles and reconciliations obey."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tripmart.plans import jobs
from tripmart.plans.gold import build_fact, conform_gold_types
from tripmart.plans.silver import build_silver

from .helpers import bronze_frame, trip

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    row = jobs.approx_distinct_pickup_seconds(spark, path).collect()[0]
    silver = jobs.silver_rows(spark, path)
    exact = silver.select("tpep_pickup_datetime").distinct().count()
    assert abs(row["estimated_seconds"] - exact) <= 0.05 * exact
    assert row["silver_rows"] == silver.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_are_group_values_with_bounded_rank(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    values = defaultdict(lambda: ([], []))
    for r in jobs.silver_rows(spark, path).select("trip_status", "trip_duration_minutes", "total_amount").collect():
        values[r[0]][0].append(r[1])
        values[r[0]][1].append(r[2])
    out = jobs.trip_metric_quantiles(spark, path).collect()
    assert {r["trip_status"] for r in out} == set(values)
    for r in out:
        durations, amounts = values[r["trip_status"]]
        n = len(durations)
        assert r["trips"] == n
        for col, q, vals in [
            ("duration_p50", 0.5, durations), ("duration_p95", 0.95, durations),
            ("amount_p50", 0.5, amounts), ("amount_p95", 0.95, amounts),
        ]:
            v = r[col]
            assert v in vals
            below = sum(1 for x in vals if x < v)
            assert q * n - 0.01 * n - 1 <= below <= q * n + 0.01 * n, (col, below, q * n)


def test_file_reconciliation_law(spark, data_dir):
    path = f"{data_dir}/odd"
    rows = jobs.file_reconciliation(spark, path).collect()
    for r in rows:
        parts = [v for k, v in r.asDict().items() if k not in ("source_file", "bronze_rows")]
        assert r["bronze_rows"] == sum(parts)
    assert sum(r["silver_rows"] for r in rows) == jobs.silver_rows(spark, path).count()


def test_coordinate_quality_law(spark, data_dir):
    path = f"{data_dir}/odd"
    per_file = Counter(r["source_file"] for r in jobs.silver_rows(spark, path).select("source_file").collect())
    sums = defaultdict(int)
    for r in jobs.coordinate_quality(spark, path).collect():
        sums[(r["source_file"], r["column_name"])] += r["value_count"]
    for (f, _), total in sums.items():
        assert total == per_file[f]
    assert len(sums) == 4 * len(per_file)


def test_shares_sum_to_one_hundred(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    for job, col in [("payment_distribution", "percentage"), ("trip_status_counts", "share_pct")]:
        total = sum(r[col] for r in getattr(jobs, job)(spark, path).collect())
        assert abs(total - Decimal(100)) <= Decimal("0.05")


def test_vendor_orphans_match_integrity_count(spark, data_dir):
    path = f"{data_dir}/odd"
    counts = {r["check_type"]: r["invalid_records"] for r in jobs.audit_referential_integrity(spark, path).collect()}
    assert jobs.vendor_orphan_trips(spark, path).count() == counts["Fact trips without vendor reference"]


FACT_COLUMNS = [
    "time_id", "vendor_id", "payment_type_id", "passenger_count", "trip_distance", "fare_amount", "tip_amount",
    "tolls_amount", "total_amount", "trip_duration_minutes", "trip_status", "pickup_latitude", "pickup_longitude",
    "dropoff_latitude", "dropoff_longitude", "trip_id",
]


def test_fact_rows_and_ids(spark, data_dir):
    path = f"{data_dir}/odd"
    fact = jobs.fact_trips(spark, path)
    assert fact.columns == FACT_COLUMNS
    assert jobs.vendor_orphan_trips(spark, path).columns == FACT_COLUMNS
    assert jobs.conform_gold_types(spark, path).columns == FACT_COLUMNS
    assert fact.count() == jobs.silver_rows(spark, path).count()
    assert fact.select("trip_id").distinct().count() == fact.count()


def test_schema_diff_lists_former_only_column(spark, data_dir):
    rows = {r["column_name"]: r for r in jobs.bronze_schema_diff(spark, f"{data_dir}/sf0.001").collect()}
    assert len(rows) == 22
    meter = rows["meter_model"]
    assert (meter["in_previous"], meter["in_current"], meter["previous_type"], meter["current_type"]) == (True, False, "string", None)
    flag = rows["store_and_fwd_flag"]
    assert (flag["in_previous"], flag["in_current"]) == (False, True)
    assert rows["source_file"]["current_type"] == "string"


def test_schema_merge_job_adds_meter_model(spark, data_dir):
    out = jobs.bronze_schema_merge(spark, f"{data_dir}/sf0.001")
    assert out.columns[-1] == "meter_model" and len(out.columns) == 22
    assert out.filter("meter_model IS NOT NULL").count() == 0


def half_up(text, places):
    return Decimal(text).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _text(row):
    return tuple(str(x) for x in row)


def test_conform_gold_types(spark):
    rows = [
        trip(VendorID=" 2", pickup_latitude="40.7123456789", trip_distance="1.005", total_amount="15.305"),
        trip(VendorID="abc", pickup_latitude="x", passenger_count="1.5", tpep_pickup_datetime="2024-01-07 10:00:01"),
        trip(VendorID=None, pickup_latitude="-73.9938964843750", tpep_pickup_datetime="2024-01-07 10:00:02"),
        trip(VendorID="2.0", pickup_latitude="12345.5", tpep_pickup_datetime="2024-01-07 10:00:03"),
    ]
    fact = conform_gold_types(build_fact(build_silver(bronze_frame(spark, rows))))
    types = dict(fact.dtypes)
    assert types["vendor_id"] == "int" and types["trip_distance"] == "decimal(8,2)"
    assert types["total_amount"] == "decimal(10,2)" and types["pickup_latitude"] == "decimal(10,6)"
    got = sorted(
        ((r["vendor_id"] or 0, r["passenger_count"], r["pickup_latitude"], r["trip_distance"], r["total_amount"]) for r in fact.collect()),
        key=_text,
    )
    assert got == sorted([
        (2, 2, half_up("40.7123456789", 6), half_up("1.005", 2), half_up("15.305", 2)),
        (0, None, None, half_up("3.20", 2), half_up("15.30", 2)),
        (0, 2, half_up("-73.993896", 6), half_up("3.20", 2), half_up("15.30", 2)),
        (2, 2, None, half_up("3.20", 2), half_up("15.30", 2)),
    ], key=_text)

"""Physical plan checks: no Python UDFs, single scans, pruning and pushdown on stored tables."""

import pytest

from tripmart.plans import jobs, refresh, reports
from tripmart.plans.gold import build_fact
from tripmart.plans.quality import audit_outliers
from tripmart.sources.lake import Lake

ALL_JOBS = [
    "cleaning_stats", "reconcile_bronze_silver", "reconcile_silver_gold", "audit_outliers",
    "audit_referential_integrity", "approx_distinct_pickup_seconds", "trip_metric_quantiles", "typed_trips",
    "file_reconciliation", "cross_file_repeats", "off_month_trips", "trip_status_counts", "busiest_pickup_seconds",
    "coordinate_quality", "amount_consistency", "dim_time", "dim_vendor", "dim_payment_type", "conform_gold_types",
    "vendor_orphan_trips", "landed_file_validation", "bronze_run_diff", "numeric_parse_failures", "time_format_mix",
    "trips_by_time", "trips_by_vendor", "hourly_distribution", "payment_distribution", "payment_distribution_grouped",
    "vendor_market_share", "weekday_distribution", "distance_vs_value", "daily_trips", "vendor_payment_mix", "pickup_grid_density", "file_landing_delay",
    "rate_code_mix", "latest_trip_versions", "impossible_trips",
]


def executed_plan(df):
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ALL_JOBS)
def test_no_python_udf(spark, data_dir, job):
    plan = physical_plan(getattr(jobs, job)(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    lake = Lake(spark, root=str(tmp_path_factory.mktemp("lake")), database="plan_test")
    refresh.weekly_refresh(lake, jobs.landing(spark, f"{data_dir}/sf0.01"))
    return lake


def test_outlier_audit_scans_the_fact_once(stored):
    plan = executed_plan(audit_outliers(stored.read("f_trips")))
    assert plan.count("FileScan parquet") == 1


def test_distance_report_pushes_range_and_prunes_columns(spark, stored):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = executed_plan(reports.distance_vs_value(stored.read("f_trips")))
    assert "GreaterThanOrEqual(trip_distance,1.0)" in plan
    assert "LessThanOrEqual(trip_distance,50.0)" in plan
    assert "ReadSchema: struct<trip_distance:double,total_amount:double>" in plan


def test_time_reports_read_the_fact_once_and_join_nothing(stored):
    plan = executed_plan(reports.hourly_distribution(stored.read("f_trips")))
    assert "Join" not in plan and plan.count("FileScan parquet") == 1
    assert "HashAggregate(keys=[time_id" in plan
    assert "ReadSchema: struct<time_id:bigint,total_amount:double,trip_duration_minutes:double>" in plan


@pytest.mark.parametrize("job", ["file_reconciliation", "payment_distribution", "vendor_payment_mix", "trip_status_counts"])
def test_raw_trips_are_read_once(spark, data_dir, job):
    plan = physical_plan(getattr(jobs, job)(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 1


def test_fact_needs_no_lookup_join(spark, data_dir):
    plan = physical_plan(build_fact(jobs.silver_rows(spark, f"{data_dir}/sf0.001")))
    assert "Join" not in plan


def test_impossible_trips_compute_each_distance_once(spark, data_dir):
    plan = physical_plan(jobs.impossible_trips(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 1 and plan.count("ASIN(") == 1


def test_latest_versions_read_trips_once(spark, data_dir):
    plan = physical_plan(jobs.latest_trip_versions(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 2  # the trips and the list of files


def test_fare_estimates_read_past_trips_once(spark, data_dir):
    """The learned sums are rows by then, so what is left reads only the month to estimate."""
    plan = physical_plan(jobs.fare_estimates(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 1


def test_copies_are_looked_for_only_after_rows_were_dealt_out(spark, data_dir):
    """Else every task that reads trips would hold all rows it has read."""
    plan = physical_plan(jobs.silver_rows(spark, f"{data_dir}/sf0.001"))
    reading = plan[plan.rindex("Exchange"):]
    assert plan.count("Exchange") == 1 and "HashAggregate" not in reading and "FileScan parquet" in reading


def test_integrity_audit_deals_out_whole_trips_once(spark, data_dir):
    """Only the fact needs its copies removed; the dimensions are distinct values anyway."""
    plan = physical_plan(jobs.audit_referential_integrity(spark, f"{data_dir}/sf0.001"))
    assert plan.count("REPARTITION_BY_COL") == 1

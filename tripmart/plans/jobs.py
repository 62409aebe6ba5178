"""Runnable jobs: each takes a session and a landing folder and returns a DataFrame.

The folder holds the landing tables (``raw_trips``, ``landed_files`` and, when
a former run left one, ``previous_bronze``). Jobs that only compute return a
lazy DataFrame. Jobs that write tables store them through ``Lake`` (root from
``tripmart.lake.root``, else the warehouse directory) and return the stored
result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart import rules
from tripmart.plans import bronze as bronze_plan
from tripmart.plans import estimates, gold, quality, refresh, reports, silver as silver_plan
from tripmart.plans.gold import Star
from tripmart.session import use_trip_time_zone
from tripmart.sources.lake import Lake, merge_former_columns
from tripmart.sources.landing import Landing, read_landing_tables


def landing(spark: SparkSession, folder: str) -> Landing:
    """Landing tables of a folder, with trip times read in UTC."""
    use_trip_time_zone(spark)
    return read_landing_tables(spark, folder)


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of a landing folder, after checking every landed header."""
    land = landing(spark, folder)
    return bronze_plan.build_bronze(land.raw, land.manifest)


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of a landing folder, computed lazily."""
    return silver_plan.build_silver(bronze_rows(spark, folder))


def trip_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact over silver rows, computed lazily."""
    return gold.build_fact(silver_rows(spark, folder))


def star_tables(spark: SparkSession, folder: str) -> Star:
    """The star schema over silver rows, computed lazily."""
    bronze = bronze_rows(spark, folder)
    return gold.build_star(silver_plan.build_silver(bronze), silver_plan.passing_trips(bronze))


# ---------------------------------------------------------------- bronze


def landed_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's header against the trip columns: missing and extra names, order, case, loadability."""
    return bronze_plan.validate_landed_files(landing(spark, folder).manifest)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces ``bronze_trips`` and returns its bronze columns as stored."""
    stored = refresh.ingest_bronze(Lake(spark), landing(spark, folder))
    return stored.select(*rules.BRONZE_COLUMNS)


def bronze_schema_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrites ``bronze_trips`` with this run's rows, keeping former-only columns of the given former table."""
    land = landing(spark, folder)
    new = bronze_plan.build_bronze(land.raw, land.manifest)
    merged = merge_former_columns(new, land.previous_bronze.schema) if land.previous_bronze is not None else new
    return Lake(spark).overwrite(merged, refresh.BRONZE_TABLE)


def bronze_schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Column-by-column comparison of this run's bronze schema with the former bronze table's."""
    land = landing(spark, folder)
    current = bronze_plan.build_bronze(land.raw).schema
    previous = land.previous_bronze.schema if land.previous_bronze is not None else StructType([])
    return bronze_plan.bronze_schema_diff(spark, previous, current)


def bronze_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source file in the former bronze table and in this run, and the change."""
    land = landing(spark, folder)
    current = bronze_plan.build_bronze(land.raw, land.manifest)
    previous = land.previous_bronze if land.previous_bronze is not None else current.limit(0)
    return bronze_plan.bronze_run_diff(previous, current)


def file_landing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: days between the end of its month and its landing, and its bronze rows."""
    land = landing(spark, folder)
    return quality.file_landing_delay(land.manifest, bronze_plan.build_bronze(land.raw, land.manifest))


def numeric_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and numeric column: NULL values and text that is not a plain number (both become 0.0 in silver)."""
    return quality.numeric_parse_failures(bronze_rows(spark, folder))


def time_format_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and time column: how many values use each accepted format, and how many are unreadable."""
    return quality.time_format_mix(bronze_rows(spark, folder))


# ---------------------------------------------------------------- silver


def typed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows typed: plain numbers to double (else 0.0), times by the accepted formats (else NULL)."""
    return silver_plan.type_trips(bronze_rows(spark, folder))


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces ``silver_trips``, ``rejected_trips`` and ``cleaning_stats``, and returns the stored silver rows."""
    return refresh.load_silver(Lake(spark), bronze_rows(spark, folder))


def latest_trip_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips, each only from the file that delivered it last."""
    return silver_plan.latest_trip_versions(silver_rows(spark, folder), landing(spark, folder).manifest)


def impossible_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips that took no time, or were metered shorter than the straight line between their positions."""
    return quality.impossible_trips(silver_rows(spark, folder))


def repaired_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected trips that pass once numbers and times in other readable styles are read, as silver rows."""
    return silver_plan.repaired_trips(bronze_rows(spark, folder))


def hourly_demand_forecast(
    spark: SparkSession, folder: str, month: datetime = datetime(2016, 3, 1), learn_from: datetime = datetime(2015, 1, 1)
) -> DataFrame:
    """The trips to expect in every hour of a month, by the months before it."""
    return estimates.hourly_demand_forecast(silver_rows(spark, folder), learn_from, month, estimates.month_after(month))


def fare_estimates(spark: SparkSession, folder: str, month: datetime = datetime(2016, 3, 1)) -> DataFrame:
    """The trips of a month with the fare to expect of each, by all trips before it."""
    return estimates.fare_estimates(silver_rows(spark, folder), month, estimates.month_after(month))


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces ``rejected_trips`` next to the silver table and returns the stored rows."""
    return Lake(spark).overwrite(silver_plan.rejected_trips(bronze_rows(spark, folder)), refresh.REJECTED_TABLE)


def cleaning_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows before cleaning, silver rows after, and the difference."""
    bronze = bronze_rows(spark, folder)
    return quality.cleaning_stats(bronze, silver_plan.build_silver(bronze))


def reconcile_bronze_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze and silver totals, source files, rows lost and the exact loss percentage."""
    bronze = bronze_rows(spark, folder)
    return quality.reconcile_bronze_silver(bronze, silver_plan.build_silver(bronze))


def file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: bronze rows split into rejections by rule, removed duplicates and silver rows."""
    return silver_plan.file_reconciliation(bronze_rows(spark, folder))


def trip_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips per status class with their exact share."""
    return reports.trip_status_counts(silver_rows(spark, folder))


def approx_distinct_pickup_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct pickup seconds (the time dimension's size) and exact silver rows."""
    return quality.approx_distinct_pickup_seconds(silver_rows(spark, folder))


def trip_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of duration and amount per status class."""
    return quality.trip_metric_quantiles(silver_rows(spark, folder))


def busiest_pickup_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pickup seconds with most silver trips, exposing meter clock faults."""
    return quality.busiest_pickup_seconds(silver_rows(spark, folder))


def off_month_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: silver trips whose pickup month differs from the month the file is named for."""
    return quality.off_month_trips(silver_rows(spark, folder))


def cross_file_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of files: trips delivered in both."""
    return quality.cross_file_repeats(silver_plan.passing_trips(bronze_rows(spark, folder)))


def coordinate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and coordinate column: NULL, zero, unreadable and valid values among silver rows."""
    return quality.coordinate_quality(silver_rows(spark, folder))


def amount_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: silver trips whose total differs from the sum of its fare components by a cent or more."""
    return quality.amount_consistency(silver_rows(spark, folder))


# ---------------------------------------------------------------- gold


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension: one row per distinct pickup second with its calendar parts."""
    return gold.build_dim_time(silver_rows(spark, folder))


def dim_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor dimension: each vendor code seen, with its name."""
    return gold.build_dim_vendor(silver_rows(spark, folder))


def dim_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Payment dimension: each parsed payment code seen, with its name."""
    return gold.build_dim_payment(silver_rows(spark, folder))


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces ``f_trips`` and returns the stored fact, whose ``trip_id`` values are then fixed."""
    return Lake(spark).overwrite(trip_fact(spark, folder), "f_trips")


def conform_gold_types(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact cast to its declared types."""
    return gold.conform_gold_types(trip_fact(spark, folder))


def gold_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Builds silver, writes it, then writes the star schema from the stored silver and publishes the views."""
    lake = Lake(spark)
    refresh.load_silver(lake, bronze_rows(spark, folder))
    refresh.load_gold(lake, refresh.stored_silver(lake))
    return refresh.table_counts(lake, refresh.GOLD_TABLES)


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh: bronze, silver, then the star schema and its views; returns each table's row count."""
    return refresh.weekly_refresh(Lake(spark), landing(spark, folder))


def audited_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh that is published only if every audit of the new tables passes; returns the audits."""
    return refresh.audited_refresh(Lake(spark), landing(spark, folder))


def refresh_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshes from the former bronze table, then from the landed files, and undoes the second; returns the row counts after each step."""
    lake, land = Lake(spark), landing(spark, folder)
    steps = {
        "first_rows": lambda: refresh.refresh_from_bronze(lake, land.previous_bronze),
        "second_rows": lambda: refresh.weekly_refresh(lake, land),
        "restored_rows": lambda: refresh.roll_back(lake),
    }
    rows = {table: [] for table in refresh.REFRESHED_TABLES}
    for step in steps.values():
        step()
        for row in refresh.table_counts(lake, refresh.REFRESHED_TABLES).collect():
            rows[row.table_name].append(row.row_count)
    return spark.createDataFrame([(name, *counts) for name, counts in rows.items()], f"table_name string, {', '.join(f'{s} bigint' for s in steps)}")


def reconcile_silver_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Silver and fact totals, dimension sizes, rows lost and a status label."""
    silver = silver_rows(spark, folder)
    return quality.reconcile_silver_gold(silver, gold.build_star(silver))


def audit_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Six counts of suspicious fact rows that remain after cleaning."""
    return quality.audit_outliers(trip_fact(spark, folder))


def audit_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose time, vendor or payment key has no dimension row."""
    return quality.audit_referential_integrity(star_tables(spark, folder))


def vendor_orphan_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows behind the vendor integrity count."""
    bronze = bronze_rows(spark, folder)
    # Repeated trips add no vendor, so the dimension is read without removing them.
    d_vendor = gold.build_dim_vendor(silver_plan.passing_trips(bronze))
    return quality.vendor_orphan_trips(gold.build_fact(silver_plan.build_silver(bronze)), d_vendor)


# ---------------------------------------------------------------- reports


def trips_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean distance, revenue and duration by pickup year, month, hour and weekend flag."""
    return reports.trips_by_time(trip_fact(spark, folder))


def trips_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean distance, revenue and duration by vendor name."""
    return reports.trips_by_vendor(trip_fact(spark, folder))


def hourly_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean revenue and mean duration per pickup hour."""
    return reports.hourly_distribution(trip_fact(spark, folder))


def payment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per payment name with their exact share and mean amount."""
    return reports.payment_distribution(trip_fact(spark, folder))


def payment_distribution_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """The payment report with rare payment names folded into 'Others'."""
    return reports.payment_distribution_grouped(trip_fact(spark, folder))


def vendor_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and means per vendor name, for the vendor share chart."""
    return reports.vendor_market_share(trip_fact(spark, folder))


def weekday_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean revenue and mean duration per pickup weekday (Portuguese labels)."""
    return reports.weekday_distribution(trip_fact(spark, folder))


def daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean distance and mean revenue per pickup date."""
    return reports.daily_trips(trip_fact(spark, folder))


def vendor_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per vendor and payment name with the pair's share of the vendor's trips."""
    return reports.vendor_payment_mix(trip_fact(spark, folder))


def rate_code_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean fare and mean distance per rate code and pickup month."""
    return reports.rate_code_mix(silver_rows(spark, folder))


def pickup_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean amount per pickup grid cell of 0.01 degree."""
    return reports.pickup_grid_density(trip_fact(spark, folder))


def distance_vs_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount and mean price per distance unit for distance bins from 1 to 50."""
    return reports.distance_vs_value(trip_fact(spark, folder))


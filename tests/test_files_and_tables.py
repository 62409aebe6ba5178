"""CSV scans, header checks, table overwrites, schema merging, the staged refresh and its views."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart import rules
from tripmart.plans import jobs, refresh, reports
from tripmart.plans.bronze import LandedFileError, build_bronze, validate_landed_files
from tripmart.plans.gold import build_star
from tripmart.plans.silver import build_silver
from tripmart.sources.lake import Lake, SchemaConflict
from tripmart.sources.landing import Landing, manifest_from_paths, scan_landed_csv

from .helpers import BASE, assert_same_rows


def write_csv(folder, name, header, rows):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n")
        for row in rows:
            by_name = {k.lower(): v for k, v in row.items()}
            fh.write(",".join(by_name.get(h.strip().lower()) or "" for h in header) + "\n")
    return path


def manifest_of(spark, files):
    return spark.createDataFrame([(p, h) for p, h in files], "source_file string, header array<string>")


def trip_row(**changes):
    row = {c: BASE[c] for c in rules.TRIP_COLUMNS}
    row.update(changes)
    return row


def canonical_header():
    return list(rules.TRIP_COLUMNS)


def test_reordered_and_case_changed_headers_align_by_name(spark, scratch):
    reordered = canonical_header()[::-1]
    lower = [c.lower() for c in rules.TRIP_COLUMNS]
    a = write_csv(scratch, "yellow_tripdata_2024-01.csv", canonical_header(), [trip_row(fare_amount="11")])
    b = write_csv(scratch, "yellow_tripdata_2024-02.csv", reordered, [trip_row(fare_amount="22")])
    c = write_csv(scratch, "yellow_tripdata_2024-02_v2.csv", lower, [trip_row(fare_amount="33")])
    raw = scan_landed_csv(spark, manifest_of(spark, [(a, canonical_header()), (b, reordered), (c, lower)]))
    bronze = build_bronze(raw).collect()
    got = sorted((os.path.basename(r["source_file"]), r["file_version"], r["fare_amount"], r["VendorID"]) for r in bronze)
    assert got == [
        ("yellow_tripdata_2024-01.csv", "2024-01", "11", "1"),
        ("yellow_tripdata_2024-02.csv", "2024-02", "22", "1"),
        ("yellow_tripdata_2024-02_v2.csv", "2024-02_v2", "33", "1"),
    ]


def test_manifest_from_paths_reads_each_header(spark, scratch):
    reordered = canonical_header()[::-1]
    a = write_csv(scratch, "yellow_tripdata_2024-01.csv", canonical_header(), [trip_row(fare_amount="11")])
    b = write_csv(scratch, "yellow_tripdata_2024-02.csv", reordered, [trip_row(fare_amount="22")])
    manifest = manifest_from_paths(spark, [a, b])
    assert {r["source_file"]: list(r["header"]) for r in manifest.collect()} == {a: canonical_header(), b: reordered}
    fares = sorted(r["fare_amount"] for r in scan_landed_csv(spark, manifest).collect())
    assert fares == ["11", "22"]


def test_file_whose_header_differs_from_its_group_fails(spark, scratch):
    reordered = canonical_header()[::-1]
    a = write_csv(scratch, "yellow_tripdata_2024-01.csv", canonical_header(), [trip_row()])
    b = write_csv(scratch, "yellow_tripdata_2024-02.csv", reordered, [trip_row()])
    raw = scan_landed_csv(spark, manifest_of(spark, [(a, canonical_header()), (b, canonical_header())]))
    with pytest.raises(Exception):
        raw.collect()


def test_missing_column_stops_the_load(spark, scratch):
    short = canonical_header()[:-1]
    a = write_csv(scratch, "yellow_tripdata_2024-01.csv", short, [trip_row()])
    manifest = manifest_of(spark, [(a, short)])
    with pytest.raises(ValueError):
        scan_landed_csv(spark, manifest)
    raw = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in (*rules.TRIP_COLUMNS, "source_file")]))
    with pytest.raises(LandedFileError):
        build_bronze(raw, manifest)


def test_validation_flags(spark):
    header = canonical_header()
    moved = header[:8] + header[9:] + [header[8]]
    files = [
        ("s3a://b/yellow_tripdata_2024-01.csv", header),
        ("s3a://b/yellow_tripdata_2024-02_v2.csv", [h.lower() for h in header]),
        ("s3a://b/manual_backfill.csv", moved),
        ("s3a://b/yellow_tripdata_2024-03.csv", header[1:] + ["VendorId", "junk"]),
        ("s3a://b/yellow_tripdata_2024-04.csv", header + ["vendorid"]),
        ("s3a://b/yellow_tripdata_2024-05.csv", header[2:]),
    ]
    out = {r["source_file"]: r for r in validate_landed_files(manifest_of(spark, files)).collect()}
    ok = out["s3a://b/yellow_tripdata_2024-01.csv"]
    assert (ok["missing_columns"], ok["extra_columns"], ok["same_order"], ok["case_differs"], ok["loadable"]) == ([], [], True, False, True)
    assert out["s3a://b/yellow_tripdata_2024-02_v2.csv"]["case_differs"] is True
    backfill = out["s3a://b/manual_backfill.csv"]
    assert (backfill["file_version"], backfill["same_order"], backfill["loadable"]) == ("", False, True)
    shifted = out["s3a://b/yellow_tripdata_2024-03.csv"]
    assert shifted["extra_columns"] == ["junk"] and shifted["same_order"] is False and shifted["case_differs"] is True
    assert out["s3a://b/yellow_tripdata_2024-04.csv"]["loadable"] is False
    missing = out["s3a://b/yellow_tripdata_2024-05.csv"]
    assert missing["missing_columns"] == ["VendorID", "tpep_pickup_datetime"] and missing["loadable"] is False


def test_schema_merge_keeps_former_columns_as_null(spark, scratch):
    lake = Lake(spark, root=scratch, database="merge_test")
    lake.overwrite(spark.createDataFrame([("x", "y")], "a string, b string"), "t")
    merged = lake.overwrite_merging_schema(spark.createDataFrame([("p", "q")], "a string, c string"), "t")
    assert merged.columns == ["a", "c", "b"]
    assert [tuple(r) for r in merged.collect()] == [("p", "q", None)]
    again = lake.overwrite_merging_schema(spark.createDataFrame([("p", "q")], "a string, c string"), "t")
    assert [tuple(r) for r in again.collect()] == [("p", "q", None)]
    with pytest.raises(SchemaConflict):
        lake.overwrite_merging_schema(spark.createDataFrame([(1, "q")], "a int, c string"), "t")


def test_weekly_refresh_is_idempotent_and_views_match_reports(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    lake = Lake(spark, root=scratch, database="refresh_test")
    landing = jobs.landing(spark, folder)
    first = {r["table_name"]: r["row_count"] for r in refresh.weekly_refresh(lake, landing).collect()}
    tables = {t: sorted(map(tuple, lake.read(t).drop("trip_id").collect()), key=str) for t in ("silver_trips", "f_trips", "d_time")}
    second = {r["table_name"]: r["row_count"] for r in refresh.weekly_refresh(lake, landing).collect()}
    assert first == second
    assert first["f_trips"] == first["silver_trips"]
    for t, rows in tables.items():
        assert sorted(map(tuple, lake.read(t).drop("trip_id").collect()), key=str) == rows
    assert "meter_model" in lake.read("bronze_trips").columns
    fact = refresh.stored_star(lake).f_trips
    assert_same_rows(spark.table("`refresh_test`.`vw_trips_by_time`").collect(), reports.trips_by_time(fact).collect())
    assert_same_rows(spark.table("`refresh_test`.`vw_trips_by_vendor`").collect(), reports.trips_by_vendor(fact).collect())
    ids = lake.read("f_trips").select("trip_id")
    assert ids.distinct().count() == ids.count()


def test_failed_stage_leaves_later_layers_untouched(spark, data_dir, scratch):
    lake = Lake(spark, root=scratch, database="failure_test")
    landing = jobs.landing(spark, f"{data_dir}/sf0.001")
    refresh.weekly_refresh(lake, landing)
    before = lake.read("f_trips").count()
    broken = Landing(landing.raw.withColumn("trip_distance", F.raise_error(F.lit("disk lost"))), landing.manifest)
    with pytest.raises(Exception):
        refresh.weekly_refresh(lake, broken)
    assert lake.read("f_trips").count() == before


def test_gold_stage_needs_silver(spark, scratch):
    lake = Lake(spark, root=scratch, database="empty_test")
    with pytest.raises(refresh.StageError):
        refresh.load_gold(lake, refresh.stored_silver(lake))


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    raw = jobs.landing(spark, f"{data_dir}/sf0.01").raw
    one = build_star(build_silver(build_bronze(raw.coalesce(1))))
    many = build_star(build_silver(build_bronze(raw.repartition(13))))
    assert_same_rows(reports.trips_by_time(one.f_trips).collect(), reports.trips_by_time(many.f_trips).collect())
    assert_same_rows(one.d_time.collect(), many.d_time.collect())


def test_first_run_without_former_bronze(spark, data_dir, scratch):
    first = os.path.join(scratch, "first_run")
    for table in ("raw_trips", "landed_files"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").write.parquet(os.path.join(first, f"{table}.parquet"))
    diff = jobs.bronze_run_diff(spark, first).collect()
    assert all(r["previous_rows"] == 0 and r["row_change"] == r["current_rows"] for r in diff)
    schema = jobs.bronze_schema_diff(spark, first).collect()
    assert all(r["in_current"] and not r["in_previous"] for r in schema) and len(schema) == 21
    lake = Lake(spark, root=scratch, database="first_run")
    landing = jobs.landing(spark, first)
    counts = {r["table_name"]: r["row_count"] for r in refresh.weekly_refresh(lake, landing).collect()}
    assert counts["bronze_trips"] == 2100 and "meter_model" not in lake.read("bronze_trips").columns


def test_lake_formats_and_partitioned_tables(spark, scratch):
    lake = Lake(spark, root=scratch, database="orc_test", format="orc")
    df = spark.createDataFrame([("2024-01", 1), ("2024-02", 2)], "month string, n int")
    stored = lake.overwrite(df, "t", partition_by=["month"])
    assert sorted(tuple(r) for r in stored.select("month", "n").collect()) == [("2024-01", 1), ("2024-02", 2)]
    assert glob.glob(os.path.join(scratch, "orc_test", "t", "*", "month=2024-01"))
    assert spark.table("`orc_test`.`t`").count() == 2


def test_source_file_is_the_path_as_given(spark, scratch):
    path = os.path.join(scratch, "yellow tripdata_2024-01.csv")
    with open(path, "w") as file:
        file.write(",".join(rules.TRIP_COLUMNS) + "\n" + ",".join("1" for _ in rules.TRIP_COLUMNS) + "\n")
    rows = scan_landed_csv(spark, manifest_from_paths(spark, [path])).collect()
    assert [r.source_file for r in rows] == [path]

"""Landed rows written as CSV files in their own header order read back unchanged."""

import os

import pytest
from pyspark.sql import functions as F

from tripmart import rules
from tripmart.plans import refresh
from tripmart.plans.bronze import build_bronze
from tripmart.sources.lake import Lake
from tripmart.sources.landing import landing_from_csv, read_landing_tables, scan_landed_csv


def write_landed_csv(spark, land, scratch):
    """Writes each landed file's rows as CSV in the file's own header order; returns (path, header) pairs."""
    manifest = land.manifest.select("source_file", "header").collect()
    written = []
    for row in manifest:
        name = os.path.basename(row["source_file"])
        target = os.path.join(scratch, name)
        header = list(row["header"])
        by_lower = {c.lower(): c for c in rules.TRIP_COLUMNS}
        rows = land.raw.filter(F.col("source_file") == row["source_file"])
        rows.select(*[F.col(by_lower[h.strip().lower()]).alias(h) for h in header]).coalesce(1).write.csv(
            target, header=True, quote='"', escape='"', emptyValue='""'
        )
        written.append((target, header))
    return written


@pytest.fixture()
def landed(spark, data_dir, scratch):
    land = read_landing_tables(spark, f"{data_dir}/sf0.001")
    files = spark.createDataFrame(write_landed_csv(spark, land, scratch), "source_file string, header array<string>")
    return land, files


def test_csv_files_read_back_as_the_landed_rows(spark, landed):
    land, files = landed
    back = build_bronze(
        scan_landed_csv(spark, files).withColumn("source_file", F.regexp_extract("source_file", r"([^/]+)/part-[^/]+$", 1))
    )
    original = build_bronze(land.raw.withColumn("source_file", F.regexp_extract("source_file", r"([^/]+)$", 1)))
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_refresh_over_csv_files_matches_the_stored_landing(spark, landed, scratch):
    land, files = landed
    from_csv = refresh.weekly_refresh(Lake(spark, root=scratch, database="csv_refresh"), landing_from_csv(spark, files))
    from_tables = refresh.weekly_refresh(Lake(spark, root=scratch, database="table_refresh"), land)
    assert {tuple(r) for r in from_csv.collect()} == {tuple(r) for r in from_tables.collect()}

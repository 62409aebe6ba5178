"""The weekly full refresh as staged writes: bronze, then silver, then the star schema and its views.

Each stage reads the table the previous stage wrote, so lineage is cut at
every layer and a failed stage leaves the later layers as they were. Every
table is replaced whole, so running the refresh twice gives the same rows
(only the generated ``trip_id`` values may differ).

The audited refresh runs the same stages aside and shows their tables to
readers only if all audits pass.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import rules
from tripmart.plans.bronze import build_bronze
from tripmart.plans.gold import Star, build_star
from tripmart.plans.quality import audit_refresh, cleaning_stats
from tripmart.plans.reports import VIEWS
from tripmart.plans.silver import build_silver, rejected_trips
from tripmart.sources.lake import Lake, Release, merge_former_columns
from tripmart.sources.landing import Landing

BRONZE_TABLE = "bronze_trips"
SILVER_TABLE = "silver_trips"
REJECTED_TABLE = "rejected_trips"
STATS_TABLE = "cleaning_stats"
GOLD_TABLES = ("d_time", "d_vendor", "d_payment_type", "f_trips")
REFRESHED_TABLES = (BRONZE_TABLE, SILVER_TABLE, *GOLD_TABLES)


class StageError(RuntimeError):
    """A refresh stage could not start because the layer before it is missing."""


def ingest_bronze(lake: Lake | Release, landing: Landing) -> DataFrame:
    """Checks the landed headers, then replaces ``bronze_trips`` with every raw row.

    Columns only the former table had are kept as typed NULLs; the former
    table is the stored one, else the given previous bronze table.
    """
    bronze = build_bronze(landing.raw, landing.manifest)
    former = lake.schema(BRONZE_TABLE)
    if former is None and landing.previous_bronze is not None:
        former = landing.previous_bronze.schema
    merged = merge_former_columns(bronze, former) if former is not None else bronze
    return lake.overwrite(merged, BRONZE_TABLE)


def stored_bronze(lake: Lake | Release) -> DataFrame:
    if not lake.exists(BRONZE_TABLE):
        raise StageError("bronze_trips is missing; run the bronze stage first")
    return lake.read(BRONZE_TABLE).select(*rules.BRONZE_COLUMNS)


def load_silver(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Replaces the tables of the silver layer together; returns the stored silver."""
    with lake.release() as release:
        silver = write_silver(release, bronze)
        release.publish()
    return silver


def write_silver(lake: Lake | Release, bronze: DataFrame) -> DataFrame:
    """Writes ``silver_trips``, ``rejected_trips`` and the row counts in ``cleaning_stats``; returns the stored silver."""
    silver = lake.overwrite(build_silver(bronze), SILVER_TABLE)
    lake.overwrite(rejected_trips(bronze), REJECTED_TABLE)
    lake.overwrite(cleaning_stats(bronze, silver), STATS_TABLE)
    return silver


def stored_silver(lake: Lake | Release) -> DataFrame:
    if not lake.exists(SILVER_TABLE):
        raise StageError("silver_trips is missing; run the silver stage first")
    return lake.read(SILVER_TABLE)


def publish_views(lake: Lake) -> dict[str, DataFrame]:
    return {name: lake.publish_view(name, sql) for name, sql in VIEWS.items()}


def write_gold(store: Lake | Release, silver: DataFrame) -> Star:
    """Writes the three dimensions (concurrently), then the fact.

    The dimension writes are independent small jobs, so they run side by side
    on the same session; the fact is written only after all of them succeeded.
    """
    star = build_star(silver)
    dims = {name: df for name, df in star.tables().items() if name != "f_trips"}
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        stored = [written.result() for written in [pool.submit(store.overwrite, df, name) for name, df in dims.items()]]
    return Star(*stored, store.overwrite(star.f_trips, "f_trips"))


def load_gold(lake: Lake, silver: DataFrame) -> Star:
    """Replaces the four tables of the star together, and publishes the two views over them."""
    with lake.release() as release:
        star = write_gold(release, silver)
        release.publish()
    publish_views(lake)
    return star


def stored_star(lake: Lake) -> Star:
    """The star as one refresh left it."""
    return Star(*lake.read_together(GOLD_TABLES).values())


def table_counts(lake: Lake, tables) -> DataFrame:
    """(table_name, row_count) of stored tables as they are now, computed when collected."""
    stored = lake.read_together(tables)
    parts = [stored[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    return reduce(DataFrame.unionAll, parts)


def rebuild(release: Release, landing: Landing) -> Star:
    """Bronze, silver, then gold, each stage starting only if the one before succeeded."""
    ingest_bronze(release, landing)
    write_silver(release, stored_bronze(release))
    return write_gold(release, stored_silver(release))


def refresh_from_bronze(lake: Lake, bronze: DataFrame) -> None:
    """Publishes a bronze table as it is, with silver and gold built from it. Trip columns that it lacks are read as NULL."""
    with lake.release() as release:
        stored = release.overwrite(bronze, BRONZE_TABLE)
        known = {name.lower() for name in stored.columns}
        columns = [F.col(c) if c.lower() in known else F.lit(None).cast("string").alias(c) for c in rules.BRONZE_COLUMNS]
        write_gold(release, write_silver(release, stored.select(*columns)))
        release.publish()
    publish_views(lake)


def weekly_refresh(lake: Lake, landing: Landing) -> DataFrame:
    """Rebuilds all layers and publishes them together; returns the row count of each table."""
    with lake.release() as release:
        rebuild(release, landing)
        release.publish()
    publish_views(lake)
    return table_counts(lake, REFRESHED_TABLES)


def audited_refresh(lake: Lake, landing: Landing) -> DataFrame:
    """Rebuilds all layers, and publishes them only if no audit finds a fault in them.

    Returns a row for each audit: (check_name, value, passed, published).
    """
    with lake.release() as release:
        star = rebuild(release, landing)
        faults = audit_refresh(release.read(BRONZE_TABLE), release.read(SILVER_TABLE), star, landing.manifest, landing.previous_bronze).collect()
        good = all(row.value == 0 for row in faults)
        if good:
            release.publish()
    if good:
        publish_views(lake)
    rows = [(row.check_name, row.value, row.value == 0, good) for row in faults]
    return lake.spark.createDataFrame(rows, "check_name string, value bigint, passed boolean, published boolean")


def roll_back(lake: Lake) -> None:
    """Publishes all tables of the refresh before the current one again, together. No trip file is read."""
    lake.publish(lake.former_versions(REFRESHED_TABLES))

"""Keeps bronze, silver, the star schema and the hourly report current while trip files land.

Each landing writes a notification (``source_file``, ``header``, ``landed_at``,
``content_md5``, the manifest's columns) into a folder that a stream reads. Its
files pass through all layers one by one, in landing order. A file adds one
part to each table, and one entry in the lake's log publishes them together, so
readers see all of its trips or none.

The same entry notes the file as loaded. A batch that is replayed after a
failure therefore skips the files that were published, whatever the stream's own
checkpoint knows, and no file is loaded twice. All copies of a row are in one
file, as copies are only removed within a file, so no row has to be remembered
and none is ever too late.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart import rules
from tripmart.operators.metrics import partial_sums, rollup_means
from tripmart.plans.bronze import build_bronze, check_landed_files
from tripmart.plans.gold import build_star
from tripmart.plans.refresh import BRONZE_TABLE, SILVER_TABLE, publish_views
from tripmart.plans.reports import HOUR_MEANS
from tripmart.plans.silver import build_silver
from tripmart.sources.lake import Lake, Release
from tripmart.sources.landing import scan_landed_csv

NOTIFICATION_SCHEMA = "source_file string, header array<string>, landed_at timestamp, content_md5 string"
LOADED_TABLE = "loaded_files"
HOURLY_TABLE = "hourly_sums"
LOADED_SCHEMA = "source_file string, bronze_rows bigint, silver_rows bigint, fact_rows_after bigint, next_trip_id bigint"
DIMENSION_KEYS = {"d_time": "time_id", "d_vendor": "vendor_id", "d_payment_type": "payment_type_id"}

# Files as raw rows: the trip columns as text plus source_file.
FileReader = Callable[[DataFrame], DataFrame]


def csv_file_reader(spark: SparkSession) -> FileReader:
    """Reads files from storage, as their notifications describe them."""
    return lambda notifications: scan_landed_csv(spark, notifications)


def stored_rows_reader(raw: DataFrame) -> FileReader:
    """Takes the files' rows from a table that holds what the CSV reader made of them.

    The paths are literals in the filter, so row groups of other files are skipped.
    """
    return lambda notifications: raw.where(F.col("source_file").isin([row.source_file for row in notifications.select("source_file").collect()]))


class LiveRefresh:
    """Takes notified files through all layers (the stream's ``foreachBatch`` handler)."""

    def __init__(self, lake: Lake, read_files: FileReader):
        self.lake = lake
        self.read_files = read_files

    def __call__(self, notifications: DataFrame, batch_id: int) -> None:
        """Loads the files that were not loaded yet, by landing time and path. Only the notifications reach the driver."""
        loaded = set()
        if self.lake.exists(LOADED_TABLE):
            loaded = {row.source_file for row in self.lake.read(LOADED_TABLE).select("source_file").collect()}
        for file in sorted(notifications.collect(), key=lambda row: (row.landed_at, row.source_file)):
            if file.source_file not in loaded:
                self.load(self.lake.spark.createDataFrame([file], NOTIFICATION_SCHEMA))
                loaded.add(file.source_file)

    def load(self, file: DataFrame) -> None:
        """Adds one file to all tables, and publishes them together."""
        check_landed_files(file)
        with self.lake.release() as release:
            first = not release.exists(LOADED_TABLE)
            last = None if first else release.read(LOADED_TABLE).agg(F.max("fact_rows_after"), F.max("next_trip_id")).first()
            rows_before, next_id = last or (0, 0)
            # Rows are counted while they are written, so that no table is read again for its count.
            in_bronze, in_silver, in_fact = Observation(), Observation(), Observation()
            number = F.count(F.lit(1)).alias("rows")
            # One file may come in a few large pieces. Dealt out anew, its rows keep all cores busy in every layer.
            rows = build_bronze(self.read_files(file)).repartition(*rules.TIMESTAMP_COLUMNS, *rules.COORDINATE_COLUMNS)
            bronze = release.append(rows.observe(in_bronze, number), BRONZE_TABLE)
            silver = release.append(build_silver(bronze).observe(in_silver, number), SILVER_TABLE)
            star = build_star(silver)
            parts = {name: self._new_members(release, name, dim) for name, dim in star.tables().items() if name in DIMENSION_KEYS}
            fact = star.f_trips.withColumn("trip_id", F.col("trip_id") + next_id)
            parts["f_trips"] = fact.observe(in_fact, number, F.max("trip_id").alias("last_id"))
            parts[HOURLY_TABLE] = partial_sums(silver, [F.col("pickup_hour").alias("hour")], sorted(set(HOUR_MEANS.values())))
            with ThreadPoolExecutor(max_workers=len(parts)) as pool:
                for stored in [pool.submit(release.append, part, name) for name, part in parts.items()]:
                    stored.result()
            counts = (in_bronze.get["rows"], in_silver.get["rows"], rows_before + in_fact.get["rows"])
            last_id = in_fact.get["last_id"]
            row = (file.first().source_file, *counts, next_id if last_id is None else last_id + 1)
            release.append(self.lake.spark.createDataFrame([row], LOADED_SCHEMA), LOADED_TABLE)
            release.publish()
        if first:
            publish_views(self.lake)

    @staticmethod
    def _new_members(release: Release, name: str, dim: DataFrame) -> DataFrame:
        """Rows of a dimension that no earlier file brought."""
        if not release.exists(name):
            return dim
        key = DIMENSION_KEYS[name]
        known = release.read(name).select(F.col(key).alias("_known"))
        return dim.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")


def start_live_refresh(
    lake: Lake, notifications: str, checkpoint: str, read_files: FileReader, available_now: bool = False, files_per_batch: int = 1000
) -> StreamingQuery:
    """Starts the stream over a folder of notifications.

    It keeps running and takes up files as they land or, with ``available_now``,
    ends once it has loaded those that are there. Started again, it goes on where it stopped.
    """
    stream = (
        lake.spark.readStream.schema(NOTIFICATION_SCHEMA).option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d").json(notifications)
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return stream.writeStream.foreachBatch(LiveRefresh(lake, read_files)).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def hourly_report(lake: Lake) -> DataFrame:
    """Trips per pickup hour over all files loaded so far, with mean revenue and duration, by hour."""
    return rollup_means(lake.read(HOURLY_TABLE), ["hour"], "trip_count", HOUR_MEANS).orderBy("hour")

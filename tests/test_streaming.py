"""The live refresh over CSV files the test writes: landing order, whole files, restarts and replays."""

import json
import os
import time

import pytest

from tripmart import rules
from tripmart.plans.bronze import build_bronze
from tripmart.plans.gold import build_star
from tripmart.plans.reports import hourly_distribution
from tripmart.plans.silver import build_silver
from tripmart.sources.landing import scan_landed_csv
from tripmart.sources.lake import Lake
from tripmart.streaming.live import LOADED_TABLE, csv_file_reader, hourly_report, start_live_refresh

from .helpers import BASE, assert_same_rows


def trip_line(header, **changes):
    row = {c: BASE[c] for c in rules.TRIP_COLUMNS}
    row.update(changes)
    by_name = {k.lower(): v for k, v in row.items()}
    return ",".join(by_name[h.lower()] or "" for h in header)


def land(notifications, folder, name, header, lines, landed_at):
    """Writes a CSV file and its notification."""
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n" + "\n".join(lines) + "\n")
    os.makedirs(notifications, exist_ok=True)
    note = json.dumps({"source_file": path, "header": header, "landed_at": landed_at, "content_md5": "0" * 32})
    # The stream must not read a half-written notification.
    with open(os.path.join(notifications, f".{name}"), "w") as fh:
        fh.write(note + "\n")
    os.rename(os.path.join(notifications, f".{name}"), os.path.join(notifications, f"{name}-{landed_at[:10]}.json"))


def files(folder):
    """Three landed files made up for the test; the second has its columns reversed."""
    header = list(rules.TRIP_COLUMNS)
    reordered = header[::-1]
    return [
        ("yellow_tripdata_2024-01.csv", header, [
            trip_line(header),
            trip_line(header),  # repeated within its file: silver keeps one
            trip_line(header, tpep_pickup_datetime="2024-01-07 11:00:00", tpep_dropoff_datetime="2024-01-07 11:20:00"),
            trip_line(header, trip_distance="0"),
        ]),
        ("yellow_tripdata_2024-02.csv", reordered, [
            trip_line(reordered, tpep_pickup_datetime="2024-02-01 08:00:00", tpep_dropoff_datetime="2024-02-01 08:10:00"),
            trip_line(reordered, tpep_pickup_datetime="2023-12-31 23:59:00", tpep_dropoff_datetime="2024-01-01 00:09:00"),
        ]),
        ("yellow_tripdata_2024-01_v2.csv", header, [trip_line(header), trip_line(header)]),
    ]


class Live:
    """A lake with its stream over one folder of landed files."""

    def __init__(self, spark, scratch, database):
        self.spark, self.folder = spark, os.path.join(scratch, "landing")
        self.notifications, self.checkpoint = os.path.join(scratch, "notes"), os.path.join(scratch, "checkpoint")
        self.lake = Lake(spark, root=scratch, database=database)
        os.makedirs(self.folder)

    def land(self, *which, day=1):
        for i in which:
            land(self.notifications, self.folder, *files(self.folder)[i], f"2024-03-{day + i:02d}T10:00:00")

    def start(self, reader=None, available_now=True):
        return start_live_refresh(self.lake, self.notifications, self.checkpoint, reader or csv_file_reader(self.spark), available_now)

    def rows(self, table):
        df = self.spark.table(self.lake.name(table))
        return df.drop("trip_id").collect()

    def check(self, which):
        """All tables, views and the hourly report equal a full build over the files loaded."""
        chosen = [files(self.folder)[i] for i in which]
        manifest = self.spark.createDataFrame([(os.path.join(self.folder, name), header) for name, header, _ in chosen], "source_file string, header array<string>")
        bronze = build_bronze(scan_landed_csv(self.spark, manifest))
        silver = build_silver(bronze)
        star = build_star(silver)
        for table, expected in {"bronze_trips": bronze, "silver_trips": silver, **star.tables()}.items():
            assert_same_rows(self.rows(table), expected.drop("trip_id").collect())
        ids = [r.trip_id for r in self.lake.read("f_trips").select("trip_id").collect()]
        assert len(set(ids)) == len(ids) == silver.count()
        assert_same_rows(hourly_report(self.lake).collect(), hourly_distribution(star.f_trips).collect())
        assert sum(r.total_trips for r in self.rows("vw_trips_by_time")) == len(ids)


@pytest.fixture()
def live(spark, scratch, request):
    return Live(spark, scratch, f"live_{abs(hash(request.node.name))}")


def test_a_restart_loads_only_what_landed_since(live):
    live.land(0, 1)
    live.start().awaitTermination()
    live.check([0, 1])
    live.land(2)
    live.start().awaitTermination()
    live.start().awaitTermination()
    live.check([0, 1, 2])
    loaded = live.lake.read(LOADED_TABLE).orderBy("fact_rows_after").collect()
    assert [(os.path.basename(r.source_file)[16:-4], r.bronze_rows, r.silver_rows, r.fact_rows_after) for r in loaded] == [
        ("2024-01", 4, 2, 2), ("2024-02", 2, 2, 4), ("2024-01_v2", 2, 1, 5)
    ]


def test_a_failure_between_files_loses_and_repeats_nothing(live):
    live.land(0, 1, 2)
    read, calls = csv_file_reader(live.spark), []

    def flaky(notifications):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("executor lost while reading")
        return read(notifications)

    with pytest.raises(Exception):
        live.start(flaky).awaitTermination()
    # The first file was published whole before the second one failed.
    live.check([0])
    live.start().awaitTermination()
    live.check([0, 1, 2])


def test_a_lost_checkpoint_loads_no_file_twice(live):
    live.land(0, 1)
    live.start().awaitTermination()
    live.checkpoint += "-new"
    live.land(0, day=9)
    live.start().awaitTermination()
    live.check([0, 1])


def test_a_running_stream_takes_up_new_files(live):
    live.land(1)
    query = live.start(available_now=False)
    try:
        for landed in ([1], [1, 0]):
            live.land(*landed[1:])
            until = time.time() + 120
            while time.time() < until and not (live.lake.exists(LOADED_TABLE) and live.lake.read(LOADED_TABLE).count() == len(landed)):
                time.sleep(1)
            live.check(landed)
    finally:
        query.stop()


def test_the_rows_of_a_file_are_spread_over_the_cores(live):
    header = list(rules.TRIP_COLUMNS)
    lines = [trip_line(header, pickup_longitude=f"-73.{i}") for i in range(100, 140)]
    land(live.notifications, live.folder, "yellow_tripdata_2024-05.csv", header, lines, "2024-06-01T10:00:00")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    live.spark.conf.set(setting, "false")
    try:
        live.start().awaitTermination()
    finally:
        live.spark.conf.unset(setting)
    bronze = live.lake.read("bronze_trips")
    assert bronze.count() == 40 and len(bronze.inputFiles()) > 1


def test_rows_are_counted_while_they_are_written(live, monkeypatch):
    """No stored table is read again for its count, also when a file has no rows or none that pass. The files are made up for the test."""
    header = list(rules.TRIP_COLUMNS)
    landed = {"01": [trip_line(header), trip_line(header)], "02": [], "03": [trip_line(header, trip_distance="0")], "04": [trip_line(header)]}
    for month, lines in landed.items():
        land(live.notifications, live.folder, f"yellow_tripdata_2024-{month}.csv", header, lines, f"2024-{month}-28T10:00:00")
    with monkeypatch.context() as patched:
        patched.setattr(type(live.spark.range(1)), "count", None)
        live.start().awaitTermination()
    loaded = live.lake.read(LOADED_TABLE).orderBy("source_file").drop("source_file", "next_trip_id").collect()
    assert [tuple(r) for r in loaded] == [(2, 1, 1), (0, 0, 1), (1, 0, 1), (1, 1, 2)]
    ids = [r.trip_id for r in live.lake.read("f_trips").collect()]
    assert len(set(ids)) == 2 and live.lake.read(LOADED_TABLE).agg({"next_trip_id": "max"}).first()[0] == max(ids) + 1

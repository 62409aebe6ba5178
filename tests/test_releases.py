"""Tables published together: readers see one refresh or another, never parts of both."""

import pytest
from pyspark.sql import functions as F

from tripmart.plans import jobs, refresh
from tripmart.sources.lake import Lake
from tripmart.sources.landing import Landing

from .helpers import assert_same_rows


def seen(lake):
    """Row counts of all tables as SQL readers find them, and the trips in both views."""
    sql = lambda name: lake.spark.table(lake.name(name))
    views = [sql(view).agg(F.sum("total_trips")).first()[0] for view in ("vw_trips_by_time", "vw_trips_by_vendor")]
    return [sql(table).count() for table in refresh.REFRESHED_TABLES] + views


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    return jobs.landing(spark, f"{data_dir}/sf0.001")


def part_of(landing):
    """The same files with half of their rows, as an earlier state of the landing area."""
    return Landing(landing.raw.where("passenger_count = '1'"), landing.manifest, landing.previous_bronze)


@pytest.fixture()
def lake(spark, scratch, landing, request):
    lake = Lake(spark, root=scratch, database=f"release_{abs(hash(request.node.name))}")
    refresh.weekly_refresh(lake, part_of(landing))
    return lake


def test_a_good_refresh_is_published_whole(lake, landing):
    before = seen(lake)
    audits = refresh.audited_refresh(lake, landing).collect()
    names = {"gold_loss", "time_orphans", "vendor_orphans", "payment_orphans", "empty_files", "vanished_files"}
    assert {r.check_name for r in audits} == names and all(r.passed and r.published and r.value == 0 for r in audits)
    after = seen(lake)
    assert after[0] == landing.raw.count() > before[0] and after[1] == after[5] == after[6] > before[1]
    assert_same_rows([tuple(after[:6])], [tuple(r.row_count for r in refresh.table_counts(lake, refresh.REFRESHED_TABLES).collect())])


def test_a_refresh_with_faults_changes_nothing(spark, lake, landing):
    before = seen(lake)
    more = landing.manifest.limit(1).withColumn("source_file", F.lit("s3a://b/yellow_tripdata_2030-01.csv"))
    faulty = Landing(landing.raw, landing.manifest.unionByName(more), landing.previous_bronze)
    audits = {r.check_name: (r.value, r.passed, r.published) for r in refresh.audited_refresh(lake, faulty).collect()}
    assert audits["empty_files"] == (1, False, False) and audits["gold_loss"] == (0, True, False)
    assert seen(lake) == before


def test_a_refresh_that_fails_midway_changes_nothing(lake, landing, monkeypatch):
    before = seen(lake)

    def fail(*_):
        raise RuntimeError("an executor is lost for good")

    # Bronze, silver and the dimensions are written by then.
    monkeypatch.setattr(refresh, "audit_refresh", fail)
    with pytest.raises(RuntimeError):
        refresh.audited_refresh(lake, landing)
    assert seen(lake) == before


def test_readers_keep_their_tables_while_another_writer_publishes(spark, lake):
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "n int")
    lake.overwrite(rows(1), "a")
    reading = lake.read("a")
    with lake.release() as slow, lake.release() as quick:
        slow.overwrite(rows(2, 2), "a")
        slow.overwrite(rows(2, 2), "b")
        quick.overwrite(rows(3, 3, 3), "a")
        quick.overwrite(rows(3, 3, 3), "b")
        assert spark.table(lake.name("a")).count() == 1 and not lake.exists("b")
        quick.publish()
        assert [df.count() for df in lake.read_together(["a", "b"]).values()] == [3, 3]
        slow.publish()
    assert [spark.table(lake.name(t)).count() for t in ("a", "b")] == [2, 2] and reading.count() == 1
    lake.append(rows(4), "a")
    assert sorted(r.n for r in spark.table(lake.name("a")).collect()) == [2, 2, 4]


def test_roll_back_restores_the_former_refresh(lake, landing):
    first, ids = seen(lake), lake.read("f_trips").agg(F.sum("trip_id")).first()
    refresh.weekly_refresh(lake, landing)
    assert seen(lake) != first
    refresh.roll_back(lake)
    assert seen(lake) == first and lake.read("f_trips").agg(F.sum("trip_id")).first() == ids
    with pytest.raises(LookupError):
        refresh.roll_back(lake)


def test_refreshing_from_a_former_bronze_table_keeps_its_columns(spark, scratch, landing):
    lake = Lake(spark, root=scratch, database="former_bronze", options={"compression": "zstd"})
    refresh.refresh_from_bronze(lake, landing.previous_bronze)
    assert lake.read("bronze_trips").columns == landing.previous_bronze.columns
    assert lake.read("silver_trips").where("store_and_fwd_flag IS NOT NULL").count() == 0 < lake.read("f_trips").count()

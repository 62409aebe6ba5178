"""Audits on a deliberately broken star schema, where every check has something to report."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tripmart.plans.gold import Star, build_star
from tripmart.operators.integrity import find_orphans
from tripmart.plans.quality import audit_outliers, audit_referential_integrity, reconcile_silver_gold, vendor_orphan_trips
from tripmart.plans.reports import payment_distribution
from tripmart.plans.silver import build_silver, passing_trips

from .helpers import assert_same_rows, bronze_frame, trip

FACT_SCHEMA = StructType(
    [
        StructField("time_id", LongType()),
        StructField("vendor_id", StringType()),
        StructField("payment_type_id", DoubleType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("trip_duration_minutes", DoubleType()),
    ]
)

# A deliberately broken star, made up for the test: each dimension holds only key 1,
# silver has five rows, the fact four.
BROKEN_FACT = [
    (1, "1", 1.0, 1.0, 2.0, 500.0, 360.0),
    (9, "1", 9.0, 1.0, 0.0, -1.0, 10.0),
    (1, None, 9.0, 1.0, 2.0, 500.01, 360.02),
    (1, "9", 9.0, None, None, None, 10.0),
]


@pytest.fixture()
def broken(spark):
    fact = spark.createDataFrame(BROKEN_FACT, FACT_SCHEMA)
    d_time = spark.createDataFrame([(1,)], "time_id bigint")
    d_vendor = spark.createDataFrame([("1", "Creative Mobile Technologies"), (None, "Unknown")], "vendor_id string, vendor_name string")
    d_payment = spark.createDataFrame([(1.0, "Credit card")], "payment_type_id double, payment_type_name string")
    silver = spark.range(5)
    return silver, Star(d_time, d_vendor, d_payment, fact)


def test_silver_gold_reports_loss(broken):
    silver, star = broken
    r = reconcile_silver_gold(silver, star).collect()[0]
    assert (r["total_silver"], r["total_fact"], r["records_lost"]) == (5, 4, 1)
    assert (r["time_count"], r["vendor_count"], r["payment_count"]) == (1, 2, 1)
    assert r["validation_status"] == "WARNING - Data lost in transformation"


def test_outliers_count_remaining_rows(broken):
    _, star = broken
    got = [tuple(r) for r in audit_outliers(star.f_trips).collect()]
    assert got == [
        ("Total Records", 4),
        ("Records with Negative Amount", 1),
        ("Records with Zero Distance", 1),
        ("Records with Excessive Duration (>6 hours)", 1),
        ("Records with Excessive Amount (>$500)", 1),
        ("Null Values in Critical Columns", 3),
    ]


def test_outliers_on_empty_fact(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    got = [tuple(r) for r in audit_outliers(empty).collect()]
    assert [v for _, v in got] == [0, 0, 0, 0, 0, None]


def test_referential_integrity(broken):
    _, star = broken
    got = {r["check_type"]: r["invalid_records"] for r in audit_referential_integrity(star).collect()}
    assert got == {
        "Fact trips without time reference": 1,
        "Fact trips without vendor reference": 2,
        "Fact trips without payment type reference": 3,
    }


def test_vendor_orphans_list_null_and_unknown_vendors(broken):
    _, star = broken
    orphans = vendor_orphan_trips(star.f_trips, star.d_vendor)
    assert orphans.columns == star.f_trips.columns
    assert sorted((r["vendor_id"] or "") for r in orphans.collect()) == ["", "9"]


def test_orphans_are_the_same_when_the_dimension_is_too_large_to_send(spark, broken):
    _, star = broken
    rows = lambda few: sorted(map(str, find_orphans(star.f_trips, star.d_vendor, "vendor_id", few).collect()))
    assert rows(0) == rows(100) and len(rows(0)) == 2


def test_integrity_audit_reads_the_fact_once(spark, broken):
    _, star = broken
    marked = star.f_trips.withColumn("trip_distance", F.lit(12345.5) + F.rand())
    plan = audit_referential_integrity(Star(star.d_time, star.d_vendor, star.d_payment_type, marked.where("trip_distance > 12345")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftAnti") == 1 and plan.count("12345.5") <= 2 and plan.count("grouping") > 0


def test_repeated_rejected_and_unlabelled_trips_leave_the_star_as_it_is(spark):
    """Trips made up for the test: copies, one without a vendor, odd payment codes, and one that cleaning rejects."""
    rows = [trip(), trip(), trip(VendorID=None), trip(VendorID=None), trip(payment_type="x"), trip(payment_type="-0"), trip(VendorID="7", trip_distance="0")]
    bronze = bronze_frame(spark, rows)
    silver = build_silver(bronze)
    star = build_star(silver, passing_trips(bronze))
    for table, expected in build_star(silver).tables().items():
        assert_same_rows(star.tables()[table].drop("trip_id").collect(), expected.drop("trip_id").collect())
    assert [r["invalid_records"] for r in audit_referential_integrity(star).collect()] == [0, 1, 0]


def test_payment_share_counts_trips_without_a_code_in_denominator(broken):
    _, star = broken
    fact = star.f_trips.withColumn("payment_type_id", F.when(F.col("payment_type_id") == 1, 1.0))
    rows = payment_distribution(fact).collect()
    assert [(r["payment_type_name"], r["trip_count"], r["percentage"]) for r in rows] == [("Credit card", 1, Decimal("25.00"))]

"""Values at the edge of a rule, with results worked out by hand."""

from pyspark.sql import functions as F

from tripmart.functions.numeric import whole_int
from tripmart.functions.parsing import parse_number
from tripmart.plans import quality, reports, silver

from .helpers import bronze_frame, trip


def test_near_whole_numbers_are_not_whole(spark):
    rows = spark.createDataFrame([(1.000000001,), (2.0,), (-3.0,), (2.000000001,), (3e9,), (None,)], "x double")
    assert [r[0] for r in rows.select(whole_int(F.col("x"))).collect()] == [None, 2, -3, None, None, None]


def test_minus_zero_is_zero(spark):
    rows = spark.createDataFrame([("0",), ("-0",), ("-0.0",)], "x string")
    assert rows.select(parse_number(F.col("x")).cast("string")).distinct().collect() == [("0.0",)]


def test_grid_cells_are_rounded_once(spark):
    fact = spark.createDataFrame([("40.69499969482422", "-73.995", 10.0), ("40.695", "-73.99499", 20.0)], "pickup_latitude string, pickup_longitude string, total_amount double")
    cells = {tuple(r) for r in reports.pickup_grid_density(fact).collect()}
    assert cells == {(40.69, -74.0, 1, 10.0), (40.7, -73.99, 1, 20.0)}


def test_a_trip_in_three_files_makes_three_pairs(spark):
    # Made-up trips: one delivered in three files, one in two, one repeated inside a file.
    rows = [trip(source_file=f) for f in ("a.csv", "b.csv", "c.csv")]
    rows += [trip(trip_distance="9", source_file=f) for f in ("a.csv", "b.csv")]
    rows += [trip(trip_distance="7", source_file="a.csv")] * 2
    pairs = quality.cross_file_repeats(silver.build_silver(bronze_frame(spark, rows))).collect()
    assert {tuple(r) for r in pairs} == {("a.csv", "b.csv", 2), ("a.csv", "c.csv", 1), ("b.csv", "c.csv", 1)}

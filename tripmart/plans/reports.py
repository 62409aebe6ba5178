"""Analysis reports over the trip fact and over silver trips.

A report first reduces the fact to one row per key with mergeable partial sums.
Calendar parts and names are then computed on those few rows: every key of the
fact determines its dimension row, so no join and no second read is needed. A
hot key (a meter's fallback pickup second, a dominant vendor) is collapsed on
the map side before any shuffle. Means are exact sums over exact counts, left
unrounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart import rules
from tripmart.functions.calendar import calendar_parts, year_month
from tripmart.functions.labels import collapse, decode
from tripmart.functions.numeric import exact_percentage, to_decimal
from tripmart.functions.parsing import is_plain_number, numeric_value
from tripmart.operators.metrics import partial_sums, rollup_means

TRIP_MEANS = {"avg_distance": "trip_distance", "avg_revenue": "total_amount", "avg_duration": "trip_duration_minutes"}
HOUR_MEANS = {"avg_revenue": "total_amount", "avg_duration": "trip_duration_minutes"}


def _by_calendar(fact: DataFrame, keys: list[str], count_name: str, means: dict[str, str]) -> DataFrame:
    per_second = partial_sums(fact, ["time_id"], sorted(set(means.values()))).where("time_id IS NOT NULL")
    parts = calendar_parts(F.timestamp_seconds("time_id"))
    return rollup_means(per_second, [parts[key].alias(key) for key in keys], count_name, means)


def _vendor_name() -> Column:
    return decode(numeric_value(F.col("vendor_id")), rules.VENDOR_NAMES, rules.VENDOR_DEFAULT)


def _payment_name() -> Column:
    return decode(F.col("payment_type_id"), rules.PAYMENT_NAMES, rules.PAYMENT_DEFAULT)


def trips_by_time(fact: DataFrame) -> DataFrame:
    """Trips by pickup year, month, hour and weekend flag, with mean distance, revenue and duration."""
    out = _by_calendar(fact, ["year", "month", "hour", "is_weekend"], "total_trips", TRIP_MEANS)
    return out.orderBy("year", "month", "hour")


def hourly_distribution(fact: DataFrame) -> DataFrame:
    """Trips per pickup hour that has trips, with mean revenue and duration, by hour."""
    return _by_calendar(fact, ["hour"], "trip_count", HOUR_MEANS).orderBy("hour")


def weekday_distribution(fact: DataFrame) -> DataFrame:
    """Trips per pickup day of week (Portuguese labels), with mean revenue and duration, Sunday first."""
    out = _by_calendar(fact, ["day_of_week"], "trip_count", HOUR_MEANS)
    return out.orderBy("day_of_week").select(
        decode(F.col("day_of_week"), rules.WEEKDAY_LABELS, "").alias("weekday"), "trip_count", *HOUR_MEANS
    )


def daily_trips(fact: DataFrame) -> DataFrame:
    """Trips per pickup calendar date with mean distance and revenue, in date order.

    The day-level series behind the monthly views.
    """
    means = {"avg_distance": "trip_distance", "avg_revenue": "total_amount"}
    out = _by_calendar(fact, ["year", "month", "day"], "trips", means)
    return out.select(
        F.make_date("year", "month", "day").alias("pickup_date"), "trips", *means
    ).orderBy("pickup_date")


def vendor_payment_mix(fact: DataFrame) -> DataFrame:
    """Trips per vendor name and payment name, with the pair's exact share of the vendor's trips.

    The fact is counted per (vendor code, payment code) pair first, and the
    vendor totals are taken over those few rows. NULL vendors drop out as in
    the vendor report.
    """
    per_pair = fact.groupBy("vendor_id", "payment_type_id").agg(F.count(F.lit(1)).alias("n"))
    known = per_pair.where("vendor_id IS NOT NULL AND payment_type_id IS NOT NULL")
    per_name = known.groupBy(_vendor_name().alias("vendor_name"), _payment_name().alias("payment_type_name")).agg(
        F.sum("n").cast("long").alias("trips")
    )
    of_vendor = F.sum("trips").over(Window.partitionBy("vendor_name"))
    return per_name.select(
        "vendor_name", "payment_type_name", "trips", exact_percentage(F.col("trips"), of_vendor).alias("share_of_vendor_pct")
    ).orderBy("vendor_name", F.col("trips").desc(), "payment_type_name")


def pickup_grid_density(fact: DataFrame, decimals: int = 2) -> DataFrame:
    """Trips and mean amount per pickup grid cell, busiest first.

    A cell is the pickup latitude and longitude rounded half up to ``decimals``
    places on their decimal value. Only pickups whose two coordinates are plain
    numbers other than zero, and fit decimal(10,6), are placed; the rest have
    no position.
    """
    lat = to_decimal(F.col("pickup_latitude"), 10, 6)
    lon = to_decimal(F.col("pickup_longitude"), 10, 6)
    placed = fact.filter(
        is_plain_number(F.col("pickup_latitude"))
        & is_plain_number(F.col("pickup_longitude"))
        & (lat != 0)
        & (lon != 0)
    )
    cells = placed.groupBy(
        to_decimal(F.col("pickup_latitude"), 10, decimals).cast("double").alias("cell_lat"),
        to_decimal(F.col("pickup_longitude"), 10, decimals).cast("double").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_amount"))
    return cells.orderBy(F.col("trips").desc(), "cell_lat", "cell_lon")


def _by_vendor(fact: DataFrame, count_name: str) -> DataFrame:
    per_vendor = partial_sums(fact, ["vendor_id"], sorted(set(TRIP_MEANS.values()))).where("vendor_id IS NOT NULL")
    out = rollup_means(per_vendor, [_vendor_name().alias("vendor_name")], count_name, TRIP_MEANS)
    return out.orderBy(F.col(count_name).desc(), F.col("vendor_name"))


def trips_by_vendor(fact: DataFrame) -> DataFrame:
    """Trips by vendor name (codes sharing a name merge; NULL vendors drop out), by count descending."""
    return _by_vendor(fact, "total_trips")


def vendor_market_share(fact: DataFrame) -> DataFrame:
    """The vendor report with the count named ``trip_count``, for the share chart."""
    return _by_vendor(fact, "trip_count")


def _payments(fact: DataFrame, grouped: bool) -> DataFrame:
    per_code = partial_sums(fact, ["payment_type_id"], ["total_amount"])
    name = _payment_name()
    if grouped:
        name = collapse(name, rules.RARE_PAYMENTS, rules.RARE_PAYMENTS_LABEL)
    name = F.when(F.col("payment_type_id").isNotNull(), name)
    out = rollup_means(per_code, [name.alias("payment_type_name")], "trip_count", {"avg_amount": "total_amount"})
    # A share is of all trips, so those without a code count before they drop out.
    share = exact_percentage(F.col("trip_count"), F.sum("trip_count").over(Window.partitionBy()))
    return (
        out.select("payment_type_name", "trip_count", share.alias("percentage"), "avg_amount")
        .where("payment_type_name IS NOT NULL")
        .orderBy(F.col("trip_count").desc(), F.col("payment_type_name"))
    )


def payment_distribution(fact: DataFrame) -> DataFrame:
    """Trips per payment name with their exact share of all fact rows and mean amount."""
    return _payments(fact, grouped=False)


def payment_distribution_grouped(fact: DataFrame) -> DataFrame:
    """The payment report with 'No charge', 'Dispute' and 'Unknown' folded into 'Others'."""
    return _payments(fact, grouped=True)


def distance_vs_value(
    fact: DataFrame,
    low: float = rules.DISTANCE_RANGE[0],
    high: float = rules.DISTANCE_RANGE[1],
    decimals: int = rules.DISTANCE_BIN_DECIMALS,
    min_trips: int = rules.DISTANCE_MIN_TRIPS,
) -> DataFrame:
    """Mean amount and mean per-distance price for distance bins holding more than ``min_trips`` trips.

    The range filter uses the unrounded distance and is pushed to the scan; bins
    round half up on the decimal value. The per-row price skips zero distances.
    """
    in_range = fact.filter(F.col("trip_distance").between(low, high))
    binned = in_range.groupBy(F.round(F.col("trip_distance"), decimals).alias("distance_km")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("total_amount").alias("avg_amount"),
        F.avg(F.try_divide(F.col("total_amount"), F.col("trip_distance"))).alias("avg_price_per_km"),
    )
    return binned.filter(F.col("trip_count") > min_trips).orderBy("distance_km")


def trip_status_counts(silver: DataFrame) -> DataFrame:
    """Silver trips per status class with their exact share of all silver trips."""
    per_status = silver.groupBy("trip_status").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return per_status.select("trip_status", "trips", exact_percentage(F.col("trips"), total).alias("share_pct"))


def rate_code_mix(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per rate code and pickup month ('yyyy-MM')."""
    return silver.groupBy(F.col("RatecodeID").alias("rate_code"), year_month(F.col(rules.PICKUP)).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"), F.avg("trip_distance").alias("avg_distance")
    )


# Spark SQL of the two published views, computed from the stored tables when read.
# ``{db}`` is replaced by the database name.
TRIPS_BY_TIME_VIEW = """
WITH per_second AS (
  SELECT time_id, count(1) AS n,
         sum(trip_distance) AS s_dist, count(trip_distance) AS c_dist,
         sum(total_amount) AS s_total, count(total_amount) AS c_total,
         sum(trip_duration_minutes) AS s_dur, count(trip_duration_minutes) AS c_dur
  FROM {db}.f_trips GROUP BY time_id)
SELECT t.year, t.month, t.hour, t.is_weekend,
       CAST(sum(p.n) AS BIGINT) AS total_trips,
       try_divide(sum(p.s_dist), sum(p.c_dist)) AS avg_distance,
       try_divide(sum(p.s_total), sum(p.c_total)) AS avg_revenue,
       try_divide(sum(p.s_dur), sum(p.c_dur)) AS avg_duration
FROM per_second p JOIN {db}.d_time t ON p.time_id = t.time_id
GROUP BY t.year, t.month, t.hour, t.is_weekend
ORDER BY t.year, t.month, t.hour
"""

TRIPS_BY_VENDOR_VIEW = """
WITH per_vendor AS (
  SELECT vendor_id, count(1) AS n,
         sum(trip_distance) AS s_dist, count(trip_distance) AS c_dist,
         sum(total_amount) AS s_total, count(total_amount) AS c_total,
         sum(trip_duration_minutes) AS s_dur, count(trip_duration_minutes) AS c_dur
  FROM {db}.f_trips GROUP BY vendor_id)
SELECT v.vendor_name,
       CAST(sum(p.n) AS BIGINT) AS total_trips,
       try_divide(sum(p.s_dist), sum(p.c_dist)) AS avg_distance,
       try_divide(sum(p.s_total), sum(p.c_total)) AS avg_revenue,
       try_divide(sum(p.s_dur), sum(p.c_dur)) AS avg_duration
FROM per_vendor p JOIN {db}.d_vendor v ON p.vendor_id = v.vendor_id
GROUP BY v.vendor_name
ORDER BY total_trips DESC, v.vendor_name
"""

VIEWS = {"vw_trips_by_time": TRIPS_BY_TIME_VIEW, "vw_trips_by_vendor": TRIPS_BY_VENDOR_VIEW}

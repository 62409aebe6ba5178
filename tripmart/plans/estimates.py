"""Estimates learned from past trips: the demand of coming hours, and the fares to expect."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import rules

# Weeks before the forecast that set the level of demand.
RECENT_WEEKS = 8
# Trips of a coarser group that weigh as much as the trips of a group themselves.
PRIOR_TRIPS = 5.0
# Half miles and five-minute steps; longer trips share the last step, and trips that end before they start the first.
DISTANCE_STEP, DURATION_STEP, LAST_STEP = 0.5, 5.0, 36


def _hour(moment: datetime) -> int:
    return int(moment.replace(tzinfo=timezone.utc).timestamp()) // 3600


def hourly_demand_forecast(silver: DataFrame, learn_from: datetime, start: datetime, end: datetime) -> DataFrame:
    """The trips to expect in every hour from ``start`` to ``end``, next to those that came.

    The hours from ``learn_from`` to ``start`` give each hour of the week its
    share of demand, and the last weeks before ``start`` the level. Hours
    without trips count as 0. Pickups at the meters' fallback time are left out.
    """
    spark = silver.sparkSession
    first, begin, last = _hour(learn_from), _hour(start), _hour(end)
    seconds = F.unix_seconds(F.col(rules.PICKUP))
    hour = F.floor(seconds / 3600).cast("long")
    counted = silver.where((seconds != _hour(rules.FALLBACK_PICKUP) * 3600) & (hour >= first) & (hour < last)).groupBy(hour.alias("_hour")).agg(F.count(F.lit(1)).alias("trips"))
    demand = spark.range(first, last).join(counted, F.col("id") == F.col("_hour"), "left").select("id", F.coalesce("trips", F.lit(0)).alias("trips"), (F.col("id") % 168).alias("of_week"))
    past = F.when(F.col("id") < begin, F.col("trips"))
    recent = F.when((F.col("id") < begin) & (F.col("id") >= begin - RECENT_WEEKS * 168), F.col("trips"))
    per_hour = demand.groupBy("of_week").agg(F.sum(past).alias("sum"), F.count(past).alias("hours"), F.sum(recent).alias("recent_sum"), F.count(recent).alias("recent_hours"))
    level = per_hour.agg((F.sum("recent_sum") / F.sum("recent_hours")).alias("level"), (F.sum("sum") / F.sum("hours")).alias("mean")).first()
    scale = (level.level or 0.0) / level.mean if level.mean else 0.0
    expected = per_hour.select("of_week", (F.coalesce(F.try_divide("sum", "hours"), F.lit(0.0)) * scale).alias("forecast"))
    return demand.where(F.col("id") >= begin).join(F.broadcast(expected), "of_week").select(
        F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"), "forecast", F.col("trips").alias("actual")
    )


def _groups() -> dict[str, Column]:
    """What a trip's fare depends on, in steps: at most 8 rate codes, 201 distances and 38 durations."""
    code = F.when(F.col("RatecodeID").isin(*range(1, 7)), F.col("RatecodeID")).otherwise(0.0)
    minutes = F.floor(F.col("trip_duration_minutes") / DURATION_STEP)
    return {
        "_rate": code,
        "_miles": F.round(F.col("trip_distance") / DISTANCE_STEP).cast("int"),
        "_minutes": F.greatest(F.lit(-1), F.least(F.lit(LAST_STEP), minutes)).cast("int"),
    }


def fare_estimates(silver: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """The trips picked up from ``start`` to ``end`` with the fare to expect of each, learned from all trips before.

    It is the mean fare of trips with the same rate code and about the same
    distance and duration. Small groups lean on coarser ones: on trips of any
    duration, then of any distance, then on all trips. Amounts of the returned trips play no part.
    """
    keys = list(_groups())
    grouped = silver.withColumns(_groups())
    second = F.unix_seconds(F.col(rules.PICKUP))
    learned = grouped.where(second < _hour(start) * 3600)
    # Sums of the finest groups give those of all coarser ones. They are few whatever the number of trips,
    # and are kept as rows, so that past trips are read once and not again for each kind of group.
    sums = learned.groupBy(*keys).agg(F.sum("fare_amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    finest = silver.sparkSession.createDataFrame(sums.collect(), sums.schema)
    rows = grouped.where((second >= _hour(start) * 3600) & (second < _hour(end) * 3600))
    total = finest.agg(F.sum("_sum"), F.sum("_n")).first()
    expected = F.lit(float(total[0] / total[1]) if total[1] else 0.0)
    for depth in range(1, len(keys) + 1):
        names = {f"{k}_of": F.col(k) for k in keys[:depth]}
        group = finest.groupBy(*[c.alias(n) for n, c in names.items()]).agg(F.sum("_sum").alias(f"_sum{depth}"), F.sum("_n").alias(f"_n{depth}"))
        rows = rows.join(F.broadcast(group), [F.col(k) == F.col(f"{k}_of") for k in keys[:depth]], "left").drop(*names)
        expected = (F.coalesce(f"_sum{depth}", F.lit(0.0)) + PRIOR_TRIPS * expected) / (F.coalesce(f"_n{depth}", F.lit(0)) + PRIOR_TRIPS)
    return rows.select(
        "source_file", "VendorID", *rules.TIMESTAMP_COLUMNS, "trip_distance", "RatecodeID", "fare_amount", expected.alias("expected_fare")
    )


def month_after(start: datetime) -> datetime:
    """The first moment of the next month."""
    return (start.replace(day=1) + timedelta(days=32)).replace(day=1)

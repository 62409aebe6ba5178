"""Reports come out in their documented order (the SQL comparisons ignore order)."""

import pytest

from tripmart.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def keys(rows, *names):
    return [tuple(r[n] for n in names) for r in rows]


@pytest.mark.parametrize(
    "job, columns, descending",
    [
        ("hourly_distribution", ["hour"], False),
        ("trips_by_time", ["year", "month", "hour"], False),
        ("distance_vs_value", ["distance_km"], False),
        ("daily_trips", ["pickup_date"], False),
        ("trips_by_vendor", ["total_trips"], True),
        ("vendor_market_share", ["trip_count"], True),
        ("payment_distribution", ["trip_count"], True),
        ("payment_distribution_grouped", ["trip_count"], True),
        ("pickup_grid_density", ["trips"], True),
    ],
)
def test_sorted(spark, folder, job, columns, descending):
    got = keys(getattr(jobs, job)(spark, folder).collect(), *columns)
    assert got == sorted(got, reverse=descending)


def test_weekdays_run_sunday_to_saturday(spark, folder):
    labels = [r["weekday"] for r in jobs.weekday_distribution(spark, folder).collect()]
    assert labels == ["Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado"]


def test_busiest_seconds_ranked(spark, folder):
    rows = jobs.busiest_pickup_seconds(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    order = [(-r["trips"], r["pickup"]) for r in rows]
    assert order == sorted(order)

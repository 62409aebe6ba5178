"""Data-quality audits and profiles of the bronze, silver and gold layers.

Profiles aggregate per file first (one row per file with many conditional
counts) and unpivot only that small result, so no row is multiplied by the
number of columns profiled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import rules
from tripmart.functions.calendar import year_month
from tripmart.functions.labels import decode
from tripmart.functions.numeric import exact_percentage, to_cents
from tripmart.functions.parsing import file_version, is_plain_number, time_format_class
from tripmart.operators.integrity import count_orphans, find_orphans
from tripmart.operators.metrics import tagged_counts, top_k, unpivot_row
from tripmart.plans.gold import Star

_SEP = "/"
EARTH_RADIUS_MILES = 3958.8


# ---------------------------------------------------------------- reconciliation


def cleaning_stats(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row: bronze rows before cleaning, silver rows after, and rows removed."""
    counts = tagged_counts({"rows_before": bronze, "rows_after": silver})
    return counts.select("rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))


def reconcile_bronze_silver(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """One row: totals, distinct source files, rows lost and the exact loss percentage of bronze."""
    union = bronze.select(F.lit("b").alias("_layer"), "source_file").unionAll(
        silver.select(F.lit("s").alias("_layer"), F.lit(None).cast("string").alias("source_file"))
    )
    counts = union.agg(
        F.count_if(F.col("_layer") == "b").alias("total_bronze"),
        F.count_if(F.col("_layer") == "s").alias("total_silver"),
        F.count_distinct(F.col("source_file")).alias("files_count"),
    )
    lost = F.col("total_bronze") - F.col("total_silver")
    return counts.select(
        "total_bronze",
        "total_silver",
        "files_count",
        lost.alias("records_lost"),
        exact_percentage(lost, F.col("total_bronze")).alias("loss_percentage"),
        (lost == 0).alias("no_data_loss"),
    )


def reconcile_silver_gold(silver: DataFrame, star: Star) -> DataFrame:
    """One row: silver and fact totals, dimension sizes, rows lost and a status label."""
    counts = tagged_counts(
        {
            "total_silver": silver,
            "total_fact": star.f_trips,
            "time_count": star.d_time,
            "vendor_count": star.d_vendor,
            "payment_count": star.d_payment_type,
        }
    )
    lost = F.col("total_silver") - F.col("total_fact")
    return counts.select(
        "total_silver",
        "total_fact",
        "time_count",
        "vendor_count",
        "payment_count",
        lost.alias("records_lost"),
        F.when(lost == 0, F.lit(rules.SILVER_GOLD_OK)).otherwise(F.lit(rules.SILVER_GOLD_WARNING)).alias(
            "validation_status"
        ),
    )


# ---------------------------------------------------------------- gold audits


def audit_outliers(fact: DataFrame) -> DataFrame:
    """Six (metric, value) rows counting suspicious fact rows that remain, from one scan."""
    null_cells = sum(F.col(c).isNull().cast("long") for c in ("passenger_count", "trip_distance", "total_amount"))
    one_row = fact.agg(
        F.count(F.lit(1)).alias("Total Records"),
        F.count_if(F.col("total_amount") < 0).alias("Records with Negative Amount"),
        F.count_if(F.col("trip_distance") == 0).alias("Records with Zero Distance"),
        F.count_if(F.col("trip_duration_minutes") > rules.EXCESSIVE_DURATION_MINUTES).alias(
            "Records with Excessive Duration (>6 hours)"
        ),
        F.count_if(F.col("total_amount") > rules.EXCESSIVE_AMOUNT).alias("Records with Excessive Amount (>$500)"),
        F.sum(null_cells).cast("long").alias("Null Values in Critical Columns"),
    )
    return unpivot_row(one_row, "metric", "value")


INTEGRITY_CHECKS = {
    "time_id": "Fact trips without time reference",
    "vendor_id": "Fact trips without vendor reference",
    "payment_type_id": "Fact trips without payment type reference",
}


def star_orphans(star: Star, nulls: bool = True) -> DataFrame:
    """(key, invalid_records): fact rows whose time, vendor or payment key has no dimension row."""
    return count_orphans(star.f_trips, {"time_id": star.d_time, "vendor_id": star.d_vendor, "payment_type_id": star.d_payment_type}, nulls)


def audit_referential_integrity(star: Star) -> DataFrame:
    """Three (check_type, invalid_records) rows: fact rows whose key has no dimension row."""
    return star_orphans(star).select(decode(F.col("key"), INTEGRITY_CHECKS, "").alias("check_type"), "invalid_records")


def vendor_orphan_trips(fact: DataFrame, d_vendor: DataFrame) -> DataFrame:
    """Fact rows whose vendor key matches no vendor row; NULL vendors never match."""
    return find_orphans(fact, d_vendor, "vendor_id")


REFRESH_CHECKS = {"time_id": "time_orphans", "vendor_id": "vendor_orphans", "payment_type_id": "payment_orphans"}


def audit_refresh(bronze: DataFrame, silver: DataFrame, star: Star, manifest: DataFrame, previous_bronze: DataFrame | None) -> DataFrame:
    """(check_name, value): the faults of newly built tables, 0 where all is well.

    Rows lost between silver and the fact, fact rows whose key is in no
    dimension (rows without a vendor do no harm), landed files without a bronze
    row, and files of the former bronze table without one.
    """
    rows = tagged_counts({"silver": silver, "fact": star.f_trips})
    lost = rows.select(F.lit("gold_loss").alias("check_name"), F.abs(F.col("silver") - F.col("fact")).alias("value"))
    orphans = star_orphans(star, nulls=False).select(decode(F.col("key"), REFRESH_CHECKS, "").alias("check_name"), F.col("invalid_records").alias("value"))
    loaded = bronze.select("source_file").distinct()
    former = previous_bronze.select("source_file").distinct() if previous_bronze is not None else loaded.limit(0)
    absent = lambda files, name: files.join(loaded, "source_file", "left_anti").agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("value"))
    return reduce(DataFrame.unionAll, [lost, orphans, absent(manifest, "empty_files"), absent(former, "vanished_files")])


# ---------------------------------------------------------------- silver profiles


def approx_distinct_pickup_seconds(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pickup seconds (the time dimension size) and exact silver rows."""
    return silver.agg(
        F.approx_count_distinct(rules.PICKUP, rsd).cast("double").alias("estimated_seconds"),
        F.count(F.lit(1)).alias("silver_rows"),
    )


def trip_metric_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of duration and amount per status, with exact counts.

    ``percentile_approx`` merges partial sketches, so a status holding most
    trips costs no more than any other; rank error is at most n / accuracy.
    """
    probs = F.array(F.lit(0.5), F.lit(0.95))
    q = silver.groupBy("trip_status").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_duration_minutes", probs, accuracy).alias("_d"),
        F.percentile_approx("total_amount", probs, accuracy).alias("_a"),
    )
    return q.select(
        "trip_status",
        "trips",
        F.col("_d")[0].alias("duration_p50"),
        F.col("_d")[1].alias("duration_p95"),
        F.col("_a")[0].alias("amount_p50"),
        F.col("_a")[1].alias("amount_p95"),
    )


def busiest_pickup_seconds(silver: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` pickup seconds by trip count, earlier pickup first among ties, ranked from 1."""
    per_second = silver.groupBy(F.col(rules.PICKUP).alias("pickup")).agg(F.count(F.lit(1)).alias("trips"))
    ranked = top_k(per_second, [F.col("trips").desc(), F.col("pickup").asc()], k)
    return ranked.select("rank", "pickup", "trips")


def off_month_trips(silver: DataFrame) -> DataFrame:
    """Per file and pickup month: trips whose pickup month differs from the month the file is named for."""
    dated = silver.filter(F.col("file_version").rlike(r"^[0-9]{4}-[0-9]{2}")).select(
        "source_file",
        F.substring("file_version", 1, 7).alias("file_month"),
        year_month(F.col(rules.PICKUP)).alias("pickup_month"),
    )
    return (
        dated.filter(F.col("pickup_month") != F.col("file_month"))
        .groupBy("source_file", "file_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def cross_file_repeats(trips: DataFrame) -> DataFrame:
    """For each pair of files, the number of distinct trips delivered in both.

    ``trips`` may hold repeats, since a set of files ignores them. Trips are
    grouped on every column but the lineage; each trip keeps the
    sorted set of its files (at most the number of files). Trips with the same
    file set are counted together, and only then is each distinct file set
    expanded into its file pairs, so no pairs of rows are ever formed.
    """
    trip_cols = [c for c in trips.columns if c not in rules.LINEAGE_COLUMNS]
    per_trip = trips.groupBy(*trip_cols).agg(F.array_sort(F.collect_set("source_file")).alias("files"))
    per_set = per_trip.filter(F.size("files") > 1).groupBy("files").agg(F.count(F.lit(1)).alias("trips"))
    pairs = per_set.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("files"),
                    lambda a, i: F.transform(
                        F.slice(F.col("files"), i + 2, F.size("files")), lambda b: F.struct(a.alias("file_a"), b.alias("file_b"))
                    ),
                )
            )
        ).alias("pair"),
        "trips",
    )
    return pairs.groupBy(F.col("pair.file_a").alias("file_a"), F.col("pair.file_b").alias("file_b")).agg(
        F.sum("trips").cast("long").alias("shared_trips")
    )


def _coordinate_quality(c: str):
    v = F.col(c)
    plain = is_plain_number(v)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(plain & (v.try_cast("double") == 0), F.lit("zero"))
        .when(~plain, F.lit("unreadable"))
        .otherwise(F.lit("valid"))
    )


COORDINATE_QUALITIES = ("null", "zero", "unreadable", "valid")


def coordinate_quality(silver: DataFrame) -> DataFrame:
    """Per file, coordinate column and quality ('null', 'zero', 'unreadable', 'valid'): value counts."""
    classes = silver.select("source_file", *[_coordinate_quality(c).alias(c) for c in rules.COORDINATE_COLUMNS])
    per_file = classes.groupBy("source_file").agg(
        *[
            F.count_if(F.col(c) == F.lit(q)).alias(f"{c}{_SEP}{q}")
            for c in rules.COORDINATE_COLUMNS
            for q in COORDINATE_QUALITIES
        ]
    )
    return _split_counts(per_file, "quality")


def time_format_mix(bronze: DataFrame) -> DataFrame:
    """Per file, time column and text format ('null', accepted formats, 'unreadable'): value counts."""
    labels = ["null", *[label for label, _, _ in rules.TIME_FORMATS], "unreadable"]
    classes = bronze.select("source_file", *[time_format_class(F.col(c)).alias(c) for c in rules.TIMESTAMP_COLUMNS])
    per_file = classes.groupBy("source_file").agg(
        *[F.count_if(F.col(c) == F.lit(q)).alias(f"{c}{_SEP}{q}") for c in rules.TIMESTAMP_COLUMNS for q in labels]
    )
    return _split_counts(per_file, "text_format")


def _split_counts(per_file: DataFrame, label: str) -> DataFrame:
    value_cols = [c for c in per_file.columns if c != "source_file"]
    long_form = per_file.unpivot(["source_file"], value_cols, "_key", "value_count")
    parts = F.split(F.col("_key"), _SEP)
    return long_form.filter(F.col("value_count") > 0).select(
        "source_file", parts[0].alias("column_name"), parts[1].alias(label), "value_count"
    )


def numeric_parse_failures(bronze: DataFrame) -> DataFrame:
    """Per file and numeric column: rows, NULL values and non-NULL text that is not a plain number."""
    flags = bronze.select(
        "source_file",
        *[F.col(c).isNull().alias(f"{c}{_SEP}null") for c in rules.NUMERIC_COLUMNS],
        *[(F.col(c).isNotNull() & ~is_plain_number(F.col(c))).alias(f"{c}{_SEP}invalid") for c in rules.NUMERIC_COLUMNS],
    )
    per_file = flags.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[
            F.struct(
                F.count_if(F.col(f"`{c}{_SEP}null`")).alias("null_values"),
                F.count_if(F.col(f"`{c}{_SEP}invalid`")).alias("invalid_values"),
            ).alias(c)
            for c in rules.NUMERIC_COLUMNS
        ],
    )
    long_form = per_file.unpivot(["source_file", "row_count"], list(rules.NUMERIC_COLUMNS), "column_name", "_v")
    return long_form.select(
        "source_file", "column_name", "row_count", F.col("_v.null_values").alias("null_values"),
        F.col("_v.invalid_values").alias("invalid_values"),
    )


def file_landing_delay(manifest: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per landed file: days from the end of the month it is named for to its landing, and its rows.

    The month comes from the file version ('yyyy-MM...'); files without one
    (a hand-made backfill) get no delay. Rows are counted per file first, so
    the join with the manifest is one row per file on each side.
    """
    rows = bronze.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    version = file_version(F.col("source_file"))
    month_start = F.try_to_timestamp(F.concat(F.substring(version, 1, 7), F.lit("-01")), F.lit("yyyy-MM-dd"))
    month_end = F.add_months(F.to_date(month_start), 1).cast("timestamp")
    # Landing times are wall-clock values; cast, they read in the session's UTC.
    delay = (F.unix_seconds(F.col("landed_at").cast("timestamp")) - F.unix_seconds(month_end)) / F.lit(86400.0)
    files = manifest.select(
        "source_file",
        version.alias("file_version"),
        "landed_at",
        F.when(version.rlike(r"^[0-9]{4}-[0-9]{2}"), delay).alias("delay_days"),
    )
    return (
        files.join(rows, on="source_file", how="left")
        .select(
            "source_file", "file_version", "landed_at", "delay_days", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
        )
        .orderBy("landed_at", "source_file")
    )


def _degrees(name: str) -> Column:
    """A coordinate as a number; NULL when it is no plain one."""
    return F.when(is_plain_number(F.col(name)), F.col(name).try_cast("double")).alias(name)


def impossible_trips(silver: DataFrame) -> DataFrame:
    """Trips that took no time, or were metered shorter than the great circle between their positions.

    The distance is NULL, and proves nothing, when a coordinate is missing,
    zero or out of range.
    """
    square = lambda c: c * c

    def radians(position: Column, name: str, most: int) -> Column:
        return F.when((position[name] != 0) & (F.abs(position[name]) <= most), F.radians(position[name]))

    def half_chord(position: Column) -> Column:
        lat_a, lat_b = (radians(position, f"{end}_latitude", 90) for end in ("pickup", "dropoff"))
        lon_a, lon_b = (radians(position, f"{end}_longitude", 180) for end in ("pickup", "dropoff"))
        # Every term is the same when both positions change places.
        return square(F.sin((lat_a - lat_b) / 2)) + (F.cos(lat_a) * F.cos(lat_b)) * square(F.sin((lon_a - lon_b) / 2))

    def great_circle(part: Column) -> Column:
        # LEAST ignores NULLs, so the square root is capped by a condition.
        return 2 * EARTH_RADIUS_MILES * F.asin(F.when(part > 1, F.lit(1.0)).otherwise(F.sqrt(part)))

    # Each step works on an array of one value, which is computed once however often the next step uses it.
    positions = F.array(F.struct(*[_degrees(c) for c in rules.COORDINATE_COLUMNS]))
    miles = F.transform(F.transform(positions, half_chord), great_circle)
    judged = F.transform(
        miles,
        lambda m: F.struct(
            m.alias("straight_miles"),
            (F.col(rules.DROPOFF) <= F.col(rules.PICKUP)).alias("no_time"),
            F.coalesce(m > F.col("trip_distance"), F.lit(False)).alias("too_short"),
        ),
    )
    return silver.select(
        "source_file", "VendorID", *rules.TIMESTAMP_COLUMNS,
        "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "trip_distance",
        F.inline(F.filter(judged, lambda j: j["no_time"] | j["too_short"])),
    )


def amount_consistency(silver: DataFrame) -> DataFrame:
    """Per file: silver trips, trips whose total differs from its components by a cent or more, largest gap.

    Amounts are compared as exact decimals of cents, never as doubles.
    """
    components = reduce(lambda a, b: a + b, [to_cents(F.col(c)) for c in rules.FARE_COMPONENTS])
    gap = F.abs(to_cents(F.col("total_amount")) - components)
    per_row = silver.select("source_file", gap.alias("_gap"))
    return per_row.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("_gap") >= F.lit(0.01)).alias("inconsistent"),
        F.coalesce(F.max("_gap").cast("double"), F.lit(0.0)).alias("max_gap"),
    )

"""Silver layer: typed, filtered, deduplicated and enriched trips, and the rows it rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart import rules
from tripmart.functions.parsing import parse_number, parse_timestamp, repair_number, repair_timestamp
from tripmart.operators.clean import dedup_rows, filter_rules, first_failed_rule, type_columns
from tripmart.operators.enrich import classify, derive_duration, derive_hour

SILVER_EXTRA_COLUMNS = ("trip_duration_minutes", "pickup_hour", "trip_status")


def type_trips(bronze: DataFrame) -> DataFrame:
    """Bronze text to typed trips: plain numbers to double (else 0.0), times by the accepted formats."""
    return type_columns(bronze, rules.NUMERIC_COLUMNS, rules.TIMESTAMP_COLUMNS)


def enrich_trips(df: DataFrame) -> DataFrame:
    """Adds duration in minutes, pickup hour and the trip status class."""
    df = derive_duration(df, rules.PICKUP, rules.DROPOFF)
    df = derive_hour(df, rules.PICKUP)
    return classify(df, rules.STATUS_RULES, rules.STATUS_DEFAULT)


def clean_typed(typed: DataFrame) -> DataFrame:
    """Quality filters, then one copy of rows equal in every column (lineage included), then enrichment.

    Equality includes ``source_file``, so copies never span files; the same
    trip delivered in two files stays twice.
    """
    kept = filter_rules(typed, rules.TIME_RULES, rules.RANGE_RULES)
    return enrich_trips(dedup_rows(kept))


def build_silver(bronze: DataFrame) -> DataFrame:
    """Bronze to silver: type, filter, deduplicate, enrich."""
    return clean_typed(type_trips(bronze))


def passing_trips(bronze: DataFrame) -> DataFrame:
    """Typed trips that pass the quality filters, repeats kept."""
    return filter_rules(type_trips(bronze), rules.TIME_RULES, rules.RANGE_RULES)


def latest_trip_versions(silver: DataFrame, manifest: DataFrame) -> DataFrame:
    """Silver trips, each only from the file that delivered it last.

    Vendor, both times and all coordinates identify a trip; NULL equals NULL.
    Of files landed at the same time, the one whose path sorts last counts. All
    of a trip's rows in that file stay. A trip's rows meet in one window, so
    silver is computed once.
    """
    landed = silver.join(manifest.select("source_file", "landed_at"), "source_file", "left")
    trip = Window.partitionBy("VendorID", *rules.TIMESTAMP_COLUMNS, *rules.COORDINATE_COLUMNS)
    last = landed.withColumn("_last", F.max(F.struct("landed_at", "source_file")).over(trip))
    return last.where(F.col("source_file").eqNullSafe(F.col("_last.source_file"))).select(*silver.columns)


def _typed_value(name: str) -> Column:
    if name in rules.NUMERIC_COLUMNS:
        return parse_number(F.col(name))
    if name in rules.TIMESTAMP_COLUMNS:
        return parse_timestamp(F.col(name))
    return F.col(name)


def reject_reason() -> Column:
    """First silver rule a bronze row breaks once typed, or NULL when it passes."""
    return first_failed_rule(rules.TIME_RULES, rules.RANGE_RULES, resolve=_typed_value)


def rejected_trips(bronze: DataFrame) -> DataFrame:
    """Bronze rows (original text, repeats kept) that fail a silver rule, with ``reject_reason``.

    The rules run on typed values computed inline, so the rows keep their text
    for review. Rows removed only as duplicates are not here.
    """
    return bronze.withColumn("reject_reason", reject_reason()).filter(F.col("reject_reason").isNotNull())


def repaired_trips(bronze: DataFrame) -> DataFrame:
    """Rejected trips that pass all silver rules once numbers and times in other readable styles are read.

    Returned as silver rows, one of equal ones, and none that silver has
    already: a trip may come in two styles within a file.
    """
    rejected = bronze.where(reject_reason().isNotNull())
    read = {c: repair_number(F.col(c)) for c in rules.NUMERIC_COLUMNS} | {c: repair_timestamp(F.col(c)) for c in rules.TIMESTAMP_COLUMNS}
    repaired = filter_rules(rejected.withColumns(read), rules.TIME_RULES, rules.RANGE_RULES)
    return enrich_trips(repaired.subtract(passing_trips(bronze)))


def file_reconciliation(bronze: DataFrame) -> DataFrame:
    """Per source file: bronze rows, rejections by rule, duplicates removed and silver rows.

    Rows are grouped on every column, counting copies, in one pass over the
    input. Of rejected rows only file and reason are kept, so they collapse
    before the shuffle; the other groups are the silver rows, and their extra
    copies the duplicates.
    """
    typed = type_trips(bronze).withColumn("_reason", first_failed_rule(rules.TIME_RULES, rules.RANGE_RULES))
    passed = F.col("_reason").isNull()
    values = [F.when(passed, F.col(c)).alias(c) for c in typed.columns if c not in ("source_file", "_reason")]
    groups = typed.select("source_file", "_reason", *values)
    groups = groups.groupBy(*groups.columns).agg(F.count(F.lit(1)).alias("_copies")).select("source_file", "_reason", "_copies")
    total = lambda which, number: F.sum(F.when(which, number).otherwise(F.lit(0))).cast("long")
    copies = F.col("_copies")
    return groups.groupBy("source_file").agg(
        F.sum(copies).cast("long").alias("bronze_rows"),
        *[total(F.col("_reason").eqNullSafe(F.lit(r)), copies).alias(f"rejected_{r}") for r in rules.REJECT_REASONS],
        total(passed, copies - 1).alias("duplicates_removed"),
        total(passed, F.lit(1)).alias("silver_rows"),
    )

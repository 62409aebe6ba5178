"""Bronze layer: every landed row as text with its lineage, plus checks on files and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tripmart import rules
from tripmart.functions.parsing import file_version


class LandedFileError(ValueError):
    """A landed file cannot be loaded: its header lacks a trip column or repeats a name."""


def validate_landed_files(manifest: DataFrame, expected=rules.TRIP_COLUMNS) -> DataFrame:
    """One row per landed file comparing its header with the expected trip columns.

    Names compare ignoring case and surrounding spaces. ``missing_columns`` lists
    expected names absent from the header (expected order), ``extra_columns``
    header names matching none (header order); ``same_order`` tells whether the
    expected names present keep their order, ``case_differs`` whether a name
    matches only once case is ignored, and ``loadable`` whether nothing is
    missing and no name repeats. Pure array expressions, one pass, no shuffle.
    """
    exp = F.array(*[F.lit(c) for c in expected])
    exp_lower = F.array(*[F.lit(c.lower()) for c in expected])
    header = F.col("header")
    norm = F.transform(header, lambda h: F.lower(F.trim(h)))
    missing = F.filter(exp, lambda e: ~F.array_contains(norm, F.lower(e)))
    extra = F.filter(header, lambda h: ~F.array_contains(exp_lower, F.lower(F.trim(h))))
    positions = F.filter(
        F.transform(header, lambda h: F.array_position(exp_lower, F.lower(F.trim(h)))), lambda p: p > F.lit(0)
    )
    return manifest.select(
        F.col("source_file"),
        file_version(F.col("source_file")).alias("file_version"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (positions == F.array_sort(positions)).alias("same_order"),
        F.exists(
            header, lambda h: F.array_contains(exp_lower, F.lower(F.trim(h))) & ~F.array_contains(exp, F.trim(h))
        ).alias("case_differs"),
        ((F.size(missing) == 0) & (F.size(F.array_distinct(norm)) == F.size(header))).alias("loadable"),
    )


def check_landed_files(manifest: DataFrame, expected=rules.TRIP_COLUMNS) -> None:
    """Raises ``LandedFileError`` naming every file that cannot be loaded.

    Reads only the manifest (one row per file), never the trip rows.
    """
    bad = (
        validate_landed_files(manifest, expected)
        .filter(~F.col("loadable"))
        .select("source_file", "missing_columns")
        .collect()
    )
    if bad:
        detail = "; ".join(f"{r['source_file']} (missing {list(r['missing_columns'])})" for r in bad)
        raise LandedFileError(f"landed files cannot be loaded: {detail}")


def build_bronze(raw: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """All raw rows, unfiltered and untyped, with ``source_file`` and ``file_version``.

    ``raw`` holds the trip columns by name and each row's ``source_file``.
    With a manifest, its headers are checked first and a bad file stops the load.
    """
    if manifest is not None:
        check_landed_files(manifest)
    return raw.select(
        *[F.col(c) for c in rules.TRIP_COLUMNS],
        F.col("source_file"),
        file_version(F.col("source_file")).alias("file_version"),
    )


def bronze_run_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Row counts per source file in the former and the current bronze, and their change.

    Both sides are counted per file before the full outer join, so the join
    sees one row per file.
    """
    prev = previous.groupBy("source_file").agg(F.count(F.lit(1)).alias("previous_rows"))
    cur = current.groupBy("source_file").agg(F.count(F.lit(1)).alias("current_rows"))
    joined = prev.join(cur, on="source_file", how="full_outer")
    p = F.coalesce(F.col("previous_rows"), F.lit(0)).cast("long")
    c = F.coalesce(F.col("current_rows"), F.lit(0)).cast("long")
    return joined.select("source_file", p.alias("previous_rows"), c.alias("current_rows"), (c - p).alias("row_change"))


SCHEMA_DIFF = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("in_previous", BooleanType(), False),
        StructField("in_current", BooleanType(), False),
        StructField("previous_type", StringType(), True),
        StructField("current_type", StringType(), True),
    ]
)


def bronze_schema_diff(spark: SparkSession, previous: StructType, current: StructType) -> DataFrame:
    """One row per column name (ignoring case) of either schema, with where it occurs and its types.

    Works on schemas only: no table data is read.
    """
    prev = {f.name.lower(): f for f in previous.fields}
    cur = {f.name.lower(): f for f in current.fields}
    rows = []
    for key in list(cur) + [k for k in prev if k not in cur]:
        p, c = prev.get(key), cur.get(key)
        rows.append(
            (
                (c or p).name,
                p is not None,
                c is not None,
                p.dataType.simpleString() if p else None,
                c.dataType.simpleString() if c else None,
            )
        )
    return spark.createDataFrame(rows, SCHEMA_DIFF)

"""Landing-area sources: the manifest of landed trip files and their rows.

Two readers produce the same raw shape (the 19 trip columns as text plus
``source_file``):

* ``scan_landed_csv`` reads the CSV files themselves, one multi-path scan per
  header layout, aligning columns by header name;
* ``read_landing_tables`` reads a folder where the CSV reader's output was
  already stored as Parquet tables (``raw_trips``, ``landed_files`` and the
  former bronze table ``previous_bronze``).
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart import rules


@dataclass(frozen=True)
class Landing:
    """Raw trip rows, the manifest of landed files, and the former bronze table if any."""

    raw: DataFrame
    manifest: DataFrame
    previous_bronze: DataFrame | None = None


def read_landing_tables(spark: SparkSession, folder: str) -> Landing:
    """Reads ``raw_trips``, ``landed_files`` and, when present, ``previous_bronze`` from a folder."""
    raw = spark.read.parquet(f"{folder}/raw_trips.parquet")
    manifest = spark.read.parquet(f"{folder}/landed_files.parquet")
    try:
        previous = spark.read.parquet(f"{folder}/previous_bronze.parquet")
    except AnalysisException as err:
        # A first run has no former bronze table.
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        previous = None
    return Landing(raw, manifest, previous)


def manifest_from_paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    """A manifest (``source_file``, ``header``) for CSV files known only by path.

    Each file's header comes from its first line alone (no type inference),
    one small read per file; the number of landed files, not their size,
    sets the cost.
    """
    rows = [(path, spark.read.csv(path, header=True).columns) for path in paths]
    return spark.createDataFrame(rows, "source_file string, header array<string>")


def landing_from_csv(spark: SparkSession, manifest: DataFrame, previous_bronze: DataFrame | None = None) -> Landing:
    """A landing read straight from the CSV files the manifest lists."""
    return Landing(scan_landed_csv(spark, manifest), manifest, previous_bronze)


def _normalise(name: str) -> str:
    return name.strip().lower()


def align_header(header: list[str], expected=rules.TRIP_COLUMNS) -> list[tuple[str, str]]:
    """(header name, canonical name) for each expected column, matched ignoring case and spaces.

    Raises ``ValueError`` when a column is missing or a name occurs twice, so a
    bad file stops the load instead of loading NULLs or swapped columns.
    """
    seen: dict[str, str] = {}
    for h in header:
        key = _normalise(h)
        if key in seen:
            raise ValueError(f"header names {h!r} twice")
        seen[key] = h
    missing = [c for c in expected if _normalise(c) not in seen]
    if missing:
        raise ValueError(f"header lacks trip columns {missing}")
    return [(seen[_normalise(c)], c) for c in expected]


# A file's scheme, which is followed by one, two or three slashes.
SCHEME = "^([A-Za-z0-9+.-]+):/+"


def _uri(spark: SparkSession, path: str) -> str:
    """A path the way Spark reports the file that a row came from, with one slash after the scheme."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = file.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(file).toUri().toString()
    return re.sub(SCHEME, r"\1:/", uri)


def scan_landed_csv(spark: SparkSession, manifest: DataFrame, expected=rules.TRIP_COLUMNS) -> DataFrame:
    """Reads every landed CSV with its header, all columns as text, in canonical column order.

    Files are grouped by header layout and each group is read by one
    multi-path scan with ``enforceSchema=False``, so a file whose header does
    not match its group's fails instead of being misread by position. The
    manifest holds one row per file; only its paths and headers reach the
    driver, which has to list the files to plan the scan anyway. ``source_file``
    is each file's path as the manifest gives it.
    """
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for row in manifest.select("source_file", "header").toLocalIterator():
        groups[tuple(row["header"])].append(row["source_file"])
    # One row for each landed file, as in the manifest.
    given = spark.createDataFrame([(_uri(spark, path), path) for paths in groups.values() for path in paths], "_uri string, source_file string")
    frames = []
    for header, paths in groups.items():
        pairs = align_header(list(header), expected)
        schema = StructType([StructField(h, StringType(), True) for h in header])
        df = spark.read.csv(paths, header=True, schema=schema, enforceSchema=False)
        frames.append(
            df.select(
                *[F.col(f"`{h}`").alias(c) for h, c in pairs],
                F.col("_metadata.file_path").alias("_file"),
            )
            .join(F.broadcast(given), F.regexp_replace("_file", SCHEME, "$1:/") == F.col("_uri"), "left")
            .withColumn("source_file", F.coalesce("source_file", "_file"))
            .drop("_uri", "_file")
        )
    if not frames:
        empty = StructType([StructField(c, StringType(), True) for c in (*expected, "source_file")])
        return spark.createDataFrame([], empty)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out

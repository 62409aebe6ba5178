"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path below the session's checkpoint folder, deleted when the session's JVM ends."""
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    _file_system(spark, path).deleteOnExit(spark._jvm.org.apache.hadoop.fs.Path(path))
    return path


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Writes the rows to shared storage and reads them back.

    This cuts the lineage: a lost executor costs a second read of the stored
    rows, not a second computation, and several readers share one computation.
    The shuffle files behind the rows are then of no use. Spark deletes them
    once the JVM has collected their handles, so a collection is asked for.
    """
    spark = rows.sparkSession
    path = shared_folder(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    spark._jvm.System.gc()
    stored = spark.read.schema(rows.schema).parquet(path)
    stored.staged_in = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``stage`` returned and that nothing will read again."""
    for table in tables:
        spark = table.sparkSession
        _file_system(spark, table.staged_in).delete(spark._jvm.org.apache.hadoop.fs.Path(table.staged_in), True)


def _file_system(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs
    return hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())

"""Table storage for the layers: files in shared storage, registered in the session catalog.

A write never touches what readers may be reading. Each write makes a new part,
a folder of its own at ``<root>/<database>/<table>/part_id=...``. A log says
which parts make up each table, and one new entry in it publishes any number of
tables together. Until that entry is there, readers see the former tables whole,
also when a write fails or another job writes the same tables.

In the catalog every table is a view that looks its parts up in the log, so SQL
readers switch with the same entry. Parts of former versions stay: a reader may
still need them, and they can be published again. Delete them by the age of the
storage, not through this module.

The root comes from the argument, else the session setting
``tripmart.lake.root``, else ``spark.sql.warehouse.dir``; on a cluster it must
be shared storage.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAKE_ROOT_SETTING = "tripmart.lake.root"
PART = "part_id"
LOG = "published"
# Entries made at the same time are told apart by a random number, so that all tables follow the same one.
LOG_SCHEMA = "place STRUCT<sequence: BIGINT, entry: STRING>, tables MAP<STRING, STRUCT<parts: ARRAY<STRING>, columns: STRING>>"


class SchemaConflict(ValueError):
    """A column present in both the former and the new table with different types."""


@dataclass(frozen=True)
class Version:
    """What a table consists of: the folders of its parts and its columns."""

    parts: tuple[str, ...]
    schema: StructType
    partition_by: tuple[str, ...] = ()


class Lake:
    """Named tables and views of one database under a root folder.

    ``format`` is any file format that Spark writes, and ``options`` go to its
    writer, such as ``{"compression": "zstd"}``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str = "trips", format: str = "parquet", options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.format = format
        self.options = dict(options or {})
        base = root or spark.conf.get(LAKE_ROOT_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
        self.root = base.rstrip("/")
        self.database = database
        # What this object registered in the catalog, so that appended parts need no new definition.
        self.defined: dict[str, Version] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def path(self, table: str) -> str:
        return f"{self.root}/{self.database}/{table}"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _log(self) -> DataFrame | None:
        if not self._exists(self.path(LOG)):
            return None
        return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path(LOG))

    def _exists(self, folder: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def versions(self) -> dict[str, Version]:
        """The published version of every table. One read of the log, so the versions belong together."""
        log = self._log()
        if log is None:
            return {}
        latest = log.select("place", F.explode("tables").alias("table", "version")).groupBy("table").agg(F.max_by("version", "place").alias("version"))
        return {row["table"]: Version(tuple(row.version.parts), StructType.fromJson(json.loads(row.version.columns))) for row in latest.collect()}

    def former_versions(self, tables) -> dict[str, Version]:
        """The versions of the tables that were published together before the current ones."""
        log = self._log()
        entries = log.orderBy("place").collect() if log is not None else []
        together = [{t: entry.tables[t] for t in tables} for entry in entries if all(t in entry.tables for t in tables)]
        former = together[: together.index(together[-1])] if together else []
        if not former:
            raise LookupError(f"{list(tables)} were not published together before")
        return {table: Version(tuple(stored.parts), StructType.fromJson(json.loads(stored.columns))) for table, stored in former[-1].items()}

    def schema(self, table: str) -> StructType | None:
        """Stored schema of a table, or None when it was never written."""
        version = self.versions().get(table)
        return version and version.schema

    def exists(self, table: str) -> bool:
        return table in self.versions()

    def load(self, table: str, version: Version) -> DataFrame:
        """The rows of one version of a table, whatever is published meanwhile."""
        paths = [f"{self.path(table)}/{PART}={part}" for part in version.parts]
        return self.spark.read.format(self.format).schema(version.schema).load(paths)

    def read(self, table: str) -> DataFrame:
        return self.read_together([table])[table]

    def read_together(self, tables) -> dict[str, DataFrame]:
        """Tables as one entry of the log left them: never from different refreshes."""
        versions = self.versions()
        missing = [table for table in tables if table not in versions]
        if missing:
            raise LookupError(f"{missing} not found in {self.root}/{self.database}")
        return {table: self.load(table, versions[table]) for table in tables}

    def release(self) -> Release:
        """A set of tables that are written now and published together."""
        return Release(self)

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replaces the table with ``df`` and returns the stored table.

        ``partition_by`` lays the table out in folders by those columns, so
        readers filtering on them skip whole folders.
        """
        with self.release() as release:
            stored = release.overwrite(df, table, partition_by)
            release.publish()
        return stored

    def overwrite_merging_schema(self, df: DataFrame, table: str) -> DataFrame:
        """Replaces the rows but keeps, as typed NULLs, columns only the former table had."""
        former = self.schema(table)
        merged = merge_former_columns(df, former) if former is not None else df
        return self.overwrite(merged, table)

    def append(self, df: DataFrame, table: str) -> None:
        """Adds rows as a new part. Only one job at a time may append to a table."""
        with self.release() as release:
            release.append(df, table)
            release.publish()

    def publish(self, versions: Mapping[str, Version]) -> None:
        """Makes the given version of every table current, with one entry in the log."""
        for table, version in versions.items():
            self._define(table, version)
        entries = {table: (list(version.parts), version.schema.json()) for table, version in versions.items()}
        log, name = self._log(), uuid.uuid4().hex
        former = log.agg(F.max("place.sequence")).first()[0] if log is not None else None
        # A single file in a folder of its own: it is there or it isn't, and other writers don't meet it.
        entry = self.spark.createDataFrame([(((former or 0) + 1, name), entries)], LOG_SCHEMA).coalesce(1)
        entry.write.parquet(f"{self.path(LOG)}/{name}")
        self._refresh(versions)

    def _define(self, table: str, version: Version) -> None:
        """Registers the parts of a table, and the view that shows those which the log names."""
        parts, folders = self.name(f"{table}_parts"), (PART, *version.partition_by)
        defined, self.defined[table] = self.defined.get(table), version
        if defined and not version.partition_by and defined.schema == version.schema and self._registered(parts, self.path(table)):
            self._add_parts(parts, [part for part in version.parts if part not in defined.parts])
            return
        columns = {f.name: f.dataType.simpleString() for f in version.schema.fields}
        known = {}
        if self._registered(parts, self.path(table)):
            known = {f.name: f.dataType.simpleString() for f in self.spark.table(parts).schema.fields}
            laid_out = tuple(c.name for c in self.spark.catalog.listColumns(parts) if c.isPartition)
            if laid_out != folders or any(known.get(name, kind) != kind for name, kind in columns.items()):
                self.spark.sql(f"DROP TABLE {parts}")
                known = {}
        declared = lambda names: ", ".join(f"`{name}` {columns[name]}" for name in names)
        if not known:
            self.spark.sql(
                f"CREATE TABLE {parts} ({declared(columns)}, `{PART}` STRING) USING {self.format} "
                f"PARTITIONED BY ({', '.join(f'`{name}`' for name in folders)}) LOCATION '{self.path(table)}'"
            )
        elif added := [name for name in columns if name not in known]:
            self.spark.sql(f"ALTER TABLE {parts} ADD COLUMNS ({declared(added)})")
        if version.partition_by or not known:
            self.spark.sql(f"ALTER TABLE {parts} RECOVER PARTITIONS")
        else:
            self._add_parts(parts, version.parts)
        if not self._registered(self.name(LOG), self.path(LOG)):
            self.spark.sql(f"CREATE TABLE {self.name(LOG)} ({LOG_SCHEMA}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{self.path(LOG)}'")
        current = f"SELECT max_by(tables['{table}'].parts, place) FROM {self.name(LOG)} WHERE map_contains_key(tables, '{table}')"
        shown = ", ".join(f"`{name}`" for name in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS SELECT {shown} FROM {parts} WHERE array_contains(({current}), `{PART}`)")

    def _add_parts(self, name: str, parts) -> None:
        if parts:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(f'PARTITION (`{PART}` = {part!r})' for part in parts)}")

    def _registered(self, name: str, path: str) -> bool:
        """Whether the catalog has the table at this place; one that lies elsewhere, under a former root, is forgotten."""
        if not self.spark.catalog.tableExists(name):
            return False
        location = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        bare = lambda place: re.sub("^[a-z0-9]+:/+", "/", place)
        if location is not None and bare(location["data_type"]) == bare(path):
            return True
        self.spark.sql(f"DROP TABLE {name}")
        return False

    def _refresh(self, tables) -> None:
        """Lets this session see new files; other sessions list them when they next refresh."""
        for table in (LOG, *[f"{table}_parts" for table in tables]):
            self.spark.catalog.refreshTable(self.name(table))

    def publish_view(self, view: str, sql: str) -> DataFrame:
        """Stores ``sql`` as a view computed when read; ``{db}`` in the text names this database."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {sql.format(db=f'`{self.database}`')}")
        return self.spark.table(self.name(view))


class Release:
    """Tables written aside. Readers see all of them once ``publish`` is called, and none before.

    Reads of a table give its new version once it is written, else the published
    one. Leaving the ``with`` block without publishing deletes what was written in it.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.former = lake.versions()
        self.written: dict[str, Version] = {}
        self.folders: list[str] = []

    def __enter__(self) -> Release:
        return self

    def __exit__(self, *error) -> None:
        hadoop = self.lake.spark._jvm.org.apache.hadoop.fs
        for folder in self.folders:
            path = hadoop.Path(folder)
            path.getFileSystem(self.lake.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _write(self, df: DataFrame, table: str, partition_by: list[str] | None) -> str:
        part = uuid.uuid4().hex
        folder = f"{self.lake.path(table)}/{PART}={part}"
        self.folders.append(folder)
        writer = df.write.format(self.lake.format).options(**self.lake.options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)
        return part

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Writes a new version of the table and returns it."""
        self.written[table] = Version((self._write(df, table, partition_by),), _nullable(df.schema), tuple(partition_by or ()))
        return self.read(table)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Writes rows that are added to the table, and returns these rows."""
        version = self.written.get(table) or self.former.get(table) or Version((), _nullable(df.schema))
        part = self._write(df, table, None)
        self.written[table] = Version((*version.parts, part), version.schema)
        return self.lake.load(table, Version((part,), version.schema))

    def schema(self, table: str) -> StructType | None:
        version = self.written.get(table) or self.former.get(table)
        return version and version.schema

    def exists(self, table: str) -> bool:
        return table in self.written or table in self.former

    def read(self, table: str) -> DataFrame:
        return self.lake.load(table, self.written.get(table) or self.former[table])

    def publish(self) -> None:
        """Shows all written tables to readers at once."""
        self.lake.publish(self.written)
        self.folders = []


def _nullable(schema: StructType) -> StructType:
    """The schema as files give it back: any column may be NULL."""
    return StructType.fromJson(json.loads(re.sub(r'"(nullable|containsNull|valueContainsNull)": ?false', r'"\1":true', schema.json())))


def merge_former_columns(df: DataFrame, former: StructType) -> DataFrame:
    """Appends each former-only column (names compared ignoring case) as a NULL of its former type.

    A column in both with a different type raises ``SchemaConflict``.
    """
    current = {f.name.lower(): f for f in df.schema.fields}
    extra = []
    for field in former.fields:
        mine = current.get(field.name.lower())
        if mine is None:
            extra.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif mine.dataType != field.dataType:
            raise SchemaConflict(
                f"column {field.name!r} was {field.dataType.simpleString()}, now {mine.dataType.simpleString()}"
            )
    return df.select("*", *extra)

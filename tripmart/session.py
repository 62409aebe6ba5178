"""Session settings the trip jobs rely on, and a local session for tests and the command line."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Trip times are wall-clock text without a zone; they are read, and their
# calendar parts and durations computed, in UTC so that no daylight-saving
# shift changes a duration or an hour.
TRIP_TIME_ZONE = "UTC"


def use_trip_time_zone(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", TRIP_TIME_ZONE)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when none is set, one under the table root is set.

    The table root (``tripmart.lake.root``, else the warehouse directory) is
    shared storage on a cluster, so checkpoints written there survive the loss
    of any executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        root = spark.conf.get("tripmart.lake.root", None) or spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{root.rstrip('/')}/_checkpoints")
        current = sc.getCheckpointDir()
    return current


def local_session(
    app: str = "tripmart",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    warehouse: str | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC times.

    ``warehouse`` is where tables are stored; ``checkpoint_dir`` is set only
    when the session has none yet.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", TRIP_TIME_ZONE)
    )
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark

"""Catalog tables for passages and the camera registry.

Tables are Parquet data-source tables in the session catalog (Hive or not).
Passages are partitioned by ``date`` so a one-day query reads one folder, and a
merge compares only the days it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.schema import PASSAGE_COLUMNS
from gantry.sources.lines import read_camera_text, read_passage_text

PASSAGES_DDL = (
    "date DATE, monitor_id STRING, camera_id STRING, car STRING, "
    "action_time TIMESTAMP, speed INT, road_id STRING, area_id STRING"
)
CAMERAS_DDL = "monitor_id STRING, camera_id STRING"


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and both tables when absent; a second run changes nothing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.passages ({PASSAGES_DDL}) USING parquet PARTITIONED BY (date)"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.cameras ({CAMERAS_DDL}) USING parquet")


def by_day(passages: DataFrame) -> DataFrame:
    """Rows of a day next to each other before a write by ``date``, large days split,
    so that the number of files follows the size of the data."""
    return passages.hint("rebalance", "date")


def append_passages(spark: SparkSession, database: str, passages: DataFrame) -> None:
    """Append typed passages in one job; the commit protocol publishes all files
    of the job or none, so a failed run leaves the table unchanged."""
    table = spark.table(f"{database}.passages")
    by_day(passages.select(*table.columns)).write.insertInto(f"{database}.passages")


def append_cameras(spark: SparkSession, database: str, cameras: DataFrame) -> None:
    """Append registry rows as delivered (repeats kept)."""
    cameras.select("monitor_id", "camera_id").write.insertInto(f"{database}.cameras")


def read_table_passages(spark: SparkSession, database: str) -> DataFrame:
    return spark.table(f"{database}.passages").select(*PASSAGE_COLUMNS)


def within_days(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """The existing rows between the first and last day of the incoming ones; no other partitions are read."""
    first = incoming.agg(F.min("date")).scalar()
    last = incoming.agg(F.max("date")).scalar()
    return existing.where((F.col("date") >= first) & (F.col("date") <= last))


def new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct incoming passages not equal to any existing row (nulls equal).

    Only partitions between the first and last day of the input are read. The
    anti join compares all eight columns null-safely.
    """
    touched = within_days(existing, incoming)
    incoming = incoming.select(*PASSAGE_COLUMNS).distinct()
    cond = [incoming[c].eqNullSafe(touched[c]) for c in PASSAGE_COLUMNS]
    return incoming.join(touched, cond, "left_anti")


def load_tables(
    spark: SparkSession,
    database: str,
    passages_path: str,
    cameras_path: str,
    mode: str = "append",
    on_error: str = "fail",
) -> None:
    """Load passage and registry text files into ``database`` (created if absent).

    ``mode="append"`` adds rows; ``"overwrite"`` replaces the table contents
    (passages: only the days present in the files). Lines are parsed with the
    fixed schemas under ``on_error``, ``"fail"`` or ``"drop"`` (see ``gantry.sources.lines``).
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', got {on_error!r}")
    create_tables(spark, database)
    passages = read_passage_text(spark, passages_path, on_error=on_error)
    cameras = read_camera_text(spark, cameras_path, on_error=on_error)
    overwrite = mode == "overwrite"
    table = spark.table(f"{database}.passages")
    writer = by_day(passages.select(*table.columns)).write.option("partitionOverwriteMode", "dynamic")
    writer.insertInto(f"{database}.passages", overwrite=overwrite)
    cameras.select("monitor_id", "camera_id").write.insertInto(f"{database}.cameras", overwrite=overwrite)

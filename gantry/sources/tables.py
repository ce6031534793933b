"""Readers for the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(``passages``, ``cameras``, ``passage_lines``, ``passage_feed``). Readers apply
the fixed schema by name, so a dataset with extra columns still reads, and
filters and column choices made later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gantry.schema import CAMERA_SCHEMA, CHECKPOINT_SCHEMA, FEED_SCHEMA, LINE_SCHEMA, PASSAGE_SCHEMA


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_passages(spark: SparkSession, root: str) -> DataFrame:
    """The loaded passage table: ``date, monitor_id, camera_id, car, action_time, speed, road_id, area_id``."""
    return _read(spark, root, "passages", PASSAGE_SCHEMA)


def read_cameras(spark: SparkSession, root: str) -> DataFrame:
    """The camera registry: ``monitor_id, camera_id`` as delivered."""
    return _read(spark, root, "cameras", CAMERA_SCHEMA)


def read_passage_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw batch text landed as ``file_name, line_no, line``."""
    return _read(spark, root, "passage_lines", LINE_SCHEMA)


def read_passage_feed(spark: SparkSession, root: str) -> DataFrame:
    """Live-topic records as a broker delivers them (``key, value, topic, partition, offset, timestamp``)."""
    return _read(spark, root, "passage_feed", FEED_SCHEMA)


def read_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Where checkpoints stand: ``monitor_id, easting, northing`` in metres."""
    return _read(spark, root, "checkpoints", CHECKPOINT_SCHEMA)

"""Logs for investigation: who passed a checkpoint, where one plate went, and a
summary row per vehicle.

Numbered logs use bucketed positions (``gantry.operators.ordering``): a busy
checkpoint-day or the unreadable plate is numbered by many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.functions.parse import date_literal
from gantry.operators.ordering import dense_positions, time_bucket

BUCKET_SECONDS = 60


def checkpoint_log(p: DataFrame, date, monitor_id: str = "0001", end_date=None) -> DataFrame:
    """Vehicles seen at one checkpoint, earliest first.

    One day: ``position, action_time, car``. With ``end_date``, every day of the
    inclusive range ``date..end_date``: ``date, position, action_time, car`` with
    positions restarting each day. Rows need a known ``action_time``; repeats
    are kept; ties order by plate (code point order).
    """
    if end_date is None:
        rows = p.where((F.col("date") == date_literal(date)) & (F.col("monitor_id") == monitor_id))
    else:
        rows = p.where(
            F.col("date").between(date_literal(date), date_literal(end_date)) & (F.col("monitor_id") == monitor_id)
        )
    rows = rows.where(F.col("action_time").isNotNull()).select("date", "action_time", "car")
    numbered = dense_positions(
        rows,
        order=[F.col("action_time").asc(), F.col("car").asc()],
        buckets=[(time_bucket(F.col("action_time"), BUCKET_SECONDS), True)],
        partition_by=["date"],
    )
    if end_date is None:
        return numbered.select("position", "action_time", "car")
    return numbered.select("date", "position", "action_time", "car")


def most_seen_plate(p: DataFrame) -> DataFrame:
    """One row ``car``: the plate with the most rows, ties to the least by code point."""
    counts = p.groupBy("car").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("car").asc()).limit(1).select("car")


def vehicle_log(p: DataFrame, plate: str | None = None) -> DataFrame:
    """``position, action_time, monitor_id, camera_id, speed, road_id, area_id``:
    every timed passage of one plate in order (time, then checkpoint, camera,
    speed, road and area, nulls first). Without ``plate``, the most seen plate."""
    if plate is None:
        rows = p.join(F.broadcast(most_seen_plate(p)), "car", "left_semi")
    else:
        rows = p.where(F.col("car") == plate)
    cols = ["action_time", "monitor_id", "camera_id", "speed", "road_id", "area_id"]
    rows = rows.where(F.col("action_time").isNotNull()).select(*cols)
    numbered = dense_positions(
        rows,
        order=[F.col(c).asc_nulls_first() for c in cols],
        buckets=[(time_bucket(F.col("action_time"), BUCKET_SECONDS), True)],
    )
    return numbered.select("position", *cols)


def vehicle_profiles(p: DataFrame) -> DataFrame:
    """``car, passages, first_seen, last_seen, checkpoints, areas, max_speed``: one
    summary row per plate. Checkpoints are counted by a pre-deduplicating two-phase
    aggregate; areas are few, so their set is small."""
    return p.groupBy("car").agg(
        F.count(F.lit(1)).alias("passages"),
        F.min("action_time").alias("first_seen"),
        F.max("action_time").alias("last_seen"),
        F.count_distinct("monitor_id").alias("checkpoints"),
        F.size(F.collect_set("area_id")).cast("long").alias("areas"),
        F.max("speed").alias("max_speed"),
    )

"""Plate-cloning signals: one plate seen in several areas within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.functions.parse import utc_literal
from gantry.operators.ordering import adjacent_pairs, time_bucket


def multi_area_vehicles(p: DataFrame, start, end, min_areas: int = 2) -> DataFrame:
    """``car, areas, area_count``: plates seen in at least ``min_areas`` distinct
    areas with ``start <= action_time <= end`` (both bounds included).

    ``collect_set`` is merged partially in every task, so each plate carries at
    most one entry per area across the shuffle.
    """
    rows = p.where(
        F.col("action_time").between(utc_literal(start), utc_literal(end)) & F.col("area_id").isNotNull()
    )
    sets = rows.groupBy("car").agg(F.sort_array(F.collect_set("area_id")).alias("areas"))
    sets = sets.withColumn("area_count", F.size("areas").cast("int"))
    return sets.where(F.col("area_count") >= min_areas)


def area_jump_alerts(p: DataFrame, gap_seconds: int = 600, bucket_seconds: int = 60) -> DataFrame:
    """``car, from_time, from_area, to_time, to_area``: consecutive sightings of a
    plate (ordered by time, then area) in different areas at most ``gap_seconds``
    apart, over the whole input."""
    rows = p.where(F.col("action_time").isNotNull() & F.col("area_id").isNotNull())
    pairs = adjacent_pairs(rows, ["car"], ["action_time", "area_id"], time_bucket(F.col("action_time"), bucket_seconds))
    gap = F.unix_seconds("to_action_time") - F.unix_seconds("from_action_time")
    jumps = pairs.where((F.col("from_area_id") != F.col("to_area_id")) & (gap <= gap_seconds))
    return jumps.select(
        "car",
        F.col("from_action_time").alias("from_time"),
        F.col("from_area_id").alias("from_area"),
        F.col("to_action_time").alias("to_time"),
        F.col("to_area_id").alias("to_area"),
    )

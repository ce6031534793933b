"""Flow: passages counted per checkpoint, camera, road, hour or day.

Flow counts passages (rows), not distinct vehicles; repeated rows count each
time. Ids are compared exactly as stored, so an unpadded id is its own key (use
``gantry.operators.quality.normalize_ids`` first to merge them). Every count is
a two-phase hash aggregate: each task pre-counts its rows per key, so a hot key
costs one small row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gantry.functions.parse import utc_literal
from gantry.operators.ordering import dense_positions


def _ranked(agg: DataFrame, order: list, name: str = "rank", dtype: str = "int") -> DataFrame:
    """``row_number`` over a whole aggregate; for aggregates bounded by the
    number of checkpoints, roads or areas, never by the number of passages."""
    return agg.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(dtype))


def checkpoint_flow(p: DataFrame, n: int | None = None) -> DataFrame:
    """``monitor_id, flow, rank`` for every checkpoint; rank 1 is the busiest.

    Ties break by ``monitor_id`` ascending. With ``n``, only ranks 1..n.
    """
    flow = p.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("flow"))
    order = [F.col("flow").desc(), F.col("monitor_id").asc()]
    if n is not None:
        flow = flow.orderBy(*order).limit(n)
    return _ranked(flow, order).select("monitor_id", "flow", "rank")


def busiest_checkpoints(p: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest checkpoints: ``monitor_id, flow, rank``."""
    return checkpoint_flow(p, n)


def top_checkpoint_vehicles(p: DataFrame, n: int = 5, details: bool = False) -> DataFrame:
    """Every passage at the ``n`` busiest checkpoints, repeats kept.

    ``monitor_id, car`` by default; all eight columns with ``details=True``.
    The top list has at most ``n`` rows, so it is broadcast to a semi join and
    the passages are scanned once more without a shuffle.
    """
    flow = p.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("flow"))
    top = flow.orderBy(F.col("flow").desc(), F.col("monitor_id").asc()).limit(n).select("monitor_id")
    rows = p.join(F.broadcast(top), "monitor_id", "left_semi")
    if details:
        return rows.select(*p.columns)
    return rows.select("monitor_id", "car")


def daily_checkpoint_flow(p: DataFrame) -> DataFrame:
    """``date, monitor_id, flow`` per filed day (late rows count on their filed day)."""
    return p.groupBy("date", "monitor_id").agg(F.count(F.lit(1)).alias("flow"))


def hourly_checkpoint_flow(p: DataFrame) -> DataFrame:
    """``hour, monitor_id, flow`` with ``hour`` the UTC hour of ``action_time``."""
    timed = p.where(F.col("action_time").isNotNull())
    return timed.groupBy(F.date_trunc("hour", "action_time").alias("hour"), "monitor_id").agg(
        F.count(F.lit(1)).alias("flow")
    )


def hourly_road_area_flow(p: DataFrame) -> DataFrame:
    """``hour, road_id, area_id, flow`` over rows with time, road and area."""
    timed = p.where(F.col("action_time").isNotNull() & F.col("road_id").isNotNull() & F.col("area_id").isNotNull())
    return timed.groupBy(F.date_trunc("hour", "action_time").alias("hour"), "road_id", "area_id").agg(
        F.count(F.lit(1)).alias("flow")
    )


def checkpoint_vehicle_counts(p: DataFrame) -> DataFrame:
    """``monitor_id, passages, vehicles``: rows and exact distinct plates per checkpoint.

    The distinct count is planned as two aggregates, first on (checkpoint, plate)
    then on checkpoint, so a hot plate is pre-deduplicated in every task.
    """
    return p.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("passages"), F.count_distinct("car").alias("vehicles")
    )


def approx_checkpoint_vehicles(p: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``monitor_id, vehicles``: HyperLogLog++ estimate of distinct plates.

    A fixed-size sketch per checkpoint and task is merged instead of shuffling
    plates; ``rsd`` = 0.01 keeps estimates well inside 5 % relative error.
    """
    return p.groupBy("monitor_id").agg(F.approx_count_distinct("car", rsd).cast("double").alias("vehicles"))


def camera_flow(p: DataFrame) -> DataFrame:
    """``monitor_id, camera_id, flow, avg_speed, rank`` with rank 1 the busiest camera.

    Ties break by ``monitor_id`` then ``camera_id``. Cameras grow with the data,
    so the rank is computed with bucketed positions rather than one window.
    """
    agg = p.groupBy("monitor_id", "camera_id").agg(
        F.count(F.lit(1)).alias("flow"), F.avg("speed").alias("avg_speed")
    )
    ranked = dense_positions(
        agg,
        order=[F.col("flow").desc(), F.col("monitor_id").asc(), F.col("camera_id").asc()],
        buckets=[(F.col("flow"), False), (F.col("monitor_id"), True)],
        coarse=[(F.col("flow"), False)],
        name="rank",
    )
    return ranked.select("monitor_id", "camera_id", "flow", "avg_speed", "rank")


def peak_hours(p: DataFrame) -> DataFrame:
    """``monitor_id, day, hour, flow``: the busiest UTC hour of each checkpoint and day.

    The earliest hour wins a tie. Each (checkpoint, day) group holds at most 24
    hourly counts, so the ranking window is small.
    """
    timed = p.where(F.col("action_time").isNotNull())
    hourly = timed.groupBy(
        "monitor_id",
        F.to_date("action_time").alias("day"),
        F.hour("action_time").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("flow"))
    w = Window.partitionBy("monitor_id", "day").orderBy(F.col("flow").desc(), F.col("hour").asc())
    return hourly.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("monitor_id", "day", "hour", "flow")


def flow_forecast(p: DataFrame, day) -> DataFrame:
    """``monitor_id, hour, flow``: the passages expected at each checkpoint in each UTC hour of ``day``.

    The forecast is the checkpoint's mean flow in that hour over all earlier days
    with traffic anywhere; nothing from ``day`` on is read. Checkpoints without
    earlier traffic have no forecast.
    """
    midnight = utc_literal(day)
    earlier = p.where(F.col("action_time") < midnight)
    days = earlier.agg(F.count_distinct(F.to_date("action_time"))).scalar()
    hour = F.hour("action_time")
    hourly = earlier.groupBy("monitor_id").agg(F.array(*[F.count_if(hour == h) for h in range(24)]).alias("_flows"))
    return hourly.select("monitor_id", F.posexplode("_flows").alias("_hour", "_flow")).select(
        "monitor_id",
        (midnight + F.make_dt_interval(hours=F.col("_hour"))).alias("hour"),
        (F.col("_flow") / days).alias("flow"),
    )


def in_open_range(p: DataFrame, start, end) -> DataFrame:
    """Rows with ``start < action_time < end`` (bounds excluded, read as UTC)."""
    return p.where((F.col("action_time") > utc_literal(start)) & (F.col("action_time") < utc_literal(end)))


def top_roads(p: DataFrame, start: str, end: str, n: int = 3, per_area: bool = False) -> DataFrame:
    """``road_id, area_id, flow, rank``: busiest (road, area) pairs with
    ``start < action_time < end``.

    Overall by default (rank by flow desc, road, area); with ``per_area`` the
    ``n`` busiest roads within each area (rank by flow desc, road).
    """
    rows = in_open_range(p, start, end).where(F.col("road_id").isNotNull() & F.col("area_id").isNotNull())
    flow = rows.groupBy("road_id", "area_id").agg(F.count(F.lit(1)).alias("flow"))
    if per_area:
        w = Window.partitionBy("area_id").orderBy(F.col("flow").desc(), F.col("road_id").asc())
        ranked = flow.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
        return ranked.select("road_id", "area_id", "flow", "rank")
    order = [F.col("flow").desc(), F.col("road_id").asc(), F.col("area_id").asc()]
    return _ranked(flow.orderBy(*order).limit(n), order).select("road_id", "area_id", "flow", "rank")

"""Windowed live signals; each works on a streaming or a batch DataFrame of
decoded passages (``record_time``, ``monitor_id``, ``speed``, ``car``, ...).

All windows lie on a grid counted from the epoch (UTC). With append output a
window is emitted once, when the watermark (the greatest event time seen minus
the delay) reaches its end; records arriving behind the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.operators import windows
from gantry.streaming.sliding import sliding_speed_sums


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def window_avg_speed(
    stream: DataFrame, width: int = 300, slide: int = 5, watermark: int = 1, time_col: str = "record_time"
) -> DataFrame:
    """``monitor_id, window_start, window_end, avg_speed``: mean speed per
    checkpoint over sliding windows (``width`` every ``slide`` seconds).

    ``time_col`` selects the event time: the broker record time by default, or
    ``action_time`` for the sighting time inside the message (records whose
    time did not parse are dropped).
    """
    if not stream.isStreaming:
        return windows.sliding_avg_speed(stream, width, slide, time_col)
    sums = sliding_speed_sums(stream, width, slide, watermark, time_col)
    start = F.col("window_end") - F.make_dt_interval(secs=F.lit(width))
    mean = F.try_divide(F.col("total").cast("double"), F.col("speeds"))
    return sums.select("monitor_id", start.alias("window_start"), "window_end", mean.alias("avg_speed"))


def trailing_avg_speed(
    stream: DataFrame, width: int = 3000, slide: int = 5, watermark: int = 1, time_col: str = "record_time"
) -> DataFrame:
    """``monitor_id, window_end, avg_speed``: for every ``window_end`` E on the
    ``slide`` grid, the integer mean (truncated toward zero) of the non-null
    speeds with ``E - width <= time < E``."""
    if not stream.isStreaming:
        return windows.trailing_avg_speed(stream, width, slide, time_col)
    sums = sliding_speed_sums(stream, width, slide, watermark, time_col)
    mean = F.when(F.col("speeds") > 0, F.expr("total div speeds"))
    return sums.select("monitor_id", "window_end", mean.alias("avg_speed"))


def congestion_alerts(
    stream: DataFrame, usual: DataFrame, ratio: float = 0.5, width: int = 300, slide: int = 5, watermark: int = 1
) -> DataFrame:
    """Windows of ``window_avg_speed`` slower than ``ratio`` times the usual speed of their checkpoint and hour.

    ``usual`` holds ``monitor_id, hour, usual_speed`` (``speed.usual_speeds``) and is
    read again for every batch, so pass a stored table. A window takes the UTC
    hour in which it starts; without a usual speed there is no alert.

    ``usual`` has at most 24 small rows per checkpoint and is the side sent to all tasks. Left
    to choose, Spark would send the windows whenever a batch brings no new records, as
    then it takes them for empty, though such a batch may close all open windows.
    """
    recent = window_avg_speed(stream, width, slide, watermark).withColumn("hour", F.hour("window_start"))
    slow = recent.join(F.broadcast(usual), ["monitor_id", "hour"]).where(F.col("avg_speed") < ratio * F.col("usual_speed"))
    return slow.select("monitor_id", "window_start", "window_end", "avg_speed", "usual_speed")


def checkpoint_flow_windows(stream: DataFrame, width: int = 300, watermark: int = 1, time_col: str = "record_time") -> DataFrame:
    """``monitor_id, window_start, window_end, flow``: records per checkpoint in
    tumbling ``width``-second windows."""
    rows = stream.where(F.col(time_col).isNotNull()).withWatermark(time_col, _seconds(watermark))
    agg = rows.groupBy(F.window(time_col, _seconds(width)).alias("w"), "monitor_id").agg(F.count(F.lit(1)).alias("flow"))
    return agg.select("monitor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "flow")


def multi_area_alerts(
    stream: DataFrame, width: int = 600, min_areas: int = 2, watermark: int = 1, time_col: str = "record_time"
) -> DataFrame:
    """``car, window_start, window_end, areas``: plates seen in at least
    ``min_areas`` distinct areas within one tumbling ``width``-second window.
    Records without a plate or an area are ignored."""
    # Every record advances the watermark, including those without plate or area.
    rows = stream.withWatermark(time_col, _seconds(watermark))
    rows = rows.where(F.col(time_col).isNotNull() & F.col("car").isNotNull() & F.col("area_id").isNotNull())
    agg = rows.groupBy(F.window(time_col, _seconds(width)).alias("w"), "car").agg(
        F.sort_array(F.collect_set("area_id")).alias("areas")
    )
    return agg.where(F.size("areas") >= min_areas).select(
        "car", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "areas"
    )


def trailing_avg_speed_on_arrival(
    stream: DataFrame, width: int = 3000, slide: int = 5, watermark: int = 1
) -> DataFrame:
    """``trailing_avg_speed`` over arrival at the consumer instead of record time:
    each record takes the start time of the micro-batch that reads it. Read the
    topic with ``startingOffsets="latest"`` to follow only new records."""
    arrived = stream.withColumn("arrival_time", F.current_timestamp())
    return trailing_avg_speed(arrived, width, slide, watermark, time_col="arrival_time")

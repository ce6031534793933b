"""Sudden slowdowns: stretches in which a checkpoint's traffic loses more and more speed against the usual."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gantry.operators.ordering import time_bucket
from gantry.operators.quality import dedupe_passages


def speed_losses(p: DataFrame, slack: int = 10) -> DataFrame:
    """``monitor_id, action_time, loss, n`` for every moment with passages: their losses and number.

    A passage loses what it is slower than the checkpoint's usual speed of the UTC hour
    less ``slack``, in km/h; a faster one has a loss below 0. Repeated rows count once.
    """
    rows = dedupe_passages(p.where("action_time IS NOT NULL AND speed IS NOT NULL"))
    moments = rows.groupBy("monitor_id", "action_time").agg(F.sum("speed").alias("total"), F.count(F.lit(1)).alias("n"))
    moments = moments.withColumn("hour", F.hour("action_time"))
    usual = moments.groupBy("monitor_id", "hour").agg(F.expr("sum(total) div sum(n)").alias("usual"))
    loss = F.col("n") * (F.col("usual") - slack) - F.col("total")
    return moments.join(usual, ["monitor_id", "hour"]).select("monitor_id", "action_time", loss.alias("loss"), "n")


def speed_incidents(
    p: DataFrame, store: Callable[[DataFrame], DataFrame], slack: int = 10, threshold: int = 150, bucket: int = 3600
) -> DataFrame:
    """``monitor_id, start_time, end_time, severity, passages``: when traffic slowed down, how badly and for how long.

    The ``speed_losses`` of a checkpoint add up to its level, which never falls below 0. A
    stretch above 0 that reaches ``threshold`` is an incident, and ends with its highest
    level. ``store`` writes a DataFrame to the work folder and reads it back.

    The level is the running sum of losses less the least sum so far. Both are
    taken inside time buckets of ``bucket`` seconds and carried over from bucket to
    bucket, so the history of a busy checkpoint is spread over many tasks.
    """
    keys = ["monitor_id", "_b"]
    inside = Window.partitionBy(*keys).orderBy("action_time").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("monitor_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)

    local = speed_losses(p, slack).withColumn("_b", time_bucket(F.col("action_time"), bucket))
    local = local.withColumns({"_sum": F.sum("loss").over(inside), "_upto": F.sum("n").over(inside)})
    local = store(local.withColumn("_least", F.min("_sum").over(inside)))
    sums = local.groupBy(*keys).agg(F.sum("loss").alias("_loss"), F.min("_sum").alias("_low"), F.sum("n").alias("_n"))
    sums = sums.select(
        *keys, "_low", F.coalesce(F.sum("_loss").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows"),
    )
    least = F.least(F.lit(0), F.min(F.col("_before") + F.col("_low")).over(earlier))  # the level starts at 0
    sums = sums.withColumn("_floor", least).drop("_low")
    level = F.col("_before") + F.col("_sum") - F.least("_floor", F.col("_before") + F.col("_least"))
    levels = store(
        local.join(sums, keys).select(
            *keys, "action_time", "n", level.alias("level"), (F.col("_rows") + F.col("_upto")).alias("upto")
        )
    )

    # A stretch is named by the last moment at level 0 before it.
    calm = F.when(F.col("level") == 0, F.col("action_time"))
    last = levels.groupBy(*keys).agg(F.max(calm).alias("_calm"))
    last = last.select(*keys, F.max("_calm").over(earlier).alias("_earlier"))
    stretches = levels.withColumn("_calm", F.max(calm).over(inside)).join(last, keys).where("level > 0")
    found = stretches.groupBy("monitor_id", F.coalesce("_calm", "_earlier").alias("_stretch")).agg(
        F.min(F.struct("action_time", (F.col("upto") - F.col("n")).alias("before"))).alias("first"),
        F.min(F.struct((-F.col("level")).alias("less"), "action_time", "upto")).alias("worst"),
    )
    return found.where(-F.col("worst.less") >= threshold).select(
        "monitor_id",
        F.col("first.action_time").alias("start_time"),
        F.col("worst.action_time").alias("end_time"),
        (-F.col("worst.less")).alias("severity"),
        (F.col("worst.upto") - F.col("first.before")).alias("passages"),
    )

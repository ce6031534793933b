"""Speed: band counts and rankings, top speeds, speeding vehicles, mean speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gantry.functions.bands import BAND_ORDER, DEFAULT_BOUNDS, speed_band_counts


def _band_ranking(p: DataFrame, key: str, n: int | None, bounds) -> DataFrame:
    bands = p.groupBy(key).agg(*speed_band_counts("speed", bounds))
    order = [F.col(b).desc() for b in BAND_ORDER] + [F.col(key).asc()]
    if n is not None:
        bands = bands.orderBy(*order).limit(n)
    # One row per checkpoint or road: a small aggregate, ranked in one window.
    ranked = bands.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(key, *BAND_ORDER, "rank")


def speed_ranking(p: DataFrame, n: int | None = None, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """``monitor_id, high, middle, normal, low, rank``: checkpoints from fastest
    to slowest traffic (by high, then middle, normal and low counts, all
    descending, then ``monitor_id``). Four conditional counts in one aggregate."""
    return _band_ranking(p, "monitor_id", n, bounds)


def road_speed_bands(p: DataFrame, n: int | None = None, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """``road_id, high, middle, normal, low, rank`` per non-null road, ranked like
    ``speed_ranking``."""
    return _band_ranking(p.where(F.col("road_id").isNotNull()), "road_id", n, bounds)


def top_k(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """``rank, <column>``: the ``k`` largest non-null values, repeats kept.

    Planned as a per-task top-k followed by a merge of ``k`` rows per task
    (``TakeOrderedAndProject``), never a full sort. Fewer than ``k`` values give
    fewer rows; nothing is padded.
    """
    top = df.where(F.col(column).isNotNull()).select(column).orderBy(F.col(column).desc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(column).desc())).cast("int"))
    return ranked.select("rank", column)


def top_speeds(p: DataFrame, k: int = 10) -> DataFrame:
    """``rank, speed``: the ``k`` highest recorded speeds."""
    return top_k(p, "speed", k)


def speeding_vehicles(p: DataFrame, threshold: int = DEFAULT_BOUNDS[2]) -> DataFrame:
    """``car, day, high_speed_passages, max_speed`` for passages at ``threshold``
    km/h or more, per plate and UTC day of ``action_time``."""
    fast = p.where(F.col("action_time").isNotNull() & (F.col("speed") >= threshold))
    return fast.groupBy("car", F.to_date("action_time").alias("day")).agg(
        F.count(F.lit(1)).alias("high_speed_passages"), F.max("speed").alias("max_speed")
    )


def hourly_checkpoint_speed(p: DataFrame) -> DataFrame:
    """``hour, monitor_id, passages, avg_speed``: a congestion profile per UTC hour."""
    timed = p.where(F.col("action_time").isNotNull())
    return timed.groupBy(F.date_trunc("hour", "action_time").alias("hour"), "monitor_id").agg(
        F.count(F.lit(1)).alias("passages"), F.avg("speed").alias("avg_speed")
    )


def checkpoint_speed_quartiles(p: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``hour, monitor_id, passages, speed_p25, speed_median, speed_p75``: speed
    quartiles of the timed passages per checkpoint and UTC hour.

    Quartiles resist the few misread speeds (0 or far above 200) that move a
    mean. They are approximate (Greenwald-Khanna summaries merged across tasks,
    rank error at most ``passages / accuracy``) and exact for groups smaller
    than ``accuracy``; null when a group has no speed.
    """
    timed = p.where(F.col("action_time").isNotNull())
    q = F.percentile_approx("speed", [0.25, 0.5, 0.75], accuracy)
    agg = timed.groupBy(F.date_trunc("hour", "action_time").alias("hour"), "monitor_id").agg(
        F.count(F.lit(1)).alias("passages"), q.alias("_q")
    )
    return agg.select(
        "hour",
        "monitor_id",
        "passages",
        F.col("_q")[0].alias("speed_p25"),
        F.col("_q")[1].alias("speed_median"),
        F.col("_q")[2].alias("speed_p75"),
    )


def usual_speeds(df: DataFrame) -> DataFrame:
    """``monitor_id, hour, usual_speed``: mean speed per checkpoint and UTC hour of the day, over all days."""
    timed = df.where(F.col("action_time").isNotNull() & F.col("speed").isNotNull())
    return timed.groupBy("monitor_id", F.hour("action_time").alias("hour")).agg(F.avg("speed").alias("usual_speed"))

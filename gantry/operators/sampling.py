"""Hourly volume and reproducible hour-stratified vehicle samples.

A *pair* is (hour, car): ``hour`` is ``action_time`` truncated to the UTC hour.
In-range rows have ``start < action_time < end`` (both bounds excluded). With
``total`` distinct in-range pairs, the fraction ``f = min(1, target / total)``
draws about ``target`` pairs, in proportion to each hour's volume. A pair is
drawn when its MD5 hash ``h`` (``gantry.functions.sampling``) satisfies
``h / 2^32 < f``; the test runs in exact integer arithmetic, and the result
does not depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.functions.rounding import round_half_up_ratio
from gantry.functions.sampling import draw_hash
from gantry.operators.flow import in_open_range
from gantry.operators.ordering import ordered_arrays, time_bucket
from gantry.schema import PASSAGE_COLUMNS


def _pairs(p: DataFrame, start, end) -> DataFrame:
    rows = in_open_range(p, start, end)
    return rows.select(F.date_trunc("hour", "action_time").alias("hour"), "car").distinct()


def hourly_volume(p: DataFrame, start, end, target: int = 100) -> DataFrame:
    """``hour, vehicles, total, fraction``: distinct vehicles per hour, their sum
    over all hours and ``min(1, target / total)`` rounded half up to 5 places.

    ``total`` is a scalar subquery, so no row is joined to every hour.
    """
    hourly = _pairs(p, start, end).groupBy("hour").agg(F.count(F.lit(1)).alias("vehicles"))
    with_total = hourly.select("hour", "vehicles", hourly.select(F.sum("vehicles")).scalar().cast("long").alias("total"))
    total = F.col("total")
    fraction = F.when(F.lit(target) >= total, F.lit(1.0)).otherwise(round_half_up_ratio(F.lit(target), total, 5))
    return with_total.select("hour", "vehicles", "total", fraction.alias("fraction"))


def sample_vehicles(p: DataFrame, start, end, target: int = 100, seed: int = 1) -> DataFrame:
    """``hour, car``: the drawn pairs."""
    pairs = _pairs(p, start, end)
    total = pairs.select(F.count(F.lit(1))).scalar()
    h = draw_hash(seed, F.col("hour"), F.col("car")).cast("decimal(38,0)")
    # h / 2^32 < min(1, target / total)  <=>  h * total < target * 2^32, exactly:
    # when total <= target every h < 2^32 passes, as the fraction 1 demands.
    drawn = h * total.cast("decimal(38,0)") < F.lit(target * (1 << 32)).cast("decimal(38,0)")
    return pairs.where(drawn)


def sampled_tracks(
    p: DataFrame, start, end, target: int = 100, seed: int = 1, repeat_per_draw: bool = False, skip_plates: Sequence[str] = ()
) -> DataFrame:
    """``car, track``: every in-range passage of each drawn vehicle, in time order.

    The track includes rows outside the drawn hours; rows repeated in the table
    stay repeated. Rows are ordered by ``action_time`` then the other columns in
    table order, nulls first. With ``repeat_per_draw`` each row appears once per
    hour in which the vehicle was drawn. The drawn set has about ``target``
    pairs; its join side is sized at run time by adaptive execution. Drawn
    plates in ``skip_plates`` (such as the unreadable-plate marker) get no
    track when asked; the draw itself is unchanged.
    """
    drawn = sample_vehicles(p, start, end, target, seed)
    if skip_plates:
        drawn = drawn.where(~F.col("car").isin(*skip_plates))
    rows = in_open_range(p, start, end)
    if repeat_per_draw:
        rows = rows.join(drawn.select("car"), "car", "inner")
    else:
        rows = rows.join(drawn.select("car").distinct(), "car", "left_semi")
    order_cols = ["action_time"] + [c for c in PASSAGE_COLUMNS if c != "action_time"]
    order = F.struct(*[F.col(c) for c in order_cols])
    row = F.struct(*[F.col(c) for c in PASSAGE_COLUMNS])
    arrays = ordered_arrays(rows, ["car"], row, order, time_bucket(F.col("action_time"), 3600))
    return arrays.withColumnRenamed("items", "track")


def approx_hourly_volume(p: DataFrame, start, end, rsd: float = 0.01) -> DataFrame:
    """``hour, vehicles``: HyperLogLog++ estimate of distinct plates per UTC hour."""
    rows = in_open_range(p, start, end)
    return rows.groupBy(F.date_trunc("hour", "action_time").alias("hour")).agg(
        F.approx_count_distinct("car", rsd).cast("double").alias("vehicles")
    )

"""Total-order export and publishing of passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.operators.ordering import dense_positions
from gantry.schema import PASSAGE_COLUMNS

# The export order: time first, then the remaining columns, nulls first.
EXPORT_ORDER = ["action_time", "monitor_id", "camera_id", "car", "speed", "road_id", "area_id", "date"]

# Sentinel bucket for rows without a time; sorts before every real second.
_NO_TIME = -(1 << 62)


def sorted_export(p: DataFrame) -> DataFrame:
    """``position, <eight columns>``: every row, repeats kept, numbered 1..N in
    the total order of ``EXPORT_ORDER`` (ascending, nulls first, text by code
    point); identical rows take consecutive positions.

    Buckets are whole seconds of ``action_time``; rows without a time are
    bucketed by checkpoint and camera (the next sort keys), so no bucket holds
    more than one second of traffic or one camera's untimed rows. Bucket
    offsets are summed within each hour (or checkpoint, without a time), and
    their totals across hours.
    """
    no_time = F.col("action_time").isNull()
    buckets = [
        (F.coalesce(F.unix_seconds("action_time"), F.lit(_NO_TIME)), True),
        (F.when(no_time, F.coalesce(F.col("monitor_id"), F.lit(""))).otherwise(F.lit("")), True),
        (F.when(no_time, F.coalesce(F.col("camera_id"), F.lit(""))).otherwise(F.lit("")), True),
    ]
    # Hours above the seconds, so no single task sums the offsets of every second.
    hour = F.floor(F.unix_seconds("action_time") / F.lit(3600))
    coarse = [(F.coalesce(hour, F.lit(_NO_TIME)).cast("long"), True), buckets[1]]
    numbered = dense_positions(
        p.select(*PASSAGE_COLUMNS),
        order=[F.col(c).asc_nulls_first() for c in EXPORT_ORDER],
        buckets=buckets,
        coarse=coarse,
    )
    return numbered.select("position", *PASSAGE_COLUMNS)


def write_sorted_export(p: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write all passages in ``EXPORT_ORDER`` as range-partitioned part files: reading
    them in file-name order gives the total order of ``sorted_export``."""
    write_in_order(p.select(*PASSAGE_COLUMNS), EXPORT_ORDER, path, fmt, mode)


def write_in_order(df: DataFrame, columns: list, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write any DataFrame in ascending order of ``columns`` (repeats kept).

    A range-partitioned sort: each part file holds one key range and files
    follow the order by name, so no single task sorts everything and the
    dataset may be far larger than memory.
    """
    df.orderBy(*columns).write.mode(mode).format(fmt).save(path)

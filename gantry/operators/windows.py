"""Sliding-window mean speeds over stored passages.

Windows are ``[s, s + width)`` with ``s`` a multiple of ``slide`` since the
epoch (UTC); in units of the slide, a window is named by its end ``g``.

The time of a key is cut into buckets of window ends, and a row goes to each bucket
that has a window with it: one, or two near the end of a bucket. So every bucket
has all rows of its windows, rows cross the network once, and a busy checkpoint is
spread over many tasks.

Time is counted in panes of one ``slide``. A row in pane ``p`` lies in the windows
ending at ``g = p+1 .. p+W`` (``W = width / slide``), so instead of copying it into
``W`` windows it is added at ``g = p+1`` and removed at ``g = p+W+1``. A running sum
of these changes along ``g`` gives every window's totals, constant between change
points; the stretches with rows are then expanded into their window ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gantry.operators.ordering import in_small_parts

# Window ends per bucket: six hours of 5-second ends.
BUCKET_ENDS = 4320

_MEASURES = ["_rows", "_sum", "_cnt"]


def _panes(df: DataFrame, time_col: str, key: str, slide: int) -> DataFrame:
    """``key, _pane, speed`` for every row with a time."""
    pane = F.floor(F.unix_seconds(time_col) / F.lit(slide)).cast("long")
    return df.where(F.col(time_col).isNotNull()).select(key, pane.alias("_pane"), "speed")


def _window_totals(panes: DataFrame, key: str, width: int, slide: int) -> DataFrame:
    """``key, _g, _rows, _sum, _cnt`` for every window end ``_g`` (in slides)
    whose window holds at least one row."""
    if width % slide:
        raise ValueError("window width must be a multiple of the slide")
    per = width // slide
    ends = max(BUCKET_ENDS, per)
    start, stop = F.col("_pane") + 1, F.col("_pane") + per + 1
    buckets = F.sequence(*[F.floor(g / F.lit(ends)).cast("long") for g in (start, stop - 1)])
    rows = in_small_parts(panes.select("*", F.explode(buckets).alias("_b")), key, "_b")

    # Changes outside the bucket move to its ends, so that its sums begin and end with 0.
    first = F.col("_b") * ends
    measures = [F.lit(1), F.coalesce("speed", F.lit(0)).cast("long"), F.col("speed").isNotNull().cast("int")]
    added = F.struct(F.greatest(start, first).alias("_g"), *[m.alias(n) for m, n in zip(measures, _MEASURES)])
    removed = F.struct(F.least(stop, first + ends).alias("_g"), *[(-m).alias(n) for m, n in zip(measures, _MEASURES)])
    changes = rows.select(key, "_b", F.inline(F.array(added, removed)))
    along = Window.partitionBy(key, "_b").orderBy("_g")
    running = along.rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(m).over(running).alias(m) for m in _MEASURES]
    totals = changes.select(key, "_g", F.lead("_g").over(along).alias("_until"), *sums)
    # Of several changes at one end, the last has the sum of all.
    totals = totals.where((F.col("_rows") > 0) & (F.col("_until") > F.col("_g")))
    return totals.select(key, F.explode(F.sequence(F.col("_g"), F.col("_until") - 1)).alias("_g"), *_MEASURES)


def sliding_avg_speed(
    df: DataFrame, width: int = 300, slide: int = 5, time_col: str = "action_time", key: str = "monitor_id"
) -> DataFrame:
    """``monitor_id, window_start, window_end, avg_speed`` for every window holding
    a row; ``avg_speed`` is the mean of non-null speeds (null when none)."""
    agg = _window_totals(_panes(df, time_col, key, slide), key, width, slide)
    end = F.col("_g") * F.lit(slide)
    return agg.select(
        key,
        F.timestamp_seconds(end - F.lit(width)).alias("window_start"),
        F.timestamp_seconds(end).alias("window_end"),
        (F.col("_sum") / F.nullif(F.col("_cnt"), F.lit(0))).cast("double").alias("avg_speed"),
    )


def trailing_avg_speed(
    df: DataFrame, width: int = 3000, slide: int = 5, time_col: str = "record_time", key: str = "monitor_id"
) -> DataFrame:
    """``monitor_id, window_end, avg_speed``: for every ``window_end`` E on the
    ``slide`` grid, the integer mean (truncated toward zero) of the non-null
    speeds with ``E - width <= time < E``; null when none."""
    agg = _window_totals(_panes(df, time_col, key, slide), key, width, slide)
    avg = F.when(F.col("_cnt") > 0, F.expr("_sum div _cnt"))
    return agg.select(
        key, F.timestamp_seconds(F.col("_g") * F.lit(slide)).alias("window_end"), avg.cast("long").alias("avg_speed")
    )

"""Data quality: id normalisation, exact deduplication and daily quality counts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.functions.ids import pad_id
from gantry.schema import ID_WIDTHS, PASSAGE_COLUMNS, UNREADABLE_PLATE


def normalize_ids(df: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Zero-pad the id columns present in ``df`` (checkpoint 4, camera 5, road 2,
    area 2) without ever truncating; nulls stay null and column order is kept.
    Applying it twice equals applying it once."""
    widths = widths or ID_WIDTHS
    return df.select(*[pad_id(c, widths[c]).alias(c) if c in widths else F.col(c) for c in df.columns])


def equal_together(p: DataFrame) -> DataFrame:
    """The passages dealt out so that equal ones are in one task, ready to be grouped.

    Few passages repeat. Grouping them first where they are read would only hold nearly
    all rows of a large file in the memory of one task.
    """
    return p.repartition(*PASSAGE_COLUMNS)


def dedupe_passages(p: DataFrame) -> DataFrame:
    """One row per distinct passage over all eight columns, nulls equal to nulls."""
    return equal_together(p.select(*PASSAGE_COLUMNS)).distinct()


def repair_passages(p: DataFrame) -> DataFrame:
    """Every passage with repaired plate and ids, filed under the UTC day of the sighting.

    Plates lose blanks at both ends and a-z become capitals; ids are padded as
    in ``normalize_ids``. Rows without a time keep their filed day.
    """
    plate = F.translate(F.trim("car"), ascii_lowercase, ascii_uppercase)
    filed = F.coalesce(F.to_date("action_time"), "date")
    return normalize_ids(p.withColumn("car", plate).withColumn("date", filed)).select(*PASSAGE_COLUMNS)


def clean_passages(p: DataFrame) -> DataFrame:
    """The repaired passages, each once. Cleaning twice equals cleaning once."""
    return dedupe_passages(repair_passages(p))


def passage_quality_by_day(p: DataFrame) -> DataFrame:
    """Daily quality counts per filed ``date``:
    ``rows, repeated_rows, unreadable_plates, null_time, null_speed,
    unpadded_ids, late_rows``.

    The rows are first grouped on all eight columns (a partial aggregate, so
    repeats collapse inside each task); every count is then a sum weighted by
    the copies of each distinct row, in one small aggregate per day.
    """
    copies = p.groupBy(*PASSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    n = F.col("_copies")
    unpadded = (
        (F.length("monitor_id") < 4)
        | (F.length("camera_id") < 5)
        | (F.col("road_id").isNotNull() & (F.length("road_id") < 2))
        | (F.col("area_id").isNotNull() & (F.length("area_id") < 2))
    )
    late = F.col("action_time").isNotNull() & (F.to_date("action_time") != F.col("date"))

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    return copies.groupBy("date").agg(
        F.sum(n).cast("long").alias("rows"),
        F.sum(n - 1).cast("long").alias("repeated_rows"),
        weighted(F.col("car") == UNREADABLE_PLATE).alias("unreadable_plates"),
        weighted(F.col("action_time").isNull()).alias("null_time"),
        weighted(F.col("speed").isNull()).alias("null_speed"),
        weighted(F.coalesce(unpadded, F.lit(False))).alias("unpadded_ids"),
        weighted(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )

"""Decoding and encoding live-feed messages.

A feed record's ``value`` is one passage line. Producers use two layouts: the
batch layout, and a live layout whose field 0 is a full time and whose field 4
holds a time followed by a second ``HH:mm:ss`` (so it is not one time) with an
unpadded road id. Decoding takes fields by position and never drops a record:
a missing field is null, a time that is not exactly ``yyyy-MM-dd HH:mm:ss`` is
null and a speed that is not a 32-bit integer is null. The broker's record time
is kept as ``record_time``; it is the event time of the live signals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.functions.parse import strict_date, strict_int, strict_timestamp
from gantry.operators.quality import normalize_ids
from gantry.schema import FIELD_SEP, PASSAGE_COLUMNS

DECODED_COLUMNS = [
    "partition",
    "offset",
    "record_time",
    "monitor_id",
    "camera_id",
    "car",
    "action_time",
    "speed",
    "road_id",
    "area_id",
]


def value_fields(value: Column) -> Column:
    """The ``\\x01``-separated fields of a message value, empty fields kept."""
    return F.split(value, FIELD_SEP, -1)


def decode_feed(feed: DataFrame, value_col: str = "value", time_col: str = "timestamp") -> DataFrame:
    """Typed passage columns plus ``record_time`` for every feed record.

    Works on a batch or a streaming DataFrame. Keeps ``partition`` and ``offset``
    when present so a record stays identifiable.
    """
    f = value_fields(F.col(value_col))
    ids = [c for c in ("partition", "offset") if c in feed.columns]
    return feed.select(
        *ids,
        F.col(time_col).alias("record_time"),
        F.get(f, 1).alias("monitor_id"),
        F.get(f, 2).alias("camera_id"),
        F.get(f, 3).alias("car"),
        strict_timestamp(F.get(f, 4)).alias("action_time"),
        strict_int(F.get(f, 5)).alias("speed"),
        F.get(f, 6).alias("road_id"),
        F.get(f, 7).alias("area_id"),
    )


def feed_passages(feed: DataFrame) -> DataFrame:
    """Strict reading of feed records as passages: ``partition, offset, value, reject_reason``
    and the eight passage columns.

    Both layouts are taken. With two clock times, the second is the moment of the
    sighting. Ids are padded; ``reject_reason`` is the first failing check
    (``field_count``, ``bad_date``, ``empty_id``, ``bad_time``, ``bad_speed``) or null.
    """
    f = value_fields(F.col("value"))
    filed, sighted, speed = F.get(f, 0), F.get(f, 4), F.get(f, 5)
    day = F.when(F.length(filed) == 10, strict_date(filed)).otherwise(F.to_date(strict_timestamp(filed)))
    first = strict_timestamp(F.substring(sighted, 1, 19))
    second = strict_timestamp(F.concat(F.substring(sighted, 1, 10), F.substring(sighted, 20, 1 << 20)))
    time = F.when(F.length(sighted) == 19, first).when(first.isNotNull(), second)
    read = feed.select(
        "partition",
        "offset",
        "value",
        F.size(f).alias("_fields"),
        (sighted != "").alias("_timed"),
        (speed != "").alias("_paced"),
        day.alias("date"),
        F.get(f, 1).alias("monitor_id"),
        F.get(f, 2).alias("camera_id"),
        F.get(f, 3).alias("car"),
        time.alias("action_time"),
        strict_int(speed).alias("speed"),
        F.nullif(F.get(f, 6), F.lit("")).alias("road_id"),
        F.nullif(F.get(f, 7), F.lit("")).alias("area_id"),
    )
    empty = (F.col("monitor_id") == "") | (F.col("camera_id") == "") | (F.col("car") == "")
    reason = (
        F.when(F.coalesce(F.col("_fields") != 8, F.lit(True)) | F.col("value").isNull(), "field_count")
        .when(F.col("date").isNull(), "bad_date")
        .when(empty, "empty_id")
        .when(F.col("_timed") & F.col("action_time").isNull(), "bad_time")
        .when(F.col("_paced") & F.col("speed").isNull(), "bad_speed")
    )
    return normalize_ids(read.select("partition", "offset", "value", reason.alias("reject_reason"), *PASSAGE_COLUMNS))


def encode_passages(passages: DataFrame) -> DataFrame:
    """Keyless messages ``key, value`` whose value is the passage as one line.

    ``date`` is written ``yyyy-MM-dd``, ``action_time`` ``yyyy-MM-dd HH:mm:ss``
    in UTC, ``speed`` in decimal and null as an empty field, so the file-line
    parser reads the row back unchanged.
    """
    rendered = {
        "date": F.date_format("date", "yyyy-MM-dd"),
        "action_time": F.date_format(F.to_utc_timestamp("action_time", F.current_timezone()), "yyyy-MM-dd HH:mm:ss"),
        "speed": F.col("speed").cast("string"),
    }
    fields = [F.coalesce(rendered.get(c, F.col(c)), F.lit("")) for c in PASSAGE_COLUMNS]
    return passages.select(F.lit(None).cast("string").alias("key"), F.concat_ws(FIELD_SEP, *fields).alias("value"))


def publish_passages(
    passages: DataFrame, format: str = "kafka", path: str | None = None, topic: str | None = None, **options
) -> None:
    """Publish passages as keyless one-line messages.

    ``format="kafka"`` sends to ``topic`` waiting for acknowledgement from all
    in-sync replicas (pass ``kafka.bootstrap.servers``); ``format="text"``
    writes the message values to a text folder at ``path``.
    """
    messages = encode_passages(passages)
    if format == "kafka":
        writer = messages.write.format("kafka").option("kafka.acks", "all").option("topic", topic)
        writer.options(**options).save()
    elif format == "text":
        messages.select("value").write.options(**options).mode("append").text(path)
    else:
        raise ValueError("format must be 'kafka' or 'text'")

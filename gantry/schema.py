"""Fixed schemas of the passage data model.

Passages are never inferred: every source is parsed into ``PASSAGE_SCHEMA``.
Ids are text because their leading zeros matter; times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight passage fields, in the order of the raw text layout.
PASSAGE_COLUMNS = [
    "date",
    "monitor_id",
    "camera_id",
    "car",
    "action_time",
    "speed",
    "road_id",
    "area_id",
]

PASSAGE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("monitor_id", T.StringType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("car", T.StringType()),
        T.StructField("action_time", T.TimestampType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("road_id", T.StringType()),
        T.StructField("area_id", T.StringType()),
    ]
)

CAMERA_SCHEMA = T.StructType(
    [
        T.StructField("monitor_id", T.StringType()),
        T.StructField("camera_id", T.StringType()),
    ]
)

CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("monitor_id", T.StringType()),
        T.StructField("easting", T.LongType()),
        T.StructField("northing", T.LongType()),
    ]
)

# Raw batch text as landed: one row per line of a file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# A message of the live topic, as a broker source delivers it.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The unreadable-plate marker written by the cameras.
UNREADABLE_PLATE = "未识别"

# Field separator of the raw text layout (Ctrl-A).
FIELD_SEP = "\x01"

# Zero-padding widths of the id columns.
ID_WIDTHS = {"monitor_id": 4, "camera_id": 5, "road_id": 2, "area_id": 2}

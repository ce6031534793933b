"""Feed sources: a broker topic, or landed feed files, as a streaming DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.schema import FEED_SCHEMA
from gantry.sources.feed import decode_feed


def read_feed_stream(spark: SparkSession, path: str | None = None, format: str = "parquet", **options) -> DataFrame:
    """Stream of raw feed records ``key, value, topic, partition, offset, timestamp``.

    ``format="kafka"`` subscribes to a topic (pass ``kafka.bootstrap.servers``,
    ``subscribe`` and, to start from the newest records, ``startingOffsets=
    "latest"``); key and value are read as UTF-8 text. Any file format streams
    landed records with the fixed feed schema; ``path`` may name one file, which
    is then watched inside its folder.
    """
    reader = spark.readStream
    if format == "kafka":
        raw = reader.format("kafka").options(**options).load()
        return raw.select(
            F.col("key").cast("string"),
            F.col("value").cast("string"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    reader = reader.schema(FEED_SCHEMA).format(format).options(**options)
    if path and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


def read_passage_stream(spark: SparkSession, path: str | None = None, format: str = "parquet", **options) -> DataFrame:
    """Decoded passage stream: ``partition, offset, record_time`` and the typed
    passage fields (see ``gantry.sources.feed.decode_feed``)."""
    return decode_feed(read_feed_stream(spark, path, format, **options))

"""Live-feed jobs run as Structured Streaming queries over a data folder.

Each job streams the folder's ``passage_feed`` records through a checkpointed,
watermarked query into a file table under the work folder
(``spark.checkpoint.dir``), processing everything available and stopping, then
returns the table. Run again on the same checkpoint, a job resumes after the
last committed batch; the file sink's log keeps a replayed batch from being
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gantry.operators import speed
from gantry.operators import windows as batch_windows
from gantry.plans.common import use_utc
from gantry.session import fresh_path
from gantry.sources.feed import DECODED_COLUMNS, decode_feed
from gantry.sources.tables import read_passage_feed, read_passages, table_path
from gantry.streaming import signals
from gantry.streaming.sinks import run_to_table, write_stream
from gantry.streaming.source import read_passage_stream

WINDOW = 300      # seconds, sliding mean speed
SLIDE = 5         # seconds
TRAILING = 3000   # seconds, trailing mean speed
FLOW_WINDOW = 300
ALERT_WINDOW = 600
WATERMARK = 1     # seconds
CONGESTED = 0.5   # of the usual speed


def _stream(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_passage_stream(spark, table_path(root, "passage_feed"))


def _land(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    path = fresh_path(spark, name)
    run_to_table(df, f"{path}/table", f"{path}/checkpoint", partition_by=partition_by)
    return spark.read.parquet(f"{path}/table")


def land_feed(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> None:
    """Land decoded feed records in a table partitioned by the record's UTC date.

    A record (partition, offset) is written exactly once across stops and
    restarts that reuse ``checkpoint``.
    """
    rows = stream.select(*DECODED_COLUMNS, F.to_date("record_time").alias("record_date"))
    run_to_table(rows, table, checkpoint, partition_by=["record_date"])


def ingest_passage_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed landed as a decoded passage table."""
    path = fresh_path(spark, "passage_feed_table")
    land_feed(spark, _stream(spark, root), f"{path}/table", f"{path}/checkpoint")
    return spark.read.parquet(f"{path}/table").select(*DECODED_COLUMNS)


def window_avg_speed(spark: SparkSession, root: str) -> DataFrame:
    """Sliding mean speed per checkpoint on record time."""
    return _land(spark, signals.window_avg_speed(_stream(spark, root), WINDOW, SLIDE, WATERMARK), "window_avg_speed")


def window_avg_speed_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Sliding mean speed per checkpoint on the sighting time in each message."""
    df = signals.window_avg_speed(_stream(spark, root), WINDOW, SLIDE, WATERMARK, time_col="action_time")
    return _land(spark, df, "window_avg_speed_event_time")


def trailing_avg_speed(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 3,000 s integer mean speed every 5 s on record time."""
    df = signals.trailing_avg_speed(_stream(spark, root), TRAILING, SLIDE, WATERMARK)
    return _land(spark, df, "trailing_avg_speed")


def stream_checkpoint_flow(spark: SparkSession, root: str) -> DataFrame:
    """Passages per checkpoint in 5-minute windows of record time."""
    df = signals.checkpoint_flow_windows(_stream(spark, root), FLOW_WINDOW, WATERMARK)
    return _land(spark, df, "stream_checkpoint_flow")


def stream_multi_area_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Plates in two or more areas within one 10-minute window of record time."""
    df = signals.multi_area_alerts(_stream(spark, root), ALERT_WINDOW, 2, WATERMARK)
    return _land(spark, df, "stream_multi_area_alerts")


def congestion_signal(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Congestion alerts on a decoded stream, against the passages stored in ``root``.

    The usual speeds are computed once, when the signal starts.
    """
    path = fresh_path(spark, "usual_speeds")
    speed.usual_speeds(read_passages(spark, root)).write.parquet(path)
    return signals.congestion_alerts(stream, spark.read.parquet(path), CONGESTED, WINDOW, SLIDE, WATERMARK)


def live_congestion_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoints with traffic at less than half its usual speed for the hour."""
    return _land(spark, congestion_signal(spark, _stream(spark, root), root), "live_congestion_alerts")


# Offsets per block when replaying arrival order (see ``arrival_times``).
ARRIVAL_BLOCK = 1 << 20


def arrival_times(feed: DataFrame) -> DataFrame:
    """Decoded feed records with ``arrival_time``: when a consumer reading each
    broker partition in offset order would have seen the record, taken as the
    newest record time seen so far in its partition (a late record arrives
    with the newer records around it).

    The running maximum is computed per block of offsets and then carried
    across blocks from small per-block maxima, so one broker partition is
    spread over many tasks.
    """
    decoded = decode_feed(feed).withColumn("_blk", F.floor(F.col("offset") / F.lit(ARRIVAL_BLOCK)))
    inside = Window.partitionBy("partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    local = decoded.withColumn("_local_max", F.max("record_time").over(inside))
    blocks = decoded.groupBy("partition", "_blk").agg(F.max("record_time").alias("_blk_max"))
    before = Window.partitionBy("partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("partition", "_blk", F.max("_blk_max").over(before).alias("_prior_max"))
    out = local.join(blocks, ["partition", "_blk"])
    arrival = F.greatest(F.col("_local_max"), F.coalesce(F.col("_prior_max"), F.col("_local_max")))
    return out.withColumn("arrival_time", arrival).drop("_blk", "_local_max", "_prior_max")


def trailing_avg_speed_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 3,000 s integer mean speed every 5 s by arrival time, replayed
    from the stored feed: windows close once the arrival clock (minus the 1 s
    watermark) passes their end.

    The live form is ``signals.trailing_avg_speed`` on a stream whose
    ``arrival_time`` is the batch time, read with ``startingOffsets="latest"``.
    """
    use_utc(spark)
    arrived = arrival_times(read_passage_feed(spark, root))
    trailing = batch_windows.trailing_avg_speed(arrived, TRAILING, SLIDE, time_col="arrival_time")
    closed_by = arrived.select(F.max("arrival_time") - F.make_dt_interval(secs=F.lit(WATERMARK))).scalar()
    return trailing.where(F.col("window_end") <= closed_by)


# Live signals by name, for continuous runs.
SIGNALS = {
    "window_avg_speed": lambda s: signals.window_avg_speed(s, WINDOW, SLIDE, WATERMARK),
    "window_avg_speed_event_time": lambda s: signals.window_avg_speed(s, WINDOW, SLIDE, WATERMARK, time_col="action_time"),
    "trailing_avg_speed": lambda s: signals.trailing_avg_speed(s, TRAILING, SLIDE, WATERMARK),
    "trailing_avg_speed_arrival": lambda s: signals.trailing_avg_speed_on_arrival(s, TRAILING, SLIDE, WATERMARK),
    "stream_checkpoint_flow": lambda s: signals.checkpoint_flow_windows(s, FLOW_WINDOW, WATERMARK),
    "stream_multi_area_alerts": lambda s: signals.multi_area_alerts(s, ALERT_WINDOW, 2, WATERMARK),
}


def start_signal(
    spark: SparkSession,
    name: str,
    stream: DataFrame,
    checkpoint: str,
    format: str = "console",
    path: str | None = None,
    trigger_seconds: int = SLIDE,
    num_rows: int | None = None,
    history: str | None = None,
):
    """Start a live signal on a decoded passage stream, firing every
    ``trigger_seconds``; returns the running query. The checkpoint keeps source
    offsets and window state across restarts. ``live_congestion_alerts``
    compares with the passages in the data folder ``history``."""
    use_utc(spark)
    if name == "live_congestion_alerts":
        signal = congestion_signal(spark, stream, history)
    else:
        signal = SIGNALS[name](stream)
    return write_stream(
        signal, checkpoint, format=format, path=path, trigger_seconds=trigger_seconds, num_rows=num_rows
    )

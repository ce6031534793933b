"""Stream sinks with checkpoints: tables, files, the console, and arrival-time runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_stream(
    df: DataFrame,
    checkpoint: str,
    format: str = "console",
    path: str | None = None,
    trigger_seconds: int | None = 5,
    available_now: bool = False,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    num_rows: int | None = None,
    **options,
) -> StreamingQuery:
    """Start a checkpointed streaming write.

    The checkpoint records source offsets and window state, so a restarted query
    resumes where it stopped. File sinks commit each batch through their own
    log, so a batch replayed after a failure is not written twice. The console
    sink prints rows untruncated (``num_rows`` caps the rows shown per batch).
    ``available_now`` processes what is there and stops; otherwise the query
    fires every ``trigger_seconds``.
    """
    writer = df.writeStream.outputMode(output_mode).format(format).option("checkpointLocation", checkpoint)
    if format == "console":
        writer = writer.option("truncate", "false")
        if num_rows:
            writer = writer.option("numRows", str(num_rows))
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.options(**options)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def run_to_table(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Process everything available into a file table and stop (a catch-up run).

    Re-running with the same checkpoint processes only records not yet written.
    """
    query = write_stream(df, checkpoint, format=fmt, path=path, available_now=True, partition_by=partition_by)
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream to {path} failed: {err}")

"""Shared setup of the jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gantry.session import fresh_path


def use_utc(spark: SparkSession) -> None:
    """Passage times are UTC; hour and day boundaries are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_tasks(spark: SparkSession) -> None:
    """Shuffles start with many partitions, which adaptive execution joins to tasks of up to 32 MB.

    With few partitions, or larger ones, the memory of one task would grow with the
    tables. What the session has set itself stays.
    """
    partitions = max(512, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sizes = {"coalescePartitions.initialPartitionNum": str(partitions), "advisoryPartitionSizeInBytes": "32m"}
    for name, value in sizes.items():
        if spark.conf.get(f"spark.sql.adaptive.{name}", None) is None:
            spark.conf.set(f"spark.sql.adaptive.{name}", value)


@contextmanager
def task_input(spark: SparkSession, files: str, shuffled: str | None = None) -> Iterator[None]:
    """Within the ``with`` block, a task takes up to ``files`` bytes of files and about ``shuffled`` bytes of a shuffle.

    A task that sorts rows, or sends all of them on, holds what it takes, and packed passages
    need some ten times as much memory as in a file. Afterwards the session is as before.
    """
    sizes = {"spark.sql.files.maxPartitionBytes": files, "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffled}
    sizes = {name: size for name, size in sizes.items() if size}
    before = {name: spark.conf.get(name, None) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        yield
    finally:
        for name, size in before.items():
            spark.conf.unset(name) if size is None else spark.conf.set(name, size)


def store(df: DataFrame) -> DataFrame:
    """``df`` written to the work folder and read back, so that what follows does not compute it again."""
    path = fresh_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""The curated passages and their daily flow summary, two tables that always change together.

A run writes its rows under its own ``run`` partition of each day and then lists
the days it changed in ``commits``, in one small file. The views ``curated_passages``
and ``checkpoint_days`` show listed runs only, so a run that fails at any point,
even with its driver, leaves both as they were. One run at a time.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.schema import PASSAGE_COLUMNS
from gantry.sources.catalog import by_day, within_days

TABLES = (
    "passage_runs (monitor_id STRING, camera_id STRING, car STRING, action_time TIMESTAMP, speed INT, "
    "road_id STRING, area_id STRING, date DATE, run STRING) USING parquet PARTITIONED BY (date, run)",
    "flow_runs (monitor_id STRING, passages BIGINT, date DATE, run STRING) USING parquet PARTITIONED BY (date, run)",
    "commits (date DATE, run STRING) USING parquet",
)


def create_curated(spark: SparkSession, database: str) -> None:
    """Create tables and views in an existing database when absent."""
    for table in TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table}")
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {database}.curated_passages AS SELECT {', '.join(PASSAGE_COLUMNS)} "
        f"FROM {database}.passage_runs LEFT SEMI JOIN {database}.commits USING (date, run)"
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {database}.checkpoint_days AS SELECT date, monitor_id, passages "
        f"FROM {database}.flow_runs LEFT SEMI JOIN "
        f"(SELECT date, max(run) AS run FROM {database}.commits GROUP BY date) USING (date, run)"
    )


def _append(rows: DataFrame, table: str) -> None:
    rows.select(*rows.sparkSession.table(table).columns).write.insertInto(table)


def commit(days: DataFrame, database: str) -> None:
    """Make the rows of a run visible: ``days`` has ``date, run`` for each day it changed."""
    _append(days.coalesce(1), f"{database}.commits")


def add_passages(spark: SparkSession, database: str, added: DataFrame) -> None:
    """Add rows that the curated table does not hold, and renew the summary of their days.

    ``added`` is read several times and should be stored.
    """
    run = F.lit(f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}").alias("run")
    rows = added.select(*PASSAGE_COLUMNS)
    days = rows.select("date").distinct()
    before = within_days(spark.table(f"{database}.curated_passages"), rows).join(days, "date", "left_semi")
    flow = before.unionByName(rows).groupBy("date", "monitor_id").agg(F.count(F.lit(1)).alias("passages"))
    _append(by_day(rows).select("*", run), f"{database}.passage_runs")
    _append(by_day(flow).select("*", run), f"{database}.flow_runs")
    commit(days.select("date", run), database)

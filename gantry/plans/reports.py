"""Standard text reports: which job, which fields, in which order.

``write_standard_report(spark, name, root, out)`` runs the job of that name
over the data folder and writes its report folder under ``out/<name>``; read
the part files in file-name order to get the lines in order.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.operators import areas, flow, logs, routes, speed
from gantry.operators.ordering import dense_positions
from gantry.plans import batch
from gantry.plans.common import use_utc
from gantry.session import fresh_path
from gantry.sources.catalog import by_day
from gantry.sources.reports import report_line, write_report
from gantry.sources.tables import read_passages

# name: (job, fields of a line, order of the lines)
REPORTS = {
    "checkpoint_flow": (batch.checkpoint_flow, ["monitor_id", "flow"], ["flow", "monitor_id"]),
    "top_checkpoint_vehicles": (batch.top_checkpoint_vehicles, ["monitor_id", "car"], None),
    "speed_ranking": (batch.speed_ranking, ["monitor_id"], ["rank"]),
    "checkpoint_log": (batch.checkpoint_log, ["action_time", "car"], ["position"]),
    "top_roads": (batch.top_roads, ["road_id", "area_id", "flow"], ["rank"]),
    "camera_health": (batch.camera_health, ["monitor_id", "faulty_cameras"], ["monitor_id"]),
    "health_summary": (
        batch.health_summary,
        ["normal_monitors", "normal_cameras", "abnormal_monitors", "abnormal_cameras"],
        None,
    ),
    "route_conversion": (batch.route_conversion_lines, ["car", "report"], ["car"]),
    "multi_area_vehicles": (batch.multi_area_vehicles, ["car", "areas"], ["car"]),
    "sampled_tracks": (batch.sampled_tracks, ["car", "track"], ["car"]),
}

# Reports written together: camera health comes with the network totals.
COMPANIONS = {"camera_health": ["health_summary"]}


def write_standard_report(spark: SparkSession, name: str, root: str, out: str, **params) -> list[str]:
    """Write the report ``name`` (and its companions); return the folders written.

    ``params`` replace the job's standard parameters, such as ``route`` or ``day``."""
    written = []
    for report in [name] + COMPANIONS.get(name, []):
        job, fields, order = REPORTS[report]
        folder = os.path.join(out, report)
        write_report(job(spark, root, **(params if report == name else {})), folder, fields, order_by=order)
        written.append(folder)
    return written


def write_deduplicated_table(spark: SparkSession, root: str, path: str) -> None:
    """Write the deduplicated passages as a table partitioned by ``date``."""
    by_day(batch.dedupe_passages(spark, root)).write.partitionBy("date").parquet(path)


def daily_report_lines(
    passages: DataFrame, day: str, monitor: str, n: int, start: str, end: str, route: list[str]
) -> DataFrame:
    """``report, position, line`` of all reports on the passages filed under ``day``.

    ``monitor`` is the checkpoint of the log, ``n`` the number of busiest roads,
    ``start`` and ``end`` (``HH:mm:ss``) the range in which a plate must not show up in several areas.
    """
    p = passages.where(F.col("date") == F.lit(day).cast("date"))
    midnight = dt.date.fromisoformat(day) + dt.timedelta(days=1)

    def by_car(df: DataFrame) -> DataFrame:
        # Numbered per beginning of the plate, so that no task orders all vehicles.
        begin = F.coalesce(F.substring("car", 1, 4), F.lit(""))
        return dense_positions(df, [F.col("car")], [(begin, True)])

    flows = flow.checkpoint_flow(p)
    least_first = flows.select(F.max("rank")).scalar() - F.col("rank") + 1
    reports = {
        "checkpoint_flow": (flows.withColumn("position", least_first), ["monitor_id", "flow"]),
        "speed_ranking": (speed.speed_ranking(p).withColumnRenamed("rank", "position"), ["monitor_id"]),
        "checkpoint_log": (logs.checkpoint_log(p, day, monitor), ["action_time", "car"]),
        "top_roads": (
            flow.top_roads(p, f"{day} 00:00:00", f"{midnight} 00:00:00", n=n).withColumnRenamed("rank", "position"),
            ["road_id", "area_id", "flow"],
        ),
        "multi_area_vehicles": (by_car(areas.multi_area_vehicles(p, f"{day} {start}", f"{day} {end}")), ["car", "areas"]),
        "route_conversion_lines": (by_car(routes.route_conversion_lines(p, route)), ["car", "report"]),
    }
    lines = None
    for name, (rows, fields) in reports.items():
        part = rows.select(
            F.lit(name).alias("report"), F.col("position").cast("long").alias("position"), report_line(rows, fields).alias("line")
        )
        lines = part if lines is None else lines.unionByName(part)
    return lines


def daily_reports(
    spark: SparkSession,
    root: str,
    day: str = batch.LOG_DAY,
    monitor: str = batch.LOG_MONITOR,
    n: int = batch.ROAD_TOP_N,
    start: str = "08:00:00",
    end: str = "08:10:00",
    route: list[str] = batch.ROUTE,
    out: str | None = None,
) -> DataFrame:
    """The text reports of one day: each is written to ``out/<report>``, all their lines are returned.

    ``out`` must not hold these reports yet; by default it is a new folder in the work folder.
    """
    use_utc(spark)
    path = fresh_path(spark, "daily-reports")
    made = daily_report_lines(read_passages(spark, root), day, monitor, n, start, end, route)
    made.write.parquet(f"{path}/lines")
    lines = spark.read.schema(made.schema).parquet(f"{path}/lines")
    for row in lines.select("report").distinct().collect():  # six names at most
        one = lines.where(F.col("report") == row.report)
        write_report(one, os.path.join(out or path, row.report), ["line"], order_by=["position"])
    return lines

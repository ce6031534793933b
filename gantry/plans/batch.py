"""Batch analyses over a data folder, with their standard parameters.

Each function takes ``(spark, root)`` and returns the analysis of the folder's
tables as a lazy DataFrame. The parameters below are the defaults of the
standard reports; the jobs behind text reports take other values by name, the
operators in ``gantry.operators`` take all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gantry.operators import (
    areas,
    clocks,
    common_routes,
    export,
    flow,
    health,
    incidents,
    logs,
    quality,
    routes,
    sampling,
    speed,
    trips,
    windows,
)
from gantry.plans.common import store, use_small_tasks, use_utc
from gantry.sources import feed as feed_codec
from gantry.sources.lines import parse_passage_lines as _parse
from gantry.sources.tables import read_cameras, read_checkpoints, read_passage_feed, read_passage_lines, read_passages

# Standard report parameters.
TOP_N = 5                                   # busiest checkpoints
ROAD_TOP_N = 3                              # busiest roads
SPEED_TOP_K = 10                            # highest speeds
LOG_DAY = "2024-03-11"                      # checkpoint log day
LOG_DAYS = ("2024-03-11", "2024-03-13")     # checkpoint log range, inclusive
LOG_MONITOR = "0001"                        # checkpoint of the logs
ROAD_RANGE = ("2024-03-05 00:00:00", "2024-03-10 00:00:00")       # exclusive
CLONE_RANGE = ("2024-03-11 08:00:00", "2024-03-11 08:10:00")      # inclusive
SAMPLE_RANGE = ("2024-03-11 00:00:00", "2024-03-12 00:00:00")     # exclusive
SAMPLE_TARGET = 100
SAMPLE_SEED = 1
VOLUME_RANGE = ("2024-03-04 00:00:00", "2024-03-18 00:00:00")     # exclusive
FORECAST_DAY = "2024-03-17"
ROUTE = ["0001", "0002", "0003", "0004", "0005"]


def _p(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_passages(spark, root)


def checkpoint_flow(spark: SparkSession, root: str) -> DataFrame:
    """Every checkpoint ranked by flow."""
    return flow.checkpoint_flow(_p(spark, root))


def busiest_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """The five busiest checkpoints."""
    return flow.busiest_checkpoints(_p(spark, root), TOP_N)


def top_checkpoint_vehicles(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """Plates of every passage at the five busiest checkpoints."""
    return flow.top_checkpoint_vehicles(_p(spark, root), n)


def top_checkpoint_vehicle_details(spark: SparkSession, root: str) -> DataFrame:
    """Full passages at the five busiest checkpoints."""
    return flow.top_checkpoint_vehicles(_p(spark, root), TOP_N, details=True)


def speed_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoints from fastest to slowest traffic."""
    return speed.speed_ranking(_p(spark, root))


def checkpoint_log(
    spark: SparkSession, root: str, day: str = LOG_DAY, monitor: str = LOG_MONITOR
) -> DataFrame:
    """Vehicles at the log checkpoint on the log day, earliest first."""
    return logs.checkpoint_log(_p(spark, root), day, monitor)


def checkpoint_log_range(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles at the log checkpoint on each day of the log range."""
    return logs.checkpoint_log(_p(spark, root), LOG_DAYS[0], LOG_MONITOR, end_date=LOG_DAYS[1])


def top_roads(
    spark: SparkSession, root: str, start: str = ROAD_RANGE[0], end: str = ROAD_RANGE[1], n: int = ROAD_TOP_N
) -> DataFrame:
    """The three busiest (road, area) pairs in the road range."""
    return flow.top_roads(_p(spark, root), start, end, n=n)


def top_roads_per_area(spark: SparkSession, root: str) -> DataFrame:
    """The three busiest roads of each area in the road range."""
    return flow.top_roads(_p(spark, root), *ROAD_RANGE, n=ROAD_TOP_N, per_area=True)


def top_speeds(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest speeds."""
    return speed.top_speeds(_p(spark, root), SPEED_TOP_K)


def camera_health(spark: SparkSession, root: str) -> DataFrame:
    """Silent registered cameras per checkpoint (set rule)."""
    return health.camera_health(_p(spark, root), read_cameras(spark, root))


def health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Network camera-health totals (set rule)."""
    return health.health_summary(_p(spark, root), read_cameras(spark, root))


def camera_health_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Camera health under the count rule."""
    return health.camera_health(_p(spark, root), read_cameras(spark, root), rule="count")


def health_summary_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Network camera-health totals under the count rule."""
    return health.health_summary(_p(spark, root), read_cameras(spark, root), rule="count")


def daily_camera_health(spark: SparkSession, root: str) -> DataFrame:
    """Registered cameras silent on each filed day."""
    return health.daily_camera_health(_p(spark, root), read_cameras(spark, root))


def camera_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Last report and passage count of each registered camera."""
    return health.camera_last_seen(_p(spark, root), read_cameras(spark, root))


def unregistered_cameras(spark: SparkSession, root: str) -> DataFrame:
    """Reporting cameras missing from the registry."""
    return health.unregistered_cameras(_p(spark, root), read_cameras(spark, root))


def observed_cameras(spark: SparkSession, root: str) -> DataFrame:
    """The registry derived from traffic."""
    return health.observed_cameras(_p(spark, root))


def checkpoint_vehicle_counts(spark: SparkSession, root: str) -> DataFrame:
    """Passages and distinct vehicles per checkpoint."""
    return flow.checkpoint_vehicle_counts(_p(spark, root))


def approx_checkpoint_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct vehicles per checkpoint."""
    return flow.approx_checkpoint_vehicles(_p(spark, root))


def daily_checkpoint_flow(spark: SparkSession, root: str) -> DataFrame:
    """Passages per checkpoint per filed day."""
    return flow.daily_checkpoint_flow(_p(spark, root))


def normalize_ids(spark: SparkSession, root: str) -> DataFrame:
    """Passages with zero-padded ids."""
    return quality.normalize_ids(_p(spark, root))


def dedupe_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages without exact repeats."""
    use_small_tasks(spark)
    return quality.dedupe_passages(_p(spark, root))


def passage_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily data-quality counts."""
    return quality.passage_quality_by_day(_p(spark, root))


def sorted_export(spark: SparkSession, root: str) -> DataFrame:
    """All passages numbered in one total order."""
    return export.sorted_export(_p(spark, root))


def publish_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages as keyless feed messages."""
    return feed_codec.encode_passages(_p(spark, root))


def trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's checkpoint path."""
    return routes.trajectories(_p(spark, root))


def daily_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's checkpoint path per day."""
    return routes.daily_trajectories(_p(spark, root))


def checkpoint_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Origin-destination counts of consecutive checkpoints."""
    return routes.checkpoint_transitions(_p(spark, root))


def route_conversion(spark: SparkSession, root: str, route: list[str] = ROUTE) -> DataFrame:
    """Per-vehicle funnel along the standard route."""
    return routes.route_conversion(_p(spark, root), route)


def route_conversion_lines(spark: SparkSession, root: str, route: list[str] = ROUTE) -> DataFrame:
    """The route funnel as one report line per vehicle."""
    return routes.route_conversion_lines(_p(spark, root), route)


def route_funnel_totals(spark: SparkSession, root: str) -> DataFrame:
    """Network-wide route funnel."""
    return routes.route_funnel_totals(_p(spark, root), ROUTE)


def multi_area_vehicles(
    spark: SparkSession, root: str, start: str = CLONE_RANGE[0], end: str = CLONE_RANGE[1]
) -> DataFrame:
    """Plates in several areas within the cloning range."""
    return areas.multi_area_vehicles(_p(spark, root), start, end)


def area_jump_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Area changes of one plate within ten minutes."""
    return areas.area_jump_alerts(_p(spark, root))


def speeding_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles with high-speed passages per day."""
    return speed.speeding_vehicles(_p(spark, root))


def road_speed_bands(spark: SparkSession, root: str) -> DataFrame:
    """Roads from fastest to slowest traffic."""
    return speed.road_speed_bands(_p(spark, root))


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles per hour and the sampling fraction."""
    return sampling.hourly_volume(_p(spark, root), *SAMPLE_RANGE, target=SAMPLE_TARGET)


def sample_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """The reproducible hourly sample of vehicles."""
    return sampling.sample_vehicles(_p(spark, root), *SAMPLE_RANGE, target=SAMPLE_TARGET, seed=SAMPLE_SEED)


def sampled_tracks(
    spark: SparkSession,
    root: str,
    start: str = SAMPLE_RANGE[0],
    end: str = SAMPLE_RANGE[1],
    target: int = SAMPLE_TARGET,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Tracks of the sampled vehicles."""
    return sampling.sampled_tracks(_p(spark, root), start, end, target=target, seed=seed)


def sampled_tracks_repeated(spark: SparkSession, root: str) -> DataFrame:
    """Tracks repeated once per drawn hour."""
    return sampling.sampled_tracks(
        _p(spark, root), *SAMPLE_RANGE, target=SAMPLE_TARGET, seed=SAMPLE_SEED, repeat_per_draw=True
    )


def approx_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct vehicles per hour."""
    return sampling.approx_hourly_volume(_p(spark, root), *VOLUME_RANGE)


def hourly_checkpoint_flow(spark: SparkSession, root: str) -> DataFrame:
    """Passages per checkpoint per hour."""
    return flow.hourly_checkpoint_flow(_p(spark, root))


def hourly_road_area_flow(spark: SparkSession, root: str) -> DataFrame:
    """Passages per road and area per hour."""
    return flow.hourly_road_area_flow(_p(spark, root))


def hourly_checkpoint_speed(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per checkpoint per hour."""
    return speed.hourly_checkpoint_speed(_p(spark, root))


def window_avg_speed_batch(spark: SparkSession, root: str) -> DataFrame:
    """300 s / 5 s sliding mean speed per checkpoint on sighting time."""
    return windows.sliding_avg_speed(_p(spark, root), 300, 5)


def vehicle_log(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the most seen plate, in order."""
    return logs.vehicle_log(_p(spark, root))


def vehicle_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per vehicle."""
    return logs.vehicle_profiles(_p(spark, root))


def camera_flow(spark: SparkSession, root: str) -> DataFrame:
    """Cameras ranked by flow."""
    return flow.camera_flow(_p(spark, root))


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Busiest hour per checkpoint and day."""
    return flow.peak_hours(_p(spark, root))


def parse_passage_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines parsed, each bad line flagged with its reason."""
    use_utc(spark)
    return _parse(read_passage_lines(spark, root), on_error="flag")


def decode_passage_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed records decoded into passage columns."""
    use_utc(spark)
    return feed_codec.decode_feed(read_passage_feed(spark, root))


def route_conversion_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per-vehicle, per-day funnel along the standard route."""
    return routes.route_conversion_by_day(_p(spark, root), ROUTE)


def checkpoint_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Moves and travel seconds between consecutive checkpoints."""
    return routes.checkpoint_travel_times(_p(spark, root))


def checkpoint_speed_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Speed quartiles per checkpoint and hour."""
    return speed.checkpoint_speed_quartiles(_p(spark, root))


def camera_outages(spark: SparkSession, root: str) -> DataFrame:
    """Silent stretches longer than an hour per camera."""
    return health.camera_outages(_p(spark, root))


def vehicle_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's trips with origin and destination."""
    return trips.vehicle_trips(_p(spark, root))


def vehicles_on_road(spark: SparkSession, root: str) -> DataFrame:
    """How many vehicles are under way at every minute."""
    return trips.vehicles_on_road(_p(spark, root))


def impossible_travel_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Sightings of one plate too far apart for the time between them."""
    return trips.impossible_travel_alerts(_p(spark, root), read_checkpoints(spark, root))


def companion_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of vehicles travelling together on a day."""
    return trips.companion_vehicles(_p(spark, root))


def flow_forecast(spark: SparkSession, root: str, day: str = FORECAST_DAY) -> DataFrame:
    """Expected flow of every checkpoint in each hour of a day."""
    return flow.flow_forecast(_p(spark, root), day)


def speed_incidents(spark: SparkSession, root: str) -> DataFrame:
    """When and where traffic suddenly slowed down."""
    return incidents.speed_incidents(_p(spark, root), store)


def frequent_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes of any length taken by at least 50 vehicles."""
    use_small_tasks(spark)
    return common_routes.frequent_routes(_p(spark, root), store)


def camera_clock_errors(spark: SparkSession, root: str) -> DataFrame:
    """How far each camera's clock is off."""
    return clocks.clock_errors(store(clocks.camera_moves(_p(spark, root))), store)

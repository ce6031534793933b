"""Trips of vehicles, vehicles that travel together and sightings too far apart to be one vehicle."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gantry.operators.ordering import adjacent_pairs, dense_positions, in_small_parts, time_bucket
from gantry.schema import UNREADABLE_PLATE


# Seconds of the slices in which trips are looked for first.
SLICE = 6 * 3600


def _with_start(rows: DataFrame, keys: list[str], begin: str, end: str, max_gap: int, name: str) -> DataFrame:
    """Adds ``name``: when the trip of a row began. A trip of ``keys`` ends if nothing begins within ``max_gap`` seconds."""
    along = Window.partitionBy(*keys).orderBy(begin)
    before = F.max(end).over(along.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.unix_micros(begin) - F.unix_micros(before) > max_gap * 1_000_000, F.lit(True))
    marked = rows.withColumn(name, F.when(new, F.col(begin)))
    return marked.withColumn(name, F.last(name, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0)))


def vehicle_trips(p: DataFrame, max_gap: int = 1800) -> DataFrame:
    """``car, start_time, end_time, origin, destination, passages, checkpoints``: one row per trip.

    A sighting more than ``max_gap`` seconds after the one before starts a new
    trip. Trips are found in slices of time first, so that a plate that is seen very
    often is spread over many tasks. Those that go on in the next slice are then put together, from
    one row per checkpoint. Rows without a time or a plate are left out.
    """
    timed = p.where("action_time IS NOT NULL AND car IS NOT NULL").select("car", "monitor_id", "action_time")
    sliced = in_small_parts(timed.withColumn("_slice", time_bucket(F.col("action_time"), SLICE)), "car", "_slice")
    parts = (
        _with_start(sliced, ["car", "_slice"], "action_time", "action_time", max_gap, "_begin")
        .groupBy("car", "_slice", "_begin", "monitor_id")
        .agg(
            F.min("action_time").alias("_first"),
            F.max("action_time").alias("_last"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    return (
        _with_start(in_small_parts(parts.drop("_slice"), "car"), ["car"], "_begin", "_last", max_gap, "start_time")
        .groupBy("car", "start_time")
        .agg(
            F.max("_last").alias("end_time"),
            F.min(F.struct("_first", "monitor_id"))["monitor_id"].alias("origin"),
            F.max(F.struct("_last", "monitor_id"))["monitor_id"].alias("destination"),
            F.sum("_rows").alias("passages"),
            F.count_distinct("monitor_id").alias("checkpoints"),
        )
    )


def vehicles_on_road(p: DataFrame, max_gap: int = 1800) -> DataFrame:
    """``minute, vehicles``: how many trips are under way at each full UTC minute.

    A trip of ``vehicle_trips`` counts from its start to its end, both included.
    Unreadable plates name no vehicle and are left out. Minutes at which nobody is
    under way are listed too, from the first start to the last end.

    Trips are summed up as changes of the count before any order is needed: the
    running total sees one row for each minute at which something changes, however
    heavy the traffic.
    """
    trips = vehicle_trips(p.where(F.col("car") != UNREADABLE_PLATE), max_gap)
    begin, end = (F.unix_micros(c) for c in ("start_time", "end_time"))
    last = F.floor(end / 60_000_000)
    enter, leave = -F.floor(-begin / 60_000_000), last + 1
    # The minute that holds the start opens the range, even if the trip is first counted at the next one.
    changes = F.array(
        F.struct(F.floor(begin / 60_000_000).alias("at"), F.lit(0).alias("by")),
        F.struct(enter.alias("at"), F.lit(1).alias("by")),
        F.struct(leave.alias("at"), F.lit(-1).alias("by")),
    )
    changed = trips.select(F.inline(changes)).groupBy("at").agg(F.sum("by").alias("by"))
    in_time = Window.orderBy("at")
    runs = changed.select("at", F.lead("at").over(in_time).alias("next"), F.sum("by").over(in_time).alias("vehicles"))
    minutes = runs.where(F.col("next").isNotNull()).select(F.explode(F.sequence("at", F.col("next") - 1)).alias("at"), "vehicles")
    return minutes.select(F.timestamp_seconds(F.col("at") * 60).alias("minute"), "vehicles")


def impossible_travel_alerts(p: DataFrame, checkpoints: DataFrame, max_speed: int = 260) -> DataFrame:
    """``car, from_time, from_monitor, to_time, to_monitor, distance_m, speed_kmh``: consecutive
    sightings of a plate that a vehicle at ``max_speed`` km/h could not both have caused.

    ``checkpoints`` has ``monitor_id, easting, northing`` in metres. Sightings
    at checkpoints without a position are ignored. ``speed_kmh`` is null for two
    places at the same time.
    """
    places = checkpoints.where("easting IS NOT NULL AND northing IS NOT NULL")
    placed = p.where(F.col("action_time").isNotNull()).join(places, "monitor_id")
    order = ["action_time", "monitor_id", "easting", "northing"]
    pairs = adjacent_pairs(placed, ["car"], order, time_bucket(F.col("action_time")))
    east, north = F.col("to_easting") - F.col("from_easting"), F.col("to_northing") - F.col("from_northing")
    seconds = (F.unix_micros("to_action_time") - F.unix_micros("from_action_time")) / 1_000_000
    moves = pairs.where("from_monitor_id <> to_monitor_id").select(
        "car",
        F.col("from_action_time").alias("from_time"),
        F.col("from_monitor_id").alias("from_monitor"),
        F.col("to_action_time").alias("to_time"),
        F.col("to_monitor_id").alias("to_monitor"),
        F.sqrt((east * east + north * north).cast("double")).alias("distance_m"),
        seconds.alias("_seconds"),
    )
    # 1 m/s is 18/5 km/h; whole factors keep the limit itself exact.
    too_far = moves.where(18 * F.col("distance_m") > 5 * max_speed * F.col("_seconds"))
    speed = F.try_divide(F.col("distance_m") * 3.6, F.col("_seconds"))
    return too_far.withColumn("speed_kmh", speed).drop("_seconds")


def meetings(key: tuple, rows: pa.Table, max_gap: int, most: int = 1 << 22) -> pa.Table:
    """Who met whom at one checkpoint on one day: ``day, monitor_id, one, at, other, later``.

    ``rows`` has the number of a vehicle, ``one``, and a time ``at`` in microseconds. Each pair of
    different vehicles at most ``max_gap`` apart is listed once, with the lower number:
    ``other`` holds the vehicles that a sighting met and ``later`` how much later they came.
    About ``most`` pairs are looked at together.
    """
    at, one = rows["at"].to_numpy(), rows["one"].to_numpy()
    order = np.lexsort((one, at))
    at, one = at[order], one[order]
    once = np.append(True, (np.diff(at) != 0) | (np.diff(one) != 0))
    at, one = at[once], one[once]
    near = np.searchsorted(at, at + max_gap, "right") - np.arange(len(at)) - 1  # sightings after each that are near
    total, found = near.cumsum(), []
    cuts = np.unique(np.searchsorted(total, np.arange(most, total[-1] + most, most), "right"))
    for begin, end in pairwise([0, *cuts[(cuts > 0) & (cuts < len(at))], len(at)]):
        n = near[begin:end]
        first = np.repeat(np.arange(begin, end), n)
        second = first + 1 + np.arange(len(first)) - np.repeat(n.cumsum() - n, n)
        a, b = np.where(one[first] < one[second], (first, second), (second, first))[:, one[first] != one[second]]
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        own, starts = np.unique(a, return_index=True)
        starts = pa.array(np.append(starts, len(a)), pa.int32())
        lists = [pa.ListArray.from_arrays(starts, pa.array(x, kind)) for x, kind in ((one[b], pa.int32()), (at[b] - at[a], pa.int64()))]
        columns = [pa.repeat(k, len(own)) for k in key] + [pa.array(one[own], pa.int32()), pa.array(at[own])] + lists
        found.append(pa.table(columns, names=["day", "monitor_id", "one", "at", "other", "later"]))
    return pa.concat_tables(found)


def companions(key: tuple, met: pa.Table, min_checkpoints: int) -> pa.Table:
    """Pairs that met at ``min_checkpoints`` different checkpoints, from all ``meetings`` of some vehicles on one day."""
    other, later = (met[c].combine_chunks() for c in ("other", "later"))
    row = pc.list_parent_indices(other).to_numpy()
    other, later = other.flatten().to_numpy(), later.flatten().to_numpy()
    place = met["monitor_id"].combine_chunks().dictionary_encode().indices.to_numpy()[row]
    one, at = met["one"].to_numpy()[row], met["at"].to_numpy()[row]
    order = np.lexsort((place, other, one))
    one, other, place, at, later = (c[order] for c in (one, other, place, at, later))
    new_pair = np.append(True, (np.diff(one) != 0) | (np.diff(other) != 0))
    starts = np.flatnonzero(new_pair)
    places = np.add.reduceat(new_pair | np.append(True, np.diff(place) != 0), starts, dtype=np.int64)
    first, last = np.minimum.reduceat(at + np.minimum(later, 0), starts), np.maximum.reduceat(at + np.maximum(later, 0), starts)
    kept = places >= min_checkpoints
    columns = [pa.repeat(key[0], int(kept.sum())), *(pa.array(c[kept]) for c in (one[starts], other[starts], places))]
    columns += [pa.array(c[kept], pa.timestamp("us", "UTC")) for c in (first, last)]
    return pa.table(columns, names=["day", "one", "other", "checkpoints", "first_met", "last_met"])


def companion_vehicles(p: DataFrame, max_gap: int = 60, min_checkpoints: int = 3) -> DataFrame:
    """``day, car_a, car_b, checkpoints, first_met, last_met``: pairs of vehicles that passed at least
    ``min_checkpoints`` checkpoints within ``max_gap`` seconds of each other on one UTC day.

    Vehicles are numbered, and each sighting keeps all vehicles it met in one array, so that
    the many chance meetings take a few bytes each on their way to the task that counts
    them. The unreadable plate meets nearly every vehicle; its pairs are counted with the
    other vehicle.
    """
    seen = p.where("action_time IS NOT NULL AND monitor_id IS NOT NULL")
    unreadable = F.col("car") == UNREADABLE_PLATE
    plates = dense_positions(
        seen.where("car IS NOT NULL").select("car").distinct(),
        [unreadable, F.col("car")],
        [(unreadable, True), (F.substring("car", 1, 3), True)],
        name="number",
    )
    numbered = seen.join(plates, "car").select(
        F.to_date("action_time").alias("day"), "monitor_id", F.col("number").cast("int").alias("one"), F.unix_micros("action_time").alias("at")
    )
    met = numbered.groupBy("day", "monitor_id").applyInArrow(
        lambda key, rows: meetings(key, rows, max_gap * 1_000_000),
        "day date, monitor_id string, one int, at long, other array<int>, later array<long>",
    )
    # All meetings of a vehicle's day are in one group, with those of a few other vehicles.
    pairs = met.groupBy("day", (F.col("one") % 256).alias("some")).applyInArrow(
        lambda key, met: companions(key, met, min_checkpoints),
        "day date, one int, other int, checkpoints long, first_met timestamp, last_met timestamp",
    )
    for end in ("one", "other"):
        pairs = pairs.join(plates.select(F.col("number").alias(end), F.col("car").alias(f"_{end}")), end)
    cars = F.least("_one", "_other").alias("car_a"), F.greatest("_one", "_other").alias("car_b")
    return pairs.select("day", *cars, "checkpoints", "first_met", "last_met")

"""Routes of any length that many vehicles take."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.schema import UNREADABLE_PLATE


def split_trips(batches: Iterable[pa.RecordBatch], max_gap: int) -> Iterator[pa.RecordBatch]:
    """``car, stops``: the trips with two or more stops, from sightings sorted by vehicle, time and checkpoint.

    A trip that may go on in the next batch waits for it.
    """
    waiting = None
    for batch in chain(batches, [None]):
        parts = [b for b in (waiting, batch) if b is not None and b.num_rows]
        if not parts:
            continue
        seen = pa.Table.from_batches(parts).combine_chunks()
        car, monitor = seen["car"], seen["monitor_id"]
        time = seen["action_time"].cast(pa.int64()).to_numpy()
        other_car, moved = (pc.not_equal(c[1:], c[:-1]).to_numpy() for c in (car, monitor))
        starts = np.concatenate([[True], other_car | (np.diff(time) > max_gap * 1_000_000)])
        first = np.flatnonzero(starts)
        if batch is not None:  # the last trip is not over yet
            waiting = seen.slice(first[-1]).combine_chunks().to_batches()[0]
            end, first = first[-1], first[:-1]
        else:
            end = len(time)
        stops = np.flatnonzero((starts | np.concatenate([[True], moved]))[:end])
        offsets = np.append(np.searchsorted(stops, first), len(stops)).astype(np.int32)
        routes = pa.ListArray.from_arrays(pa.array(offsets), monitor.take(stops).combine_chunks())
        trips = pa.table({"car": car.take(first), "stops": routes})
        yield from trips.filter(np.diff(offsets) > 1).to_batches()


def trip_stops(p: DataFrame, max_gap: int = 1800) -> DataFrame:
    """``car, stops``: the checkpoints of each trip in travel order, for trips with two or more stops.

    Sightings more than ``max_gap`` seconds apart belong to different trips; the same
    checkpoint several times in a row is one stop. The unreadable plate names no vehicle and is left out.
    """
    seen = p.where(F.col("action_time").isNotNull() & (F.col("car") != UNREADABLE_PLATE))
    order = ["car", "action_time", "monitor_id"]
    seen = seen.select(*order).repartition("car").sortWithinPartitions(*order)
    return seen.mapInArrow(lambda batches: split_trips(batches, max_gap), "car string, stops array<string>")


def grow_routes(ways: pa.Table, min_vehicles: int, known: int) -> pa.Table:
    """``route, length, vehicles``: the frequent routes longer than ``known`` that begin where all ``ways`` do.

    ``ways`` has ``car, way`` for each place where a trip takes the first stops. A route is only
    followed further while it is frequent.
    """
    way = ways["way"].combine_chunks()
    size, begin = way.value_lengths().to_numpy(), way.offsets.to_numpy()[:-1]
    stops = way.values.dictionary_encode()
    stop, car = stops.indices.to_numpy().astype(np.int64), ways["car"].combine_chunks().dictionary_encode()
    cars, car = len(car.dictionary), car.indices.to_numpy().astype(np.int64)
    row, route, length, found = np.arange(len(way)), np.zeros(len(way), np.int64), 0, []
    while len(row):
        on = size[row] > length
        row, route = row[on], route[on]
        _, first, route = np.unique(route * len(stops.dictionary) + stop[begin[row] + length], return_index=True, return_inverse=True)
        vehicles = np.bincount(np.unique(route * cars + car[row]) // cars, minlength=len(first))
        length += 1
        frequent = vehicles >= min_vehicles
        if length > known:
            found += [(way[i].as_py()[:length], length, n) for i, n in zip(row[first[frequent]].tolist(), vehicles[frequent].tolist())]
        row, route = row[frequent[route]], route[frequent[route]]
    columns = zip(*found) if found else ([], [], [])
    types = {"route": pa.list_(pa.string()), "length": pa.int32(), "vehicles": pa.int64()}
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(types.items(), columns)})


def _grown(ways: DataFrame, min_vehicles: int, known: int) -> DataFrame:
    groups = ways.groupBy(F.col("way")[0], F.col("way")[1])
    return groups.applyInArrow(lambda same: grow_routes(same, min_vehicles, known), "route array<string>, length int, vehicles long")


def frequent_routes(
    p: DataFrame, store: Callable[[DataFrame], DataFrame], max_gap: int = 1800, min_vehicles: int = 50, reach: int = 16
) -> DataFrame:
    """``route, length, vehicles``: all routes of two or more stops that ``min_vehicles`` different cars took.

    From every stop of a trip the way ahead, ``reach`` stops long, goes to the group of its first
    two stops, where routes grow by one stop at a time while they are frequent. Where a route is
    still frequent at that length, the search goes on with ways twice as long. ``store``
    writes a DataFrame to the work folder and reads it back.
    """
    trips, found, known = trip_stops(p, max_gap), None, 1
    while True:
        ahead = F.transform(F.sequence(F.lit(1), F.size("stops") - known), lambda i: F.slice("stops", i, reach))
        ways = trips.where(F.size("stops") > known).select("car", F.explode(ahead).alias("way"))
        if found is not None:
            ways = ways.withColumn("route", F.slice("way", 1, known)).join(longest.select("route"), "route", "left_semi")
        grown = store(_grown(ways.select("car", "way"), min_vehicles, known))
        found = grown if found is None else found.unionByName(grown)
        longest = grown.where(F.col("length") == reach)
        if longest.isEmpty():
            return found
        known, reach = reach, 2 * reach

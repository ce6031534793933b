"""Misread plates, slowdowns, common routes and clock errors against plain Python on passages made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gantry.operators import common_routes, incidents, misreadings, trips
from gantry.plans.common import store
from gantry.schema import CHECKPOINT_SCHEMA, UNREADABLE_PLATE
from tests import fixtures
from tests.fixtures import D, t

START = dt.datetime(2019, 1, 15)


def drives(seed, cars=14, trips=12, monitors="12345"):
    """Cars on random trips, with repeated rows, pauses, several sightings at one place and missing values."""
    rng = random.Random(seed)
    rows = []
    for car in range(cars):
        for _ in range(trips):
            time = START + dt.timedelta(minutes=rng.randrange(4000))
            for _ in range(rng.randrange(1, 7)):
                monitor = rng.choice(monitors)
                rows.append((D, f"000{monitor}", f"0{monitor}{rng.randrange(2)}", f"京A0{car:04}", time, rng.randrange(20, 120), "11", "03"))
                time += dt.timedelta(seconds=rng.choice([60, 200, 600, 1799, 1800, 1801]))
    rows += rows[:20] + [(D, "0001", "010", "京A00001", None, 50, None, None)]
    return rows + [(*r[:3], UNREADABLE_PLATE, *r[4:]) for r in rows[:200]]


def by_car(rows, *columns):
    seen = defaultdict(set)
    for r in rows:
        if r[4] is not None and r[3] != UNREADABLE_PLATE:
            seen[r[3]].add((r[4], *(r[c] for c in columns)))
    return {car: sorted(s) for car, s in seen.items()}


def test_frequent_routes_match_all_parts_of_all_trips(spark):
    rows, cars = drives(1), defaultdict(set)
    for car, seen in by_car(rows, 1).items():
        trips = [[seen[0][1]]]
        for (before, _), (time, monitor) in zip(seen, seen[1:]):
            if (time - before).total_seconds() > 1800:
                trips.append([monitor])
            elif trips[-1][-1] != monitor:
                trips[-1].append(monitor)
        for trip in trips:
            for i in range(len(trip)):
                for j in range(i + 2, len(trip) + 1):
                    cars[tuple(trip[i:j])].add(car)
    expected = {(route, len(route), len(c)) for route, c in cars.items() if len(c) >= 3}
    assert max(length for _, length, _ in expected) >= 3
    found = common_routes.frequent_routes(fixtures.passages(spark, rows), store, min_vehicles=3).collect()
    assert len(found) == len(expected) and {(tuple(r.route), r.length, r.vehicles) for r in found} == expected
    assert common_routes.frequent_routes(fixtures.passages(spark, []), store).count() == 0
    found = common_routes.frequent_routes(fixtures.passages(spark, rows), store, min_vehicles=3, reach=2).collect()
    assert len(found) == len(expected) and {(tuple(r.route), r.length, r.vehicles) for r in found} == expected


def test_trips_do_not_depend_on_the_batches():
    rows = sorted((car, time, monitor) for car, seen in by_car(drives(5), 1).items() for time, monitor in seen)
    seen = pa.RecordBatch.from_pylist([dict(zip(("car", "action_time", "monitor_id"), r)) for r in rows])
    whole = [r for b in common_routes.split_trips([seen], 1800) for r in b.to_pylist()]
    assert max(len(r["stops"]) for r in whole) > 3
    for size in (1, 7):
        batches = (seen.slice(at, size) for at in range(0, len(rows), size))
        assert [r for b in common_routes.split_trips(batches, 1800) for r in b.to_pylist()] == whole


def test_frequent_routes_are_found_in_few_stores(spark):
    """Twenty stops in a row, taken by three made-up vehicles."""
    rows = [(D, f"{i:04}", "00011", car, START + dt.timedelta(minutes=i), 50, "11", "03") for car in "abc" for i in range(20)]
    stores = []
    found = common_routes.frequent_routes(fixtures.passages(spark, rows), lambda df: stores.append(df) or store(df), min_vehicles=3)
    assert found.count() == 190 and len(stores) == 2


@pytest.mark.parametrize("bucket", [60, 3600, 10**6])
def test_incidents_do_not_depend_on_the_time_slices(spark, bucket):
    rng, rows = random.Random(3), []
    for minute in range(0, 900, 2):  # two slow spells; one of them crosses an hour
        slow = 50 if 170 <= minute < 200 or 700 <= minute < 710 else 0
        for monitor in "12":
            speed = rng.randrange(60, 90) - slow * (monitor == "1")
            rows.append((D, f"000{monitor}", "011", "京A00001", START + dt.timedelta(minutes=minute), speed, "11", "03"))
    rows += rows[:9] + [(D, "0001", "011", "x", None, 1, None, None), (D, "0001", "011", "x", START, None, None, None)]
    distinct, speeds, expected = {r for r in rows if r[4] and r[5] is not None}, defaultdict(list), []
    for r in distinct:
        speeds[r[1], r[4].hour].append(r[5])
    for monitor in ("0001", "0002"):
        level, stretch = 0, []
        for time in [*sorted({r[4] for r in distinct if r[1] == monitor}), None]:
            now = [r[5] for r in distinct if r[1:5:3] == (monitor, time)]
            usual = sum(speeds[monitor, time.hour]) // len(speeds[monitor, time.hour]) if time else 0
            level = max(0, level + sum(usual - 10 - s for s in now)) if time else 0
            if level:
                stretch.append((level, time, len(now)))
                continue
            worst = max((s[0] for s in stretch), default=0)
            if worst >= 100:
                upto = next(i for i, s in enumerate(stretch) if s[0] == worst)
                expected.append((monitor, stretch[0][1], stretch[upto][1], worst, sum(s[2] for s in stretch[: upto + 1])))
            stretch = []
    assert len(expected) >= 2
    found = incidents.speed_incidents(fixtures.passages(spark, rows), store, threshold=100, bucket=bucket)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_misread_plates_go_back_to_the_only_vehicle_that_fits(spark):
    places = spark.createDataFrame([("0001", 0, 0), ("0002", 20_000, 0), ("0003", 90_000, 0), ("0004", None, 5)], CHECKPOINT_SCHEMA)

    def row(car, monitor, time, speed=50):
        return (D, monitor, "00011", car, time and t(time), speed, "11", "03")

    rows = [
        row("京A00001", "0001", "08:00:00"), row("京A00001", "0001", "08:20:00"), row("京A00001", "0001", "08:40:00"),
        row("京A0000", "0002", "08:10:00"), row("京A0000", "0002", "08:10:00", 60),  # a character short, twice the same sighting
        row("京A00091", "0003", "08:10:00"),  # too far away to get back in time
        row("京AA00001", "0004", "08:30:00"),  # a character too many, at a place without a position
        row("京A00007", "0001", "08:45:00"),  # never seen after that
        row("京A10001", "0001", "08:20:00"), row("京B00001", "0001", None),
        # One character away from two vehicles that both fit.
        *[row(car, "0001", f"{h}:00:00") for car in ("沪C11111", "沪C11122") for h in ("10", "11")],
        *[row(car, "0001", f"10:{m}:00") for car in ("沪C11111", "沪C11122") for m in ("10", "30")], row("沪C11112", "0001", "10:20:00"),
    ]
    p = fixtures.passages(spark, rows)
    found = misreadings.misread_plates(p, places)
    fitting = {("京A0000", t("08:10:00"), "0002"), ("京AA00001", t("08:30:00"), "0004"), ("京A10001", t("08:20:00"), "0001")}
    assert {tuple(r) for r in found.collect()} == {(*f, "京A00001") for f in fitting}
    repaired = misreadings.repair_plates(p, found)
    assert repaired.columns == p.columns
    want = [("京A00001" if (r[3], r[4], r[1]) in fitting else r[3], *r[:3], *r[4:]) for r in rows]
    assert sorted(map(repr, want)) == sorted(repr((r.car, *r[:3], *r[4:])) for r in repaired.collect())


@pytest.mark.parametrize("most", [7, 10**6])
def test_misread_plates_match_a_comparison_of_all_sightings(spark, most, monkeypatch):
    """Many near plates, made up, seen around the ends of the time slices, with few comparisons at a time."""
    rng, gap, speed = random.Random(4), 1800, 60
    positions = {"0001": (0, 0), "0002": (9_000, 0), "0003": (0, 30_000)}
    plates = ["京A111", "京A112", "京A12", "京A121", "沪A111", "京B111", "京A1111", "A111", "京A", "京", "A", ""]
    midnight = dt.datetime(2019, 1, 16)
    seen = {(rng.choice(plates), midnight + dt.timedelta(seconds=rng.randrange(-40, 40) * 300), rng.choice("1234")) for _ in range(260)}
    seen = {(car, time, f"000{monitor}") for car, time, monitor in seen}

    def near(a, b):
        short, long = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    def reached(one, other, seconds):
        (x, y), (u, v) = (positions.get(m, positions.get(n)) or (0, 0) for m, n in ((one, other), (other, one)))
        return 0 < seconds <= gap and 18 * ((x - u) ** 2 + (y - v) ** 2) ** 0.5 <= 5 * speed * seconds

    count, expected = Counter(car for car, _, _ in seen), set()
    for car, time, monitor in seen:
        fits = []
        for other in plates:
            if near(car, other) and count[other] > count[car]:
                waits = [((time - t).total_seconds(), m) for c, t, m in seen if c == other]
                if all(any(reached(monitor, m, side * wait) for wait, m in waits) for side in (1, -1)):
                    fits.append(other)
        if len(fits) == 1:
            expected.add((car, time, monitor, fits[0]))
    assert len(expected) > 20
    compare = misreadings.fitting_vehicles
    monkeypatch.setattr(misreadings, "fitting_vehicles", lambda *given: compare(*given, most=most))
    places = spark.createDataFrame([(m, *at) for m, at in positions.items()], CHECKPOINT_SCHEMA)
    p = fixtures.passages(spark, [(D, monitor, "00011", car, time, 50, "11", "03") for car, time, monitor in seen])
    found = misreadings.misread_plates(p, places, gap, speed).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_vehicles_on_road_counts_trips_at_full_minutes(spark):
    def seen(car, *times):
        return [(D, "0001", "00011", car, t(time), 50, "11", "03") for time in times]

    rows = seen("A1", "08:00:30", "08:02:00") + seen("B2", "08:01:00", "08:01:00") + seen("C3", "08:04:10", "08:04:50")
    rows += seen(UNREADABLE_PLATE, "07:00:00", "07:20:00") + rows[:1]
    found = trips.vehicles_on_road(fixtures.passages(spark, rows)).collect()
    expected = {"08:00:00": 0, "08:01:00": 2, "08:02:00": 1, "08:03:00": 0, "08:04:00": 0}
    assert sorted((r.minute, r.vehicles) for r in found) == [(t(time), n) for time, n in expected.items()]
    assert trips.vehicles_on_road(fixtures.passages(spark, [])).count() == 0


def test_trips_match_a_walk_along_all_sightings(spark, monkeypatch):
    """Made-up passages with repeats, ties, gaps of just the limit, and trips over several slices of time."""
    rng = random.Random(3)
    monkeypatch.setattr(trips, "SLICE", 1700)
    start = dt.datetime(2019, 1, 15, 22)
    seen = [(rng.choice("abc"), start + dt.timedelta(seconds=600 * rng.randrange(90)), rng.choice("123")) for _ in range(110)]
    seen += seen[:9] + [("a", None, "1")]
    want = []
    for car in "abc":
        along, trip = sorted((time, monitor) for c, time, monitor in seen if c == car and time), []
        for now in [*along, None]:
            if trip and (now is None or (now[0] - trip[-1][0]).total_seconds() > 1800):
                want.append((car, trip[0][0], trip[-1][0], trip[0][1], trip[-1][1], len(trip), len({m for _, m in trip})))
                trip = []
            trip.append(now)
    p = fixtures.passages(spark, [(D, monitor, "00011", car, time, 50, "11", "03") for car, time, monitor in seen])
    assert len(want) > 15 and sorted(tuple(r) for r in trips.vehicle_trips(p).collect()) == sorted(want)
    nameless = p.limit(3).withColumn("car", F.lit(None).cast("string"))
    assert trips.vehicle_trips(nameless).count() == 0

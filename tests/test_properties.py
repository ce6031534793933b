"""Properties and brute-force checks of the operators that split hot groups."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gantry.operators import flow, health, ordering, routes, sampling, speed
from gantry.plans import batch
from gantry.schema import PASSAGE_COLUMNS
from tests import fixtures


def greedy(path, pattern):
    """Non-overlapping occurrences, scanning from the start (brute force)."""
    i, n, k = 0, 0, len(pattern)
    while i + k <= len(path):
        if path[i : i + k] == pattern:
            n, i = n + 1, i + k
        else:
            i += 1
    return n


def random_paths(seed, cars=12, length=60, ids=("0001", "0002", "0003")):
    rnd = random.Random(seed)
    base = dt.datetime(2019, 1, 15, 0, 0, 0)
    rows, paths = [], {}
    for c in range(cars):
        car = f"京Z{c:05d}"
        path = [rnd.choice(ids) for _ in range(rnd.randint(1, length))]
        paths[car] = path
        for i, m in enumerate(path):
            # several sightings share a second, so bucket and tie handling is exercised
            rows.append((base.date(), m, "00000", car, base + dt.timedelta(seconds=i // 3 * 7), 50, "00", "00"))
    # path order breaks time ties by checkpoint id
    ordered = {}
    for car, path in paths.items():
        keyed = sorted(((i // 3 * 7, m) for i, m in enumerate(path)))
        ordered[car] = [m for _, m in keyed]
    rnd.shuffle(rows)
    return rows, ordered


@pytest.mark.parametrize("route", [["0001", "0001"], ["0001", "0002", "0001"], ["0002", "0002", "0002"], ["0001", "0002", "0003"]])
def test_route_matches_equal_brute_force(spark, monkeypatch, route):
    monkeypatch.setattr(routes, "BLOCK", 4)
    rows, paths = random_paths(len(route) * 7 + len(set(route)))
    p = fixtures.passages(spark, rows).repartition(5)
    got = {(r.car, r.step): r.matches for r in routes.route_conversion(p, route, bucket_seconds=20).collect()}
    for car, path in paths.items():
        for s in range(1, len(route) + 1):
            assert got[(car, s)] == greedy(path, route[:s]), (car, s)


def test_dense_positions_equal_row_number(spark):
    rnd = random.Random(3)
    data = [(rnd.choice("ab"), rnd.randint(0, 40), rnd.choice("xyz")) for _ in range(400)]
    df = spark.createDataFrame(data, "k string, t int, v string").repartition(6)
    got = ordering.dense_positions(
        df, order=[F.col("t"), F.col("v")], buckets=[(F.floor(F.col("t") / 5), True)], partition_by=["k"]
    )
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy("t", "v")))
    key = ["k", "position", "t", "v"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


def test_adjacent_pairs_equal_lead(spark):
    rows, paths = random_paths(11)
    p = fixtures.passages(spark, rows)
    got = routes.checkpoint_transitions(p, bucket_seconds=10)
    want = {}
    for path in paths.values():
        for a, b in zip(path, path[1:]):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert {(r.from_monitor, r.to_monitor): r.moves for r in got.collect()} == want


def odd(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "passages.parquet")).select(*PASSAGE_COLUMNS)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    p = odd(spark, data_dir)
    for f in (
        lambda d: flow.checkpoint_flow(d),
        lambda d: sampling.sample_vehicles(d, "2024-03-11", "2024-03-12"),
        lambda d: routes.route_funnel_totals(d),
    ):
        a = sorted(map(tuple, f(p).collect()))
        b = sorted(map(tuple, f(p.repartition(13, "car")).collect()))
        assert a == b


def test_laws_on_odd_rows(spark, data_dir):
    p = odd(spark, data_dir)
    cams = spark.read.parquet(os.path.join(data_dir, "odd", "cameras.parquet"))
    total = p.count()
    assert flow.checkpoint_flow(p).agg(F.sum("flow")).collect()[0][0] == total
    bands = speed.speed_ranking(p).agg(F.sum(F.col("high") + F.col("middle") + F.col("normal") + F.col("low"))).collect()[0][0]
    assert bands == p.where(F.col("speed").isNotNull()).count()
    h = health.camera_health(p, cams)
    assert h.where(F.col("working") + F.size("faulty_cameras") != F.col("registered")).count() == 0
    conv = routes.route_conversion(p)
    w = Window.partitionBy("car").orderBy("step")
    rises = conv.withColumn("_prev", F.lag("matches").over(w)).where(F.col("matches") > F.col("_prev"))
    assert rises.count() == 0
    counts = flow.top_checkpoint_vehicles(p).groupBy("monitor_id").count()
    top = flow.busiest_checkpoints(p)
    assert sorted(map(tuple, counts.collect())) == sorted((r.monitor_id, r.flow) for r in top.collect())


def test_estimates_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = {r.monitor_id: r.vehicles for r in batch.approx_checkpoint_vehicles(spark, root).collect()}
    exact = {r.monitor_id: r.vehicles for r in batch.checkpoint_vehicle_counts(spark, root).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    p = batch._p(spark, root)
    est = {r.hour: r.vehicles for r in batch.approx_hourly_volume(spark, root).collect()}
    rows = flow.in_open_range(p, *batch.VOLUME_RANGE)
    exact = {
        r.hour: r.n
        for r in rows.groupBy(F.date_trunc("hour", "action_time").alias("hour")).agg(F.count_distinct("car").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_arrival_replay_is_a_running_maximum(spark, data_dir, monkeypatch):
    from gantry.plans import live

    monkeypatch.setattr(live, "ARRIVAL_BLOCK", 50)
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "passage_feed.parquet"))
    got = {(r.partition, r.offset): r.arrival_time for r in live.arrival_times(feed).collect()}
    rows = sorted((r.partition, r.offset, r.timestamp) for r in feed.collect())
    running = {}
    for part, off, ts in rows:
        running[part] = max(running.get(part, ts), ts)
        assert got[(part, off)] == running[part]


def test_window_totals_stitch_buckets(spark, data_dir, monkeypatch):
    from gantry.operators import windows
    from gantry.plans.oracle import sql_text
    from gantry.sources.feed import decode_feed
    from tests.compare import duck, duck_rows, spark_rows

    monkeypatch.setattr(windows, "BUCKET_ENDS", 601)
    root = os.path.join(data_dir, "sf0.001")
    feed = spark.read.parquet(os.path.join(root, "passage_feed.parquet"))
    trailing = windows.trailing_avg_speed(decode_feed(feed), 3000, 5)
    closed_by = feed.select(F.max("timestamp") - F.expr("INTERVAL 1 SECOND")).scalar()
    got = spark_rows(trailing.where(F.col("window_end") <= closed_by))
    _, want = duck_rows(duck(root), sql_text("trailing_avg_speed"))
    assert got == want
    monkeypatch.setattr(windows, "BUCKET_ENDS", 61)
    got = spark_rows(windows.sliding_avg_speed(batch._p(spark, root), 300, 5))
    _, want = duck_rows(duck(root), sql_text("window_avg_speed_batch"))
    assert got == want


def test_window_totals_keep_null_keys(spark):
    from gantry.operators import windows

    # Made-up decoded feed rows; one has no checkpoint id.
    rows = [(None, 40, dt.datetime(2019, 1, 15, 8, 0, 0)), ("0001", 60, dt.datetime(2019, 1, 15, 8, 0, 1))]
    df = spark.createDataFrame(rows, "monitor_id string, speed int, record_time timestamp")
    got = windows.trailing_avg_speed(df, 10, 5)
    assert sorted((r.monitor_id or "", r.avg_speed) for r in got.collect()) == [("", 40), ("", 40), ("0001", 60), ("0001", 60)]


def test_speed_quartiles_are_exact_on_small_groups(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {(r.hour, r.monitor_id): r for r in batch.checkpoint_speed_quartiles(spark, root).collect()}
    p = batch._p(spark, root).where(F.col("action_time").isNotNull())
    groups = {}
    for r in p.select(F.date_trunc("hour", "action_time").alias("h"), "monitor_id", "speed").collect():
        groups.setdefault((r.h, r.monitor_id), []).append(r.speed)
    assert got.keys() == groups.keys()
    for key, speeds in groups.items():
        values = sorted(s for s in speeds if s is not None)
        row = got[key]
        assert row.passages == len(speeds)
        for q, v in ((0.25, row.speed_p25), (0.5, row.speed_median), (0.75, row.speed_p75)):
            if not values:
                assert v is None
                continue
            # the smallest value with at least q of the values at or below it
            want = next(x for i, x in enumerate(values) if (i + 1) >= q * len(values))
            assert v == want, (key, q)


def test_live_and_batch_window_plans_agree(spark, data_dir):
    from gantry.operators import windows
    from gantry.sources.feed import decode_feed
    from gantry.streaming import signals
    from tests.compare import spark_rows

    root = os.path.join(data_dir, "sf0.001")
    p = batch._p(spark, root)
    live = signals.window_avg_speed(p, 300, 5, 1, time_col="action_time")
    assert spark_rows(live) == spark_rows(windows.sliding_avg_speed(p, 300, 5))
    feed = decode_feed(spark.read.parquet(os.path.join(root, "passage_feed.parquet")))
    assert spark_rows(signals.trailing_avg_speed(feed, 3000, 5, 1)) == spark_rows(windows.trailing_avg_speed(feed, 3000, 5))


def test_dense_positions_with_a_coarse_level(spark):
    rnd = random.Random(5)
    data = [(rnd.randint(0, 300), rnd.choice("xyz")) for _ in range(600)] + [(None, "x"), (None, "a")]
    df = spark.createDataFrame(data, "t int, v string").repartition(4)
    got = ordering.dense_positions(
        df,
        order=[F.col("t").asc_nulls_first(), F.col("v")],
        buckets=[(F.coalesce(F.col("t"), F.lit(-1)), True)],
        coarse=[(F.coalesce(F.floor(F.col("t") / 50), F.lit(-1)), True)],
    )
    rows = sorted((r.position, r.t if r.t is not None else -1, r.v) for r in got.collect())
    assert [r[0] for r in rows] == list(range(1, 603))
    assert [(t, v) for _, t, v in rows] == sorted((t if t is not None else -1, v) for t, v in data)


def test_trailing_by_arrival_equals_a_python_replay(spark, data_dir):
    import calendar
    import re

    from gantry.plans import live

    root = os.path.join(data_dir, "sf0.001")
    got = {(r.monitor_id, r.window_end): r.avg_speed for r in live.trailing_avg_speed_arrival(spark, root).collect()}
    feed = sorted((r.partition, r.offset, r.timestamp, r.value) for r in spark.read.parquet(os.path.join(root, "passage_feed.parquet")).collect())
    newest, records = {}, []
    for part, _, ts, value in feed:
        newest[part] = max(newest.get(part, ts), ts)
        fields = value.split("\x01")
        monitor = fields[1] if len(fields) > 1 else None
        speed = int(fields[5]) if len(fields) > 5 and re.fullmatch(r"[+-]?[0-9]+", fields[5]) and abs(int(fields[5])) < 2**31 else None
        records.append((monitor, calendar.timegm(newest[part].timetuple()), speed))
    closed_by = max(a for _, a, _ in records) - 1
    sums = {}
    for monitor, arrival, speed in records:
        first_end = (arrival // 5) * 5 + 5
        for end in range(first_end, arrival + 3001, 5):
            if end <= closed_by:
                acc = sums.setdefault((monitor, end), [0, 0])
                if speed is not None:
                    acc[0] += speed
                    acc[1] += 1
    want = {
        (m, dt.datetime.fromtimestamp(e, dt.timezone.utc).replace(tzinfo=None)): (int(s / c) if c else None)
        for (m, e), (s, c) in sums.items()
    }
    assert got == want


def test_windows_longer_than_a_day(spark):
    from gantry.operators import windows

    rows = [("1", dt.datetime(2024, 3, 4, 0, 0, 7), 10), ("1", dt.datetime(2024, 3, 5, 0, 30), 30)]
    p = spark.createDataFrame(rows, "monitor_id string, action_time timestamp, speed int")
    totals = windows._window_totals(windows._panes(p, "action_time", "monitor_id", 5), "monitor_id", 90_000, 5)
    got = {r._rows: r.n for r in totals.groupBy("_rows").agg(F.count("*").alias("n")).collect()}
    apart = (86_400 + 1_800 - 5) // 5  # panes between the two passages
    assert got == {1: 2 * apart, 2: 18_000 - apart}


@pytest.mark.parametrize("size", [3, 62, 63, 130])
def test_routes_of_any_length_match_alike(spark, size):
    from gantry.operators import routes

    route = [f"{i:04d}" for i in range(size)]
    steps = [("A", i + 1, m) for i, m in enumerate(route)] + [("B", i + 1, m) for i, m in enumerate(route[:-1])]
    lengths = routes._match_lengths(spark.createDataFrame(steps, "car string, position long, monitor_id string"), route)
    assert {(r.car, r.length) for r in lengths.where("start = 1").collect()} == {("A", size), ("B", size - 1)}


def test_window_rows_are_shuffled_once(spark, data_dir):
    from tests.test_plans import plan

    text = plan(batch.window_avg_speed_batch(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("Exchange ") == text.count("Scan parquet") == 1, text


def test_windows_across_buckets_count_every_row_once(spark, monkeypatch):
    """Made-up passages: repeats, null speeds, no time, times before 1970, and windows of one and of several buckets."""
    from gantry.operators import windows

    monkeypatch.setattr(windows, "BUCKET_ENDS", 7)
    rng = random.Random(8)
    rows = [(rng.choice(["1", "2", None]), rng.randrange(-900, 900), rng.choice([None, 30, 50, 91])) for _ in range(60)]
    rows += rows[:9]
    times = [(m, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s), v) for m, s, v in rows] + [("1", None, 70)]
    p = spark.createDataFrame(times, "monitor_id string, action_time timestamp, speed int")
    for width in (5, 30, 35, 200):
        sums = {}
        for m, s, v in rows:
            for end in range(s // 5 * 5 + 5, s // 5 * 5 + 5 + width, 5):
                sums.setdefault((m, end), []).append(v)
        want = {k: sum(x) / len(x) if (x := [v for v in vs if v is not None]) else None for k, vs in sums.items()}
        got = windows.sliding_avg_speed(p, width, 5).select("monitor_id", F.unix_seconds("window_end"), "avg_speed").collect()
        assert len(got) == len(want) and {(m, end): v for m, end, v in got} == want

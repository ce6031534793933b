"""Golden results of the analyses on the hand-sized fixture."""

import datetime as dt

from pyspark.sql import functions as F

from gantry.operators import areas, flow, health, logs, routes, sampling, speed
from tests import fixtures
from tests.fixtures import t


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_checkpoint_flow_ranks_busiest_first(spark):
    p = fixtures.passages(spark)
    got = sorted(rows(flow.checkpoint_flow(p), "rank", "monitor_id", "flow"))
    assert got == [(1, "0001", 5), (2, "0002", 3), (3, "0003", 2), (4, "0005", 2), (5, "0004", 1)]
    assert rows(flow.checkpoint_flow(p, 2).orderBy("rank"), "monitor_id") == [("0001",), ("0002",)]


def test_top_checkpoint_vehicles_keeps_every_passage(spark):
    p = fixtures.passages(spark)
    got = flow.top_checkpoint_vehicles(p, 2)
    counts = dict(rows(got.groupBy("monitor_id").count(), "monitor_id", "count"))
    assert counts == {"0001": 5, "0002": 3}
    assert len(flow.top_checkpoint_vehicles(p, 2, details=True).columns) == 8


def test_speed_ranking_breaks_ties_on_low_band(spark):
    p = fixtures.passages(spark)
    got = rows(speed.speed_ranking(p).orderBy("rank"), "monitor_id", "high", "middle", "normal", "low")
    assert got == [
        ("0002", 1, 1, 1, 0),
        ("0005", 1, 0, 0, 1),
        ("0004", 1, 0, 0, 0),
        ("0001", 0, 1, 1, 3),
        ("0003", 0, 0, 2, 0),
    ]


def test_checkpoint_log_orders_by_time_then_plate(spark):
    p = fixtures.passages(spark)
    got = rows(logs.checkpoint_log(p, "2019-01-15", "0001").orderBy("position"), "position", "car")
    assert got == [(1, "鲁C00003"), (2, "京A00001"), (3, "沪B00002"), (4, "京A00001"), (5, "京A00001")]


def test_trajectories(spark):
    p = fixtures.passages(spark)
    got = dict(rows(routes.trajectories(p), "car", "path"))
    assert got["京A00001"] == ["0001", "0002", "0003", "0001", "0002", "0004", "0005", "0001"]
    assert got["沪B00002"] == ["0001", "0002"]
    assert got["鲁C00003"] == ["0001", "0003", "0005"]
    steps = routes.trajectory_steps(p, bucket_seconds=600).where(F.col("car") == "京A00001").orderBy("position")
    assert [r.monitor_id for r in steps.collect()] == got["京A00001"]


def test_route_conversion_worked_example(spark):
    p = fixtures.passages(spark)
    conv = routes.route_conversion(p)
    got = {(r.car, r.step): (r.matches, r.rate) for r in conv.collect()}
    assert [got[("京A00001", s)][0] for s in range(1, 6)] == [3, 2, 1, 0, 0]
    assert [got[("沪B00002", s)][0] for s in range(1, 6)] == [1, 1, 0, 0, 0]
    assert [got[("鲁C00003", s)][0] for s in range(1, 6)] == [1, 0, 0, 0, 0]
    assert got[("京A00001", 2)][1] == 0.67
    assert got[("京A00001", 1)][1] is None
    line = dict(rows(routes.route_conversion_lines(p), "car", "report"))["京A00001"]
    assert line == "0001=3.00,0001,0002=0.67,0001,0002,0003=0.50,0001,0002,0003,0004=0,0001,0002,0003,0004,0005=0"
    totals = rows(routes.route_funnel_totals(p).orderBy("step"), "step", "matches", "vehicles")
    assert totals == [(1, 5, 3), (2, 3, 2), (3, 1, 1), (4, 0, 0), (5, 0, 0)]


def _path_rows(path, car="车X00001"):
    # One made-up vehicle driving the given checkpoints a minute apart.
    base = dt.datetime(2019, 1, 15, 8, 0, 0)
    return [
        (base.date(), m, "00000", car, base + dt.timedelta(minutes=i), 50, "00", "00") for i, m in enumerate(path)
    ]


def test_route_matches_do_not_overlap_and_match_whole_ids(spark):
    p = fixtures.passages(spark, _path_rows(["0001", "0001", "0001"]))
    got = rows(routes.route_conversion(p, ["0001", "0001"]).orderBy("step"), "matches")
    assert got == [(3,), (1,)]
    p = fixtures.passages(spark, _path_rows(["10001", "0002"]))
    got = rows(routes.route_conversion(p, ["0001", "0002"]).orderBy("step"), "matches")
    assert got == [(0,), (0,)]


def test_rate_rounds_half_up(spark):
    path = ["0001", "0002"] + ["0001"] * 7
    p = fixtures.passages(spark, _path_rows(path))
    got = rows(routes.route_conversion(p, ["0001", "0002"]).orderBy("step"), "rate")
    assert got == [(None,), (0.13,)]
    path = (["0001", "0002"] * 29) + ["0001"] * 171
    p = fixtures.passages(spark, _path_rows(path))
    got = rows(routes.route_conversion(p, ["0001", "0002"]).orderBy("step"), "rate")
    assert got == [(None,), (0.15,)]


def test_checkpoint_transitions(spark):
    p = fixtures.passages(spark)
    got = dict(((a, b), n) for a, b, n in rows(routes.checkpoint_transitions(p, bucket_seconds=300), "from_monitor", "to_monitor", "moves"))
    assert got[("0001", "0002")] == 3
    assert sum(got.values()) == 7 + 1 + 2


def test_multi_area_vehicles_inclusive_bounds(spark):
    p = fixtures.passages(spark)
    got = dict(rows(areas.multi_area_vehicles(p, "2019-01-15 08:00:00", "2019-01-15 08:10:00"), "car", "areas"))
    assert got == {"京A00001": ["03", "05", "07"], "沪B00002": ["03", "05"]}


def test_multi_area_vehicles_reads_noon_as_noon(spark):
    rows_ = [
        (fixtures.D, "0001", "00011", "晋K00009", t("12:05:00"), 50, "11", "03"),
        (fixtures.D, "0002", "00021", "晋K00009", t("12:06:00"), 50, "21", "05"),
    ]
    p = fixtures.passages(spark, rows_)
    assert areas.multi_area_vehicles(p, "2019-01-15 00:00:00", "2019-01-15 00:10:00").count() == 0


def test_area_jump_alerts(spark):
    p = fixtures.passages(spark)
    got = rows(areas.area_jump_alerts(p, 600, bucket_seconds=120), "car", "from_area", "to_area")
    assert ("沪B00002", "03", "05") in got
    assert ("京A00001", "03", "05") in got
    assert all(a != b for _, a, b in got)


def test_hourly_volume_and_sampling(spark):
    p = fixtures.passages(spark)
    hv = rows(sampling.hourly_volume(p, "2019-01-15", "2019-01-16").orderBy("hour"), "vehicles", "total", "fraction")
    assert hv == [(3, 4, 1.0), (1, 4, 1.0)]
    assert sampling.sample_vehicles(p, "2019-01-15", "2019-01-16", target=100).count() == 4
    tracks = dict(rows(sampling.sampled_tracks(p, "2019-01-15", "2019-01-16"), "car", "track"))
    assert {k: len(v) for k, v in tracks.items()} == {"京A00001": 8, "沪B00002": 2, "鲁C00003": 2}
    rep = dict(rows(sampling.sampled_tracks(p, "2019-01-15", "2019-01-16", repeat_per_draw=True), "car", "track"))
    assert {k: len(v) for k, v in rep.items()} == {"京A00001": 16, "沪B00002": 2, "鲁C00003": 2}
    times = [x.action_time for x in tracks["京A00001"]]
    assert times == sorted(times)


def test_top_roads_both_modes(spark):
    p = fixtures.passages(spark)
    got = rows(flow.top_roads(p, "2019-01-14", "2019-01-19").orderBy("rank"), "road_id", "area_id", "flow")
    assert got == [("11", "03", 4), ("21", "05", 3), ("31", "07", 2)]
    assert flow.top_roads(p, "2019-01-14", "2019-01-19", per_area=True).count() == 7


def test_top_speeds_keeps_repeats_and_never_pads(spark):
    p = fixtures.passages(spark)
    assert rows(speed.top_speeds(p, 3).orderBy("rank"), "speed") == [(260,), (130,), (120,)]
    df = spark.createDataFrame([(5,), (9,), (9,), (None,)], "v int")
    assert rows(speed.top_k(df, "v", 2).orderBy("rank"), "v") == [(9,), (9,)]
    assert rows(speed.top_k(df, "v", 10).orderBy("rank"), "v") == [(9,), (9,), (5,)]


def test_camera_health_set_rule(spark):
    p, c = fixtures.passages(spark), fixtures.cameras(spark)
    got = {r.monitor_id: (r.registered, r.working, r.faulty_cameras, r.is_normal) for r in health.camera_health(p, c).collect()}
    assert got == {
        "0001": (3, 2, ["00013"], False),
        "0002": (1, 1, [], True),
        "0003": (1, 1, [], True),
        "0005": (2, 1, ["00053"], False),
        "0006": (1, 0, ["00061"], False),
    }
    summary = health.health_summary(p, c).collect()[0]
    assert tuple(summary) == (2, 5, 3, 3)


def test_camera_health_count_rule(spark):
    p, c = fixtures.passages(spark), fixtures.cameras(spark)
    summary = health.health_summary(p, c, rule="count").collect()[0]
    assert tuple(summary) == (3, 2, 2, 2)
    normal = {r.monitor_id: r.is_normal for r in health.camera_health(p, c, rule="count").collect()}
    assert normal["0005"] is True and normal["0001"] is False


def test_health_summary_is_zero_on_empty_input(spark):
    p = fixtures.passages(spark, [])
    c = fixtures.cameras(spark, [])
    assert tuple(health.health_summary(p, c).collect()[0]) == (0, 0, 0, 0)
    assert tuple(health.health_summary(p, c, rule="count").collect()[0]) == (0, 0, 0, 0)


def test_observed_cameras_and_registry_views(spark):
    p, c = fixtures.passages(spark), fixtures.cameras(spark)
    assert health.observed_cameras(p).count() == 7
    unreg = rows(health.unregistered_cameras(p, c), "monitor_id", "camera_id", "flow")
    assert sorted(unreg) == [("0004", "00041", 1), ("0005", "00052", 1)]
    last = {(r.monitor_id, r.camera_id): r.passages for r in health.camera_last_seen(p, c).collect()}
    assert last[("0001", "00013")] == 0 and last[("0001", "00011")] == 4


def test_route_conversion_by_day_splits_paths_at_midnight(spark):
    base = fixtures.D
    rows_ = [
        (base, "0001", "00011", "京A00009", t("23:58:00"), 50, "11", "03"),
        (base, "0002", "00021", "京A00009", t("00:01:00", day=16), 50, "21", "05"),
        (base, "0001", "00011", "京A00009", t("00:05:00", day=16), 50, "11", "03"),
        (base, "0002", "00021", "京A00009", t("00:06:00", day=16), 50, "21", "05"),
    ]
    p = fixtures.passages(spark, rows_)
    got = {(r.day.day, r.step): r.matches for r in routes.route_conversion_by_day(p, ["0001", "0002"]).collect()}
    assert got == {(15, 1): 1, (15, 2): 0, (16, 1): 1, (16, 2): 1}
    whole = {r.step: r.matches for r in routes.route_conversion(p, ["0001", "0002"]).collect()}
    assert whole == {1: 2, 2: 2}


def test_checkpoint_travel_times(spark):
    p = fixtures.passages(spark)
    got = {(r.from_monitor, r.to_monitor): (r.moves, r.avg_seconds, r.max_seconds) for r in routes.checkpoint_travel_times(p, 300).collect()}
    # 0001 -> 0002: 08:00->08:02 and 08:20->08:30 (plate A), 08:00->08:10 (plate B)
    assert got[("0001", "0002")] == (3, (120 + 600 + 600) / 3, 600)
    assert got[("0005", "0001")] == (1, 600.0, 600)


def test_camera_outages(spark):
    p = fixtures.passages(spark)
    got = rows(health.camera_outages(p, min_gap_seconds=3600, bucket_seconds=600), "monitor_id", "camera_id", "silent_seconds")
    # camera 00011 reports at 00:00, 08:00 (twice) and 09:20: silent for 8 h, then 80 min
    assert sorted(got) == [("0001", "00011", 80 * 60), ("0001", "00011", 8 * 3600)]
    assert health.camera_outages(p, min_gap_seconds=5000, bucket_seconds=600).count() == 1


def test_skip_plates_leaves_the_rest_unchanged(spark):
    from gantry.schema import UNREADABLE_PLATE

    rows_ = fixtures.ROWS + [(fixtures.D, "0001", "00011", UNREADABLE_PLATE, t("08:00:30"), 50, "11", "03")]
    p = fixtures.passages(spark, rows_)
    whole = dict(rows(routes.trajectories(p), "car", "path"))
    kept = dict(rows(routes.trajectories(p, skip_plates=(UNREADABLE_PLATE,)), "car", "path"))
    assert UNREADABLE_PLATE in whole and UNREADABLE_PLATE not in kept
    assert kept == {k: v for k, v in whole.items() if k != UNREADABLE_PLATE}
    tracks = dict(rows(sampling.sampled_tracks(p, "2019-01-15", "2019-01-16", skip_plates=(UNREADABLE_PLATE,)), "car", "track"))
    assert set(tracks) == {"京A00001", "沪B00002", "鲁C00003"}

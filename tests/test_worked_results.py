"""Results worked out by hand on small passages made up for the tests, with ties, nulls, repeats and late rows."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from gantry.operators import flow, health, logs, quality, routes, speed, trips
from gantry.plans import batch, ingest
from gantry.schema import CHECKPOINT_SCHEMA, FEED_SCHEMA, UNREADABLE_PLATE
from tests import fixtures
from tests.fixtures import D, t

NEXT = D + dt.timedelta(days=1)
# One vehicle with a repeated row and one row filed a day late, one unreadable plate, one row without a time.
ROWS = [
    (D, "0001", "00011", "京A00001", t("08:00:00"), 50, "11", "03"),
    (D, "0001", "00011", "京A00001", t("08:00:00"), 50, "11", "03"),
    (D, "0001", "00012", "京A00001", t("09:30:00"), 130, "12", "03"),
    (NEXT, "0002", "21", "京A00001", t("23:59:59"), None, "21", None),
    (D, "0002", "21", UNREADABLE_PLATE, t("09:00:00"), 120, "21", "05"),
    (D, "0002", "21", UNREADABLE_PLATE, None, 0, None, "05"),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, *expected):
    assert rows(df) == sorted(expected, key=repr)


def test_hourly_and_daily_flow(spark):
    p = fixtures.passages(spark, ROWS)
    same(
        flow.hourly_checkpoint_flow(p),
        (t("08:00:00"), "0001", 2), (t("09:00:00"), "0001", 1), (t("09:00:00"), "0002", 1), (t("23:00:00"), "0002", 1),
    )
    same(
        flow.hourly_road_area_flow(p),
        (t("08:00:00"), "11", "03", 2), (t("09:00:00"), "12", "03", 1), (t("09:00:00"), "21", "05", 1),
    )
    same(flow.daily_checkpoint_flow(p), (D, "0001", 3), (D, "0002", 2), (NEXT, "0002", 1))


def test_peak_hour_is_the_earliest_of_a_tie(spark):
    same(flow.peak_hours(fixtures.passages(spark, ROWS)), ("0001", D, 8, 2), ("0002", D, 9, 1))


def test_camera_flow_ranks_ties_by_id(spark):
    same(
        flow.camera_flow(fixtures.passages(spark, ROWS)),
        ("0002", "21", 3, 60.0, 1), ("0001", "00011", 2, 50.0, 2), ("0001", "00012", 1, 130.0, 3),
    )


def test_speeds(spark):
    p = fixtures.passages(spark, ROWS)
    same(
        speed.hourly_checkpoint_speed(p),
        (t("08:00:00"), "0001", 2, 50.0), (t("09:00:00"), "0001", 1, 130.0),
        (t("09:00:00"), "0002", 1, 120.0), (t("23:00:00"), "0002", 1, None),
    )
    same(speed.speeding_vehicles(p), ("京A00001", D, 1, 130), (UNREADABLE_PLATE, D, 1, 120))
    bands = speed.road_speed_bands(p).select("road_id", "high", "middle", "normal", "low")
    same(bands, ("11", 0, 0, 0, 2), ("12", 1, 0, 0, 0), ("21", 1, 0, 0, 0))


def test_vehicle_log_and_profiles(spark):
    p = fixtures.passages(spark, ROWS)
    log = logs.vehicle_log(p).select("position", "action_time", "monitor_id")
    same(
        log, (1, t("08:00:00"), "0001"), (2, t("08:00:00"), "0001"), (3, t("09:30:00"), "0001"), (4, t("23:59:59"), "0002"),
    )
    same(
        logs.vehicle_profiles(p),
        ("京A00001", 4, t("08:00:00"), t("23:59:59"), 2, 1, 130),
        (UNREADABLE_PLATE, 2, t("09:00:00"), t("09:00:00"), 1, 1, 120),
    )


def test_checkpoint_log_range_restarts_each_filed_day(spark):
    p = fixtures.passages(spark, ROWS)
    got = logs.checkpoint_log(p, str(D), "0002", end_date=str(NEXT))
    same(got, (D, 1, t("09:00:00"), UNREADABLE_PLATE), (NEXT, 1, t("23:59:59"), "京A00001"))


def test_daily_quality_counts(spark):
    # rows, repeats, unreadable plates, no time, no speed, unpadded ids, late rows
    same(quality.passage_quality_by_day(fixtures.passages(spark, ROWS)), (D, 5, 1, 2, 1, 0, 2, 0), (NEXT, 1, 0, 0, 0, 1, 1, 1))


def test_repeats_go_and_rows_with_equal_nulls_are_repeats(spark):
    same(quality.dedupe_passages(fixtures.passages(spark, ROWS + ROWS[3:4])), *ROWS[1:])


def test_daily_trajectories(spark):
    same(
        routes.daily_trajectories(fixtures.passages(spark, ROWS)),
        ("京A00001", D, ["0001", "0001", "0001", "0002"]), (UNREADABLE_PLATE, D, ["0002"]),
    )


def test_daily_camera_health_uses_the_filed_day(spark):
    registry = fixtures.cameras(spark, [("0001", "00011"), ("0002", "21"), ("0003", "00031"), ("0001", "00011")])
    same(
        health.daily_camera_health(fixtures.passages(spark, ROWS), registry),
        (NEXT, "0001", "00011"), (D, "0003", "00031"), (NEXT, "0003", "00031"),
    )


def seen(car, monitor, time, day=15):
    return (D, monitor, "00001", car, t(time, day), 60, "01", "01")


def test_trips_end_after_more_than_the_gap(spark):
    p = [seen("a", "0002", "23:40:00"), seen("a", "0001", "23:40:00"), seen("a", "0003", "00:10:00", 16)]
    p += [seen("a", "0001", "00:40:01", 16)] * 2 + [(D, "0009", "00001", "a", None, 60, "01", "01")]
    same(
        trips.vehicle_trips(fixtures.passages(spark, p)),
        ("a", t("23:40:00"), t("00:10:00", 16), "0001", "0003", 3, 3),
        ("a", t("00:40:01", 16), t("00:40:01", 16), "0001", "0001", 2, 1),
    )


def test_impossible_travel(spark):
    places = [("0001", 0, 0), ("0002", 3000, 4000), ("0003", 260_000, 0), ("0004", None, None)]
    checkpoints = spark.createDataFrame(places, CHECKPOINT_SCHEMA)
    p = [
        seen("a", "0001", "08:00:00"), seen("a", "0004", "08:00:01"), seen("a", "0002", "08:00:10"),
        seen("b", "0001", "08:00:00"), seen("b", "0002", "08:00:00"),
        seen("c", "0001", "08:00:00"), seen("c", "0003", "09:00:00"),  # exactly the limit
    ]
    same(
        trips.impossible_travel_alerts(fixtures.passages(spark, p + p), checkpoints),
        ("a", t("08:00:00"), "0001", t("08:00:10"), "0002", 5000.0, 1800.0),
        ("b", t("08:00:00"), "0001", t("08:00:00"), "0002", 5000.0, None),
    )


def test_companions_meet_at_three_checkpoints(spark):
    a = [seen("a", "0001", "08:00:00"), seen("a", "0002", "08:10:00"), seen("a", "0003", "08:20:00")]
    b = [seen("b", "0001", "08:01:00"), seen("b", "0002", "08:09:30"), seen("b", "0003", "08:20:00")]
    c = [seen("c", "0001", "08:01:01"), seen("c", "0002", "08:10:00"), seen("c", "0003", "08:20:00")]
    got = trips.companion_vehicles(fixtures.passages(spark, a + b + c + a))
    same(got, (D, "a", "b", 3, t("08:00:00"), t("08:20:00")), (D, "b", "c", 3, t("08:01:00"), t("08:20:00")))


def test_meetings_are_kept_as_arrays(spark):
    at, one = [0, 0, 0, 5, 5, 12, 30], [4, 4, 2, 3, 4, 1, 2]  # made-up times and vehicles, one sighting twice
    for most in (1, 2, 100):
        met = trips.meetings((D, "0001"), pa.table({"one": pa.array(one, pa.int32()), "at": at}), 7, most).to_pylist()
        pairs = {(r["one"], r["at"], other, later) for r in met for other, later in zip(r["other"], r["later"], strict=True)}
        assert sum(len(r["other"]) for r in met) == len(pairs)
        assert pairs == {(2, 0, 4, 0), (2, 0, 3, 5), (2, 0, 4, 5), (3, 5, 4, -5), (3, 5, 4, 0), (1, 12, 3, -7), (1, 12, 4, -7)}


def test_passages_are_grouped_only_where_equal_ones_meet(spark):
    for job in (quality.dedupe_passages, quality.clean_passages):
        plan = job(fixtures.passages(spark, ROWS + ROWS[3:4]))._jdf.queryExecution().sparkPlan().toString()
        assert "RepartitionByExpression" in plan or "REPARTITION_BY_COL" in plan
        assert "Aggregate" not in plan.split("REPARTITION_BY_COL")[-1]


def test_large_tables_are_cleaned_in_small_tasks(spark, tmp_dir):
    session = spark.newSession()
    for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"):
        session.conf.set(f"spark.sql.adaptive.{name}", "1k")  # as if these rows were many
    rows = [seen(f"car {i}", "0001", "08:00:00") for i in range(2000)]
    fixtures.passages(session, rows).write.parquet(f"{tmp_dir}/passages.parquet")
    tasks = batch.dedupe_passages(session, tmp_dir).select(F.spark_partition_id()).distinct().count()
    assert tasks > int(session.conf.get("spark.sql.shuffle.partitions"))
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1k"


def test_forecast_is_the_mean_of_earlier_days(spark):
    p = [seen("a", "0001", "08:00:00")] * 3 + [seen("a", "0002", "09:00:00", 16), seen("a", "0001", "08:00:00", 17)]
    got = flow.flow_forecast(fixtures.passages(spark, p), "2019-01-17")
    assert got.count() == 48
    same(got.where("flow > 0"), ("0001", t("08:00:00", 17), 1.5), ("0002", t("09:00:00", 17), 0.5))


def test_cleaning_repairs_and_merges_rows(spark):
    dirty = [(NEXT, "1", "11", " 京a00001 ", t("08:00:00"), 50, "1", None), (D, "0001", "00011", "京A00001", t("08:00:00"), 50, "01", None)]
    cleaned = quality.clean_passages(fixtures.passages(spark, dirty))
    same(cleaned, dirty[1])
    same(quality.clean_passages(cleaned), dirty[1])


def test_feed_archive_is_repeatable_and_keeps_bad_records(spark, tmp_dir):
    live = "2019-01-15 08:00:00,1,11,京A00001,2019-01-15 08:00:00 08:00:05,50,1,03"
    batch = "2019-01-15,0001,00011,京A00001,2019-01-15 08:00:05,50,01,03"  # the same passage
    bad = {
        "2019-01-15,0001": "field_count",
        "2019-02-30,1,1,a,,,,": "bad_date",
        "2019-01-15,1,,a,,,,": "empty_id",
        "2019-01-15,1,1,a,2019-01-15 08:00:00 25:00:00,,,": "bad_time",
        "2019-01-15,1,1,a,,7O,,": "bad_speed",
    }
    values = [v.replace(",", "\x01") for v in [live, batch, *bad]]
    feed = spark.createDataFrame([(None, v, "made-up", 0, i, t("08:00:00")) for i, v in enumerate(values)], FEED_SCHEMA)
    database, _ = ingest.new_database(spark, "archive_test")
    for _ in range(2):
        ingest.archive_feed(spark, feed, database, tmp_dir)
        same(spark.table(f"{database}.passages").select(*fixtures.PASSAGE_SCHEMA.names),
             (D, "0001", "00011", "京A00001", t("08:00:05"), 50, "01", "03"))
        rejected = spark.read.parquet(f"{tmp_dir}/rejected")
        same(rejected.select("value", "reject_reason"), *[(v.replace(",", "\x01"), r) for v, r in bad.items()])


def test_daily_reports(spark):
    from gantry.plans.reports import daily_report_lines

    p = fixtures.passages(spark, ROWS + [(D, "0003", "31", "京A00001", t("08:05:00"), 70, "31", "05")])

    def lines(**other):
        params = {"day": str(D), "monitor": "0001", "n": 1, "start": "08:00:00", "end": "08:10:00", "route": ["0001", "0003"]}
        found = {}
        for r in daily_report_lines(p, **(params | other)).orderBy("report", "position").collect():
            found.setdefault(r.report, []).append((r.position, r.line.replace("\x01", "|")))
        return found

    day = f"{D} "
    got = lines()
    assert got["checkpoint_flow"] == [(1, "0003|1"), (2, "0002|2"), (3, "0001|3")]
    assert got["checkpoint_log"] == [
        (1, f"{day}08:00:00|京A00001"), (2, f"{day}08:00:00|京A00001"), (3, f"{day}09:30:00|京A00001"),
    ]
    assert got["top_roads"] == [(1, "11|03|2")]
    assert got["multi_area_vehicles"] == [(1, "京A00001|03,05")]
    # One of the three passages at 0001 is followed by 0003.
    assert got["route_conversion_lines"][0] == (1, "京A00001|0001=3.00,0001,0003=0.33")
    assert [n for n, _ in got["speed_ranking"]] == [1, 2, 3]
    changed = lines(end="08:04:00")
    assert "multi_area_vehicles" not in changed
    assert changed == {k: v for k, v in got.items() if k != "multi_area_vehicles"}

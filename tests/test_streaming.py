"""Real streaming runs over feed files, with restarts on the same checkpoint."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from gantry.plans.live import land_feed
from gantry.schema import FEED_SCHEMA
from gantry.streaming import signals
from gantry.streaming.sinks import run_to_table, write_stream
from gantry.streaming.source import read_passage_stream

S = "\x01"


def record(offset, hms, speed, car="京A00001", area="01"):
    # A made-up feed record at checkpoint 0001.
    h, m, s = map(int, hms.split(":"))
    ts = dt.datetime(2019, 1, 15, h, m, s)
    value = S.join(["2019-01-15", "0001", "00011", car, ts.strftime("%Y-%m-%d %H:%M:%S"), str(speed), "11", area])
    return (None, value, "passages_live", 0, offset, ts)


STEPS = [
    [record(1, "08:00:00", 60), record(2, "08:00:04", 61), record(3, "08:00:05", 100)],
    [record(4, "08:10:00", 50)],
    [record(5, "08:00:01", 200)],
]


def run_steps(spark, tmp_dir, build, steps=STEPS):
    src, out, ck = (os.path.join(tmp_dir, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    counts = []
    for i, batch in enumerate(steps):
        spark.createDataFrame(batch, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"step{i}"))
        stream = read_passage_stream(spark, src, recursiveFileLookup="true")
        run_to_table(build(stream), out, ck)
        counts.append(spark.read.parquet(out).count())
    return counts, spark.read.parquet(out)


def test_sliding_window_emits_closed_windows_once_and_drops_late(spark, tmp_dir):
    counts, out = run_steps(spark, tmp_dir, lambda s: signals.window_avg_speed(s, 300, 5, 1))
    assert counts == [0, 61, 61]
    got = {r.window_start: r.avg_speed for r in out.collect()}
    assert got[dt.datetime(2019, 1, 15, 7, 55, 5)] == 60.5
    assert got[dt.datetime(2019, 1, 15, 8, 0, 5)] == 100.0
    middle = [v for k, v in got.items() if dt.datetime(2019, 1, 15, 7, 55, 10) <= k <= dt.datetime(2019, 1, 15, 8, 0, 0)]
    assert len(middle) == 59 and all(abs(v - 221 / 3) < 1e-9 for v in middle)


def test_windows_closed_by_a_batch_without_records_are_not_sent_to_all_tasks(spark, tmp_dir):
    spark.createDataFrame(STEPS[0] + STEPS[1], FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/src")
    spark.createDataFrame([("0001", h, 300.0) for h in range(24)], "monitor_id string, hour int, usual_speed double").write.parquet(f"{tmp_dir}/usual")
    stream = read_passage_stream(spark, f"{tmp_dir}/src")
    alerts = signals.congestion_alerts(stream, spark.read.parquet(f"{tmp_dir}/usual"))
    query = write_stream(alerts, f"{tmp_dir}/ck", format="parquet", path=f"{tmp_dir}/out", available_now=True)
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_dir}/out").count() == 61
    assert query.lastProgress["numInputRows"] == 0
    joins = [line for line in query._jsq.explainInternal(False).splitlines() if "BroadcastHashJoin" in line]
    assert joins and all("BuildRight" in line for line in joins)


def test_trailing_window_truncates_mean(spark, tmp_dir):
    counts, out = run_steps(spark, tmp_dir, lambda s: signals.trailing_avg_speed(s, 300, 5, 1))
    assert counts == [0, 61, 61]
    assert sorted({r.avg_speed for r in out.collect()}) == [60, 73, 100]


def test_late_records_count_in_the_windows_still_open(spark, tmp_dir):
    rng = random.Random(5)
    base, steps, expected, seen, clock = dt.datetime(2019, 1, 15, 8), [], {}, [], dt.datetime.min
    for step in range(4):  # each step brings some records from up to 20 minutes before its newest
        times = [base + dt.timedelta(seconds=600 * step - rng.randrange(1200) * rng.randrange(2)) for _ in range(25)]
        steps.append([record(i, f"{t:%H:%M:%S}", rng.randrange(30, 99)) for i, t in enumerate(times)])
        for row, t in zip(steps[-1], times):
            end = t - dt.timedelta(seconds=t.second % 20)
            for _ in range(15):
                end += dt.timedelta(seconds=20)
                if end > clock:
                    expected.setdefault(end, []).append(int(row[1].split(S)[5]))
        seen += times
        clock = max(seen) - dt.timedelta(seconds=1)
    _, out = run_steps(spark, tmp_dir, lambda s: signals.trailing_avg_speed(s, 300, 20, 1), steps)
    got = {r.window_end: r.avg_speed for r in out.collect()}
    assert out.count() == len(got)
    assert got == {end: sum(v) // len(v) for end, v in expected.items() if end <= clock}


def test_congestion_alert_names_windows_slower_than_usual(spark, tmp_dir):
    usual = spark.createDataFrame([("0001", 8, 100.0), ("0002", 8, 10.0)], "monitor_id string, hour int, usual_speed double")
    steps = [[record(1, "08:00:05", 40)], [record(2, "08:10:00", 90)]]
    _, out = run_steps(spark, tmp_dir, lambda s: signals.congestion_alerts(s, usual, 0.5, 300, 5, 1), steps)
    # The record lies in 60 windows; two of them start within the hour whose usual speed is known.
    starts = [dt.datetime(2019, 1, 15, 8, 0, s) for s in (0, 5)]
    assert sorted(tuple(r) for r in out.collect()) == [("0001", s, s + dt.timedelta(minutes=5), 40.0, 100.0) for s in starts]


def test_trailing_mean_on_arrival_takes_the_time_of_the_batch(spark, tmp_dir):
    steps = [[record(1, "08:00:00", 60), record(2, "03:00:00", 63)], [record(3, "08:00:01", 10)]]
    counts, out = run_steps(spark, tmp_dir, lambda s: signals.trailing_avg_speed_on_arrival(s, 2, 1, 0), steps)
    first = [r for r in out.collect() if r.avg_speed == 61]
    assert counts[0] == 0 and len(first) >= 1 and all(r.window_end > dt.datetime(2020, 1, 1) for r in first)


def test_multi_area_alerts_stream(spark, tmp_dir):
    steps = [
        [record(1, "08:00:00", 50, car="苏E00001", area="01"), record(2, "08:05:00", 50, car="苏E00001", area="02")],
        [record(3, "08:20:00", 50, car="苏E00002", area="03")],
    ]
    counts, out = run_steps(spark, tmp_dir, lambda s: signals.multi_area_alerts(s, 600, 2, 1), steps)
    assert counts == [0, 1]
    r = out.collect()[0]
    assert r.car == "苏E00001" and r.areas == ["01", "02"]


def test_feed_landing_is_exactly_once_across_restarts(spark, tmp_dir):
    src, table, ck = (os.path.join(tmp_dir, d) for d in ("src", "table", "ck"))
    os.makedirs(src)
    for i, batch in enumerate(STEPS):
        spark.createDataFrame(batch, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"step{i}"))
        land_feed(spark, read_passage_stream(spark, src, recursiveFileLookup="true"), table, ck)
    # A restart with nothing new writes nothing.
    land_feed(spark, read_passage_stream(spark, src, recursiveFileLookup="true"), table, ck)
    landed = spark.read.parquet(table)
    assert landed.count() == 5
    assert landed.select("partition", "offset").distinct().count() == 5
    assert "record_date" in landed.columns
    assert landed.where(F.col("speed") == 200).count() == 1


def test_continuous_signal_runner(spark, tmp_dir):
    from gantry.plans.live import start_signal

    src, out, ck = (os.path.join(tmp_dir, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    spark.createDataFrame(STEPS[0] + STEPS[1], FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "a"))
    stream = read_passage_stream(spark, src, recursiveFileLookup="true")
    query = start_signal(spark, "stream_checkpoint_flow", stream, ck, format="parquet", path=out, trigger_seconds=1)
    try:
        query.processAllAvailable()
        # a second trigger applies the advanced watermark and closes the first window
        deadline = dt.datetime.now() + dt.timedelta(seconds=60)
        while dt.datetime.now() < deadline and (not os.path.isdir(out) or spark.read.parquet(out).count() == 0):
            query.awaitTermination(1)
    finally:
        query.stop()
    got = [(r.window_start, r.flow) for r in spark.read.parquet(out).collect()]
    assert got == [(dt.datetime(2019, 1, 15, 8, 0, 0), 3)]

"""Parsing, decoding, round trips, reports and catalog loads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gantry.operators import export, quality
from gantry.plans import ingest
from gantry.schema import LINE_SCHEMA, PASSAGE_COLUMNS
from gantry.sources import catalog, reports
from gantry.sources.feed import decode_feed, encode_passages
from gantry.sources.lines import BadLineError, parse_lines, parse_passage_lines, read_passage_text
from tests import fixtures
from tests.compare import read_report

S = "\x01"

# Made-up raw lines, including deliberately broken ones.
GOOD = S.join(["2024-03-18", "0007", "00541", "京B94482", "2024-03-18 22:52:52", "64", "41", "05"])
LINES = [
    ("a.txt", 1, GOOD),
    ("a.txt", 2, GOOD + "\r"),
    ("a.txt", 3, ""),
    ("a.txt", 4, "\r"),
    ("a.txt", 5, S.join(["2024-03-18", "0007", "00541"])),
    ("a.txt", 6, GOOD + S),
    ("a.txt", 7, GOOD.replace("2024-03-18" + S, "2024-02-30" + S, 1)),
    ("a.txt", 8, S.join(["2024-03-18", "", "00541", "京B94482", "", "", "", ""])),
    ("a.txt", 9, GOOD.replace("22:52:52", "22:52")),
    ("b.txt", 1, GOOD.replace(S + "64" + S, S + "7O" + S)),
    ("b.txt", 2, GOOD.replace(S + "64" + S, S + "1e3" + S)),
    ("b.txt", 3, GOOD.replace(S + "64" + S, S + " 64" + S)),
    ("b.txt", 4, S.join(["2024-03-18", "7", "413", "未识别" * 2000, "", "", "", ""])),
    ("b.txt", 5, S.join(["2024-03-18", "0001", "00001", "京a12345 ", "2024-03-18 00:00:00", "-5", "1", "0"])),
    ("b.txt", 6, GOOD.replace(S + "64" + S, S + "2147483648" + S)),
]

EXPECTED_REASONS = {
    ("a.txt", 1): None,
    ("a.txt", 2): None,
    ("a.txt", 5): "field_count",
    ("a.txt", 6): "field_count",
    ("a.txt", 7): "bad_date",
    ("a.txt", 8): "empty_id",
    ("a.txt", 9): "bad_time",
    ("b.txt", 1): "bad_speed",
    ("b.txt", 2): "bad_speed",
    ("b.txt", 3): "bad_speed",
    ("b.txt", 4): None,
    ("b.txt", 5): None,
    ("b.txt", 6): "bad_speed",
}


def lines_df(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA)


def test_parse_flags_each_bad_line_with_its_first_failure(spark):
    parsed = parse_lines(lines_df(spark))
    got = {(r.file_name, r.line_no): r.reject_reason for r in parsed.collect()}
    assert got == EXPECTED_REASONS


def test_parse_keeps_text_exactly_and_nulls_empty_fields(spark):
    parsed = {(r.file_name, r.line_no): r for r in parse_lines(lines_df(spark)).collect()}
    r = parsed[("b.txt", 4)]
    assert r.car == "未识别" * 2000 and r.action_time is None and r.speed is None and r.road_id is None
    assert r.monitor_id == "7" and r.camera_id == "413"
    r = parsed[("b.txt", 5)]
    assert r.car == "京a12345 " and r.speed == -5 and r.area_id == "0"
    assert r.action_time == dt.datetime(2024, 3, 18, 0, 0, 0)
    assert parsed[("a.txt", 2)].area_id == "05"
    bad = parsed[("a.txt", 7)]
    assert all(bad[c] is None for c in PASSAGE_COLUMNS)


def test_error_policies(spark):
    with pytest.raises(BadLineError):
        parse_passage_lines(lines_df(spark), on_error="fail")
    assert parse_passage_lines(lines_df(spark), on_error="drop").count() == 4
    assert parse_passage_lines(lines_df(spark), on_error="flag").count() == 13
    good = spark.createDataFrame([("a.txt", 1, GOOD)], LINE_SCHEMA)
    assert parse_passage_lines(good, on_error="fail").count() == 1


def test_feed_decoding_keeps_rows_with_live_layout(spark):
    live_value = S.join(["2024-03-19 18:08:43", "0006", "00431", "晋F17072", "2024-03-19 18:08:43 18:08:43", "64", "31", "07"])
    rows = [
        (None, live_value, "passages_live", 0, 10, dt.datetime(2024, 3, 19, 18, 8, 43)),
        (None, GOOD, "passages_live", 0, 11, dt.datetime(2024, 3, 19, 18, 8, 44)),
        (None, "2024-03-19" + S + "0001", "passages_live", 1, 3, dt.datetime(2024, 3, 19, 18, 8, 45)),
        (None, GOOD.replace(S + "64" + S, S + S), "passages_live", 1, 4, dt.datetime(2024, 3, 19, 18, 8, 46)),
    ]
    feed = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    got = {(r.partition, r.offset): r for r in decode_feed(feed).collect()}
    assert got[(0, 10)].action_time is None and got[(0, 10)].speed == 64 and got[(0, 10)].road_id == "31"
    assert got[(0, 11)].action_time == dt.datetime(2024, 3, 18, 22, 52, 52)
    assert got[(1, 3)].monitor_id == "0001" and got[(1, 3)].camera_id is None and got[(1, 3)].speed is None
    assert got[(1, 4)].speed is None and got[(1, 4)].car == "京B94482"


def test_publish_then_parse_round_trips(spark, data_dir):
    p = spark.read.parquet(os.path.join(data_dir, "odd", "passages.parquet")).select(*PASSAGE_COLUMNS)
    msgs = encode_passages(p)
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    lines = msgs.select(F.lit("f").alias("file_name"), F.lit(1).alias("line_no"), F.col("value").alias("line"))
    back = parse_lines(lines)
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    assert back.select(*PASSAGE_COLUMNS).exceptAll(p).count() == 0
    assert p.exceptAll(back.select(*PASSAGE_COLUMNS)).count() == 0


def test_text_files_read_with_line_numbers(spark, tmp_dir):
    path = os.path.join(tmp_dir, "day")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write(GOOD + "\n" + GOOD.replace("0007", "0008") + "\n")
    got = read_passage_text(spark, path, on_error="flag").collect()
    assert sorted((r.line_no, r.monitor_id) for r in got) == [(1, "0007"), (2, "0008")]


def test_reports_write_in_order(spark, tmp_dir):
    p = fixtures.passages(spark)
    from gantry.operators import flow, health

    out = os.path.join(tmp_dir, "flow")
    reports.write_report(flow.checkpoint_flow(p), out, ["monitor_id", "flow"], order_by=["flow", "monitor_id"])
    assert read_report(spark, out) == ["0004\x011", "0003\x012", "0005\x012", "0002\x013", "0001\x015"]
    out = os.path.join(tmp_dir, "health")
    reports.write_report(health.camera_health(p, fixtures.cameras(spark)), out, ["monitor_id", "faulty_cameras"], order_by=["monitor_id"])
    assert read_report(spark, out)[0] == "0001\x0100013"


def test_sorted_export_part_files_follow_the_order(spark, tmp_dir, data_dir):
    p = spark.read.parquet(os.path.join(data_dir, "sf0.001", "passages.parquet")).select(*PASSAGE_COLUMNS)
    out = os.path.join(tmp_dir, "export")
    export.write_sorted_export(p.repartition(7), out)
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    written = []
    for f in files:
        written.extend(spark.read.parquet(os.path.join(out, f)).collect())
    numbered = export.sorted_export(p).orderBy("position").drop("position").collect()
    assert written == numbered


def test_load_and_merge_are_atomic_appends_and_idempotent(spark, tmp_dir):
    lines = lines_df(spark)
    db, loc = ingest.new_database(spark, "test_load")
    ingest.load_lines(spark, lines, db, os.path.join(loc, "q1"))
    assert catalog.read_table_passages(spark, db).count() == 4
    rejected = spark.read.parquet(os.path.join(loc, "q1", "rejected"))
    assert rejected.count() == 9 and set(rejected.columns) == {"file_name", "line_no", "line", "reject_reason"}
    raw = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert all(r.line == raw[r.file_name, r.line_no] for r in rejected.collect())
    before = catalog.read_table_passages(spark, db).count()
    ingest.merge_lines(spark, lines, db, os.path.join(loc, "q2"))
    ingest.merge_lines(spark, lines, db, os.path.join(loc, "q2"))
    assert catalog.read_table_passages(spark, db).count() == before
    assert spark.read.parquet(os.path.join(loc, "q2", "rejected")).count() == 9
    extra = spark.createDataFrame([("c.txt", 1, GOOD.replace("京B94482", "京B94483"))], LINE_SCHEMA)
    ingest.merge_lines(spark, extra.unionByName(extra), db, os.path.join(loc, "q3"))
    ingest.merge_lines(spark, extra, db, os.path.join(loc, "q4"))
    assert catalog.read_table_passages(spark, db).count() == before + 1


def test_normalize_ids_pads_without_truncating_and_is_idempotent(spark):
    rows = [(fixtures.D, "7", "123456", "x", None, None, "1", None)]
    p = fixtures.passages(spark, rows)
    once = quality.normalize_ids(p)
    r = once.collect()[0]
    assert (r.monitor_id, r.camera_id, r.road_id, r.area_id) == ("0007", "123456", "01", None)
    assert quality.normalize_ids(once).collect() == once.collect()


def test_standard_reports(spark, data_dir, tmp_dir):
    from gantry.plans.reports import REPORTS, write_standard_report

    root = os.path.join(data_dir, "sf0.001")
    companions = {"health_summary"}
    for name in REPORTS:
        if name in companions:
            continue
        for folder in write_standard_report(spark, name, root, tmp_dir):
            assert os.path.isdir(folder)
    lines = read_report(spark, os.path.join(tmp_dir, "checkpoint_flow"))
    flows = [int(line.split("\x01")[1]) for line in lines]
    assert flows == sorted(flows)
    route = read_report(spark, os.path.join(tmp_dir, "route_conversion"))
    assert all(line.split("\x01")[1].startswith("0001=") for line in route)
    assert len(read_report(spark, os.path.join(tmp_dir, "health_summary"))) == 1
    tracks = read_report(spark, os.path.join(tmp_dir, "sampled_tracks"))
    assert all("\x01(" in line for line in tracks)


def test_publish_to_text_folder(spark, tmp_dir):
    from gantry.sources.feed import publish_passages

    p = fixtures.passages(spark)
    publish_passages(p, format="text", path=os.path.join(tmp_dir, "topic"))
    lines = spark.read.text(os.path.join(tmp_dir, "topic"))
    assert lines.count() == 13


def test_load_tables_from_text_files(spark, tmp_dir):
    lines = os.path.join(tmp_dir, "lines")
    regs = os.path.join(tmp_dir, "registry")
    os.makedirs(lines)
    os.makedirs(regs)
    with open(os.path.join(lines, "part-0"), "w", encoding="utf-8") as fh:
        fh.write(GOOD + "\r\n" + GOOD + "\n")
    with open(os.path.join(regs, "part-0"), "w", encoding="utf-8") as fh:
        fh.write("0007" + S + "00541\n0007" + S + "00541\n")
    db, _ = ingest.new_database(spark, "test_text_load")
    catalog.load_tables(spark, db, lines, regs)
    catalog.load_tables(spark, db, lines, regs)
    assert catalog.read_table_passages(spark, db).count() == 4
    assert spark.table(f"{db}.cameras").count() == 4
    catalog.load_tables(spark, db, lines, regs, mode="overwrite")
    assert catalog.read_table_passages(spark, db).count() == 2


def test_write_in_order(spark, tmp_dir):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(5)
    out = os.path.join(tmp_dir, "ordered")
    export.write_in_order(df, ["v"], out)
    values = []
    for f in sorted(x for x in os.listdir(out) if x.startswith("part-")):
        values.extend(r.v for r in spark.read.parquet(os.path.join(out, f)).collect())
    assert values == sorted(values) and len(values) == 1000


def test_line_numbers_survive_split_files(spark, tmp_dir):
    from gantry.sources.lines import read_text_lines

    path = os.path.join(tmp_dir, "big")
    os.makedirs(path)
    for f in range(3):
        with open(os.path.join(path, f"part-{f}.txt"), "w", encoding="utf-8") as fh:
            fh.write("".join(f"{f}-{i}\n" for i in range(1, 3001)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = read_text_lines(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 9000
    assert all(r.line == f"{r.file_name[-5]}-{r.line_no}" for r in rows)


def test_a_speed_with_a_line_break_is_bad(spark):
    # Made up for the test: a deliberately broken speed field.
    broken = GOOD.split("\x01")
    broken[5] = "64\n"
    lines = spark.createDataFrame([("a.txt", 1, "\x01".join(broken))], LINE_SCHEMA)
    assert [r.reject_reason for r in parse_passage_lines(lines).collect()] == ["bad_speed"]


def test_unknown_error_policy_is_refused(spark):
    with pytest.raises(ValueError):
        catalog.load_tables(spark, "none", "a", "b", on_error="flag")


def test_report_takes_a_route(spark, data_dir, tmp_dir):
    from gantry.plans import batch, reports

    root, route = os.path.join(data_dir, "sf0.001"), ["0002", "0001"]
    folder = reports.write_standard_report(spark, "route_conversion", root, tmp_dir, route=route)[0]
    expected = batch.route_conversion_lines(spark, root, route=route).count()
    assert spark.read.text(folder).count() == expected > 0


def test_loading_text_files_accounts_for_every_line(spark, tmp_dir):
    # Made-up files: line ends of both kinds, a carriage return inside a plate, empty and broken lines.
    day, registry = os.path.join(tmp_dir, "in", "flow", "day 1+2"), os.path.join(tmp_dir, "in", "monitor_camera_info")
    os.makedirs(day), os.makedirs(registry)
    short = S.join(["2024-03-18", "0007"])
    texts = {
        os.path.join(day, "a.txt"): f"{GOOD}\r\n\r\n{short}\r\n{GOOD}\r\n".encode(),
        os.path.join(day, "b.txt"): f"\n\n{GOOD.replace('京B94482', '京B' + chr(13) + '1')}\n{short}\n{short}\n{GOOD}{S}".encode(),
        os.path.join(registry, "1"): f"0001{S}00011\r\n0001{S}00011\n\n0002{S}\n".encode(),
        os.path.join(registry, "2"): b"0003\n",
    }
    for path, text in texts.items():
        with open(path, "wb") as file:
            file.write(text)
    database, location = ingest.new_database(spark, "text_files")
    load = lambda: ingest.load_text_files(spark, os.path.join(tmp_dir, "in"), database, f"{location}/quarantine")
    expected = {
        ("flow/day 1+2/a.txt", "loaded", 2), ("flow/day 1+2/a.txt", "field_count", 1),
        ("flow/day 1+2/b.txt", "loaded", 1), ("flow/day 1+2/b.txt", "field_count", 3),
        ("monitor_camera_info", "loaded", 2), ("monitor_camera_info", "empty_id", 1), ("monitor_camera_info", "field_count", 1),
    }
    assert {tuple(r) for r in load().collect()} == expected
    assert sorted(r.car for r in catalog.read_table_passages(spark, database).collect()) == ["京B\r1", "京B94482", "京B94482"]
    assert [tuple(r) for r in spark.table(f"{database}.cameras").collect()] == [("0001", "00011")] * 2
    kept = {(r.file_name[-5:], r.line_no, r.line) for r in spark.read.parquet(f"{location}/quarantine/passages").collect()}
    assert kept == {("a.txt", 3, short + "\r"), ("b.txt", 4, short), ("b.txt", 5, short), ("b.txt", 6, GOOD + S)}
    kept = {(r.file_name[-1], r.line_no, r.line) for r in spark.read.parquet(f"{location}/quarantine/cameras").collect()}
    assert kept == {("1", 4, f"0002{S}"), ("2", 1, "0003")}
    # Loading again appends the rows again but quarantines nothing twice.
    assert {tuple(r) for r in load().collect()} == expected
    assert catalog.read_table_passages(spark, database).count() == 6
    assert spark.read.parquet(f"{location}/quarantine/passages").count() == 4

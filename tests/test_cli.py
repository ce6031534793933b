"""The command line writes reports and exports."""

import os

import pytest

from gantry.__main__ import arguments, main, start_live
from tests.compare import read_report


def test_report_and_export_commands(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    main(["report", "top_roads", "--data", root, "--out", tmp_dir])
    lines = read_report(spark, os.path.join(tmp_dir, "top_roads"))
    assert len(lines) == 3 and all(len(line.split("\x01")) == 3 for line in lines)
    out = os.path.join(tmp_dir, "export")
    main(["export", "--data", root, "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(root, "passages.parquet")).count()


def test_convert_text_then_report(spark, tmp_dir):
    # Made-up raw text files, including a broken line in each.
    sep = "\x01"
    lines = os.path.join(tmp_dir, "lines")
    regs = os.path.join(tmp_dir, "regs")
    os.makedirs(lines)
    os.makedirs(regs)
    good = sep.join(["2024-03-18", "0007", "00541", "京B94482", "2024-03-18 22:52:52", "64", "41", "05"])
    with open(os.path.join(lines, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write(good + "\n" + good.replace("0007", "0008") + "\r\n" + "2024-03-18" + sep + "0001\n")
    with open(os.path.join(regs, "r.txt"), "w", encoding="utf-8") as fh:
        fh.write("0007" + sep + "00541\n0008" + sep + "00541\nbroken\n")
    root = os.path.join(tmp_dir, "data")
    main(["convert", "--passages-text", lines, "--cameras-text", regs, "--out", root])
    assert spark.read.parquet(os.path.join(root, "quarantine", "passages", "rejected")).count() == 1
    assert spark.read.parquet(os.path.join(root, "quarantine", "cameras")).count() == 1
    main(["report", "camera_health", "--data", root, "--out", os.path.join(tmp_dir, "out")])
    assert read_report(spark, os.path.join(tmp_dir, "out", "health_summary")) == ["2\x012\x010\x010"]


def test_live_command_takes_source_options_and_rows(spark, data_dir, tmp_dir):
    feed = os.path.join(data_dir, "sf0.001", "passage_feed.parquet")
    args = arguments(
        ["live", "stream_checkpoint_flow", "--feed", feed, "--checkpoint", tmp_dir, "--rows", "2",
         "--option", "maxFilesPerTrigger=1"]
    )
    query = start_live(spark, args)
    query.processAllAvailable()
    query.stop()
    assert args.rows == 2 and query.exception() is None
    assert "Console" in query.lastProgress["sink"]["description"]
    topic = ["--source", "kafka", "--option", "kafka.bootstrap.servers=broker:9092", "--option", "subscribe=passages"]
    args = arguments(["live", "window_avg_speed", "--checkpoint", tmp_dir, *topic])
    assert args.source == "kafka" and args.option[1] == "subscribe=passages"
    with pytest.raises(SystemExit):
        arguments(["live", "window_avg_speed", "--checkpoint", tmp_dir])

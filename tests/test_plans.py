"""Physical plan checks: filters reach the scan, small sides are broadcast,
and no query runs Python per row."""

import os

import pytest

from gantry.plans import batch

PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in dir(batch) if not n.startswith("_") and callable(getattr(batch, n)) and n not in {"use_utc", "read_cameras", "read_passage_feed", "read_passage_lines", "read_passages", "DataFrame", "SparkSession"}])
def test_no_python_in_batch_plans(spark, data_dir, name):
    fn = getattr(batch, name)
    if not getattr(fn, "__module__", "").endswith("plans.batch"):
        pytest.skip("not a job")
    text = plan(fn(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in text for node in PY_NODES), text


def test_day_filter_reaches_the_scan(spark, data_dir):
    text = plan(batch.checkpoint_log(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters" in text and "EqualTo(monitor_id,0001)" in text and "EqualTo(date" in text


def test_flow_reads_one_column(spark, data_dir):
    text = plan(batch.checkpoint_flow(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<monitor_id:string>" in text


def test_top_checkpoints_are_broadcast(spark, data_dir):
    df = batch.top_checkpoint_vehicles(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_merge_reads_only_the_days_of_its_input(spark, data_dir, tmp_dir):
    from pyspark.sql import functions as F

    from gantry.sources.catalog import new_rows

    src = spark.read.parquet(os.path.join(data_dir, "sf0.001", "passages.parquet"))
    src.write.partitionBy("date").parquet(os.path.join(tmp_dir, "p"))
    existing = spark.read.parquet(os.path.join(tmp_dir, "p")).select(*src.columns)
    one_day = src.where(F.col("date") == "2024-03-10")
    added = new_rows(one_day.unionByName(one_day.limit(1).withColumn("speed", F.lit(-7))), existing)
    assert added.count() == 1
    text = plan(added)
    assert "PartitionFilters: [isnotnull(date" in text and "(date" in text.split("PartitionFilters:")[1]


def test_deduplicated_table_has_few_files(spark, data_dir, tmp_dir):
    from pathlib import Path

    from gantry.plans.reports import write_deduplicated_table

    root, out = os.path.join(data_dir, "sf0.001"), os.path.join(tmp_dir, "table")
    write_deduplicated_table(spark, root, out)
    days = list(Path(out).glob("date=*"))
    assert len(days) <= len(list(Path(out).rglob("*.parquet"))) <= 2 * len(days)
    assert spark.read.parquet(out).count() == batch.dedupe_passages(spark, root).count()


@pytest.mark.parametrize("name", ["route_conversion", "checkpoint_transitions", "area_jump_alerts", "vehicle_log", "checkpoint_log"])
def test_ordered_windows_are_split_by_time_bucket(spark, data_dir, name):
    text = plan(getattr(batch, name)(spark, os.path.join(data_dir, "sf0.001")))
    windows = [line for line in text.splitlines() if "Window [" in line and ("row_number" in line or "lead(" in line)]
    assert windows
    assert all("_b" in line.split("windowspecdefinition(")[1].split(" ASC")[0] for line in windows), windows


def test_plate_repair_reads_files_in_small_pieces(spark, data_dir, monkeypatch):
    """Each task sends on all that it reads, which would not fit into its memory with the usual pieces."""
    from gantry.operators import misreadings
    from gantry.plans import ingest

    size, used = "spark.sql.files.maxPartitionBytes", []
    for name in ("misread_plates", "repair_plates"):
        step = getattr(misreadings, name)
        monkeypatch.setattr(misreadings, name, lambda *given, step=step, **more: used.append(spark.conf.get(size)) or step(*given, **more))
    before = spark.conf.get(size)
    ingest.repair_misread_plates(spark, os.path.join(data_dir, "sf0.001"))
    assert used == ["16m", "16m"] and spark.conf.get(size) == before


def test_task_input_holds_within_its_block(spark, data_dir):
    from gantry.plans.common import task_input

    def tasks():
        return spark.read.parquet(os.path.join(data_dir, "sf0.01", "passages.parquet")).rdd.getNumPartitions()

    others = {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    for name, value in others.items():
        spark.conf.set(name, value)
    try:
        with pytest.raises(ValueError), task_input(spark, files="100k"):
            assert tasks() > 5
            raise ValueError
        assert tasks() == 1
    finally:
        for name in others:
            spark.conf.unset(name)


def test_trips_shuffle_passages_once_and_checkpoints_of_trips_once(spark, data_dir):
    text = plan(batch.vehicle_trips(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("Exchange ") == 2 and text.count("Scan parquet") == 1, text

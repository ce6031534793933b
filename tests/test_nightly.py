"""The nightly update of the curated tables, on lines and records made up for the test."""

import datetime as dt
from collections import Counter

import pytest

from gantry.operators import quality
from gantry.plans import ingest
from gantry.schema import FEED_SCHEMA, LINE_SCHEMA
from gantry.sources import curated
from tests import fixtures

DAY, NEXT = dt.date(2019, 1, 15), dt.date(2019, 1, 16)
AT = dt.datetime(2019, 1, 15, 8, 0)


def text(day, monitor, car, time):
    return "\x01".join([str(day), monitor, "00001", car, str(time), "60", "01", "02"])


def tables(spark, lines):
    passages = [(DAY, "1", "00001", "a1 ", AT, 60, "01", "02"), (DAY, "0001", "00001", "A1", AT, 60, "01", "02")]
    feed = [(None, v, "t", 0, i, AT) for i, v in enumerate([text(DAY, "0001", "A1", AT), "broken"])]
    return (
        fixtures.passages(spark, passages),
        spark.createDataFrame([("a.txt", i + 1, line) for i, line in enumerate(lines)], LINE_SCHEMA),
        spark.createDataFrame(feed, FEED_SCHEMA),
    )


def state(spark, database):
    return (
        Counter(map(tuple, spark.table(f"{database}.curated_passages").collect())),
        sorted(map(tuple, spark.table(f"{database}.checkpoint_days").collect())),
    )


def test_each_run_adds_what_is_new_or_nothing(spark, monkeypatch):
    database, location = ingest.new_database(spark, "nightly_test")
    quarantine = f"{location}/quarantine"

    def update(lines):
        found = ingest.update_curated(spark, *tables(spark, lines), database, quarantine).collect()
        return {(r.source, r.date): (r.received, r.added) for r in found}

    first = [text(DAY, "0001", "a1", AT), text(DAY, "0002", "B2", AT), "no passage"]
    assert update(first) == {("table", DAY): (2, 1), ("files", DAY): (2, 1), ("feed", DAY): (1, 0)}
    assert state(spark, database)[1] == [(DAY, "0001", 1), (DAY, "0002", 1)]
    assert spark.read.parquet(f"{quarantine}/lines/rejected").count() == 1
    assert spark.read.parquet(f"{quarantine}/feed").count() == 1

    before = state(spark, database)
    assert {added for _, added in update(first).values()} == {0}
    assert state(spark, database) == before

    def fail(*_):
        raise RuntimeError("lost")

    more = [*first, text(DAY, "0002", "C3", AT), text(DAY, "0003", "C3", dt.datetime(2019, 1, 16, 0, 0))]
    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="lost"):
        broken.setattr(curated, "commit", fail)
        update(more)
    assert state(spark, database) == before

    assert update(more)["files", NEXT] == (1, 1)
    passages, flow = state(spark, database)
    assert passages.total() == 4 and max(passages.values()) == 1
    assert flow == [(DAY, "0001", 1), (DAY, "0002", 2), (NEXT, "0003", 1)]


def test_sources_are_grouped_only_where_equal_rows_meet(spark, monkeypatch):
    dealt, deal = [], quality.equal_together
    monkeypatch.setattr(quality, "equal_together", lambda rows: dealt.append(rows.count()) or deal(rows))
    database, location = ingest.new_database(spark, "nightly_memory")
    found = ingest.update_curated(spark, *tables(spark, [text(DAY, "0002", "B2", AT)]), database, location).collect()
    assert dealt == [sum(r.received for r in found)] == [4]

"""Loading jobs: raw passage files and the registry into catalog tables.

Loads append in one write job (all files or none are published); invalid lines
go to a quarantine folder with file, line number, text and reason. A merge adds only
rows the table does not already hold, so re-running it changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.operators import misreadings, quality
from gantry.plans.common import store, task_input, use_small_tasks, use_utc
from gantry.schema import PASSAGE_COLUMNS
from gantry.session import fresh_path, remove_path
from gantry.sources import catalog, curated
from gantry.sources.feed import feed_passages
from gantry.sources.lines import (
    number_lines,
    parse_camera_lines,
    parse_lines,
    path_below,
    read_camera_text,
    read_text_lines,
    rejected_lines,
    text_rows,
    valid_passages,
)
from gantry.sources.tables import read_cameras, read_checkpoints, read_passage_feed, read_passage_lines, read_passages


@contextmanager
def _staged(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written to the work folder and read back, deleted at the end of the ``with`` block."""
    path = fresh_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_path(spark, path)


@contextmanager
def _parsed_lines(spark: SparkSession, lines: DataFrame, quarantine: str) -> Iterator[DataFrame]:
    """Parse once for both outputs: the parsed lines are staged in the work folder
    (and deleted when the job is done with them), and invalid lines go to
    ``quarantine/rejected`` with their raw text, unless they are there already."""
    with _staged(spark, parse_lines(lines, keep_line=True), "parsed-lines") as parsed:
        _quarantine(spark, rejected_lines(parsed), f"{quarantine}/rejected")
        yield parsed


def _quarantine(spark: SparkSession, rejected: DataFrame, folder: str) -> None:
    """Append invalid lines to ``folder``; a line it holds from an earlier run is not added again."""
    try:
        earlier = spark.read.schema(rejected.schema).parquet(folder)
    except AnalysisException:  # the first run
        rejected.write.parquet(folder)
        return
    same = [rejected[c].eqNullSafe(earlier[c]) for c in rejected.columns]
    with _staged(spark, rejected.join(earlier, same, "left_anti"), "rejected") as new:
        new.write.mode("append").parquet(folder)


def load_lines(spark: SparkSession, lines: DataFrame, database: str, quarantine: str) -> None:
    """Append the valid lines of ``lines`` (``file_name, line_no, line``) to
    ``database.passages``; write the invalid ones to ``quarantine``."""
    catalog.create_tables(spark, database)
    with _parsed_lines(spark, lines, quarantine) as parsed:
        catalog.append_passages(spark, database, valid_passages(parsed))


def load_text_files(
    spark: SparkSession, folder: str, database: str, quarantine: str, registry: str = "monitor_camera_info"
) -> DataFrame:
    """Load the text files below ``folder`` into both tables and account for every line.

    Files below ``folder/registry`` hold the camera registry, all others passages.
    Valid lines are appended as they come. Rejected ones go to
    ``quarantine/passages`` and ``quarantine/cameras``, whole, with file, line number and
    reason. Returns ``file_name, outcome, lines``: how many non-empty lines of each
    file were ``loaded`` or rejected for which reason; the registry folder counts as one file.
    """
    catalog.create_tables(spark, database)
    every = text_rows(spark, folder)
    every = every.withColumn("file_name", path_below(spark, folder, F.col("file_name")))
    in_registry = F.startswith("file_name", F.lit(f"{registry}/"))
    passages, cameras = parse_lines(every.where(~in_registry), keep_line=True), parse_camera_lines(every.where(in_registry))
    with _staged(spark, passages, "parsed-lines") as passages, _staged(spark, cameras, "parsed-registry") as cameras:
        rejected = number_lines(rejected_lines(passages), every)
        _quarantine(spark, rejected, f"{quarantine}/passages")
        rejected = cameras.where("reject_reason IS NOT NULL").drop("monitor_id", "camera_id")
        _quarantine(spark, number_lines(rejected, every), f"{quarantine}/cameras")
        catalog.append_passages(spark, database, valid_passages(passages))
        catalog.append_cameras(spark, database, cameras.where("reject_reason IS NULL"))
        read = passages.select("file_name", "reject_reason").unionByName(
            cameras.select(F.lit(registry).alias("file_name"), "reject_reason")
        )
        outcome = F.coalesce("reject_reason", F.lit("loaded")).alias("outcome")
        accounts = fresh_path(spark, "load-accounts")
        read.groupBy("file_name", outcome).agg(F.count(F.lit(1)).alias("lines")).write.parquet(accounts)
    return spark.read.parquet(accounts)


def merge_lines(spark: SparkSession, lines: DataFrame, database: str, quarantine: str) -> None:
    """Merge the valid lines into ``database.passages``: every distinct valid row
    not equal to an existing row (nulls equal) is appended in one job."""
    catalog.create_tables(spark, database)
    with _parsed_lines(spark, lines, quarantine) as parsed:
        existing = catalog.read_table_passages(spark, database)
        additions = catalog.new_rows(valid_passages(parsed), existing)
        _append_additions(spark, additions, database)


def _append_additions(spark: SparkSession, additions: DataFrame, database: str) -> None:
    """Append rows found by comparison with the table; they are staged first, as an
    append must not read the table it is writing to."""
    with _staged(spark, additions, "merge-additions") as rows:
        catalog.append_passages(spark, database, rows)


def archive_feed(spark: SparkSession, feed: DataFrame, database: str, quarantine: str) -> None:
    """Add the passages of feed records to ``database.passages``, each distinct one once.

    Invalid records go to ``quarantine/rejected`` with partition, offset, value
    and reason. A second run over the same records adds nothing to either.
    """
    catalog.create_tables(spark, database)
    read = feed_passages(feed)
    rejected = read.where("reject_reason IS NOT NULL").select("partition", "offset", "value", "reject_reason")
    _quarantine(spark, rejected, f"{quarantine}/rejected")
    existing = catalog.read_table_passages(spark, database)
    _append_additions(spark, catalog.new_rows(read.where("reject_reason IS NULL"), existing), database)


def update_curated(
    spark: SparkSession, passages: DataFrame, lines: DataFrame, feed: DataFrame, database: str, quarantine: str
) -> DataFrame:
    """Bring stored passages, landed lines and the closed live day into the curated tables of ``database``.

    Rows are repaired as in ``clean_passages`` and each distinct one is stored once. Invalid
    lines and feed records go to ``quarantine/lines/rejected`` and ``quarantine/feed`` with the reason.
    Days that gain rows get a new flow summary (see ``gantry.sources.curated``); a
    second run over the same input adds nothing.

    Returns ``source, date, received, added``: per source (``table``, ``files``, ``feed``) and
    day its rows, and the distinct ones that neither the curated table nor an
    earlier source held.
    """
    curated.create_curated(spark, database)
    accounts = fresh_path(spark, "nightly-accounts")
    records = feed_passages(feed)
    rejected = records.where("reject_reason IS NOT NULL").select("partition", "offset", "value", "reject_reason")
    _quarantine(spark, rejected, f"{quarantine}/feed")
    with _parsed_lines(spark, lines, f"{quarantine}/lines") as parsed:
        sources = {"table": passages, "files": valid_passages(parsed), "feed": records.where("reject_reason IS NULL")}
        every = [
            quality.repair_passages(rows).withColumn("source", F.lit(place)) for place, rows in enumerate(sources.values())
        ]
        copies = [F.count_if(F.col("source") == place).alias(name) for place, name in enumerate(sources)]
        together = quality.equal_together(reduce(DataFrame.unionByName, every))
        distinct = together.groupBy(*PASSAGE_COLUMNS).agg(F.min("source").alias("first"), *copies)
        with _staged(spark, distinct, "nightly-rows") as rows:
            held = catalog.within_days(spark.table(f"{database}.curated_passages"), rows)
            unseen = rows.join(held, [rows[c].eqNullSafe(held[c]) for c in PASSAGE_COLUMNS], "left_anti")
            with _staged(spark, unseen, "nightly-additions") as added:
                by_source = F.array(*[F.struct(F.lit(n).alias("source"), F.col(n).alias("n")) for n in sources])
                received = rows.select("date", F.inline(by_source)).where("n > 0")
                received = received.groupBy("source", "date").agg(F.sum("n").alias("received"))
                source = F.element_at(F.array(*map(F.lit, sources)), F.col("first") + 1).alias("source")
                gained = added.groupBy(source, "date").agg(F.count(F.lit(1)).alias("added"))
                counted = received.join(gained, ["source", "date"], "left").fillna(0, "added")
                counted.write.parquet(accounts)
                curated.add_passages(spark, database, added)
    return spark.read.parquet(accounts)


def _fresh_database(spark: SparkSession, name: str) -> tuple[str, str]:
    location = fresh_path(spark, name)
    database = f"{name}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/warehouse'")
    return database, location


def load_passage_files(spark: SparkSession, root: str) -> DataFrame:
    """The landed lines loaded into a new passages table (valid lines only)."""
    use_utc(spark)
    database, location = _fresh_database(spark, "passage_load")
    load_lines(spark, read_passage_lines(spark, root), database, f"{location}/quarantine")
    return catalog.read_table_passages(spark, database)


def load_camera_registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry loaded into a new catalog table as delivered."""
    use_utc(spark)
    database, _ = _fresh_database(spark, "registry_load")
    catalog.create_tables(spark, database)
    catalog.append_cameras(spark, database, read_cameras(spark, root))
    return spark.table(f"{database}.cameras")


def merge_into_table(spark: SparkSession, lines: DataFrame, database: str, location: str) -> DataFrame:
    """Merge ``lines`` into ``database.passages`` and return the table."""
    merge_lines(spark, lines, database, f"{location}/quarantine-{uuid.uuid4().hex[:8]}")
    return catalog.read_table_passages(spark, database).select(*PASSAGE_COLUMNS)


def new_database(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new, empty database under the work folder: ``(database, location)``."""
    database, location = _fresh_database(spark, name)
    catalog.create_tables(spark, database)
    return database, location


def convert_text(spark: SparkSession, passages_text: str, cameras_text: str, root: str) -> None:
    """Turn raw ``\\x01`` text into a data folder every job reads.

    Writes ``root/passages.parquet`` (valid lines, partitioned by ``date``),
    ``root/cameras.parquet`` (valid registry lines) and the invalid lines of
    both with file, line number and reason under ``root/quarantine``. The
    folder must not exist yet.
    """
    use_utc(spark)
    with _parsed_lines(spark, read_text_lines(spark, passages_text), f"{root}/quarantine/passages") as parsed:
        catalog.by_day(valid_passages(parsed)).write.partitionBy("date").parquet(f"{root}/passages.parquet")
    with _staged(spark, read_camera_text(spark, cameras_text, on_error="flag"), "parsed-registry") as registry:
        registry.where("reject_reason IS NOT NULL").write.parquet(f"{root}/quarantine/cameras")
        valid = registry.where("reject_reason IS NULL").select("monitor_id", "camera_id")
        valid.write.parquet(f"{root}/cameras.parquet")


def archive_passage_feed(spark: SparkSession, root: str) -> DataFrame:
    """The stored feed archived into a new passages table."""
    use_utc(spark)
    database, location = new_database(spark, "feed_archive")
    archive_feed(spark, read_passage_feed(spark, root), database, f"{location}/quarantine")
    return catalog.read_table_passages(spark, database)


def clean_passages(spark: SparkSession, root: str) -> DataFrame:
    """The curated passages, written to a new table partitioned by day."""
    use_utc(spark)
    use_small_tasks(spark)
    database, _ = new_database(spark, "clean_passages")
    catalog.append_passages(spark, database, quality.clean_passages(read_passages(spark, root)))
    return catalog.read_table_passages(spark, database)


def nightly_update(spark: SparkSession, root: str) -> DataFrame:
    """All passages, landed lines and feed records of the folder brought into new curated tables."""
    use_utc(spark)
    use_small_tasks(spark)
    database, location = _fresh_database(spark, "nightly")
    tables = (read(spark, root) for read in (read_passages, read_passage_lines, read_passage_feed))
    return update_curated(spark, *tables, database, f"{location}/quarantine")


def repair_misread_plates(spark: SparkSession, root: str) -> DataFrame:
    """The misread sightings found; all passages go to a new table with these plates put right."""
    use_utc(spark)
    use_small_tasks(spark)
    database, location = new_database(spark, "repaired_plates")
    passages = read_passages(spark, root)
    with task_input(spark, files="16m", shuffled="8m"):
        found = misreadings.misread_plates(passages, read_checkpoints(spark, root), store=store)
        found.write.parquet(f"{location}/misread")
    misread = spark.read.parquet(f"{location}/misread")
    with task_input(spark, files="16m"):  # files of the table follow the size of shuffled parts
        catalog.append_passages(spark, database, misreadings.repair_plates(passages, misread))
    return misread

"""Exact deduplication with keyed streaming state.

Digests of the texts stream through a stateful aggregation whose state lives on
disk (RocksDB) and never expires. For each digest it retains the document that
stays, by an identifier under which the table also holds the content, and how
many rows had it. A digest that occurs again is a hit; hits are then compared byte for byte,
and texts that share a digest without being equal are grouped by the text
itself. Built-in expressions only.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.llm.common import numbered, stage
from gantry.session import fresh_path

# State lives in RocksDB; a task closes its part when it has written it to the checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


# Digests that occur again are sent to all tasks, eight bytes each, if there are no more than this.
MOST_SENT = 2_000_000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def disk_backed_state(spark: SparkSession):
    """Streaming queries started inside keep their state on disk."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def update_digest_state(digests: DataFrame, checkpoint: str) -> None:
    """Bring the state in ``checkpoint`` up to date with a stream of digests.

    ``digests`` streams ``digest, doc_id, row``. Run it again with the same
    checkpoint and only new rows are read, against all that was seen before.
    """
    state = digests.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("n")
    )
    with disk_backed_state(digests.sparkSession):
        query = (
            state.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def read_digest_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``digest, keep (doc_id, row), n`` as retained in the state."""
    state = spark.read.format("statestore").load(checkpoint)
    keep, n = state.schema["value"].dataType.names
    return state.select("key.digest", F.col("value")[keep].alias("keep"), F.col("value")[n].alias("n"))


def _hits(texts: DataFrame, state: DataFrame, most_sent: int) -> DataFrame:
    """The rows of ``texts`` whose digest occurs again.

    Where these digests are too many to send, all rows are returned; the rest then
    only costs a comparison with itself.
    """
    again = stage(state.where("n > 1").select(F.xxhash64("digest").alias("_code")).distinct(), "digests-again")
    if again.count() > most_sent:
        return texts
    return texts.join(F.broadcast(again), F.xxhash64("digest") == F.col("_code"), "left_semi")


def _groups_by_text(rows: DataFrame) -> DataFrame:
    """Decisions of rows whose digest is shared by different texts."""
    groups = rows.groupBy("text").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("n"))
    return rows.join(groups, "text").select("row", "doc_id", "digest", "keep", "n")


def find_duplicates(
    docs: DataFrame,
    row: Column | None = None,
    digest: Callable[[Column], Column] = sha256,
    most_sent: int = MOST_SENT,
) -> DataFrame:
    """One row per document: ``row, doc_id, keep_id, group_size, kept, digest``.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty. Of equal
    texts the row with the largest id stays, and of repeated rows with that id
    exactly one. ``row`` tells rows apart (default: numbered here).
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    row = F.monotonically_increasing_id() if row is None else row
    rows = stage(docs.select(row.alias("row"), "doc_id", digest(text).alias("digest")), "digests")

    checkpoint = fresh_path(spark, "digest-state")
    source = rows.inputFiles()[0].rsplit("/", 1)[0] if rows.inputFiles() else None
    if source is None:
        return _decisions(rows.select("*", F.struct("doc_id", "row").alias("keep"), F.lit(1).cast("long").alias("n")))
    update_digest_state(spark.readStream.schema(rows.schema).parquet(source), checkpoint)
    state = read_digest_state(spark, checkpoint)

    hits = _hits(docs.select(digest(text).alias("digest"), text.alias("text")), state, most_sent)
    unequal = stage(
        hits.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
        .where("low <> high").select("digest"),
        "digest-collisions",
    )
    joined = rows.join(state, "digest")
    if unequal.isEmpty():
        return _decisions(joined)
    texts = docs.select(row.alias("row"), "doc_id", digest(text).alias("digest"), text.alias("text"))
    apart = _groups_by_text(texts.join(unequal, "digest"))
    return _decisions(joined.join(unequal, "digest", "left_anti").unionByName(apart))


def _decisions(rows: DataFrame) -> DataFrame:
    return rows.select(
        "row",
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "digest",
    )


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document."""
    found = find_duplicates(docs.select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """The documents that stay, all columns as they came; ``row`` as in ``common.numbered``."""
    tagged = numbered(docs, row)
    rows = tagged.select("row", "doc.doc_id", "doc.text")
    dropped = find_duplicates(rows, F.col("row")).where(~F.col("kept")).select("row")
    return tagged.join(dropped, "row", "left_anti").select("doc.*")

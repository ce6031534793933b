"""Helpers shared by the corpus operators: readers, staging and Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from gantry.session import fresh_path

# Words are runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread of files that all
    machines share, not a rerun of what came before.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_row() -> Column:
    """Where a row stands in its file: the same each time a table is read straight from files."""
    return F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")


def numbered(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """Each row as one column ``doc``, with a ``row`` that tells it from all others.

    ``row`` must not change when the table is read again, as ``file_row()`` does
    not. Without it the rows are numbered and written out once.
    """
    doc = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    if row is not None:
        return docs.select(doc, row.alias("row"))
    return stage(docs.select(doc, F.monotonically_increasing_id().alias("row")), "numbered")


def map_column(
    df: DataFrame,
    column: str,
    fields: dict[str, DataType],
    make_worker: Callable[[], Callable[[list], list[tuple]]],
    keep: list[str] | None = None,
    rows: int = 256,
) -> DataFrame:
    """Add ``fields`` computed in Python from one column, in Arrow batches.

    ``make_worker()`` runs once per task and returns a function from a list of
    values (None for null) to one tuple per value. ``keep`` names the columns
    that pass through (default: all but ``column``). At most ``rows`` values are
    held as Python objects at a time.
    """
    keep = [c for c in df.columns if c != column] if keep is None else keep
    schema = StructType([df.schema[c] for c in keep] + [StructField(n, t) for n, t in fields.items()])
    names, last = schema.names, len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make_worker()
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                made = list(zip(*work(batch.column(last).to_pylist())))
                columns = [batch.column(i) for i in range(last)]
                columns += [pa.array(v, type=to_arrow(t)) for v, t in zip(made, fields.values())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.select(*keep, df[column].alias("_value")).mapInArrow(run, schema)


def to_arrow(kind: DataType) -> pa.DataType:
    """The Arrow type of the plain column types that the operators return."""
    return {
        "string": pa.string(),
        "binary": pa.binary(),
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "boolean": pa.bool_(),
        "array<bigint>": pa.list_(pa.int64()),
        "array<double>": pa.list_(pa.float64()),
        "array<string>": pa.list_(pa.string()),
    }[kind.simpleString()]

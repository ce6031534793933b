"""Text reports: one line per result row, fields joined by ``\\x01``.

Arrays are written comma-joined and structs as ``(a,b,...)``; dates as
``yyyy-MM-dd``, times as ``yyyy-MM-dd HH:mm:ss`` (UTC) and nulls as empty
fields. When an order is given, the report is globally sorted before it is
written, so reading the part files in file-name order gives the lines in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gantry.schema import FIELD_SEP


def render(c: Column, dtype: T.DataType) -> Column:
    """Text form of a column for a report line."""
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.ArrayType):
        return F.array_join(F.transform(c, lambda x: F.coalesce(render(x, dtype.elementType), F.lit(""))), ",")
    if isinstance(dtype, T.StructType):
        parts = [F.coalesce(render(c[f.name], f.dataType), F.lit("")) for f in dtype.fields]
        return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    return c.cast("string")


def report_line(df: DataFrame, columns: list[str]) -> Column:
    """The report line of a row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(FIELD_SEP, *[F.coalesce(render(F.col(c), types[c]), F.lit("")) for c in columns])


def report_lines(df: DataFrame, columns: list[str], order_by: list | None = None) -> DataFrame:
    """One ``value`` line per row; sorted by ``order_by`` when given."""
    line = report_line(df, columns)
    if order_by:
        return df.orderBy(*order_by).select(line.alias("value"))
    return df.select(line.alias("value"))


def write_report(
    df: DataFrame, path: str, columns: list[str], order_by: list | None = None, mode: str = "errorifexists"
) -> None:
    """Write a report folder of text lines (an existing folder is an error
    unless ``mode`` says otherwise)."""
    report_lines(df, columns, order_by).write.mode(mode).text(path)


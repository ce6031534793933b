"""Parsing raw passage text with the fixed eight-field layout.

A raw line holds the eight passage fields separated by ``\\x01`` with no quoting:
``date, monitor_id, camera_id, car, action_time, speed, road_id, area_id``.

Rules, applied per line:

* one trailing carriage return is dropped; empty lines are skipped;
* a line is valid when it has exactly eight fields, field 0 is a calendar date
  ``yyyy-MM-dd``, fields 1-3 are non-empty, field 4 is empty or a calendar time
  ``yyyy-MM-dd HH:mm:ss`` (UTC) and field 5 is empty or a signed 32-bit integer;
* empty fields 4-7 become null; text is kept exactly as written.

An invalid line carries the first failing check as ``reject_reason``:
``field_count``, ``bad_date``, ``empty_id``, ``bad_time`` or ``bad_speed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gantry.functions.parse import strict_date, strict_int, strict_timestamp
from gantry.schema import FIELD_SEP, PASSAGE_COLUMNS

REJECT_REASONS = ["field_count", "bad_date", "empty_id", "bad_time", "bad_speed"]

ON_ERROR_MODES = ("fail", "drop", "flag")


class BadLineError(ValueError):
    """Raised by ``on_error="fail"`` when the input holds an invalid line."""


def strip_line(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def parse_lines(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Typed passage fields and ``reject_reason`` for every non-empty line.

    Keeps every other input column (such as ``file_name`` and ``line_no``).
    The eight typed fields are null on an invalid line; with ``keep_line`` the
    raw text of an invalid line stays in ``line_col``.
    """
    other = [c for c in lines.columns if c != line_col]
    stripped = lines.withColumn("_l", strip_line(F.col(line_col))).where(F.col("_l") != "")
    parts = stripped.withColumn("_f", F.split(F.col("_l"), FIELD_SEP, -1))

    def field(i: int) -> Column:
        return F.get(F.col("_f"), i)

    raw = [F.col(line_col).alias("_raw")] if keep_line else []
    typed = parts.select(
        *other,
        *raw,
        F.size("_f").alias("_n"),
        strict_date(field(0)).alias("_date"),
        field(0).alias("_date_txt"),
        field(1).alias("_m"),
        field(2).alias("_c"),
        field(3).alias("_car"),
        field(4).alias("_t_txt"),
        strict_timestamp(field(4)).alias("_t"),
        field(5).alias("_s_txt"),
        strict_int(field(5)).alias("_s"),
        field(6).alias("_r"),
        field(7).alias("_a"),
    )
    reason = (
        F.when(F.col("_n") != 8, F.lit("field_count"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
        .when((F.col("_m") == "") | (F.col("_c") == "") | (F.col("_car") == ""), F.lit("empty_id"))
        .when((F.col("_t_txt") != "") & F.col("_t").isNull(), F.lit("bad_time"))
        .when((F.col("_s_txt") != "") & F.col("_s").isNull(), F.lit("bad_speed"))
    )
    typed = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return typed.select(
        *other,
        *[F.when(~ok, F.col("_raw")).alias(line_col) for _ in raw],
        F.when(ok, F.col("_date")).alias("date"),
        F.when(ok, F.col("_m")).alias("monitor_id"),
        F.when(ok, F.col("_c")).alias("camera_id"),
        F.when(ok, F.col("_car")).alias("car"),
        F.when(ok, F.col("_t")).alias("action_time"),
        F.when(ok, F.col("_s")).alias("speed"),
        F.when(ok, _empty_to_null(F.col("_r"))).alias("road_id"),
        F.when(ok, _empty_to_null(F.col("_a"))).alias("area_id"),
        "reject_reason",
    )


def valid_passages(parsed: DataFrame) -> DataFrame:
    """The eight passage columns of the valid lines of ``parse_lines`` output."""
    return parsed.where(F.col("reject_reason").isNull()).select(*PASSAGE_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines of ``parse_lines`` output: their identifying columns and reason."""
    keep = [c for c in parsed.columns if c not in PASSAGE_COLUMNS]
    return parsed.where(F.col("reject_reason").isNotNull()).select(*keep)


def apply_on_error(parsed: DataFrame, on_error: str) -> DataFrame:
    """Apply an error policy to ``parse_lines`` output.

    ``"flag"`` keeps every line with its ``reject_reason``; ``"drop"`` keeps the
    valid lines only; ``"fail"`` raises ``BadLineError`` naming the first bad
    line when there is one (this runs a job) and otherwise returns the valid lines.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    if on_error == "flag":
        return parsed
    if on_error == "fail":
        bad = parsed.where(F.col("reject_reason").isNotNull()).limit(1).collect()
        if bad:
            raise BadLineError(f"invalid passage line: {bad[0].asDict()}")
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def parse_passage_lines(lines: DataFrame, on_error: str = "flag") -> DataFrame:
    """Parse landed lines (``file_name, line_no, line``) under an error policy."""
    return apply_on_error(parse_lines(lines), on_error)


def text_rows(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all text files below ``path``: ``file_name, block, row, line``.

    ``block`` is where the part of the file starts that one task reads, and
    ``row`` rises by one from line to line inside it. Only a newline ends a line.
    """
    raw = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )


def number_lines(rows: DataFrame, every: DataFrame) -> DataFrame:
    """``rows`` with their 1-based ``line_no`` instead of ``block`` and ``row``.

    ``every`` holds all ``text_rows`` of the files. Its lines are only counted
    per block, so numbering a few rows moves no others between tasks.
    """
    blocks = every.groupBy("file_name", "block").agg(F.min("row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1
    joined = rows.join(blocks.select("file_name", "block", shift.alias("_shift")), ["file_name", "block"])
    number = (F.col("row") + F.col("_shift")).cast("int").alias("line_no")
    return joined.select("file_name", number, *[c for c in rows.columns if c not in ("file_name", "block", "row")])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as ``file_name, line_no, line`` (line numbers are 1-based)."""
    rows = text_rows(spark, path)
    return number_lines(rows, rows)


def path_below(spark: SparkSession, folder: str, file_name: Column) -> Column:
    """The path of a file below ``folder``, from the encoded address that Spark reports for it."""
    address = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"  # scheme and host
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    top = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(top).toUri().getPath()
    decoded = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(decoded, address, ""), len(top.rstrip("/")) + 2, 1 << 30)


def read_passage_text(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Scan eight-field ``\\x01`` passage text files into typed passages."""
    parsed = parse_lines(read_text_lines(spark, path))
    if on_error == "flag":
        return parsed
    return apply_on_error(parsed, on_error).select(*PASSAGE_COLUMNS)


def parse_camera_lines(lines: DataFrame) -> DataFrame:
    """``monitor_id, camera_id, reject_reason`` for every non-empty registry line.

    A valid line has exactly two fields, both non-empty; the others are flagged
    ``field_count`` or ``empty_id``. All input columns stay.
    """
    fields = F.split(strip_line(F.col("line")), FIELD_SEP, -1)
    parts = lines.where(strip_line(F.col("line")) != "").select("*", fields.alias("_f"))
    monitor, camera = F.get(F.col("_f"), 0), F.get(F.col("_f"), 1)
    reason = F.when(F.size("_f") != 2, F.lit("field_count")).when((monitor == "") | (camera == ""), F.lit("empty_id"))
    return parts.select(
        *lines.columns, monitor.alias("monitor_id"), camera.alias("camera_id"), reason.alias("reject_reason")
    )


def read_camera_text(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Scan two-field ``\\x01`` registry text files into ``monitor_id, camera_id``."""
    parsed = parse_camera_lines(read_text_lines(spark, path)).drop("line")
    if on_error == "flag":
        return parsed
    return apply_on_error(parsed, on_error).select("monitor_id", "camera_id")

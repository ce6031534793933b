"""Strict text-to-value parsing.

Spark's casts are lenient (they trim blanks and accept forms such as ``+7``
with spaces), so every parser first checks the exact text shape with a regular
expression and only then converts. A value that fails either step is null, never
an error, so one bad field cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` that names a real calendar day, else null."""
    c = _col(c)
    parsed = F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    return F.when(c.rlike(DATE_PATTERN), parsed)


def strict_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC whatever the session zone, else null."""
    c = _col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(c.rlike(TIME_PATTERN), parsed)


def strict_int(c: Column | str) -> Column:
    """An optionally signed decimal integer within 32 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def utc_literal(value) -> Column:
    """A timestamp literal read as UTC: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``,
    a ``datetime`` (naive values are taken as UTC) or a ``date``."""
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        aware = value if value.tzinfo is not None else value.replace(tzinfo=_dt.timezone.utc)
        epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return F.timestamp_micros(F.lit((aware - epoch) // _dt.timedelta(microseconds=1)).cast("long"))
    if isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d")
    text = str(value)
    if len(text) == 10:
        text += " 00:00:00"
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ssX")


def date_literal(value) -> Column:
    """A date literal from ``yyyy-MM-dd`` text or a ``date``."""
    return F.lit(str(value)[:10]).cast("date")

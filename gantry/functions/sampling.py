"""Reproducible hash draws.

A stratum member is kept when ``h / 2^32 < fraction`` where ``h`` is the
unsigned value of the first 8 hex digits of the MD5 digest of
``seed|yyyy-MM-dd HH|key``. The draw depends only on the member, never on
partitioning or row order, so any engine reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_hash(seed: int, hour: Column, key: Column) -> Column:
    """``h`` in ``[0, 2^32)`` as a long for the (hour, key) member."""
    text = F.concat_ws("|", F.lit(str(seed)), F.date_format(hour, "yyyy-MM-dd HH"), key)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")

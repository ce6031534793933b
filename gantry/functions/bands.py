"""Speed bands used by the fastest-traffic rankings.

Bands: ``high`` 120 and up, ``middle`` 90-119, ``normal`` 60-89 and also any
speed of 0 or below (a stopped or misread vehicle counts as normal traffic),
``low`` 1-59. A null speed is in no band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds of the middle, normal and high bands, in km/h.
DEFAULT_BOUNDS = (60, 90, 120)


def speed_band_counts(speed: Column | str = "speed", bounds=DEFAULT_BOUNDS) -> list[Column]:
    """Four aggregate columns ``high, middle, normal, low`` counting rows per band."""
    s = F.col(speed) if isinstance(speed, str) else speed
    normal_lo, middle_lo, high_lo = bounds
    return [
        F.count_if(s >= high_lo).alias("high"),
        F.count_if((s >= middle_lo) & (s < high_lo)).alias("middle"),
        F.count_if(((s >= normal_lo) & (s < middle_lo)) | (s <= 0)).alias("normal"),
        F.count_if((s > 0) & (s < normal_lo)).alias("low"),
    ]


BAND_ORDER = ["high", "middle", "normal", "low"]

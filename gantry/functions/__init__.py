"""Column expressions shared by the operators; all run inside the JVM."""

from gantry.functions.bands import speed_band_counts
from gantry.functions.parse import date_literal, strict_date, strict_int, strict_timestamp, utc_literal
from gantry.functions.rounding import round_half_up_ratio
from gantry.functions.sampling import draw_hash

__all__ = [
    "date_literal",
    "draw_hash",
    "round_half_up_ratio",
    "speed_band_counts",
    "strict_date",
    "strict_int",
    "strict_timestamp",
    "utc_literal",
]

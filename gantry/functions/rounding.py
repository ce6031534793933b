"""Exact half-up rounding of a ratio of two counts.

Rounding the floating-point quotient is off by one unit whenever the quotient
sits just below a half (29/200 = 0.145 as a double is 0.14499...). Working in
integers gives the decimal answer: ``round(a/b, d) = (2*10^d*a + b) div (2*b)``
units of ``10^-d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as a double.

    Both arguments are non-negative integer columns; null when ``den`` is 0.
    """
    scale = 10**places
    num = num.cast("long")
    den = den.cast("long")
    twice_den = F.lit(2) * F.nullif(den, F.lit(0))
    units = F.lit(2 * scale) * num + den
    whole_units = (units - F.pmod(units, twice_den)) / twice_den
    return F.when(den != 0, F.round(whole_units) / F.lit(float(scale)))

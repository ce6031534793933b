"""Empirical-Bayes shrinkage of group rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def beta_prior(groups: DataFrame, hits: str, total: str) -> tuple[float, float]:
    """Mean and strength (in rows) of the beta prior behind the groups' rates, by the method of moments.

    ``hits`` of ``total`` rows had the trait in each group. The mean is that of
    all rows. The strength falls as rates differ more than chance allows; it is
    one row at least. An empty table gives mean 0 and strength 1.
    """
    n, k = F.sum(total), F.sum(hits)
    mean = k / n
    chance = mean * (1 - mean)
    spread = F.sum(F.col(hits) * F.col(hits) / F.col(total)) / n - mean * mean
    noise = F.count(F.lit(1)) / n
    between = F.greatest((spread - chance * noise) / F.greatest(1 - noise, F.lit(1e-9)), F.lit(1e-9))
    row = groups.agg(mean.alias("mean"), F.greatest(chance / between - 1, F.lit(1.0)).alias("strength")).first()
    return float(row.mean or 0.0), float(row.strength or 1.0)


def shrunk_rate(hits: str, total: str, mean: Column | float, strength: float) -> Column:
    """The rate of a group, drawn towards ``mean`` as if by ``strength`` further rows."""
    mean = mean if isinstance(mean, Column) else F.lit(mean)
    return (F.col(hits) + mean * strength) / (F.col(total) + strength)

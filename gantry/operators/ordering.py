"""Dense positions 1..n in a total order, split so no group lands in one task.

``row_number()`` over a window puts a whole partition-by group into one task,
and a single plate or checkpoint may hold a large share of all rows. Here the
order is cut into *buckets*, a coarse prefix of the sort key (for example the
second of ``action_time``):

1. rows are numbered inside each (group, bucket) window, which Spark spreads
   over many tasks;
2. the rows per bucket are counted (a partial aggregate, so only one small row
   per bucket and task crosses the network);
3. a running sum over the small per-bucket counts gives each bucket's offset;
4. position = offset + number inside the bucket.

Bucket expressions must never be null and must not decrease along the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def dense_positions(
    df: DataFrame,
    order: list[Column],
    buckets: list[tuple[Column, bool]],
    partition_by: list[str] | None = None,
    name: str = "position",
    coarse: list[tuple[Column, bool]] | None = None,
) -> DataFrame:
    """Add ``name``: 1..n per ``partition_by`` group along ``order``.

    ``buckets`` lists ``(expression, ascending)`` pairs; they form a prefix of
    ``order`` (or a coarsening of it) so that every row of a lower bucket comes
    before every row of a higher one. Partition columns must not be null.

    When a group holds very many buckets (a global order over every second of
    a year), ``coarse`` adds a level above them, itself a coarsening of
    ``buckets``: bucket offsets are then running sums inside each coarse
    bucket, and only the few coarse totals are summed per group.
    """
    keys = list(partition_by or [])
    bnames = [f"_bucket{i}" for i in range(len(buckets))]
    cnames = [f"_coarse{i}" for i in range(len(coarse or []))]
    levels = list(zip(coarse or [], cnames)) + list(zip(buckets, bnames))
    staged = df.select("*", *[expr.alias(n) for (expr, _), n in levels])

    inside = Window.partitionBy(*keys, *cnames, *bnames).orderBy(*order)
    local = staged.withColumn("_local", F.row_number().over(inside))

    def ordered(pairs):
        return [F.col(n).asc() if asc else F.col(n).desc() for (_, asc), n in pairs]

    counts = staged.groupBy(*keys, *cnames, *bnames).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys, *cnames).orderBy(*ordered(zip(buckets, bnames))).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if cnames:
        totals = counts.groupBy(*keys, *cnames).agg(F.sum("_n").alias("_cn"))
        earlier = Window.partitionBy(*keys).orderBy(*ordered(zip(coarse, cnames))).rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals = totals.select(*keys, *cnames, F.coalesce(F.sum("_cn").over(earlier), F.lit(0)).alias("_coffset"))
        offsets = offsets.join(totals, keys + cnames).withColumn("_offset", F.col("_offset") + F.col("_coffset"))
    offsets = offsets.select(*keys, *cnames, *bnames, "_offset")

    joined = local.join(offsets, on=keys + cnames + bnames, how="inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        *cnames, *bnames, "_local", "_offset"
    )


def time_bucket(ts: Column, seconds: int = 60) -> Column:
    """Bucket number of a non-null timestamp: whole ``seconds``-wide slots since the epoch."""
    return F.floor(F.unix_seconds(ts) / F.lit(seconds)).cast("long")


def in_small_parts(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of equal ``keys`` together, in twice the session's number of shuffle partitions.

    This is for steps that sort all their rows and hold them more than once: sorted rows
    need much more memory than packed ones, so these parts are not joined to larger tasks.
    """
    return df.repartition(2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def adjacent_pairs(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
) -> DataFrame:
    """Every pair of consecutive rows per ``keys`` group along ``order`` (all ascending).

    Returns ``keys`` plus ``from_<c>`` and ``to_<c>`` for each column of
    ``order``. Rows are paired inside each (group, bucket) window with
    ``lead``; the last row of a bucket is paired with the first row of the
    next non-empty bucket of the group, found from per-bucket first/last rows
    (one small row per bucket). ``bucket`` must be non-null and must not
    decrease along ``order``, so a group with very many rows is spread over
    many tasks instead of one.
    """
    staged = df.select(*keys, *order, bucket.alias("_b"))
    row = F.struct(*[F.col(c) for c in order])
    inside = Window.partitionBy(*keys, "_b").orderBy(*order)
    within = staged.select(*keys, row.alias("_from"), F.lead(row).over(inside).alias("_to")).where(
        F.col("_to").isNotNull()
    )

    ends = staged.groupBy(*keys, "_b").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    following = Window.partitionBy(*keys).orderBy("_b")
    across = ends.select(
        *keys, F.col("_last").alias("_from"), F.lead("_first").over(following).alias("_to")
    ).where(F.col("_to").isNotNull())

    pairs = within.unionByName(across)
    return pairs.select(
        *keys,
        *[F.col("_from")[c].alias(f"from_{c}") for c in order],
        *[F.col("_to")[c].alias(f"to_{c}") for c in order],
    )


def ordered_arrays(df: DataFrame, keys: list[str], element: Column, order: Column, bucket: Column) -> DataFrame:
    """``<keys>, items``: one array per group of ``element`` values in ``order``.

    Sorting is spread over tasks: each (group, bucket) slice is collected and
    sorted on its own (``bucket`` must not decrease along ``order``), and the
    group's final step only orders its slices and concatenates them.
    """
    item = F.struct(order.alias("o"), element.alias("e"))
    slices = df.groupBy(*keys, bucket.alias("_b")).agg(F.array_sort(F.collect_list(item)).alias("_s"))
    whole = slices.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_b", "_s"))).alias("_all"))
    items = F.transform(F.flatten(F.transform(F.col("_all"), lambda x: x["_s"])), lambda x: x["e"])
    return whole.select(*keys, items.alias("items"))

"""Trajectories and route funnels.

A vehicle is a ``car`` value compared exactly (the unreadable plate is one
value). Its *path* is the ``monitor_id`` of each of its passages with a known
``action_time``, ordered by ``action_time`` then ``monitor_id``; repeated rows
appear repeatedly and the path is not split into trips.

Positions along a path are numbered with bucketed windows
(``gantry.operators.ordering``), so a plate seen millions of times is spread
over many tasks. Only the operators whose output *is* a per-vehicle array
(``trajectories``, ``daily_trajectories``) gather a path into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.functions.rounding import round_half_up_ratio
from gantry.operators.ordering import adjacent_pairs, dense_positions, ordered_arrays, time_bucket

DEFAULT_ROUTE = ["0001", "0002", "0003", "0004", "0005"]

# Width of the time slices that split one vehicle's history across tasks.
BUCKET_SECONDS = 60

# Columns identifying one vehicle's path.
VEHICLE = ("car",)

# Positions per block when counting non-overlapping matches of a route whose
# ids repeat (see ``_greedy_matches``).
BLOCK = 1 << 20


def _timed(p: DataFrame) -> DataFrame:
    return p.where(F.col("action_time").isNotNull())


def trajectory_steps(p: DataFrame, bucket_seconds: int = BUCKET_SECONDS, keys: Sequence[str] = VEHICLE) -> DataFrame:
    """``car, position, action_time, monitor_id``: paths as rows, 1-based positions.

    ``keys`` names the columns that identify one path (the plate by default;
    plate and day for daily paths)."""
    keys = list(keys)
    timed = _timed(p).select(*keys, "action_time", "monitor_id")
    return dense_positions(
        timed,
        order=[F.col("action_time").asc(), F.col("monitor_id").asc()],
        buckets=[(time_bucket(F.col("action_time"), bucket_seconds), True)],
        partition_by=keys,
    )


def _paths(p: DataFrame, keys: list[str], bucket_seconds: int) -> DataFrame:
    timed = _timed(p)
    order = F.struct(F.col("action_time"), F.col("monitor_id"))
    arrays = ordered_arrays(timed, keys, F.col("monitor_id"), order, time_bucket(F.col("action_time"), bucket_seconds))
    return arrays.withColumnRenamed("items", "path")


def _without(p: DataFrame, skip_plates: Sequence[str]) -> DataFrame:
    return p.where(~F.col("car").isin(*skip_plates)) if skip_plates else p


def trajectories(p: DataFrame, bucket_seconds: int = 3600, skip_plates: Sequence[str] = ()) -> DataFrame:
    """``car, path``: each vehicle's checkpoints in time order over the whole input.

    The output holds one array per vehicle, so a vehicle's whole history must
    fit in one row; ``trajectory_steps`` gives the same paths as rows. Plates
    in ``skip_plates`` (such as the unreadable-plate marker, which is not one
    vehicle) are left out when asked.
    """
    return _paths(_without(p, skip_plates), ["car"], bucket_seconds)


def daily_trajectories(p: DataFrame, bucket_seconds: int = 3600, skip_plates: Sequence[str] = ()) -> DataFrame:
    """``car, day, path``: the path split by UTC calendar day of ``action_time``."""
    daily = _without(p, skip_plates).withColumn("day", F.to_date("action_time"))
    return _paths(daily, ["car", "day"], bucket_seconds)


def checkpoint_transitions(p: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``from_monitor, to_monitor, moves``: moves between consecutive checkpoints of
    the same vehicle (including moves to the same checkpoint), over all vehicles."""
    pairs = adjacent_pairs(
        _timed(p), ["car"], ["action_time", "monitor_id"], time_bucket(F.col("action_time"), bucket_seconds)
    )
    return pairs.groupBy(
        F.col("from_monitor_id").alias("from_monitor"), F.col("to_monitor_id").alias("to_monitor")
    ).agg(F.count(F.lit(1)).alias("moves"))


def checkpoint_travel_times(p: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``from_monitor, to_monitor, moves, avg_seconds, max_seconds``: how long
    vehicles take between consecutive checkpoints of their path, over all
    moves (including stays at one checkpoint); an origin-destination
    travel-time table."""
    pairs = adjacent_pairs(
        _timed(p), ["car"], ["action_time", "monitor_id"], time_bucket(F.col("action_time"), bucket_seconds)
    )
    seconds = F.unix_seconds("to_action_time") - F.unix_seconds("from_action_time")
    return pairs.groupBy(
        F.col("from_monitor_id").alias("from_monitor"), F.col("to_monitor_id").alias("to_monitor")
    ).agg(
        F.count(F.lit(1)).alias("moves"),
        F.avg(seconds).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


MASK_BITS = 62  # route positions that one 64-bit sum holds


def _match_lengths(steps: DataFrame, route: list[str], keys: Sequence[str] = VEHICLE) -> DataFrame:
    """``car, start, length``: at each path position where the route could start,
    how many leading route ids follow consecutively (0 < length <= len(route)).

    Each path element that is a route id votes for the start positions it would
    complete; votes are grouped by (car, start), a key with at most len(route)
    rows, so no group is large. A position votes at most once per offset, so
    the votes of a start sum to bit masks whose run of low one-bits is the
    match length.
    """
    size = len(route)
    route_arr = F.array(*[F.lit(x) for x in route])
    offsets = F.filter(F.sequence(F.lit(0), F.lit(size - 1)), lambda j: F.element_at(route_arr, j + 1) == F.col("monitor_id"))
    keys = list(keys)
    votes = steps.where(F.col("monitor_id").isin(*set(route))).select(
        *keys, "position", F.explode(offsets).alias("j")
    )
    votes = votes.select(*keys, (F.col("position") - F.col("j")).alias("start"), "j")
    parts = range(-(-size // MASK_BITS))
    votes = votes.select(*keys, "start", F.floor(F.col("j") / MASK_BITS).alias("part"), F.expr(f"shiftleft(1L, j % {MASK_BITS})").alias("bit"))
    grouped = votes.groupBy(*keys, "start").agg(
        *[F.coalesce(F.sum(F.when(F.col("part") == i, F.col("bit"))), F.lit(0)).alias(f"mask{i}") for i in parts]
    )
    length = F.lit(0)
    for i in reversed(parts):
        # mask & ~(mask + 1) keeps exactly the low run of one-bits; a full mask goes on in the next.
        run = F.expr(f"bit_count(mask{i} & ~(mask{i} + 1))")
        length = run + F.when(run == MASK_BITS, length).otherwise(0)
    return grouped.select(*keys, "start", length.cast("int").alias("length")).where(F.col("length") > 0)


def _greedy_matches(lengths: DataFrame, size: int, keys: Sequence[str] = VEHICLE) -> DataFrame:
    """``car, step, matches``: non-overlapping occurrences per prefix, taken
    greedily from the start of the path, for routes whose ids repeat.

    Candidate starts of a prefix of length s are cut into blocks of ``BLOCK``
    positions. A block's greedy scan depends only on how far a match from an
    earlier block reaches into it (0..s-1 positions), so each block is scanned
    once per possible reach, in parallel; a fold over the small per-block
    results then chains the blocks of each vehicle in order.
    """
    keys = list(keys)
    cands = lengths.select(*keys, "start", F.explode(F.sequence(F.lit(1), F.col("length"))).alias("step"))
    cands = cands.withColumn("block", F.floor((F.col("start") - 1) / F.lit(BLOCK)).cast("long"))
    per_block = cands.groupBy(*keys, "step", "block").agg(F.array_sort(F.collect_list("start")).alias("starts"))
    base = F.col("block") * F.lit(BLOCK) + F.lit(1)

    def scan(reach):
        init = F.struct((base + reach).alias("free"), F.lit(0).cast("long").alias("cnt"))
        return F.aggregate(
            F.col("starts"),
            init,
            lambda acc, c: F.when(
                c >= acc["free"], F.struct((c + F.col("step")).alias("free"), (acc["cnt"] + 1).alias("cnt"))
            ).otherwise(acc),
        )

    per_block = per_block.select(
        *keys, "step", "block", F.transform(F.sequence(F.lit(0), F.col("step") - 1), scan).alias("outcomes")
    )
    chained = per_block.groupBy(*keys, "step").agg(
        F.array_sort(F.collect_list(F.struct("block", "outcomes"))).alias("blocks")
    )

    def fold(acc, blk):
        reach = F.greatest(F.lit(0), acc["free"] - (blk["block"] * F.lit(BLOCK) + F.lit(1)))
        out = F.element_at(blk["outcomes"], (reach + 1).cast("int"))
        return F.struct(out["free"].alias("free"), (acc["cnt"] + out["cnt"]).alias("cnt"))

    start = F.struct(F.lit(1).cast("long").alias("free"), F.lit(0).cast("long").alias("cnt"))
    total = F.aggregate(F.col("blocks"), start, fold)
    return chained.select(*keys, "step", total["cnt"].alias("matches"))


def route_step_matches(p: DataFrame, route: list[str] | None = None, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``car, step, matches`` for vehicles with at least one match of step 1.

    ``matches`` counts non-overlapping occurrences of the first ``step`` route
    ids as a run of consecutive path elements, scanning from the start and
    resuming after each match. When the route's ids are all different,
    occurrences can never overlap, so every candidate start counts.
    """
    return _step_counts(p, list(route or DEFAULT_ROUTE), bucket_seconds).select(
        "car", F.posexplode("counts").alias("_i", "matches")
    ).select("car", (F.col("_i") + 1).cast("int").alias("step"), "matches")


def _step_counts(p: DataFrame, route: list[str], bucket_seconds: int, keys: Sequence[str] = VEHICLE) -> DataFrame:
    """``<keys>, counts``: one array of per-step match counts per path with a match."""
    keys = list(keys)
    size = len(route)
    lengths = _match_lengths(trajectory_steps(p, bucket_seconds, keys), route, keys)
    if len(set(route)) == size:
        return lengths.groupBy(*keys).agg(
            F.array(*[F.count_if(F.col("length") >= s) for s in range(1, size + 1)]).alias("counts")
        )
    per_step = _greedy_matches(lengths, size, keys)
    by_car = per_step.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("step", "matches"))).alias("_m"))
    counts = F.transform(
        F.sequence(F.lit(1), F.lit(size)), lambda s: F.coalesce(F.element_at(F.col("_m"), s), F.lit(0).cast("long"))
    )
    return by_car.select(*keys, counts.alias("counts"))


def _prefix(route: list[str], step: Column) -> Column:
    return F.array_join(F.slice(F.array(*[F.lit(x) for x in route]), F.lit(1), step), ",")


def _funnels(p: DataFrame, route: list[str], bucket_seconds: int, keys: Sequence[str] = VEHICLE) -> DataFrame:
    """``car, counts`` for every vehicle with a path, zeros where nothing matched.

    One array of step counts per matched vehicle (a partial aggregate on
    ``car``) is joined once to the vehicle list on ``car``; steps and rates are
    then read from adjacent array slots, with no per-step join or window.
    """
    keys = list(keys)
    size = len(route)
    counts = _step_counts(p, route, bucket_seconds, keys)
    vehicles = _timed(p).select(*keys).distinct()
    zeros = F.array_repeat(F.lit(0).cast("long"), size)
    return vehicles.join(counts, keys, "left").select(*keys, F.coalesce("counts", zeros).alias("counts"))


def _rate(counts: Column, i: Column) -> Column:
    """Rate of 0-based step ``i``: null at the first step, 0 when either count is 0."""
    cur = F.element_at(counts, i + 1)
    prev = F.element_at(counts, F.greatest(i, F.lit(1)))
    return F.when(i == 0, F.lit(None).cast("double")).when((cur == 0) | (prev == 0), F.lit(0.0)).otherwise(
        round_half_up_ratio(cur, prev, 2)
    )


def route_conversion(
    p: DataFrame, route: list[str] | None = None, bucket_seconds: int = BUCKET_SECONDS, keys: Sequence[str] = VEHICLE
) -> DataFrame:
    """``car, step, prefix, matches, rate``: the funnel along ``route`` per vehicle.

    Every vehicle with a path gets every step. ``rate`` is null at step 1, else
    matches over the previous step's matches rounded half up to 2 places, and 0
    when either is 0. Matches never rise from one step to the next.
    """
    route = list(route or DEFAULT_ROUTE)
    keys = list(keys)
    funnel = _funnels(p, route, bucket_seconds, keys)
    funnel = funnel.select(*keys, "counts", F.posexplode("counts").alias("_i", "matches"))
    step = (F.col("_i") + 1).cast("int")
    return funnel.select(
        *keys,
        step.alias("step"),
        _prefix(route, step).alias("prefix"),
        "matches",
        _rate(F.col("counts"), F.col("_i")).alias("rate"),
    )


def route_conversion_lines(p: DataFrame, route: list[str] | None = None, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``car, report``: the funnel as one text line per vehicle.

    Entries ``prefix=value`` joined by ``,`` in step order, where value is the
    step-1 count or a later rate with two decimals (``3.00``, ``0.67``), or a
    bare ``0`` when zero.
    """
    route = list(route or DEFAULT_ROUTE)
    size = len(route)
    funnel = _funnels(p, route, bucket_seconds)

    def entry(i):
        value = F.when(i == 0, F.element_at(F.col("counts"), 1).cast("double")).otherwise(_rate(F.col("counts"), i))
        text = F.when(value == 0, F.lit("0")).otherwise(F.format_string("%.2f", value))
        return F.concat_ws("=", _prefix(route, i + 1), text)

    entries = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), entry)
    return funnel.select("car", F.array_join(entries, ",").alias("report"))


def route_funnel_totals(p: DataFrame, route: list[str] | None = None, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``step, prefix, matches, vehicles``: total matches and converting vehicles per step."""
    route = list(route or DEFAULT_ROUTE)
    size = len(route)
    totals = route_step_matches(p, route, bucket_seconds).groupBy("step").agg(
        F.sum("matches").alias("matches"), F.count_if(F.col("matches") > 0).alias("vehicles")
    )
    steps = p.sparkSession.range(1, size + 1).select(F.col("id").cast("int").alias("step"))
    out = steps.join(totals, "step", "left")
    return out.select(
        "step",
        _prefix(route, F.col("step")).alias("prefix"),
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"),
    )


def route_conversion_by_day(p: DataFrame, route: list[str] | None = None, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``car, day, step, prefix, matches, rate``: the funnel of ``route_conversion``
    on each vehicle's path of one UTC calendar day, so that a route is only
    followed within a day's trips and never across days."""
    daily = p.withColumn("day", F.to_date("action_time"))
    return route_conversion(daily, route, bucket_seconds, keys=("car", "day"))

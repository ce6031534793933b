"""Camera health: registered cameras that report, cameras that stopped, and
cameras that report without being registered.

A camera is registered at a checkpoint when the (``monitor_id``, ``camera_id``)
pair occurs in the registry (repeated registry rows count once). It *works* when
the passages hold at least one row with the same pair, at any time. Ids are
compared exactly as stored.

Plans: the registry and the observed pairs are both made distinct on
(checkpoint, camera) and joined on the same key, so the join reuses that
partitioning; per-checkpoint results are then a partial aggregate. The observed
pairs are a pre-aggregate of the passages, one row per camera, never the
passages themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.operators.ordering import adjacent_pairs, time_bucket

PAIR = ["monitor_id", "camera_id"]


def observed_cameras(p: DataFrame) -> DataFrame:
    """``monitor_id, camera_id``: the distinct pairs seen in the passages, a registry
    derived from traffic."""
    return p.select(*PAIR).distinct()


def registered_cameras(cameras: DataFrame) -> DataFrame:
    """The deduplicated registry."""
    return cameras.select(*PAIR).distinct()


def _registry_status(p: DataFrame, cameras: DataFrame) -> DataFrame:
    """Registered pairs with ``works``: true when the pair has traffic."""
    seen = observed_cameras(p).withColumn("works", F.lit(True))
    status = registered_cameras(cameras).join(seen, PAIR, "left")
    return status.withColumn("works", F.coalesce(F.col("works"), F.lit(False)))


def _per_checkpoint(p: DataFrame, cameras: DataFrame) -> DataFrame:
    return _registry_status(p, cameras).groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if("works").alias("working"),
        F.sort_array(F.collect_list(F.when(~F.col("works"), F.col("camera_id")))).alias("faulty_cameras"),
    )


def camera_health(p: DataFrame, cameras: DataFrame, rule: str = "set") -> DataFrame:
    """Per registered checkpoint, the registered cameras that never reported.

    ``rule="set"``: ``monitor_id, registered, working, faulty_cameras, is_normal``;
    a checkpoint is normal when no registered camera is silent.
    ``rule="count"``: ``monitor_id, registered, observed, faulty_cameras,
    is_normal``; normal when as many distinct cameras were seen there (registered
    or not) as are registered, even if the sets differ.
    Checkpoints with traffic but no registration are left out; a checkpoint with
    no traffic lists every camera as faulty.
    """
    per = _per_checkpoint(p, cameras)
    if rule == "set":
        return per.select(
            "monitor_id", "registered", "working", "faulty_cameras", (F.size("faulty_cameras") == 0).alias("is_normal")
        )
    if rule != "count":
        raise ValueError("rule must be 'set' or 'count'")
    seen = observed_cameras(p).groupBy("monitor_id").agg(F.count(F.lit(1)).alias("observed"))
    per = per.join(seen, "monitor_id", "left").withColumn("observed", F.coalesce("observed", F.lit(0)).cast("long"))
    return per.select(
        "monitor_id", "registered", "observed", "faulty_cameras", (F.col("observed") == F.col("registered")).alias("is_normal")
    )


def health_summary(p: DataFrame, cameras: DataFrame, rule: str = "set") -> DataFrame:
    """One row of network totals:
    ``normal_monitors, normal_cameras, abnormal_monitors, abnormal_cameras``.

    ``rule="set"``: cameras are counted at every checkpoint (working ones as
    normal, silent ones as abnormal). ``rule="count"``: checkpoints are judged by
    the count rule and both camera totals are summed over abnormal checkpoints
    only. Zeros, never nulls, on empty input.
    """
    per = _per_checkpoint(p, cameras).drop("faulty_cameras")
    zero = F.lit(0).cast("long")
    if rule == "set":
        normal = F.col("working") == F.col("registered")
        return per.agg(
            F.count_if(normal).alias("normal_monitors"),
            F.coalesce(F.sum("working"), zero).alias("normal_cameras"),
            F.count_if(~normal).alias("abnormal_monitors"),
            F.coalesce(F.sum(F.col("registered") - F.col("working")), zero).alias("abnormal_cameras"),
        )
    if rule != "count":
        raise ValueError("rule must be 'set' or 'count'")
    seen = observed_cameras(p).groupBy("monitor_id").agg(F.count(F.lit(1)).alias("observed"))
    per = per.join(seen, "monitor_id", "left").withColumn("observed", F.coalesce("observed", F.lit(0)))
    normal = F.col("observed") == F.col("registered")
    return per.agg(
        F.count_if(normal).alias("normal_monitors"),
        F.coalesce(F.sum(F.when(~normal, F.col("working"))), zero).alias("normal_cameras"),
        F.count_if(~normal).alias("abnormal_monitors"),
        F.coalesce(F.sum(F.when(~normal, F.col("registered") - F.col("working"))), zero).alias("abnormal_cameras"),
    )


def daily_camera_health(p: DataFrame, cameras: DataFrame) -> DataFrame:
    """``date, monitor_id, camera_id``: registered cameras silent on a day.

    Days are the filed dates present in the passages. Each registered pair
    carries the set of days it reported (at most one entry per day); the days it
    missed are the difference with the list of all days, a one-value scalar
    subquery, so no join multiplies the registry by the days.
    """
    all_days = p.select(F.sort_array(F.collect_set("date"))).scalar()
    seen_days = p.groupBy(*PAIR).agg(F.collect_set("date").alias("_days"))
    reg = registered_cameras(cameras).join(seen_days, PAIR, "left")
    missed = F.array_except(all_days, F.coalesce(F.col("_days"), F.array().cast("array<date>")))
    return reg.select(F.explode(missed).alias("date"), *PAIR)


def camera_last_seen(p: DataFrame, cameras: DataFrame) -> DataFrame:
    """``monitor_id, camera_id, passages, first_seen, last_seen`` per registered
    camera; a camera that stopped reporting shows an old ``last_seen``."""
    traffic = p.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("passages"),
        F.min("action_time").alias("first_seen"),
        F.max("action_time").alias("last_seen"),
    )
    out = registered_cameras(cameras).join(traffic, PAIR, "left")
    return out.select(*PAIR, F.coalesce("passages", F.lit(0)).cast("long").alias("passages"), "first_seen", "last_seen")


def unregistered_cameras(p: DataFrame, cameras: DataFrame) -> DataFrame:
    """``monitor_id, camera_id, flow``: pairs that report but are not registered."""
    traffic = p.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("flow"))
    return traffic.join(registered_cameras(cameras), PAIR, "left_anti")


def camera_outages(p: DataFrame, min_gap_seconds: int = 3600, bucket_seconds: int = 3600) -> DataFrame:
    """``monitor_id, camera_id, silent_from, silent_until, silent_seconds``: every
    stretch longer than ``min_gap_seconds`` between two consecutive timed
    passages of one camera at one checkpoint, to find cameras that fail now
    and then rather than for good. Consecutive passages are paired with the
    time-bucketed pairing of ``gantry.operators.ordering``: one camera records
    at most a few vehicles a second, so an hour of one camera is a bounded
    slice, and a busy camera is spread over many tasks.
    """
    timed = p.where(F.col("action_time").isNotNull()).select(*PAIR, "action_time")
    pairs = adjacent_pairs(timed, PAIR, ["action_time"], time_bucket(F.col("action_time"), bucket_seconds))
    gap = F.unix_seconds("to_action_time") - F.unix_seconds("from_action_time")
    return pairs.where(gap > min_gap_seconds).select(
        *PAIR,
        F.col("from_action_time").alias("silent_from"),
        F.col("to_action_time").alias("silent_until"),
        gap.alias("silent_seconds"),
    )

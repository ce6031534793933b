"""Plates that a camera misread by one character, given back to the vehicle that was on its way there."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.operators.ordering import time_bucket

PARTS = 64


def near_plates(plates: DataFrame) -> DataFrame:
    """``car, other``: plates of ``car, n`` rows and the more frequent ones that one replaced, added or removed character gives.

    Plates are indexed by what is left without one of their characters, so only
    those that share such a rest are compared.
    """
    cut = F.transform(F.sequence(F.lit(1), F.char_length("car")), lambda i: F.concat(F.substr("car", F.lit(1), i - 1), F.substr("car", i + 1)))
    rests = plates.where(F.char_length("car") > 0).select("car", "n", F.posexplode(cut).alias("at", "rest"))
    other = rests.select(F.col("car").alias("other"), F.col("n").alias("m"), "at", "rest")
    whole = plates.select(F.col("car").alias("other"), F.col("n").alias("m"), F.col("car").alias("rest"))
    replaced = rests.join(other, ["at", "rest"]).where(F.col("car") != F.col("other"))
    removed = rests.join(whole, "rest")
    added = plates.select("car", "n", F.col("car").alias("rest")).join(other.drop("at"), "rest")
    pairs = [pair.where("m > n").select("car", "other") for pair in (replaced, removed, added)]
    return pairs[0].unionByName(pairs[1]).unionByName(pairs[2]).distinct()


def _pairs(plates: list[str], n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``near_plates`` among a few plates, as two arrays of their numbers."""
    number, rests, found = {plate: i for i, plate in enumerate(plates)}, defaultdict(list), set()
    for i, plate in enumerate(plates):
        for at in range(len(plate)):
            rest = plate[:at] + plate[at + 1 :]
            rests[at, rest].append(i)
            if rest in number:
                found |= {(i, number[rest]), (number[rest], i)}
    found.update(pair for same in rests.values() if len(same) > 1 for pair in permutations(same, 2))
    one, other = np.array(list(found), np.int64).reshape(-1, 2).T
    rarer = n[one] < n[other]
    return one[rarer], other[rarer]


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each ``first`` up to its ``last``, and the places of the ranges they are from."""
    size = last - first
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + first[owner]


def fitting_vehicles(seen: pa.Table, max_gap: int, max_speed: int, most: int = 2_000_000) -> pa.Table:
    """The sightings in ``seen`` that are ``own`` and fit a vehicle there, with one such vehicle and another if there are several.

    About ``most`` pairs of sightings are compared at a time.
    """
    plates = seen["car"].combine_chunks().dictionary_encode()
    car, time = plates.indices.to_numpy().astype(np.int64), seen["action_time"].cast(pa.int64()).to_numpy()
    order = np.lexsort((time, car))
    seen, car, time = seen.take(order), car[order], time[order]
    east, north = (seen[c].cast(pa.float64()).to_numpy() for c in ("easting", "northing"))
    begin = np.searchsorted(car, np.arange(len(plates.dictionary) + 1))
    one, other = _pairs(plates.dictionary.to_pylist(), seen["n"].to_numpy()[begin[:-1]])
    pair, row = _spread(begin[one], begin[one + 1])
    own = seen["own"].to_numpy()[row]
    row, other = row[own], other[pair[own]]
    # Times count from the first one, so that vehicle and time fit into one sorted number.
    gap, since = max_gap * 1_000_000, time - time.min()
    width = since.max() + 2 * gap + 1
    along = car * width + since + gap
    near = other * width + since[row] + gap
    first, last = np.searchsorted(along, near - gap), np.searchsorted(along, near + gap, "right")
    fits = np.zeros(len(row), bool)
    total = np.cumsum(last - first)
    cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, most), "right")
    for start, stop in pairwise([*np.unique(cuts), len(row)]):
        owner, met = _spread(first[start:stop], last[start:stop])
        here = row[start:stop][owner]
        waited = (time[here] - time[met]) / 1_000_000
        metres = np.nan_to_num(np.sqrt((east[here] - east[met]) ** 2 + (north[here] - north[met]) ** 2))
        reached = 18 * metres <= 5 * max_speed * np.abs(waited)  # 1 m/s is 18/5 km/h
        before, after = (np.bincount(owner[reached & side], minlength=stop - start) for side in (waited > 0, waited < 0))
        fits[start:stop] = (before > 0) & (after > 0)
    row, other = row[fits], other[fits]
    order = np.lexsort((other, row))
    row, other = row[order], other[order]
    rows, at, size = np.unique(row, return_index=True, return_counts=True)
    found = seen.select(["car", "action_time", "monitor_id"]).take(rows)
    for name, which in (("one", at), ("another", at + size - 1)):
        found = found.append_column(name, plates.dictionary.take(pa.array(other[which])))
    return found


def misread_plates(
    p: DataFrame,
    checkpoints: DataFrame,
    max_gap: int = 1800,
    max_speed: int = 260,
    store: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """``car, action_time, monitor_id, repaired_car``: sightings whose plate was misread by one character.

    The vehicle meant has a more frequent plate one character away and was seen both before
    and after, each time within ``max_gap`` seconds and no further away than a
    vehicle at ``max_speed`` km/h gets. Sightings that fit several vehicles are left out.
    Checkpoints without a position count as near.

    Each pair of near plates meets in one of ``PARTS`` parts, by the characters it shares. A
    sighting is sent once to each part and slice of time where its plate has a near one, not once for
    each such plate, as these grow with the number of vehicles. ``store`` writes a
    DataFrame to the work folder and reads it back.
    """
    length = 12 * max_gap
    timed = p.where(F.col("action_time").isNotNull())
    timed = timed.select("car", "action_time", "monitor_id", time_bucket(F.col("action_time"), length).alias("slice"))
    sighting = F.struct("action_time", "monitor_id")
    slices = store(timed.repartition("car", "slice").groupBy("car", "slice").agg(F.collect_set(sighting).alias("seen")))
    plates = store(slices.groupBy("car").agg(F.sum(F.size("seen")).alias("n")))

    head = F.substring("car", 1, 3)
    tail = F.right("car", F.greatest(F.char_length("car"), F.char_length("other")) - 3)
    shared = F.when(head == F.substring("other", 1, 3), head).otherwise(tail)
    pairs = near_plates(plates).select(F.array("car", "other").alias("cars"), F.pmod(F.hash(shared), F.lit(PARTS)).alias("part"))
    parts = pairs.select(F.explode("cars").alias("car"), "part").groupBy("car").agg(F.collect_set("part").alias("parts"))

    start = F.col("slice") * length
    early = F.filter("seen", lambda s: F.unix_seconds(s["action_time"]) <= start + max_gap)
    late = F.filter("seen", lambda s: F.unix_seconds(s["action_time"]) >= start + length - max_gap - 1)
    around = [(0, True, F.col("seen")), (-1, False, early), (1, False, late)]
    sent = F.array(*[F.struct((F.col("slice") + i).alias("slice"), F.lit(own).alias("own"), s.alias("seen")) for i, own, s in around])
    routed = slices.join(plates.join(parts, "car"), "car").select("car", "n", "parts", F.inline(sent)).where(F.size("seen") > 0)
    routed = routed.select("car", "n", "slice", "own", "seen", F.explode("parts").alias("part")).repartition("part", "slice")

    places = checkpoints.where("easting IS NOT NULL AND northing IS NOT NULL").select("monitor_id", "easting", "northing")
    met = routed.select("part", "slice", "car", "n", "own", F.inline("seen")).join(places, "monitor_id", "left")
    fitting = met.groupBy("part", "slice").applyInArrow(
        lambda seen: fitting_vehicles(seen, max_gap, max_speed),
        "car string, action_time timestamp, monitor_id string, one string, another string",
    )
    return (
        fitting.groupBy("car", "action_time", "monitor_id")
        .agg(F.min(F.least("one", "another")).alias("repaired_car"), F.max(F.greatest("one", "another")).alias("_last"))
        .where("repaired_car = _last").drop("_last")
    )


def repair_plates(p: DataFrame, misread: DataFrame) -> DataFrame:
    """All passages, with the plates that ``misread_plates`` found put right."""
    joined = p.join(misread, ["car", "action_time", "monitor_id"], "left")
    return joined.withColumn("car", F.coalesce("repaired_car", "car")).select(*p.columns)

"""Speed totals over sliding windows of a stream, kept as sums per slide.

A record lies in ``width / slide`` windows. Instead of copying it into each, the
state of a checkpoint holds one sum per slide, a *pane*, and a window is the
difference of two running sums, taken when the watermark reaches its end.

Window ends are cut into slices of an hour or more. Each (checkpoint, slice) is a
group of its own that ends with its last window, so state is bounded and a
backlog of one busy checkpoint is worked off by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructType

STATE = "next_end long, panes array<long>, records array<long>, total array<long>, speeds array<long>"


class Slice:
    """The panes behind the window ends ``first`` to ``last`` of one checkpoint, all counted in slides."""

    def __init__(self, first: int, last: int, per_window: int):
        self.first, self.last, self.per_window = first, last, per_window
        self.origin = first - per_window  # the earliest pane
        self.sums = np.zeros((3, last - self.origin), np.int64)  # records, total of speeds, number of speeds

    def add(self, panes: np.ndarray, sums: np.ndarray) -> None:
        for row, values in zip(self.sums, sums):
            np.add.at(row, panes - self.origin, values)

    def windows(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ends from ``begin`` to ``end`` whose windows hold records, with their three sums."""
        running = np.concatenate([np.zeros((3, 1), np.int64), self.sums.cumsum(axis=1)], axis=1)
        ends = np.arange(begin, end + 1)
        upto = ends - self.origin
        sums = running[:, upto] - running[:, upto - self.per_window]
        held = sums[0] > 0
        return ends[held], sums[:, held]


def sliding_speed_sums(
    stream: DataFrame, width: int, slide: int, watermark: int, time_col: str, key: str = "monitor_id"
) -> DataFrame:
    """``<key>, window_end, total, speeds``: sum and number of the non-null speeds in
    ``[E - width, E)`` for every ``E`` on the ``slide`` grid whose window holds a record.

    A window is emitted once, when the greatest time seen so far minus ``watermark``
    seconds reaches its end. A late record still counts in the windows that are open.
    """
    if width % slide:
        raise ValueError("window width must be a multiple of the slide")
    per_window = width // slide
    per_slice = max(per_window, 3600 // slide)
    pane = F.floor(F.unix_seconds(time_col) / slide).cast("long")
    slices = F.sequence(F.floor((pane + 1) / per_slice), F.floor((pane + per_window) / per_slice))
    # The declared watermark trails by a whole window, as records that old can still count.
    rows = (
        stream.where(F.col(time_col).isNotNull())
        .withWatermark(time_col, f"{width + watermark} seconds")
        .select(key, time_col, pane.alias("pane"), F.col("speed").cast("long").alias("speed"), F.explode(slices).alias("slice"))
    )

    def close_windows(
        group: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        name, number = group
        part = Slice(number * per_slice, (number + 1) * per_slice - 1, per_window)
        clock = state.getCurrentWatermarkMs() + width * 1000
        closed = min(clock // (slide * 1000), part.last)
        begin = max(part.first, closed + 1)
        if state.exists:
            next_end, panes, *sums = state.get
            part.add(np.array(panes, np.int64), np.array(sums, np.int64))
            if next_end <= closed:
                ends, (_, total, speeds) = part.windows(next_end, closed)
                yield pd.DataFrame({key: [name] * len(ends), "end": ends, "total": total, "speeds": speeds})
        for batch in [] if state.hasTimedOut else batches:
            speed = batch["speed"].to_numpy(float, na_value=np.nan)
            known = ~np.isnan(speed)
            values = np.array([np.ones(len(batch)), np.where(known, speed, 0), known], np.int64)
            part.add(batch["pane"].to_numpy(np.int64), values)
        waiting = part.windows(begin, part.last)[0] if begin <= part.last else ()
        if not len(waiting):
            if state.exists:
                state.remove()
            return
        panes = np.flatnonzero(part.sums[0])
        panes = panes[panes + part.origin >= begin - per_window]
        state.update((begin, (panes + part.origin).tolist(), *part.sums[:, panes].tolist()))
        state.setTimeoutTimestamp(int(waiting[0] * slide - width) * 1000 - 1)

    result = StructType([stream.schema[key]]).add("end", LongType()).add("total", LongType()).add("speeds", LongType())
    sums = rows.groupBy(key, "slice").applyInPandasWithState(
        close_windows, result, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return sums.select(key, F.timestamp_seconds(F.col("end") * slide).alias("window_end"), "total", "speeds")

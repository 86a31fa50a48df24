"""Finding the days on which a daily count moves to a new level.

The days of a series are cut into stretches so that the squared deviations from the stretches'
means, plus a penalty for each stretch, are lowest.  Many series are cut side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by no more than this share are equal; then fewer stretches win.
EQUAL = 1e-9


def cut_into_levels(series: np.ndarray, shortest: int, penalty: np.ndarray) -> list[list[int]]:
    """The first day of every stretch of each series (series, day), as whole numbers from 0.

    ``penalty`` holds the cost of a stretch for each series; a stretch has ``shortest`` days or more.
    """
    n_series, days = series.shape
    zeros = np.zeros((n_series, 1), np.int64)
    sums, squares = np.hstack([zeros, series.cumsum(axis=1)]), np.hstack([zeros, (series**2).cumsum(axis=1)])
    most = max(1, days // shortest)
    cost = np.full((most + 1, n_series, days + 1), np.inf)
    start = np.zeros((most + 1, n_series, days + 1), np.int64)
    cost[0, :, 0] = 0
    for end in range(min(shortest, days), days + 1):
        begins = np.arange(0, max(end - shortest, 0) + 1)
        length, total = end - begins, sums[:, end, None] - sums[:, begins]
        # In whole numbers up to the division, so a stretch without changes costs nothing at all.
        apart = (length * (squares[:, end, None] - squares[:, begins]) - total**2) / length
        for n in range(1, most + 1):
            tried = cost[n - 1][:, begins] + apart
            best = tried.argmin(axis=1)
            cost[n, :, end], start[n, :, end] = tried[np.arange(n_series), best], best
    whole = cost[1:, :, days] + penalty * np.arange(1, most + 1)[:, None]
    chosen = (whole <= whole.min(axis=0) * (1 + EQUAL)).argmax(axis=0) + 1
    result = []
    for number, n in enumerate(chosen):
        starts, end = [], days
        for left in range(n, 0, -1):
            end = int(start[left, number, end])
            starts.append(end)
        result.append(starts[::-1])
    return result


def level_shifts(counts: DataFrame, days: int, shortest: int = 7, caution: float = 1.5) -> DataFrame:
    """(key, day, before, after): the days from which a series has a new mean, and the means on both sides.

    ``counts`` has a row (key, day, n) for each of the ``days`` of a key that has any; key is a whole number and
    days count from 0.  A stretch costs ``caution`` times the log of the number of days times the mean squared
    difference between neighbouring days.
    """
    series = counts.groupBy("key").agg(F.collect_list(F.struct("day", "n")).alias("found")).select("key", "found.day", "found.n")

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            if len(batch):
                counts = np.zeros((len(batch), days), np.int64)
                counts[np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(1))), batch.column(1).flatten()] = batch.column(2).flatten()
                penalty = caution * np.log(days) * (np.diff(counts, axis=1) ** 2).mean(axis=1)
                for key, own, starts in zip(batch.column(0).to_pylist(), counts, cut_into_levels(counts, shortest, penalty)):
                    means = [float(x.mean()) for x in np.split(own, starts[1:])]
                    rows += [(key, day, a, b) for day, a, b in zip(starts[1:], means, means[1:])]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int32(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["key", "day", "before", "after"])

    return series.mapInArrow(per_task, "key long, day int, before double, after double")

"""Days on which a film's audience began to grow faster or slower."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmerge.functions.keys import title_key, year_key
from feedmerge.sources.feeds import AUDIENCE, read_feed

# Functions sent to Python workers travel by value, so executors need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PHASES = "unified_title string, year int, phase int, from_date date, to_date date, daily_growth double"


def phase_starts(growth: np.ndarray) -> list[int]:
    """Where to cut ``growth`` into phases so that squared deviations from their means plus a price per cut are least.

    The price is 3 v ln(n) with v half the mean squared difference of neighbours,
    so noise alone is rarely worth a cut. Among equal sums the fewest cuts win, then the earliest.
    """
    n = len(growth)
    centred = growth - growth.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    price = 1.5 * (np.diff(growth) ** 2).mean() * np.log(n) if n > 1 else 0.0
    near = 1e-9 * squares[-1]
    least, cuts, after = np.zeros(n + 1), np.full(n + 1, -1), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):  # the best way to cut everything from i on
        ends = np.arange(i + 1, n + 1)
        deviation = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(0, deviation) + least[ends] + price * (ends < n)
        best = np.flatnonzero(total <= total.min() + near)
        best = best[cuts[ends[best]] == cuts[ends[best]].min()][0]
        least[i], cuts[i], after[i] = total[best], cuts[ends[best]] + 1, ends[best]
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def _phases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for title, year, points in zip(*(batch[c].to_pylist() for c in ("unified_title", "year", "points")), strict=True):
            days, counts = (np.array([p[c] for p in points], float) for c in ("day", "count"))
            growth = np.diff(counts) / np.diff(days)
            starts = phase_starts(growth)
            for phase, (start, end) in enumerate(zip(starts, [*starts[1:], len(growth)], strict=True), 1):
                out.append((title, year, phase, int(days[start]), int(days[end]), float(growth[start:end].mean())))
        columns = list(zip(*out, strict=True)) or [()] * 6
        kinds = (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.float64())
        columns = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        columns[3:5] = [c.cast(pa.date32()) for c in columns[3:5]]
        yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PHASES.split(", ")])


def audience_change_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Phases of steady growth in each film's number of audience ratings.

    A film's records are reduced to the last one of each feed date before the
    shuffle, so even a film that is re-sent all the time has one point per day.
    """
    last = F.max(F.struct("delivered_at", "source_file", "record_no", "audience_count"))
    rows = read_feed(spark, input_dir, AUDIENCE).where("audience_count is not null")
    rows = rows.select(title_key("title").alias("unified_title"), year_key("year").alias("film_year"), "*").where("unified_title is not null and film_year is not null")
    points = rows.groupBy("unified_title", "film_year", "feed_date").agg(last.alias("last"))
    point = F.struct(F.unix_date("feed_date").alias("day"), F.col("last.audience_count").alias("count"))
    films = points.groupBy("unified_title", F.col("film_year").alias("year")).agg(F.array_sort(F.collect_list(point)).alias("points"))
    return films.where(F.size("points") > 1).mapInArrow(_phases, PHASES)

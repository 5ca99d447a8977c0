"""Iterative sigma clipping to find each zone's normal range of trip durations.

Trips are first counted by zone and duration in whole seconds. Clipping runs on these histograms in
exact integer arithmetic, so rounding never removes a duration that lies exactly on the threshold.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.functions.trips import duration_seconds
from farelake.functions.utc import SECONDS_PER_MINUTE
from farelake.schema import BIGINT, DOUBLE, INT, schema_of

CLIP_SIGMA = 3

_ZONE_COLUMN = "pickup_zone_id"
_RESULT_SCHEMA = schema_of(
    {
        _ZONE_COLUMN: BIGINT,
        "trips": BIGINT,
        "kept_trips": BIGINT,
        "rounds": INT,
        "mean_minutes": DOUBLE,
        "stddev_minutes": DOUBLE,
        "max_minutes": DOUBLE,
    }
)


class _DurationStats(NamedTuple):
    """Summary statistics of a zone's remaining durations, in seconds."""

    trips: int
    total: int
    squares: int
    shortest: int
    longest: int

    @property
    def spread(self) -> int:
        """The population variance times the squared number of trips."""
        return self.trips * self.squares - self.total**2

    def normal_range(self) -> tuple[int, int]:
        """Return the inclusive duration bounds for the next clipping iteration."""
        margin = math.isqrt(CLIP_SIGMA**2 * self.spread)
        low = -((margin - self.total) // self.trips)
        high = (self.total + margin) // self.trips
        return max(low, self.shortest), min(high, self.longest)

    def is_settled(self) -> bool:
        """Return whether clipping has converged, i.e. another iteration would remove nothing."""
        return self.normal_range() == (self.shortest, self.longest)


def clip_durations(valid_trips: DataFrame) -> DataFrame:
    """Return duration statistics per pickup zone after 3-sigma clipping to convergence.

    Each task receives a zone's histogram: one row per distinct duration, regardless of trip volume.
    """
    histograms = valid_trips.groupBy(
        _ZONE_COLUMN, duration_seconds().alias("seconds")
    ).count()
    return histograms.groupBy(_ZONE_COLUMN).applyInArrow(
        _clip_histogram, _RESULT_SCHEMA
    )


def _clip_histogram(zone_counts: pa.Table) -> pa.Table:
    histogram = zone_counts.sort_by("seconds")
    seconds = histogram["seconds"].to_pylist()
    counts = histogram["count"].to_pylist()
    prefix_sums = [
        [0, *accumulate(count * value**power for value, count in zip(seconds, counts))]
        for power in range(3)
    ]

    def summarize_range(low: int, high: int) -> _DurationStats:
        start = bisect_left(seconds, low)
        stop = bisect_right(seconds, high)
        sums = (prefix_sum[stop] - prefix_sum[start] for prefix_sum in prefix_sums)
        return _DurationStats(*sums, seconds[start], seconds[stop - 1])

    history = [summarize_range(seconds[0], seconds[-1])]
    while not history[-1].is_settled():
        history.append(summarize_range(*history[-1].normal_range()))
    result = dict(
        zip(
            _RESULT_SCHEMA.names,
            _build_result_row(zone_counts[_ZONE_COLUMN][0].as_py(), history),
        )
    )
    return pa.Table.from_pylist([result], to_arrow_schema(_RESULT_SCHEMA))


def _build_result_row(zone_id: int | None, history: list[_DurationStats]) -> tuple:
    final_stats = history[-1]
    divisor = final_stats.trips * SECONDS_PER_MINUTE
    return (
        zone_id,
        history[0].trips,
        final_stats.trips,
        len(history) - 1,
        final_stats.total / divisor,
        math.sqrt(final_stats.spread) / divisor,
        final_stats.longest / SECONDS_PER_MINUTE,
    )

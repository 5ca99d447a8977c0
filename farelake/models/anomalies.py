"""Trip anomaly detection using robust z-scores within peer groups.

Five signals relate a trip's route, distance, duration and price to each other. For each signal,
the median and an IQR-based spread are estimated from comparable trips. Both statistics are robust,
so outliers in the data do not distort the baselines.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    log,
    log1p,
    rint,
    struct,
    when,
    xxhash64,
)

from farelake.functions.numbers import clamp
from farelake.models.features import straight_line_miles
from farelake.operators.quantiles import quantile, with_ranks
from farelake.schema import ROUTE_COLUMNS
from farelake.sources.scratch import materialize

ANOMALY_THRESHOLD = 6.0
MIN_COMPARABLE_TRIPS = 20

# Signals are on a log scale, so these two are relative: 1% resolution and a 12% minimum spread.
_RESOLUTION = 0.01
_MIN_SPREAD = 0.12
_NORMAL_IQR = 1.349
_BANDS_PER_LOG_UNIT = 3


class _Signal(NamedTuple):
    value: Column
    comparable_by: tuple[Column | str, ...]


def anomaly_scores(valid: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Compute each trip's ``anomaly_score``, its largest absolute robust z-score across signals.

    ``<signal>_deviation`` is the signed z-score, or null if its inputs are missing. ``reason``
    names the signal that set the score, and ``is_anomaly`` flags scores above ``threshold``.
    """
    signals = _build_signals()
    trip_signals = _with_log_columns(valid).select(
        "trip_id",
        *(signal.value.alias(name) for name, signal in signals.items()),
        *(
            _peer_group_key(signal).alias(f"{name}_peers")
            for name, signal in signals.items()
        ),
    )
    baselines = materialize(
        _fit_baselines(trip_signals, list(signals)), "trip-norms"
    ).frame
    global_stats = {
        row.signal: row for row in baselines.filter(col("peers").isNull()).collect()
    }

    scored = trip_signals
    for name in signals:
        peer_stats = baselines.filter(
            (col("signal") == name) & col("peers").isNotNull()
        )
        centre = coalesce(
            "centre", lit(global_stats[name].centre if name in global_stats else None)
        )
        spread = coalesce(
            "spread", lit(global_stats[name].spread if name in global_stats else None)
        )
        scored = (
            scored.join(
                peer_stats.withColumnRenamed("peers", f"{name}_peers"),
                f"{name}_peers",
                "left",
            )
            .withColumn(f"{name}_deviation", (col(name) - centre) / spread)
            .drop("signal", "centre", "spread")
        )

    abs_z_scores = {name: F.abs(f"{name}_deviation") for name in signals}
    score = col("anomaly_score")
    return scored.withColumn("anomaly_score", greatest(*abs_z_scores.values())).select(
        "trip_id",
        score,
        (score > threshold).alias("is_anomaly"),
        coalesce(*(when(z == score, name) for name, z in abs_z_scores.items())).alias(
            "reason"
        ),
        *(f"{name}_deviation" for name in signals),
    )


def _build_signals() -> dict[str, _Signal]:
    log_miles = col("miles")
    log_straight_miles = col("straight")
    log_minutes = col("minutes")

    def to_bucket(log_value: Column) -> Column:
        return floor(log_value * _BANDS_PER_LOG_UNIT)

    # Fares include a base price, so they are roughly proportional to 1 + miles.
    log1p_miles = log1p(exp(log_miles))
    tariff_keys = ("ratecodeid", to_bucket(log_miles), to_bucket(log_minutes))
    return {
        "route": _Signal(log_miles, ROUTE_COLUMNS),
        "detour": _Signal(
            log1p_miles - log1p(exp(log_straight_miles)),
            (to_bucket(log_straight_miles),),
        ),
        "speed": _Signal(log_miles - log_minutes, (to_bucket(log_miles), "day_part")),
        "fare": _Signal(col("fare") - log1p_miles, tariff_keys),
        "total": _Signal(col("total") - log1p_miles, tariff_keys),
    }


def _with_log_columns(valid: DataFrame) -> DataFrame:
    source_cols = {
        "miles": "trip_distance",
        "straight": "straight_line_miles",
        "minutes": "trip_duration_minutes",
        "fare": "fare_amount",
        "total": "total_amount",
    }
    log_cols = {
        name: when(col(column).isNotNull(), log(clamp(col(column), 1e-3, 1e9)))
        for name, column in source_cols.items()
    }
    return valid.withColumn("straight_line_miles", straight_line_miles()).withColumns(
        log_cols
    )


def _peer_group_key(signal: _Signal) -> Column:
    return xxhash64(*signal.comparable_by, *map(isnull, signal.comparable_by))


def _fit_baselines(trip_signals: DataFrame, signal_names: list[str]) -> DataFrame:
    """Estimate each signal's ``centre`` and ``spread`` per peer group.

    Rows with null ``peers`` hold the global baseline over all trips.
    """
    signal_structs = [
        struct(
            lit(name).alias("signal"),
            col(f"{name}_peers").alias("peers"),
            (rint(col(name) / _RESOLUTION) * _RESOLUTION).alias("value"),
        )
        for name in signal_names
    ]
    histogram = (
        trip_signals.select(inline(array(*signal_structs)))
        .filter(col("value").isNotNull())
        .groupBy("signal", "peers", "value")
        .count()
        .withColumn("peers", explode(array("peers", lit(None))))
        .groupBy("signal", "peers", "value")
        .agg(F.sum("count").alias("count"))
    )
    iqr = quantile("value", 0.75) - quantile("value", 0.25)
    spread = greatest(iqr / _NORMAL_IQR, lit(_MIN_SPREAD))
    return (
        with_ranks(histogram, ["signal", "peers"], "value")
        .groupBy("signal", "peers")
        .agg(
            F.sum("count").alias("trips"),
            quantile("value", 0.5).alias("centre"),
            spread.alias("spread"),
        )
        .filter((col("trips") >= MIN_COMPARABLE_TRIPS) | col("peers").isNull())
        .drop("trips")
    )

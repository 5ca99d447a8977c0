"""Daily demand forecasting per zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from farelake.analytics.demand import DAYS_PER_WEEK, daily_zone_trips
from farelake.sources.scratch import materialize

HORIZON_DAYS = 14
HALF_LIFE_DAYS = 56

# A zone needs about this many trips on a weekday before its own seasonality outweighs the city's.
_PRIOR_TRIPS = 100.0
# A daily trip count above this multiple of the zone's 90th percentile is treated as a spike.
_SPIKE_FACTOR = 4
# A citywide gap longer than this is treated as a feed outage rather than zero demand.
_MAX_GAP_DAYS = 28
_ZONE_COLUMN = "pickup_zone_id"


def forecast_zone_demand(
    valid: DataFrame, start: dt.date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each zone's daily trips from ``start`` onwards, using all earlier trips.

    The forecast for a weekday is the zone's exponentially weighted average for that weekday. In
    low-volume zones that average is noisy, so it is shrunk towards the zone's share of citywide
    demand. Spikes, such as bursts of duplicate trips, are replaced with the zone's 90th percentile.
    ``baseline_trips`` is a seasonal naive forecast that repeats the last week, for comparison.
    """
    age_days = datediff(lit(start), "trip_date")
    recency_weight = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    counts = materialize(daily_zone_trips(valid), "daily-trips")
    daily_trips = counts.frame.withColumn("weekday", weekday("trip_date"))

    trips = col("trips")
    p90_trips = col("busy_day")
    adjusted_trips = when(trips > p90_trips * _SPIKE_FACTOR, p90_trips).otherwise(trips)
    history = (
        daily_trips.filter(age_days >= 1)
        .withColumn(
            "busy_day",
            percentile_approx(trips, 0.9).over(Window.partitionBy(_ZONE_COLUMN)),
        )
        .groupBy(_ZONE_COLUMN, "weekday")
        .agg(
            F.sum(adjusted_trips * recency_weight).alias("seen"),
            F.sum(when(age_days <= DAYS_PER_WEEK, col("trips"))).alias(
                "baseline_trips"
            ),
        )
    )
    zone_totals = history.groupBy(_ZONE_COLUMN).agg(F.sum("seen").alias("zone_seen"))
    city_totals = history.groupBy("weekday").agg(F.sum("seen").alias("city_seen"))
    weekday_shares = city_totals.select(
        "weekday",
        try_divide("city_seen", city_totals.agg(F.sum("city_seen")).scalar()).alias(
            "share"
        ),
    )

    expected_trips = col("zone_seen") * col("share")
    zone_factor = (zeroifnull("seen") + _PRIOR_TRIPS) / (expected_trips + _PRIOR_TRIPS)
    weekday_weights = (
        _active_feed_dates(counts.frame)
        .filter(age_days >= 1)
        .groupBy(weekday("trip_date").alias("weekday"))
        .agg(F.sum(recency_weight).alias("weight"))
    )
    forecast = try_divide(expected_trips * zone_factor, "weight")
    forecast_dates = sequence(lit(start), lit(start + dt.timedelta(days=days - 1)))
    return (
        zone_totals.withColumn("trip_date", explode(forecast_dates))
        .withColumn("weekday", weekday("trip_date"))
        .join(weekday_shares, "weekday", "left")
        .join(weekday_weights, "weekday", "left")
        .join(history, [_ZONE_COLUMN, "weekday"], "left")
        .join(counts.frame.filter(age_days < 1), [_ZONE_COLUMN, "trip_date"], "left")
        .select(
            _ZONE_COLUMN,
            "trip_date",
            zeroifnull("trips").alias("actual_trips"),
            zeroifnull("baseline_trips").alias("baseline_trips"),
            zeroifnull(forecast).alias("forecast_trips"),
        )
    )


def _active_feed_dates(daily_trips: DataFrame) -> DataFrame:
    """Return each ``trip_date`` on which the feed was active, including days without trips.

    Gaps are capped so that one bad timestamp cannot add years of zero-trip days to the averages.
    """
    date_range = sequence("trip_date", date_add("trip_date", _MAX_GAP_DAYS))
    observed_dates = daily_trips.select("trip_date").distinct()
    return observed_dates.select(explode(date_range).alias("trip_date")).distinct()

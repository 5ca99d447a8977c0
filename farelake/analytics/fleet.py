"""Fleet utilization: shifts, idle time between trips, and trip concurrency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from farelake.functions import utc
from farelake.functions.numbers import finite_sum
from farelake.functions.trips import day_part, duration_seconds
from farelake.operators.quantiles import quantile, with_ranks
from farelake.operators.running import max_before, with_running_aggregates
from farelake.schema import DROPOFF, PICKUP

SHIFT_BREAK_SECONDS = 4 * utc.SECONDS_PER_HOUR


def cab_shifts(
    valid_trips: DataFrame, break_seconds: int = SHIFT_BREAK_SECONDS
) -> DataFrame:
    """Sessionize each cab's trips into shifts, splitting on idle gaps over ``break_seconds``.

    Trips that start in the same time bucket of that length always share a shift, so they are
    pre-aggregated. The window then processes a few rows per cab and day, regardless of trip volume.
    """
    pickup_seconds = unix_seconds(PICKUP)
    time_buckets = (
        valid_trips.filter(col("cab_id").isNotNull())
        .groupBy("cab_id", floor(pickup_seconds / break_seconds).alias("slot"))
        .agg(
            F.min(pickup_seconds).alias("start"),
            F.max(unix_seconds(DROPOFF)).alias("end"),
            count("*").alias("trips"),
            F.sum(duration_seconds()).alias("seconds"),
            finite_sum("total_amount").alias("revenue"),
        )
    )
    cab_window = Window.partitionBy("cab_id").orderBy("slot")
    max_prior_end = F.max("end").over(
        cab_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        time_buckets.withColumn(
            "after_break", col("start") - max_prior_end > break_seconds
        )
        .withColumn("shift", count(when(col("after_break"), 1)).over(cab_window))
        .groupBy("cab_id", "shift")
        .agg(
            timestamp_seconds(F.min("start")).alias("shift_start"),
            timestamp_seconds(F.max("end")).alias("shift_end"),
            F.sum("trips").alias("trips"),
            (F.sum("seconds") / utc.SECONDS_PER_MINUTE).alias("trip_minutes"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("shift")
    )


def zone_idle_times(
    valid_trips: DataFrame, break_seconds: int = SHIFT_BREAK_SECONDS
) -> DataFrame:
    """Summarize cab idle time between trips, by drop-off zone and day part.

    Idle time runs from a cab's latest prior drop-off to its next pickup. Pickups that overlap a
    trip in progress are excluded, as are breaks between shifts.
    ``same_zone_share`` is the fraction of next pickups in the same zone as that drop-off.
    """
    cab_trips = valid_trips.filter(col("cab_id").isNotNull()).withColumn(
        "pickup", unix_seconds(PICKUP)
    )
    dropoff = struct(unix_seconds(DROPOFF).alias("at"), "trip_id", "dropoff_zone_id")
    is_same_zone = col("pickup_zone_id") == col("dropoff_zone_id")
    group_cols = ["dropoff_zone_id", "day_part"]
    idle_histogram = (
        with_running_aggregates(
            cab_trips, ["cab_id"], ["pickup", "trip_id"], freed=max_before(dropoff)
        )
        .select(
            "pickup_zone_id",
            "freed.dropoff_zone_id",
            day_part(timestamp_seconds("freed.at")).alias("day_part"),
            (col("pickup") - col("freed.at")).alias("seconds"),
        )
        .filter(
            col("seconds").between(0, break_seconds)
            & col("dropoff_zone_id").isNotNull()
        )
        .groupBy(*group_cols, "seconds")
        .agg(count("*").alias("count"), count_if(is_same_zone).alias("stayed"))
    )
    return (
        with_ranks(idle_histogram, group_cols, "seconds")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("waits"),
            (quantile("seconds", 0.5) / utc.SECONDS_PER_MINUTE).alias("median_minutes"),
            (quantile("seconds", 0.9) / utc.SECONDS_PER_MINUTE).alias("p90_minutes"),
            (F.sum("stayed") / F.sum("count")).alias("same_zone_share"),
        )
    )


def peak_concurrent_trips(valid_trips: DataFrame) -> DataFrame:
    """Return each day's peak trip concurrency, measured at pickup times, and when it first occurs.

    Pickups and drop-offs are netted per second, and each day's running sum is computed in parallel.
    Trips in progress at midnight are a constant offset for the whole day, so they are added last,
    after aggregating to one row per day.
    """

    def build_event(timestamp_col: str, delta: int) -> Column:
        return struct(
            unix_seconds(timestamp_col).alias("second"), lit(delta).alias("change")
        )

    deltas_per_second = (
        valid_trips.select(
            inline(array(build_event(PICKUP, 1), build_event(DROPOFF, -1)))
        )
        .groupBy("second")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
        .withColumn("trip_date", utc.date(timestamp_seconds("second")))
    )
    daily_running_sum = F.sum("change").over(
        Window.partitionBy("trip_date").orderBy("second")
    )
    peak_sort_key = struct((-col("level")).alias("depth"), "second")
    daily_stats = (
        deltas_per_second.withColumn("level", daily_running_sum)
        .groupBy("trip_date")
        .agg(
            F.sum("started").alias("trips_started"),
            F.sum("change").alias("change"),
            F.min(when(col("started") > 0, peak_sort_key)).alias("peak"),
        )
    )
    active_at_midnight = F.sum("change").over(Window.orderBy("trip_date")) - col(
        "change"
    )
    return daily_stats.select(
        "trip_date",
        "trips_started",
        (active_at_midnight - col("peak.depth")).alias("peak_trips"),
        timestamp_seconds("peak.second").alias("peak_at"),
    ).filter(col("trips_started") > 0)

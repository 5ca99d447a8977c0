"""Trip demand by time and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    min_by,
    shiftleft,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from farelake.functions import utc
from farelake.functions.numbers import finite_sum
from farelake.operators.components import find_adjacent_cells, with_component
from farelake.schema import DROPOFF, PERIOD_COLUMNS, PICKUP
from farelake.sources.scratch import materialize

DAYS_PER_WEEK = 7
CELLS_PER_DEGREE = 512
DENSITY_FACTOR = 2


def demand_by_day_part(valid_trips: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and revenue by month and day part, with monthly trip share."""
    monthly_trips = F.sum("trips").over(Window.partitionBy(*PERIOD_COLUMNS))
    return (
        valid_trips.groupBy(*PERIOD_COLUMNS, "day_part")
        .agg(
            count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            finite_sum("total_amount").alias("revenue"),
            avg("trip_duration_minutes").alias("avg_duration_minutes"),
        )
        .withColumn("share_of_month", col("trips") / monthly_trips)
    )


def daily_zone_trips(valid_trips: DataFrame) -> DataFrame:
    """Count ``trips`` per non-null pickup zone and ``trip_date``, omitting dates without trips."""
    return (
        valid_trips.filter(col("pickup_zone_id").isNotNull())
        .groupBy("pickup_zone_id", utc.date(PICKUP).alias("trip_date"))
        .agg(count("*").alias("trips"))
    )


def daily_demand_trend(valid_trips: DataFrame) -> DataFrame:
    """Return daily trips per zone with a 7-day moving average and a week-over-week comparison.

    The window frames are ranges of calendar days, so a date without trips counts as 0.
    """
    date_window = Window.partitionBy("pickup_zone_id").orderBy(unix_date("trip_date"))
    trips_7d = F.sum("trips").over(date_window.rangeBetween(1 - DAYS_PER_WEEK, 0))
    trips_lag_7d = F.sum("trips").over(
        date_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    return (
        daily_zone_trips(valid_trips)
        .withColumn("avg_trips_7d", trips_7d / DAYS_PER_WEEK)
        .withColumn("trips_week_before", coalesce(trips_lag_7d, lit(0)))
        .withColumn("week_ratio", try_divide("trips", "trips_week_before"))
    )


def zone_hourly_balance(valid_trips: DataFrame) -> DataFrame:
    """Return net inflow (drop-offs minus pickups) per zone and hour, with a daily running total."""

    def build_event(zone_col: str, timestamp_col: str, is_pickup: bool) -> Column:
        return struct(
            col(zone_col).alias("zone_id"),
            utc.hour_start(timestamp_col).alias("hour_start"),
            lit(is_pickup).alias("is_pickup"),
        )

    events = [
        build_event("pickup_zone_id", PICKUP, True),
        build_event("dropoff_zone_id", DROPOFF, False),
    ]
    daily_window = Window.partitionBy("zone_id", utc.date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        valid_trips.select(inline(array(*events)))
        .filter(col("zone_id").isNotNull())
        .groupBy("zone_id", "hour_start")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn("day_net_inflow", F.sum("net_inflow").over(daily_window))
    )


def dense_pickup_areas(
    valid_trips: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Group grid cells with at least twice the mean pickup count into connected components."""
    longitude = col("pickup_longitude")
    latitude = col("pickup_latitude")
    in_bounds = longitude.between(-180, 180) & latitude.between(-90, 90)
    has_gps_fix = (longitude != 0) | (latitude != 0)
    cells = materialize(
        valid_trips.filter(in_bounds & has_gps_fix)
        .groupBy(
            floor(longitude * cells_per_degree).cast("int").alias("cell_x"),
            floor(latitude * cells_per_degree).cast("int").alias("cell_y"),
        )
        .agg(count("*").alias("pickups")),
        "pickup-cells",
        pickups=zeroifnull(F.sum("pickups")),
    )

    min_pickups = -(-DENSITY_FACTOR * cells.measures["pickups"] // max(cells.rows, 1))
    node_id = shiftleft(col("cell_x").cast("bigint"), 32) + col("cell_y")
    dense_cells = cells.frame.filter(col("pickups") >= min_pickups).withColumn(
        "node", node_id
    )
    edges = (
        find_adjacent_cells(dense_cells).select("one.node", "other.node").toDF("a", "b")
    )
    labelled_cells = with_component(dense_cells, edges)
    areas = labelled_cells.groupBy("component").agg(
        min_by("cell_x", "node").alias("area_x"),
        min_by("cell_y", "node").alias("area_y"),
        count("*").alias("area_cells"),
        F.sum("pickups").alias("area_pickups"),
    )
    return labelled_cells.join(areas, "component").drop("component", "node")

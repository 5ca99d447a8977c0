"""Route reports. A route is an ordered pair of a pickup zone and a drop-off zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, try_divide

from farelake.functions.numbers import finite_or_null
from farelake.functions.trips import duration_seconds
from farelake.functions.utc import SECONDS_PER_MINUTE
from farelake.operators.quantiles import quantile, with_ranks
from farelake.schema import PERIOD_COLUMNS, ROUTE_COLUMNS

TOP_ROUTES = 10
FREQUENT_SHARE = 0.001


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return trips with non-null pickup and drop-off zones."""
    return trips.filter(
        col("pickup_zone_id").isNotNull() & col("dropoff_zone_id").isNotNull()
    )


def route_statistics(valid_trips: DataFrame) -> DataFrame:
    """Compute the trip count, exact median and p90 duration, and mean distance per route."""
    distance = finite_or_null("trip_distance")
    duration_histogram = (
        filter_trips_with_route(valid_trips)
        .groupBy(*ROUTE_COLUMNS, duration_seconds().alias("seconds"))
        .agg(
            count("*").alias("count"),
            F.sum(distance).alias("miles"),
            count(distance).alias("measured"),
        )
    )
    return (
        with_ranks(duration_histogram, ROUTE_COLUMNS, "seconds")
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("count").alias("trips"),
            (quantile("seconds", 0.5) / SECONDS_PER_MINUTE).alias("median_minutes"),
            (quantile("seconds", 0.9) / SECONDS_PER_MINUTE).alias("p90_minutes"),
            try_divide(F.sum("miles"), F.sum("measured")).alias("avg_distance"),
        )
    )


def route_travel_times(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the origin-destination table by joining zone names onto :func:`route_statistics`."""
    routes = route_statistics(valid_trips)
    measure_cols = [name for name in routes.columns if name not in ROUTE_COLUMNS]
    for prefix in ("pickup", "dropoff"):
        zone_names = zones.select("zone_id", "zone_name").toDF(
            f"{prefix}_zone_id", f"{prefix}_zone_name"
        )
        routes = routes.join(zone_names, f"{prefix}_zone_id", "left")
    return routes.select(
        *ROUTE_COLUMNS, "pickup_zone_name", "dropoff_zone_name", *measure_cols
    )


def top_routes_by_day_part(
    valid_trips: DataFrame, top_n: int = TOP_ROUTES
) -> DataFrame:
    """Return the ``top_n`` busiest routes per month and day part, with their share of its trips."""
    group_cols = [*PERIOD_COLUMNS, "day_part"]
    routes = (
        filter_trips_with_route(valid_trips)
        .groupBy(*group_cols, *ROUTE_COLUMNS)
        .agg(count("*").alias("trips"))
    )
    totals = routes.groupBy(*group_cols).agg(F.sum("trips").alias("all_trips"))
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("trips"), *ROUTE_COLUMNS)
    share = (col("trips") / col("all_trips")).alias("share")
    return (
        routes.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .join(totals, group_cols)
        .select(*group_cols, "position", *ROUTE_COLUMNS, "trips", share)
    )


def frequent_routes(
    valid_trips: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    Each task shuffles one partial count per route, which is no more data than a sufficiently
    accurate sketch. No sketch is used, so ``estimated_trips`` is exact.
    """
    routes = (
        filter_trips_with_route(valid_trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("estimated_trips"))
    )
    routes_with_total = routes.withColumn(
        "all_trips", routes.agg(F.sum("estimated_trips")).scalar()
    )
    return routes_with_total.filter(
        col("estimated_trips") / col("all_trips") >= min_share
    )

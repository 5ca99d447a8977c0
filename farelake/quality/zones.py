"""Validation of reported zones against the zone map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from farelake.operators.spatial import join_points_to_zones


def find_pickup_zone_repairs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips whose reported pickup zone is null or differs from the spatially joined zone."""
    reported_zone = col("pickup_zone_id")
    located_zone = col("located_zone_id")
    return (
        join_points_to_zones(trips, "pickup_longitude", "pickup_latitude", zones)
        .filter(~reported_zone.eqNullSafe(located_zone))
        .select(
            "trip_id",
            reported_zone.alias("reported_zone_id"),
            located_zone,
            when(reported_zone.isNull(), "filled").otherwise("changed").alias("repair"),
        )
    )

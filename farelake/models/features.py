"""Features that are available at pickup time and stay finite even for invalid meter readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, cos, hypot, log, radians, when

from farelake.functions import utc
from farelake.functions.numbers import clamp
from farelake.schema import PICKUP

MILES_PER_DEGREE = 69.1
MIN_MILES = 0.1
MAX_MILES = 100.0
# Road distance is about a third longer than straight-line distance.
DETOUR_FACTOR = 1.3

_MAX_PARTY_SIZE = 6

NUMERIC_FEATURES = ("log_miles", "log_miles_squared", "miles_unknown")
CATEGORICAL_FEATURES = {"hour_by_day_type": 2 * 24, "party_size": _MAX_PARTY_SIZE + 1}


def straight_line_miles() -> Column:
    """Return the straight-line distance from pickup to drop-off.

    The result is null if either point is invalid or the distance exceeds :data:`MAX_MILES`.
    """

    def has_valid_coords(prefix: str) -> Column:
        longitude = col(f"{prefix}_longitude")
        latitude = col(f"{prefix}_latitude")
        in_range = (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
        return in_range & ((longitude != 0) | (latitude != 0))

    delta_lat = col("dropoff_latitude") - col("pickup_latitude")
    delta_lon = col("dropoff_longitude") - col("pickup_longitude")
    miles = (
        hypot(delta_lat, delta_lon * cos(radians("pickup_latitude"))) * MILES_PER_DEGREE
    )
    return when(
        has_valid_coords("pickup") & has_valid_coords("dropoff") & (miles <= MAX_MILES),
        miles,
    )


def with_features(trips: DataFrame) -> DataFrame:
    """Add the :data:`NUMERIC_FEATURES` and :data:`CATEGORICAL_FEATURES` columns, all non-null.

    An implausible metered distance is imputed from the coordinates. The transformation is
    stateless, so a trip's features never depend on other trips.
    """
    metered_miles = when(col("trip_distance") <= MAX_MILES, col("trip_distance"))
    estimated_miles = straight_line_miles() * DETOUR_FACTOR
    miles = col("likely_miles")
    log_miles = log(clamp(miles, MIN_MILES, MAX_MILES))
    is_weekend = (utc.weekday(PICKUP) >= 6).cast("int")
    return (
        trips.withColumn("likely_miles", coalesce(metered_miles, estimated_miles))
        .withColumn("log_miles", when(miles.isNull(), 0.0).otherwise(log_miles))
        .withColumns(
            {
                "log_miles_squared": col("log_miles") * col("log_miles"),
                "miles_unknown": miles.isNull().cast("double"),
                "hour_by_day_type": is_weekend * 24 + utc.hour(PICKUP),
                "party_size": clamp(col("passenger_count"), 0, _MAX_PARTY_SIZE),
            }
        )
    )

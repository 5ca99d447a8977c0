"""Tariff estimation from the fares of metered trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from farelake.schema import PERIOD_COLUMNS

METERED_RATE_CODE = 1
MAX_DURATION_MINUTES = 180
MAX_DISTANCE_MILES = 100
MAX_FARE = 500
MIN_TRIPS_PER_MONTH = 30

# If 1 - corr(distance, duration)^2 is below this, the two are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_monthly_tariff(valid: DataFrame) -> DataFrame:
    """Fit each month's base fare, price per mile and price per minute by ordinary least squares.

    The fit is solved in closed form from means and covariances computed in one pass. It is null
    when distance or duration is constant or the two are collinear, because the coefficients are
    then not identifiable.
    """
    miles, minutes, fare = map(
        col, ("trip_distance", "trip_duration_minutes", "fare_amount")
    )
    variables = {"miles": miles, "minutes": minutes, "fare": fare}
    moments = (
        valid.filter(col("ratecodeid") == METERED_RATE_CODE)
        .filter((minutes <= MAX_DURATION_MINUTES) & (miles <= MAX_DISTANCE_MILES))
        .filter((fare > 0) & (fare <= MAX_FARE))
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count("*").alias("trips"),
            *(avg(column).alias(f"mean_{name}") for name, column in variables.items()),
            *(
                var_pop(column).alias(f"var_{name}")
                for name, column in variables.items()
            ),
            covar_pop(miles, minutes).alias("miles_minutes"),
            covar_pop(miles, fare).alias("miles_fare"),
            covar_pop(minutes, fare).alias("minutes_fare"),
            # Compare min and max, as rounding error can give a constant column a nonzero variance.
            ((F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))).alias(
                "both_vary"
            ),
        )
        .filter(col("trips") >= MIN_TRIPS_PER_MONTH)
    )

    m = moments
    var_product = m.var_miles * m.var_minutes
    determinant = var_product - m.miles_minutes**2
    divisor = when(
        m.both_vary & (determinant > var_product * _COLLINEARITY_TOLERANCE), determinant
    )
    per_mile = (
        m.var_minutes * m.miles_fare - m.miles_minutes * m.minutes_fare
    ) / divisor
    per_minute = (
        m.var_miles * m.minutes_fare - m.miles_minutes * m.miles_fare
    ) / divisor
    residual_var = m.var_fare - per_mile * m.miles_fare - per_minute * m.minutes_fare
    return moments.select(
        *PERIOD_COLUMNS,
        "trips",
        (m.mean_fare - per_mile * m.mean_miles - per_minute * m.mean_minutes).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        sqrt(when(residual_var < 0, 0.0).otherwise(residual_var)).alias("rmse"),
    )

"""Trip duration and tip prediction from historical trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, log, zeroifnull

from farelake.functions import utc
from farelake.functions.numbers import clamp, is_finite
from farelake.models.additive import fit_additive, fit_id_effects
from farelake.models.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    with_features,
)
from farelake.operators.keyed import join_null_safe
from farelake.schema import PICKUP, ROUTE_COLUMNS

MAX_DURATION_MINUTES = 180.0

# Ridge penalty in pseudo-observations, which keeps low-volume zones close to the average.
_PRIOR_TRIPS = 20
_MIN_PROBABILITY = 0.01


def predict_durations(valid: DataFrame, train_until: dt.date) -> DataFrame:
    """Return actual and predicted minutes for trips of up to 3 hours, from ``train_until`` onwards.

    The model is fitted on log duration. This makes traffic effects multiplicative rather than
    additive, and keeps the prediction close to the median, which minimises absolute error.
    """
    minutes = col("trip_duration_minutes")
    plausible_trips = valid.filter(minutes <= MAX_DURATION_MINUTES)
    scored = _score_holdout_trips(plausible_trips, log(minutes), train_until)
    predicted_minutes = clamp(
        exp("prediction"), 1 / utc.SECONDS_PER_MINUTE, MAX_DURATION_MINUTES
    )
    return scored.select(
        "trip_id",
        minutes.alias("actual_minutes"),
        predicted_minutes.alias("predicted_minutes"),
    )


def predict_tips(valid: DataFrame, train_until: dt.date) -> DataFrame:
    """Return the tip outcome and predicted tip probability for trips from ``train_until`` onwards.

    Payment type and amounts are excluded to avoid leakage: they are only known once the tip is.
    """
    tipped = col("tip_amount") > 0
    scored = _score_holdout_trips(
        valid.filter(is_finite("tip_amount")), tipped, train_until
    )
    probability = clamp(col("prediction"), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return scored.select(
        "trip_id", tipped.alias("tipped"), probability.alias("tip_probability")
    )


def _score_holdout_trips(
    trips: DataFrame, label: Column, train_until: dt.date
) -> DataFrame:
    """Return the holdout trips with a ``prediction``, or no rows if the training set is empty."""
    is_train = col(PICKUP) < utc.midnight(train_until)
    features_df = with_features(trips).withColumn("label", label.cast("double"))
    train_df = features_df.filter(is_train)
    prediction = fit_additive(
        train_df, "label", NUMERIC_FEATURES, CATEGORICAL_FEATURES, _PRIOR_TRIPS
    )
    if prediction is None:
        return features_df.withColumn("prediction", lit(0.0)).limit(0)

    holdout_df = features_df.filter(~is_train)
    zone_effects = fit_id_effects(
        train_df, col("label") - prediction, ROUTE_COLUMNS, _PRIOR_TRIPS
    )
    for zone_col, effects in zone_effects.items():
        holdout_df = join_null_safe(holdout_df, effects, [zone_col], "left")
        prediction += zeroifnull(f"{zone_col}_effect")
    return holdout_df.withColumn("prediction", prediction)

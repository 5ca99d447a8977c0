"""Entry points that train and apply the models on the tables in ``data_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farelake.models import anomalies, forecast, hotspots, predictions, tariff
from farelake.sources.tables import read_table, read_valid_trips

TRAIN_UNTIL = dt.date(2015, 4, 1)
FORECAST_FROM = dt.date(2015, 4, 17)


def duration_prediction(
    spark: SparkSession, data_dir: str, train_until: dt.date = TRAIN_UNTIL
) -> DataFrame:
    """Predict the duration of each holdout trip from its route and start time."""
    return predictions.predict_durations(read_valid_trips(spark, data_dir), train_until)


def tip_prediction(
    spark: SparkSession, data_dir: str, train_until: dt.date = TRAIN_UNTIL
) -> DataFrame:
    """Predict the probability that each holdout trip has a recorded tip."""
    return predictions.predict_tips(read_valid_trips(spark, data_dir), train_until)


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's effective base fare, price per mile and price per minute."""
    return tariff.fit_monthly_tariff(read_valid_trips(spark, data_dir))


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: dt.date = FORECAST_FROM
) -> DataFrame:
    """Return two weeks of forecast and actual daily trip counts for each zone."""
    return forecast.forecast_zone_demand(read_valid_trips(spark, data_dir), start)


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose twenty waiting points by clustering pickup locations with k-means."""
    zones = read_table(spark, data_dir, "zones")
    return hotspots.find_pickup_hotspots(read_valid_trips(spark, data_dir), zones)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid trip for anomalous combinations of route, distance, duration and fare."""
    return anomalies.anomaly_scores(read_valid_trips(spark, data_dir))

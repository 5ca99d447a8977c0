"""Entry points that run the analytics reports on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import (
    clipping,
    demand,
    estimates,
    fleet,
    network,
    revenue,
    routes,
)
from farelake.sources.parquet import ParquetTable
from farelake.sources.scratch import new_scratch_path
from farelake.sources.tables import read_table, read_valid_trips


def demand_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand and revenue by day part."""
    return demand.demand_by_day_part(read_valid_trips(spark, data_dir))


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's daily demand with its 7-day moving average and the previous week."""
    return demand.daily_demand_trend(read_valid_trips(spark, data_dir))


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly net inflow of cabs for each zone."""
    return demand.zone_hourly_balance(read_valid_trips(spark, data_dir))


def dense_pickup_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of high pickup demand, regardless of zone boundaries."""
    return demand.dense_pickup_areas(read_valid_trips(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by pickup district and month, with subtotals and a grand total."""
    zones = read_table(spark, data_dir, "zones")
    return revenue.revenue_rollup(read_valid_trips(spark, data_dir), zones)


def net_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue net of retried and refunded trips that still pass validation."""
    return revenue.net_daily_revenue(read_table(spark, data_dir, "trip_history"))


def hour_of_week_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cab speed and revenue per occupied hour for each hour of the week."""
    return revenue.hour_of_week_efficiency(read_valid_trips(spark, data_dir))


def tipping_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tipped trip counts and tip rates by payment type and day part."""
    labels = read_table(spark, data_dir, "code_labels")
    return revenue.tipping_by_payment_type(read_valid_trips(spark, data_dir), labels)


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and median and p90 travel time for each route."""
    zones = read_table(spark, data_dir, "zones")
    return routes.route_travel_times(read_valid_trips(spark, data_dir), zones)


def top_routes_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes for each month and day part."""
    return routes.top_routes_by_day_part(read_valid_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of all trips."""
    return routes.frequent_routes(read_valid_trips(spark, data_dir))


def cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cab's shifts, with occupied time and revenue."""
    return fleet.cab_shifts(read_valid_trips(spark, data_dir))


def zone_idle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cab idle time between a drop-off and the next pickup, by drop-off zone."""
    return fleet.zone_idle_times(read_valid_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, a measure of required fleet size."""
    return fleet.peak_concurrent_trips(read_valid_trips(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 trip durations for each month and day part."""
    return estimates.duration_percentiles(read_valid_trips(spark, data_dir))


def approx_silver_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's Silver row count without running the full build."""
    return estimates.silver_size(read_table(spark, data_dir, "bronze_trips"))


def approx_active_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active cabs per zone and month from stored daily HLL sketches."""
    sketches = ParquetTable(spark, new_scratch_path(spark, "cab-sketches"))
    sketches.overwrite(estimates.daily_cab_sketches(read_valid_trips(spark, data_dir)))
    return estimates.monthly_active_cabs(sketches.read())


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic, weighted 1% sample, stratified by month and day part."""
    return estimates.stratified_sample(read_valid_trips(spark, data_dir), seed=seed)


def duration_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's trip duration statistics after iterative outlier removal."""
    return clipping.clip_durations(read_valid_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones over the observed routes."""
    zones = read_table(spark, data_dir, "zones")
    return network.fastest_paths(read_valid_trips(spark, data_dir), zones)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the trip flow graph."""
    return network.flow_rank(read_valid_trips(spark, data_dir))

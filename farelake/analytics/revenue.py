"""Revenue, efficiency and tipping reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    lit,
    when,
)

from farelake.functions import utc
from farelake.functions.numbers import finite_sum, is_finite
from farelake.functions.trips import duration_seconds, is_valid
from farelake.operators.keyed import broadcast_if_small
from farelake.operators.quantiles import continuous_median
from farelake.quality.related_trips import match_refunds, cluster_near_duplicates
from farelake.schema import PERIOD_COLUMNS, PICKUP
from farelake.sources.scratch import materialize

_AMOUNT_COLUMNS = {
    "fares": "fare_amount",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
    "revenue": "total_amount",
}
_ROLLUP_LEVELS = ["district", "month", "year", "total"]


def revenue_rollup(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up revenue by pickup district and month, with month and year subtotals and a grand total.

    Trips are pre-aggregated by zone, so the join and the rollup process only a few rows per zone.
    """
    zone_totals = valid_trips.groupBy(
        *PERIOD_COLUMNS, col("pickup_zone_id").alias("zone_id")
    ).agg(
        count("*").alias("trips"),
        *(finite_sum(column).alias(name) for name, column in _AMOUNT_COLUMNS.items()),
    )
    group_cols = [*PERIOD_COLUMNS, "district"]
    measure_cols = ["trips", *_AMOUNT_COLUMNS]
    level = get(lit(_ROLLUP_LEVELS), bit_count(grouping_id()))
    return (
        zone_totals.join(zones.select("zone_id", "district"), "zone_id", "left")
        .rollup(*group_cols)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measure_cols))
        .select("level", *group_cols, *measure_cols)
    )


def net_daily_revenue(trips: DataFrame) -> DataFrame:
    """Split daily trip counts and revenue into ``retried``, ``refunded`` and ``net``.

    Only valid trips with a finite total are counted. In each cluster of retry duplicates, the lowest
    id is the canonical trip. It counts as refunded if a refund matches any trip in the cluster.
    """
    charged_trips = trips.filter(is_valid() & is_finite("total_amount"))
    clusters = materialize(
        cluster_near_duplicates(charged_trips), "retry-clusters"
    ).frame
    retried_trips = clusters.filter(col("trip_id") != col("cluster_id")).select(
        "trip_id", lit(True).alias("is_retry")
    )
    refunded_trips = (
        match_refunds(trips)
        .select(col("charge_trip_id").alias("trip_id"))
        .dropna()
        .join(clusters, "trip_id", "left")
        .select(coalesce("cluster_id", "trip_id").alias("trip_id"))
        .distinct()
        .withColumn("is_retry", lit(False))
    )
    voided_trips = materialize(retried_trips.unionByName(refunded_trips), "void-trips")

    def build_totals(prefix: str, condition: Column) -> list[Column]:
        revenue = F.sum(when(condition, col("total_amount")).otherwise(0.0))
        return [
            count_if(condition).alias(f"{prefix}_trips"),
            revenue.alias(f"{prefix}_revenue"),
        ]

    is_retry = col("is_retry")
    return (
        charged_trips.join(
            broadcast_if_small(voided_trips.frame, voided_trips.rows), "trip_id", "left"
        )
        .groupBy(utc.date(PICKUP).alias("trip_date"))
        .agg(
            *build_totals("retried", is_retry),
            *build_totals("refunded", ~is_retry),
            *build_totals("net", is_retry.isNull()),
        )
    )


def hour_of_week_efficiency(valid_trips: DataFrame) -> DataFrame:
    """Compute speed and revenue per occupied hour for each hour of the week."""
    trips = (
        valid_trips.filter(is_finite("trip_distance") & is_finite("total_amount"))
        .withColumn("hours", duration_seconds() / utc.SECONDS_PER_HOUR)
        .select(
            utc.weekday(PICKUP).alias("weekday"),
            utc.hour(PICKUP).alias("hour"),
            (col("trip_distance") / col("hours")).alias("mph"),
            "trip_distance",
            "total_amount",
            "hours",
        )
    )
    group_cols = ["weekday", "hour"]
    return continuous_median(
        trips, group_cols, "mph", ["trip_distance", "total_amount", "hours"]
    ).select(
        *group_cols,
        col("count").alias("trips"),
        (col("trip_distance") / col("hours")).alias("overall_mph"),
        col("median").alias("median_mph"),
        (col("total_amount") / col("hours")).alias("revenue_per_hour"),
    )


def tipping_by_payment_type(
    valid_trips: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Compute tipped trip counts and tip rates by payment type and day part."""
    group_cols = ["payment_type", "day_part"]
    fare = col("fare_amount")
    tip = col("tip_amount")
    trips = valid_trips.filter(
        is_finite(fare) & (fare > 0) & is_finite(tip) & (tip >= 0)
    ).select(
        *group_cols,
        fare,
        tip,
        (tip > 0).cast("int").alias("tipped_trips"),
        (tip / fare).alias("rate"),
    )
    payment_labels = code_labels.filter(col("code_field") == "payment_type").select(
        col("code_value").alias("payment_type"),
        col("code_label").alias("payment_label"),
    )
    return (
        continuous_median(
            trips, group_cols, "rate", ["fare_amount", "tip_amount", "tipped_trips"]
        )
        .join(payment_labels, "payment_type", "left")
        .select(
            *group_cols,
            "payment_label",
            col("count").alias("trips"),
            "tipped_trips",
            (tip / fare).alias("tip_rate"),
            col("median").alias("median_tip_rate"),
        )
    )

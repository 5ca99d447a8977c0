"""Enrichment of typed trips with the five derived Silver columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelake.functions import utc
from farelake.functions.trips import day_part, is_valid, trip_duration
from farelake.schema import PICKUP


def with_validity_flag(trips_df: DataFrame) -> DataFrame:
    """Add the ``is_valid`` flag without dropping any rows."""
    return trips_df.withColumn("is_valid", is_valid())


def with_partition_keys(
    trips_df: DataFrame, timestamp_column: str = PICKUP
) -> DataFrame:
    """Add the UTC ``year`` and ``month`` of the pickup, even if the trip ends in the next month."""
    return trips_df.withColumns(
        {"year": utc.year(timestamp_column), "month": utc.month(timestamp_column)}
    )


def enrich(trips_df: DataFrame) -> DataFrame:
    """Add ``trip_duration_minutes``, ``day_part``, ``is_valid``, ``year`` and ``month``."""
    enriched_df = trips_df.withColumns(
        {"trip_duration_minutes": trip_duration(), "day_part": day_part()}
    )
    return with_partition_keys(with_validity_flag(enriched_df))


def valid_trips(enriched_df: DataFrame) -> DataFrame:
    """Return the trips where ``is_valid`` is true."""
    return enriched_df.filter(col("is_valid"))

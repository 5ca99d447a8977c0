"""Standalone queries for each cleaning step and check, over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.functions import trips
from farelake.operators import cleaning, enrichment
from farelake.schema import CRITICAL_COLUMNS, DROPOFF, PICKUP
from farelake.sources.tables import read_table


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every Bronze row and add its number of cast failures."""
    return cleaning.cast_and_count_failures(_read_bronze(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze records after casting, so that ``1.5`` and ``1.50`` compare equal."""
    return cleaning.dedup_rows(cleaning.to_typed_records(_read_bronze(spark, data_dir)))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed Bronze records that have all critical values, including duplicates."""
    return cleaning.drop_incomplete(
        cleaning.to_typed_records(_read_bronze(spark, data_dir))
    )


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each stored trip in minutes."""
    minutes = trips.trip_duration().alias("trip_duration_minutes")
    return _read_trip_history(spark, data_dir).select(
        "trip_id", PICKUP, DROPOFF, minutes
    )


def day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the part of the day in which each stored trip starts."""
    return _read_trip_history(spark, data_dir).select(
        "trip_id", PICKUP, trips.day_part().alias("day_part")
    )


def validity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored trip's validity flag and the columns it is derived from."""
    return enrichment.with_validity_flag(
        _read_trip_history(spark, data_dir).select("trip_id", *CRITICAL_COLUMNS)
    )


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver partition keys (year and month) of each stored trip."""
    return enrichment.with_partition_keys(
        _read_trip_history(spark, data_dir).select("trip_id", PICKUP)
    )


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the Bronze records and return the valid Silver rows."""
    return enrichment.valid_trips(cleaning.clean(_read_bronze(spark, data_dir)))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning removes between Bronze and Silver, by reason."""
    return cleaning.audit_cleaning(_read_bronze(spark, data_dir))


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_trips")


def _read_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_history")

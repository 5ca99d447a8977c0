"""Data quality queries over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.quality import bronze, files, related_trips, zones
from farelake.sources.parquet import ParquetTable
from farelake.sources.scratch import materialize, new_scratch_path
from farelake.sources.serving_database import new_serving_table
from farelake.sources.silver import SilverTable
from farelake.sources.tables import read_table, read_valid_trips


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit source files for header drift, ragged lines, superseded deliveries and duplicates."""
    return files.audit_source_files(read_table(spark, data_dir, "source_files"))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines kept, added and removed by each redelivered file."""
    return files.redelivery_diff(read_table(spark, data_dir, "source_files"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for missing values, cast failures, cardinality and range."""
    return bronze.profile_columns(read_table(spark, data_dir, "bronze_trips"))


def strict_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files without cast failures and return each file's validation result."""
    return bronze.load_valid_files(
        read_table(spark, data_dir, "bronze_trips"),
        silver=SilverTable(spark, new_scratch_path(spark, "silver")),
        refused=ParquetTable(spark, new_scratch_path(spark, "refused-files")),
    )


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete raw rows and return them with their rejection reason."""
    quarantine = ParquetTable(spark, new_scratch_path(spark, "quarantine"))
    quarantine.overwrite(
        bronze.find_rejected_rows(read_table(spark, data_dir, "bronze_trips"))
    )
    return quarantine.read()


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip records that were delivered more than once."""
    return bronze.find_duplicate_rows(read_table(spark, data_dir, "bronze_trips"))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips with multiple versions after deduplication, and the columns that differ."""
    return bronze.conflicting_resends(read_table(spark, data_dir, "bronze_trips"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Bronze arrival delays to identify the months that need a backfill."""
    return bronze.summarize_late_arrivals(read_table(spark, data_dir, "bronze_trips"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses."""
    return related_trips.match_refunds(read_table(spark, data_dir, "trip_history"))


def overlapping_cab_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips that start while the same cab is still on another trip."""
    return related_trips.find_overlapping_trips(read_valid_trips(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster retried trip records that exact deduplication misses because of clock drift."""
    return related_trips.cluster_near_duplicates(
        read_table(spark, data_dir, "trip_history")
    )


def pickup_zone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose reported pickup zone is missing or inconsistent with the zone map."""
    history = read_table(spark, data_dir, "trip_history")
    return zones.find_pickup_zone_repairs(history, read_table(spark, data_dir, "zones"))

"""End-to-end batch jobs over the tables in ``data_dir``.

Each query writes to new scratch directories or tables and returns the data read back from them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from farelake.functions import utc
from farelake.functions.parsing import identifier
from farelake.functions.trips import is_valid
from farelake.operators.cleaning import clean
from farelake.operators.enrichment import enrich
from farelake.plans import compaction, corrections, gold, silver
from farelake.plans.redelivery import RedeliverySync
from farelake.plans.star import StarSchema
from farelake.schema import (
    CAST_TYPES,
    DERIVED_COLUMNS,
    DROPOFF,
    PERIOD_COLUMNS,
    TRIP_COLUMNS,
)
from farelake.sources.csv_lines import read_csv, write_csv
from farelake.sources.parquet import ParquetTable
from farelake.sources.scratch import materialize, new_scratch_path
from farelake.sources.serving_database import new_serving_table
from farelake.sources.silver import SilverTable, VersionedSilver, cluster_by_pickup
from farelake.sources.tables import read_table, read_valid_trips


def build_silver(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Write the Bronze rows to CSV and build Silver from those files."""
    csv_path = new_scratch_path(spark, "bronze")
    write_csv(
        _read_bronze_received_between(spark, data_dir).select(*TRIP_COLUMNS), csv_path
    )
    table = _create_temp_silver(spark)
    silver.build_silver(read_csv(spark, csv_path), table, strict=strict)
    return table.read()


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip history from the Silver layout, with year and month from partition paths."""
    return _write_history_to_silver(spark, data_dir).read()


def silver_period_scan(
    spark: SparkSession, data_dir: str, year: int = 2015, month: int = 1
) -> DataFrame:
    """Read one monthly partition of Silver without scanning the others."""
    return _build_temp_silver(
        _read_bronze_received_between(spark, data_dir)
    ).read_period(year, month)


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold summary of valid trips, with one row per day."""
    return _build_temp_gold(
        _build_temp_silver(_read_bronze_received_between(spark, data_dir))
    ).read()


def zone_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold summary with one row per pickup zone and month."""
    table = ParquetTable(spark, new_scratch_path(spark, "gold"))
    gold.build_zone_summary(
        clean(_read_bronze_received_between(spark, data_dir)), table
    )
    return table.read()


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema of valid trips and return the facts joined to their dimensions."""
    star = StarSchema(spark, new_scratch_path(spark, "star"))
    zones, labels = (
        read_table(spark, data_dir, name) for name in ("zones", "code_labels")
    )
    star.build(read_valid_trips(spark, data_dir), zones, labels)
    return star.described_trips()


def jdbc_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unmodified trip history to a database table over JDBC and read it back."""
    history = read_table(spark, data_dir, "trip_history")
    table = new_serving_table(spark)
    table.overwrite(history)
    return table.read(table.key_ranges(history, "trip_id"))


def silver_incremental_load(
    spark: SparkSession,
    data_dir: str,
    cut_offs: Sequence[dt.date] = (dt.date(2015, 1, 1), dt.date(2015, 3, 1)),
) -> DataFrame:
    """Load Silver in one batch per received-date range, tagging each row with its load number."""
    table = _create_temp_silver(spark)
    for number, (since, until) in enumerate(pairwise([None, *cut_offs, None]), start=1):
        silver.add_new_trips(
            _read_bronze_received_between(spark, data_dir, since, until),
            table,
            load_number=number,
        )
    return table.read()


def silver_month_backfill(
    spark: SparkSession,
    data_dir: str,
    built_until: dt.date = dt.date(2015, 2, 1),
    year: int = 2015,
    month: int = 1,
) -> DataFrame:
    """Build Silver as of ``built_until``, then backfill one month with its late-arriving rows."""
    table = _build_temp_silver(
        _read_bronze_received_between(spark, data_dir, until=built_until)
    )
    silver.backfill_month(
        _read_bronze_received_between(spark, data_dir), table, year, month
    )
    return table.read()


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, built_until: dt.date = dt.date(2015, 3, 1)
) -> DataFrame:
    """Build the daily summary as of ``built_until``, then refresh it with rows received since."""
    trips = _build_temp_silver(
        _read_bronze_received_between(spark, data_dir, until=built_until)
    )
    summary = _build_temp_gold(trips)
    affected_days = silver.add_new_trips(
        _read_bronze_received_between(spark, data_dir, since=built_until), trips
    )
    gold.refresh_daily_summary(trips, summary, affected_days.valid_trip)
    return summary.read()


def silver_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip history in the Silver layout and merge the corrections into it."""
    table = _write_history_to_silver(spark, data_dir)
    quarantine = ParquetTable(spark, new_scratch_path(spark, "unusable-corrections"))
    corrections.merge_corrections(
        read_table(spark, data_dir, "trip_corrections"), table, quarantine
    )
    return table.read()


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files from daily loads and return row and file counts per month."""
    table = _create_temp_silver(spark)
    history = enrich(read_table(spark, data_dir, "trip_history"))
    table.overwrite(compaction.repartition_by_day(history))

    def get_file_counts(alias: str) -> DataFrame:
        return table.file_statistics().select(
            *PERIOD_COLUMNS, col("files").alias(alias)
        )

    files_before = materialize(get_file_counts("files_before"), "file-counts").frame
    compaction.compact(table)
    row_counts = (
        table.read()
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("trip_id").alias("distinct_trips"),
            count_if("is_valid").alias("valid_trips"),
        )
    )
    join_keys = list(PERIOD_COLUMNS)
    return row_counts.join(files_before, join_keys).join(
        get_file_counts("files_after"), join_keys
    )


def _read_bronze_received_between(
    spark: SparkSession,
    data_dir: str,
    since: dt.date | None = None,
    until: dt.date | None = None,
) -> DataFrame:
    """Read the Bronze rows received in the UTC date range ``[since, until)``."""
    bronze_df = read_table(spark, data_dir, "bronze_trips")
    if since:
        bronze_df = bronze_df.filter(col("received_at") >= utc.midnight(since))
    if until:
        bronze_df = bronze_df.filter(col("received_at") < utc.midnight(until))
    return bronze_df


def _create_temp_silver(spark: SparkSession) -> SilverTable:
    return SilverTable(spark, new_scratch_path(spark, "silver"))


def _build_temp_silver(raw: DataFrame) -> SilverTable:
    table = _create_temp_silver(raw.sparkSession)
    silver.build_silver(raw, table)
    return table


def _write_history_to_silver(spark: SparkSession, data_dir: str) -> SilverTable:
    table = _create_temp_silver(spark)
    table.overwrite(
        cluster_by_pickup(enrich(read_table(spark, data_dir, "trip_history")))
    )
    return table


def _build_temp_gold(trips: SilverTable) -> ParquetTable:
    table = ParquetTable(trips.spark, new_scratch_path(trips.spark, "gold"))
    gold.build_daily_summary(trips, table)
    return table

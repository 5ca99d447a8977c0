"""Schemas and readers for the input tables, stored as Parquet at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from farelake.operators.enrichment import enrich, valid_trips
from farelake.schema import (
    BIGINT,
    CRITICAL_TYPES,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    TRIP_COLUMNS,
    TRIP_TYPES,
    schema_of,
)

SCHEMAS = {
    "source_files": schema_of(
        {
            "file_id": BIGINT,
            "file_path": TEXT,
            "delivered_at": TIMESTAMP,
            "file_text": TEXT,
        }
    ),
    "bronze_trips": schema_of(
        {
            **dict.fromkeys(TRIP_COLUMNS, TEXT),
            "source_file": TEXT,
            "received_at": TIMESTAMP,
        }
    ),
    "trip_history": schema_of({"trip_id": BIGINT, **TRIP_TYPES}),
    "trip_corrections": schema_of(
        {
            "correction_id": BIGINT,
            "trip_id": BIGINT,
            "change_kind": TEXT,
            "changed_at": TIMESTAMP,
            **TRIP_TYPES,
        }
    ),
    "serving_extract": schema_of({"trip_id": BIGINT, **CRITICAL_TYPES}),
    "zones": schema_of(
        {
            "zone_id": BIGINT,
            "zone_name": TEXT,
            "district": TEXT,
            "boundary": ArrayType(schema_of({"lon": DOUBLE, "lat": DOUBLE})),
        }
    ),
    "code_labels": schema_of(
        {"code_field": TEXT, "code_value": INT, "code_label": TEXT}
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid trips from ``trip_history``, enriched with derived columns for reporting."""
    return valid_trips(enrich(read_table(spark, data_dir, "trip_history")))

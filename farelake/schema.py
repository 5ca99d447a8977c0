"""Trip schema: column names, data types and column groups."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP = TimestampType()

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The fields of a trip record in file order, with their types in the fully typed tables.
TRIP_TYPES: Mapping[str, DataType] = {
    "vendorid": INT,
    PICKUP: TIMESTAMP,
    DROPOFF: TIMESTAMP,
    "passenger_count": INT,
    "trip_distance": DOUBLE,
    "pickup_longitude": DOUBLE,
    "pickup_latitude": DOUBLE,
    "ratecodeid": INT,
    "store_and_fwd_flag": TEXT,
    "dropoff_longitude": DOUBLE,
    "dropoff_latitude": DOUBLE,
    "payment_type": INT,
    "fare_amount": DOUBLE,
    "extra": DOUBLE,
    "mta_tax": DOUBLE,
    "tip_amount": DOUBLE,
    "tolls_amount": DOUBLE,
    "improvement_surcharge": DOUBLE,
    "total_amount": DOUBLE,
    "cab_id": BIGINT,
    "pickup_zone_id": BIGINT,
    "dropoff_zone_id": BIGINT,
    "driver_note": TEXT,
}
TRIP_COLUMNS = tuple(TRIP_TYPES)

# Required columns: a record missing any of these is incomplete and is excluded from Silver.
CRITICAL_COLUMNS = (PICKUP, DROPOFF, "passenger_count", "trip_distance", "total_amount")
CRITICAL_TYPES: Mapping[str, DataType] = {
    name: TRIP_TYPES[name] for name in CRITICAL_COLUMNS
}

CODE_COLUMNS = ("vendorid", "ratecodeid", "payment_type")
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

# Columns that are cast during cleaning; all others pass through as strings.
CAST_TYPES: Mapping[str, DataType] = {
    name: data_type
    for name, data_type in TRIP_TYPES.items()
    if name in CRITICAL_COLUMNS + CODE_COLUMNS + CHARGE_COLUMNS
}

# Ingestion metadata (source and arrival time). These columns are not used to identify a trip.
LINEAGE_COLUMNS = ("source_file", "received_at", "file_id", "file_path")

PERIOD_COLUMNS = ("year", "month")
ROUTE_COLUMNS = ("pickup_zone_id", "dropoff_zone_id")
DERIVED_COLUMNS = ("trip_duration_minutes", "day_part", "is_valid", *PERIOD_COLUMNS)

# Column names reserved by the cleaning steps, and the prefix that marks an escaped name.
_RESERVED_NAMES = (*LINEAGE_COLUMNS, "copies", "unreadable_values")
_ESCAPE_PREFIX = "_named_"


def escape_column_name(name: str) -> str:
    """Hex-escape a source column name if it is unsafe or reserved by the cleaning steps."""
    is_safe = re.fullmatch("[a-z][a-z0-9_]*", name) and name not in _RESERVED_NAMES
    return name if is_safe else _ESCAPE_PREFIX + name.encode().hex()


def stored_name(name: str) -> str:
    """Return the original column name, reversing :func:`escape_column_name`."""
    encoded = name.removeprefix(_ESCAPE_PREFIX)
    return name if encoded == name else bytes.fromhex(encoded).decode()


def schema_of(types: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns, preserving the order of the mapping."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return schema_of(dict.fromkeys(names, TEXT))

"""Builders for small test input tables. All trips, files and notes are synthetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.operators.enrichment import enrich, valid_trips
from farelake.schema import DROPOFF, PICKUP, TRIP_COLUMNS
from farelake.sources.tables import SCHEMAS

Record = dict[str, Any]

HEADER = ",".join(TRIP_COLUMNS)

_DEFAULT_TRIP: Record = {
    "vendorid": 1,
    "passenger_count": 1,
    "trip_distance": 2.5,
    "pickup_longitude": 10.5,
    "pickup_latitude": 20.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "dropoff_longitude": 10.52,
    "dropoff_latitude": 20.52,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 1.5,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 12.3,
    "cab_id": 7,
    "pickup_zone_id": 1,
    "dropoff_zone_id": 2,
    "driver_note": None,
}


def utc_timestamp(text: str, offset_seconds: float = 0) -> dt.datetime:
    """Parse an ISO timestamp as UTC and add ``offset_seconds``."""
    timestamp = dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)
    return timestamp + dt.timedelta(seconds=offset_seconds)


def make_trip(
    trip_id: int,
    start: str | dt.datetime = "2015-01-15 10:00",
    seconds: float = 630,
    **changes: Any,
) -> Record:
    """Build a typed trip record with valid defaults, overridden by ``changes``."""
    pickup = utc_timestamp(start) if isinstance(start, str) else start
    timestamps = {PICKUP: pickup, DROPOFF: pickup + dt.timedelta(seconds=seconds)}
    return {"trip_id": trip_id, **_DEFAULT_TRIP, **timestamps, **changes}


def raw_trip(
    start: str = "2015-01-15 10:00", received: str = "2015-01-16", **changes: str | None
) -> Record:
    """Build a Bronze row with valid defaults, overridden by ``changes``."""

    def to_raw_string(value: Any) -> str | None:
        return None if value is None else str(value).removesuffix("+00:00")

    fields = {name: to_raw_string(make_trip(0, start)[name]) for name in TRIP_COLUMNS}
    return {
        **fields,
        "source_file": "a.csv",
        "received_at": utc_timestamp(received),
        **changes,
    }


def csv_line(start: str = "2015-01-15 10:00", **changes: str) -> str:
    """Format a :func:`raw_trip` as a CSV line matching the standard header."""
    row = raw_trip(start, **changes)
    return ",".join(row[name] or "" for name in TRIP_COLUMNS)


def make_delivery(
    file_id: int, path: str, text: str, delivered_at: str = "2015-01-16"
) -> Record:
    return {
        "file_id": file_id,
        "file_path": path,
        "delivered_at": utc_timestamp(delivered_at),
        "file_text": text,
    }


def make_upsert(correction_id: int, changed_at: str, record: Record) -> Record:
    metadata = {
        "correction_id": correction_id,
        "change_kind": "upsert",
        "changed_at": utc_timestamp(changed_at),
    }
    return {**record, **metadata}


def delete(correction_id: int, changed_at: str, trip_id: int) -> Record:
    return {
        **make_upsert(correction_id, changed_at, {"trip_id": trip_id}),
        "change_kind": "delete",
    }


def make_zone(
    zone_id: int, vertices: Iterable[tuple] | None, district: str | None = "North"
) -> Record:
    boundary = (
        None
        if vertices is None
        else [v and {"lon": v[0], "lat": v[1]} for v in vertices]
    )
    name = f"Zone {zone_id}"
    return {
        "zone_id": zone_id,
        "zone_name": name,
        "district": district,
        "boundary": boundary,
    }


def square(west: float, south: float, side: float = 1.0) -> list[tuple]:
    return [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    ]


def frame(spark: SparkSession, table_name: str, rows: Iterable[Record]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_bronze_df(spark: SparkSession, *rows: Record) -> DataFrame:
    return frame(spark, "bronze_trips", rows)


def make_trips_df(spark: SparkSession, *trips: Record) -> DataFrame:
    return frame(spark, "trip_history", trips)


def make_valid_trips_df(spark: SparkSession, trips: Iterable[Record]) -> DataFrame:
    """Enrich typed trip records with derived columns and return only the valid trips."""
    return valid_trips(enrich(frame(spark, "trip_history", trips)))


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def get_data_file_mtimes(root: Path | str) -> dict[str, int]:
    """Return the modification time of each non-hidden file, keyed by path relative to ``root``."""
    paths = {
        path.relative_to(root): path for path in Path(root).rglob("*") if path.is_file()
    }
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in paths.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


def _make_arrow_table(table_name: str, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))

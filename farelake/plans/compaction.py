"""Compaction and file sizing for the Silver table."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, pmod, xxhash64
from pyspark.sql.types import DateType

from farelake.functions import utc
from farelake.operators.keyed import broadcast_if_small
from farelake.schema import DOUBLE, PERIOD_COLUMNS, PICKUP, schema_of
from farelake.sources.parquet import Partition
from farelake.sources.scratch import create_local_dataframe
from farelake.sources.silver import SilverTable

TARGET_FILE_BYTES = 128 * 1024 * 1024
ROWS_PER_DAILY_FILE = 250_000

_DAY_ALLOCATION_SCHEMA = schema_of(
    {"_day": DateType(), "_start": DOUBLE, "_length": DOUBLE}
)


def compact(
    silver: SilverTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[Partition]:
    """Compact and return the month partitions whose files average under half the target size.

    Each new file is written by a separate task and covers a contiguous date range, so a large
    month is compacted in parallel and reads by date can still skip most files.
    """
    silver.recover()
    target_file_counts = {
        (stats.year, stats.month): max(round(stats.size_bytes / target_bytes), 1)
        for stats in silver.file_statistics().collect()
        if stats.files > 1 and stats.size_bytes / stats.files < target_bytes / 2
    }
    if target_file_counts:
        trips_df = silver.read_partitions(target_file_counts)
        silver.replace_partitions(
            _repartition_by_month(trips_df, target_file_counts), target_file_counts
        )
    return sorted(target_file_counts)


def repartition_by_day(
    trips_df: DataFrame, rows_per_file: int = ROWS_PER_DAILY_FILE
) -> DataFrame:
    """Repartition enriched trips so that each pickup date gets its own files, as in daily loads."""
    days = _count_rows_per_day(trips_df)
    file_counts = [math.ceil(day.rows / rows_per_file) for day in days]
    offsets = accumulate(file_counts, initial=0.0)
    allocations = [
        (day.date, start, float(count))
        for day, start, count in zip(days, offsets, file_counts)
    ]
    return _repartition_by_allocation(trips_df, allocations, sum(file_counts))


def _repartition_by_month(
    trips_df: DataFrame, target_file_counts: Mapping[Partition, int]
) -> DataFrame:
    allocations, file_offset = [], 0
    for month, group in groupby(
        _count_rows_per_day(trips_df), key=lambda day: (day.year, day.month)
    ):
        days = list(group)
        files_per_row = target_file_counts[month] / sum(day.rows for day in days)
        for day, row_offset in zip(
            days, accumulate((day.rows for day in days), initial=0)
        ):
            start = file_offset + row_offset * files_per_row
            allocations.append((day.date, start, day.rows * files_per_row))
        file_offset += target_file_counts[month]
    return _repartition_by_allocation(trips_df, allocations, file_offset)


def _count_rows_per_day(trips_df: DataFrame) -> list[Row]:
    grouped_by_day = trips_df.groupBy(*PERIOD_COLUMNS, utc.date(PICKUP).alias("date"))
    return sorted(grouped_by_day.agg(F.count("*").alias("rows")).collect())


def _repartition_by_allocation(
    trips_df: DataFrame, allocations: list[tuple], num_files: int
) -> DataFrame:
    """Create one partition per file, distributing each day's rows evenly over its file range."""
    allocations_df = create_local_dataframe(
        trips_df.sparkSession, allocations, _DAY_ALLOCATION_SCHEMA
    )
    num_buckets = 2**16
    hash_fraction = (pmod(xxhash64(*trips_df.columns), num_buckets) + 0.5) / num_buckets
    file_index = floor(col("_start") + col("_length") * hash_fraction).cast("int")
    return (
        trips_df.withColumn("_day", utc.date(PICKUP))
        .join(broadcast_if_small(allocations_df, len(allocations)), "_day", "left")
        .repartitionById(max(num_files, 1), file_index)
        .drop(*_DAY_ALLOCATION_SCHEMA.names)
        .sortWithinPartitions(*PERIOD_COLUMNS, PICKUP)
    )

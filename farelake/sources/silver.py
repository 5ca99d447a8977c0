"""The Silver layer: trips stored as Parquet, partitioned by UTC pickup year and month."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.functions import utc
from farelake.functions.parsing import identifier
from farelake.schema import PERIOD_COLUMNS, PICKUP
from farelake.sources.catalog import point_view, register_table
from farelake.sources.locations import Location, RecordLog
from farelake.sources.parquet import ParquetTable, Partition

_MAX_PUSHDOWN_RANGES = 16


class SilverTable(ParquetTable):
    """Trips stored under ``year=<year>/month=<month>``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, PERIOD_COLUMNS)

    def months(self) -> set[Partition]:
        """Return the stored (year, month) partitions, using only the directory listing."""
        matches = (
            re.fullmatch(r"\w+=(-?\d+)/\w+=(\d+)", name)
            for name in self._parts(self.folder)
        )
        return {(int(match[1]), int(match[2])) for match in matches if match}

    def read_period(self, year: int, month: int) -> DataFrame:
        """Read the trips picked up in one month, scanning only that partition."""
        return self.read().filter((col("year") == year) & (col("month") == month))

    def read_days(self, days: Collection[dt.date]) -> DataFrame:
        """Read the trips picked up on the given dates, pruning other partitions and row groups."""
        partitions_df = self.read_partitions({(day.year, day.month) for day in days})
        if not days:
            return partitions_df
        return (
            partitions_df.filter(_build_pickup_range_predicate(days))
            .withColumn("_pickup_date", utc.date(PICKUP))
            .filter(utc.is_in_dates("_pickup_date", days))
            .drop("_pickup_date")
        )


class VersionedSilver:
    """Silver stored as full snapshots, where readers see the latest published version.

    Publishing creates one small file and moves no data, so it is also safe on object stores.
    Earlier versions are retained for readers that are still using them. External tools read Silver
    through the catalog name assigned by :meth:`register`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Location(spark, path)
        self._published = RecordLog(self.folder / "_published")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._published.latest() is not None

    def current(self) -> SilverTable:
        """Return the latest published version. Writing to it publishes a new version."""
        return _PublishedSilver(self)

    def current_path(self) -> str:
        """Return the path of the latest published version."""
        return self._version(self._record()["version"]).path

    def register(self, database: str, name: str) -> str:
        """Register Silver under a catalog name that tracks the latest published version."""
        self._publish({**self._record(), "catalog_name": [database, name]})
        return f"{identifier(database)}.{identifier(name)}"

    @contextmanager
    def next_version(self) -> Iterator[SilverTable]:
        """Yield an empty table to write and validate, and publish it only if the block succeeds."""
        if self.folder.entries():
            raise ValueError(f"{self.folder.path} holds data that is not versioned")
        version_id = uuid.uuid4().hex
        yield self._version(version_id)
        self._publish({**(self._published.latest() or {}), "version": version_id})

    def _publish(self, record: dict[str, Any]) -> None:
        if "catalog_name" in record:
            (database, name), version_id = record["catalog_name"], record["version"]
            table_name = register_table(
                self._version(version_id), database, f"{name}_{version_id}"
            )
            point_view(self.folder.spark, database, name, table_name)
        self._published.append(record)

    def _record(self) -> dict[str, Any]:
        record = self._published.latest()
        if record is None:
            raise FileNotFoundError(
                f"no version of {self.folder.path} has been published"
            )
        return record

    def _version(self, version_id: str) -> SilverTable:
        return SilverTable(
            self.folder.spark, (self.folder / f"_versions/{version_id}").path
        )


class _PublishedSilver(SilverTable):
    """An immutable published version. Any change writes all rows to a new version."""

    def __init__(self, versioned_silver: VersionedSilver) -> None:
        super().__init__(versioned_silver.folder.spark, versioned_silver.current_path())
        self._versions = versioned_silver

    def overwrite(self, df: DataFrame) -> None:
        with self._versions.next_version() as new_version:
            new_version.overwrite(df)
        self.folder = new_version.folder

    def append(self, df: DataFrame) -> None:
        self.overwrite(self.read().unionByName(df, allowMissingColumns=True))

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Partition]
    ) -> None:
        to_replace = {*partitions, *self.partitions_of(df)}
        retained_df = self.read_partitions(
            set(self.partitions_of(self.read())) - to_replace
        )
        self.overwrite(retained_df.unionByName(df, allowMissingColumns=True))


def open_silver(spark: SparkSession, path: str) -> SilverTable:
    """Open the Silver table at ``path``, using the latest published version if there is one."""
    versioned_silver = VersionedSilver(spark, path)
    return (
        versioned_silver.current()
        if versioned_silver.exists()
        else SilverTable(spark, path)
    )


def cluster_by_pickup(trips_df: DataFrame) -> DataFrame:
    """Cluster trips so they are written to few files, each with whole days sorted by pickup time.

    Adaptive query execution splits skewed days across tasks and coalesces small ones.
    """
    return (
        trips_df.withColumn("_pickup_date", utc.date(PICKUP))
        .hint("rebalance", "_pickup_date")
        .drop("_pickup_date")
        .sortWithinPartitions(*PERIOD_COLUMNS, PICKUP)
    )


def _build_pickup_range_predicate(days: Collection[dt.date]) -> str:
    """Build a SQL predicate covering the days in a few pickup ranges, split at the widest gaps."""
    one_day = dt.timedelta(days=1)
    sorted_days = sorted(days)
    gaps = [
        (end, start) for end, start in pairwise(sorted_days) if start - end > one_day
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : _MAX_PUSHDOWN_RANGES - 1
    ]
    range_starts = sorted([sorted_days[0], *(start for _, start in widest_gaps)])
    range_ends = sorted([sorted_days[-1], *(end for end, _ in widest_gaps)])
    return " OR ".join(
        f"{PICKUP} >= TIMESTAMP '{start} 00:00:00Z'"
        f" AND {PICKUP} <= TIMESTAMP '{end} 23:59:59.999999Z'"
        for start, end in zip(range_starts, range_ends)
    )

"""Apply redelivered files to Silver incrementally, without a full rebuild.

Silver does not record a trip's source, and a trip may appear in many files, so a narrow lineage
table maps file paths to trips. A trip stays in Silver as long as at least one file contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from farelake.functions import utc
from farelake.operators import cleaning
from farelake.operators.enrichment import enrich
from farelake.operators.keyed import broadcast_if_small
from farelake.schema import (
    CAST_TYPES,
    DOUBLE,
    PERIOD_COLUMNS,
    PICKUP,
    TIMESTAMP,
    TRIP_COLUMNS,
)
from farelake.sources import bronze
from farelake.sources.parquet import ParquetTable
from farelake.sources.scratch import Materialized, materialize, short_lived_tables
from farelake.sources.silver import SilverTable, cluster_by_pickup

_TRIP_LINEAGE_COLUMNS = ("trip_key", "file_path", "day", *PERIOD_COLUMNS)


class RedeliverySync:
    """Keeps Silver equal to a full build from the current files, storing state in ``state_path``.

    Trips that no longer appear in any file are archived in ``withdrawn`` until redelivered.
    """

    def __init__(self, bronze_path: str, silver: SilverTable, state_path: str) -> None:
        self.bronze_path = bronze_path
        self.silver = silver
        self.withdrawn = SilverTable(silver.spark, f"{state_path}/withdrawn")
        self._holdings = ParquetTable(
            silver.spark, f"{state_path}/holdings", PERIOD_COLUMNS
        )

    def run(self, files: DataFrame, number: int) -> None:
        """Write each ``file_text`` to its ``file_path`` in Bronze and update Silver.

        Only these files are cleaned, and only months with inserts or deletes are written. The
        lineage table is updated last, so a run interrupted at any point can be retried.
        """
        for table in (self.silver, self.withdrawn, self._holdings):
            table.recover()
        bronze.land_files(files, self.bronze_path)
        with short_lived_tables():
            paths = materialize(files.select("file_path"), "paths")
            incoming = self._trips_in(paths.frame)
            incoming_lineage = incoming.select(
                *_TRIP_LINEAGE_COLUMNS, lit(number).alias("since_run")
            )
            if not self._holdings.exists():
                for table in (self.silver, self.withdrawn):
                    table.append(incoming.drop("trip_key", "file_path", "day").limit(0))
                self._holdings.append(incoming_lineage.limit(0))

            replaced_paths = broadcast_if_small(paths.frame, paths.rows)
            stale_lineage = self._holdings.read().join(
                replaced_paths, "file_path", "left_semi"
            )
            days = (
                stale_lineage.unionByName(incoming_lineage)
                .agg(collect_set("day"))
                .first()[0]
            )
            months = {(day.year, day.month) for day in days}
            old_lineage = self._holdings.read_partitions(months)
            first_runs = (
                old_lineage.unionByName(incoming_lineage)
                .groupBy("trip_key")
                .min("since_run")
            )
            lineage_updates = incoming_lineage.drop("since_run").join(
                first_runs.toDF("trip_key", "since_run"), "trip_key"
            )
            new_lineage = old_lineage.join(
                replaced_paths, "file_path", "left_anti"
            ).unionByName(lineage_updates)
            new_lineage = materialize(
                new_lineage.hint("rebalance", *PERIOD_COLUMNS), "holdings"
            ).frame

            existing = _with_trip_key(self.silver.read_days(days))
            deletes = existing.join(
                new_lineage.select("trip_key").distinct(), "trip_key", "left_anti"
            )
            trips = incoming.drop("file_path", "day").distinct()
            inserts = trips.join(existing, "trip_key", "left_anti")
            self._apply(
                _materialize_with_months(inserts), _materialize_with_months(deletes)
            )
            self._holdings.replace_partitions(new_lineage, months)

    def changes_since(self, run_number: int) -> DataFrame:
        """Return every stored trip with its ``change`` status and number of source ``files``.

        A trip is ``kept`` if it has been in Silver since the given run, and ``added`` otherwise.
        All archived trips are ``withdrawn``.
        """
        change = when(F.min("since_run") <= run_number, "kept").otherwise("added")
        trip_lineage = self._holdings.read().groupBy("trip_key")
        trip_lineage = trip_lineage.agg(
            change.alias("change"), count("*").alias("files")
        )
        current = (
            _with_trip_key(self.silver.read())
            .join(trip_lineage, "trip_key")
            .drop("trip_key")
        )
        withdrawn = self.withdrawn.read().withColumns(
            {"change": lit("withdrawn"), "files": lit(0)}
        )
        return current.unionByName(withdrawn)

    def _trips_in(self, paths: DataFrame) -> DataFrame:
        """Return the distinct Silver rows per ``file_path``, with ``trip_key`` and ``day``."""
        scan = bronze.scan_bronze(self.silver.spark, self.bronze_path, only=paths)
        trips = cleaning.dedup_rows(
            cleaning.drop_incomplete(cleaning.cast_columns(scan.rows))
        )
        enriched = _with_trip_key(enrich(trips)).withColumn("day", utc.date(PICKUP))
        return materialize(enriched, "arrived").frame

    def _apply(self, inserts: Materialized, deletes: Materialized) -> None:
        """Apply inserts and deletes, archiving deleted trips first so a failure loses no data."""
        delete_months, insert_months = (
            {*map(tuple, changes.measures["months"])} for changes in (deletes, inserts)
        )
        if delete_months or insert_months:
            changed_keys = deletes.frame.unionByName(inserts.frame).select("trip_key")
            withdrawn = _with_trip_key(
                self.withdrawn.read_partitions(delete_months | insert_months)
            )
            withdrawn = withdrawn.join(
                changed_keys, "trip_key", "left_anti"
            ).unionByName(deletes.frame)
            self.withdrawn.replace_partitions(
                _prepare_for_write(withdrawn), delete_months | insert_months
            )
        if delete_months:
            delete_keys = broadcast_if_small(
                deletes.frame.select("trip_key"), deletes.rows
            )
            retained = _with_trip_key(self.silver.read_partitions(delete_months))
            retained = retained.join(delete_keys, "trip_key", "left_anti")
            self.silver.replace_partitions(_prepare_for_write(retained), delete_months)
        if insert_months:
            self.silver.append(_prepare_for_write(inserts.frame))


def _with_trip_key(trips: DataFrame) -> DataFrame:
    """Add ``trip_key``, a hash that matches exactly when all typed trip columns match."""

    def canonicalize(name: str) -> Column:
        # Adding zero turns -0.0 into 0.0.
        normalizers = {TIMESTAMP: unix_micros, DOUBLE: lambda column: col(column) + 0.0}
        return normalizers.get(CAST_TYPES.get(name), col)(name).alias(name)

    record = to_json(struct(*map(canonicalize, TRIP_COLUMNS)))
    return trips.withColumn("trip_key", unhex(sha2(record, 256)))


def _materialize_with_months(trips: DataFrame) -> Materialized:
    return materialize(
        trips, "changed-trips", months=collect_set(struct(*PERIOD_COLUMNS))
    )


def _prepare_for_write(trips: DataFrame) -> DataFrame:
    return cluster_by_pickup(trips.drop("trip_key"))

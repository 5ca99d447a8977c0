"""Build Silver from Bronze rows: full rebuilds, monthly backfills and incremental loads."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import bool_or, col, collect_set, lit, trunc, when, xxhash64

from farelake.functions import utc
from farelake.functions.parsing import identifier, parse
from farelake.functions.trips import is_complete, is_valid
from farelake.operators import cleaning, keyed
from farelake.operators.enrichment import enrich, with_partition_keys
from farelake.schema import (
    CRITICAL_COLUMNS,
    CRITICAL_TYPES,
    PERIOD_COLUMNS,
    PICKUP,
    TIMESTAMP,
    stored_name,
)
from farelake.sources.bronze import BronzeScan
from farelake.sources.parquet import Partition
from farelake.sources.scratch import Materialized, materialize, short_lived_tables
from farelake.sources.silver import SilverTable, VersionedSilver, cluster_by_pickup

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Counts of the rows read, written and dropped by a Silver build."""

    rows_in: int
    rows_out: int
    rows_removed: int
    duplicates_removed: int
    incomplete_removed: int


@dataclass(frozen=True)
class AffectedDays:
    """The pickup dates of a load's trips (``any_trip``) and of its valid trips (``valid_trip``).

    Trips already in Silver are included, so a retried load reports the same dates.
    """

    any_trip: frozenset[dt.date]
    valid_trip: frozenset[dt.date]


class NoUsableFilesError(RuntimeError):
    """Raised when Bronze has no loadable files, for example after a feed changes its header."""


def check_no_empty_overwrite(silver: SilverTable, scan: BronzeScan) -> None:
    """Raise if the scan has no usable files and a build would erase existing Silver data."""
    if not scan.files_used and silver.exists() and not silver.read().isEmpty():
        raise NoUsableFilesError(
            f"none of the {scan.files_left_out} Bronze files is usable; {silver.path} is unchanged"
        )


def build_silver(
    raw: DataFrame, silver: SilverTable, *, strict: bool = False
) -> CleaningReport:
    """Overwrite all of Silver, including stale partitions, with the cleaned Bronze rows.

    Bronze is read once. Metrics are collected in the write stage, where Spark counts each
    task once even if it is retried.
    """
    deduplicated = cleaning.dedup_with_counts(
        cleaning.to_typed_records(raw, strict=strict)
    )
    audit = Observation()
    audited = _cluster_and_enrich(deduplicated).observe(
        audit, *cleaning.build_audit_metrics()
    )
    silver.overwrite(
        _restore_column_names(audited.filter(is_complete()).drop("copies"))
    )
    report = CleaningReport(**audit.get)
    log.info("built %s: %s", silver.path, report)
    return report


def rebuild_atomically(
    raw: DataFrame,
    versions: VersionedSilver,
    *,
    strict: bool = False,
    check: Callable[[SilverTable, CleaningReport], None] | None = None,
) -> CleaningReport:
    """Build a new version of Silver alongside the current one, then publish it atomically.

    ``check`` validates the written version before publication and can raise to abort the rebuild.
    """
    with versions.next_version() as silver:
        report = build_silver(raw, silver, strict=strict)
        if check:
            check(silver, report)
    return report


def backfill_month(raw: DataFrame, silver: SilverTable, year: int, month: int) -> None:
    """Rebuild one pickup month from Bronze, leaving all other partitions untouched."""
    pickup_month = trunc(utc.date(parse(PICKUP, TIMESTAMP)), "month")
    trips = cleaning.clean(raw.filter(pickup_month == dt.date(year, month, 1)))
    silver.replace_partitions(
        _restore_column_names(cluster_by_pickup(trips)), [(year, month)]
    )


@short_lived_tables()
def add_new_trips(
    raw: DataFrame, silver: SilverTable, load_number: int | None = None
) -> AffectedDays:
    """Clean a batch of Bronze rows and append the trips that are not already in Silver.

    Rows are deduplicated against Silver itself, so duplicates are dropped however late they arrive
    and an interrupted load can be retried. Duplicates share a pickup time, so only the affected
    days are read. Finding those days takes an extra pass over ``raw`` unless Silver is empty.
    New rows are tagged with ``load_number`` if provided.
    """
    silver.recover()
    incoming = cleaning.drop_incomplete(cleaning.to_typed_records(raw))
    affected_days = Observation()
    if existing_months := silver.months():
        fingerprints = _materialize_fingerprints(raw, existing_months, affected_days)
        names = [identifier(stored_name(name)) for name in incoming.columns]
        existing = (
            silver.read_days(affected_days.get["any_trip"])
            .selectExpr(*names)
            .toDF(*incoming.columns)
        )
        trips = _cluster_and_enrich(
            _distinct_except(
                incoming, _find_duplicate_candidates(existing, fingerprints)
            )
        )
    else:
        trips = _observe_affected_days(
            _cluster_and_enrich(cleaning.dedup_rows(incoming)), affected_days
        )

    if load_number is not None:
        trips = trips.withColumn("load_number", lit(load_number))
    silver.append(_restore_column_names(trips))
    return AffectedDays(
        **{name: frozenset(days) for name, days in affected_days.get.items()}
    )


def _cluster_and_enrich(trips: DataFrame) -> DataFrame:
    """Cluster typed trips for writing, deferring enrichment until after the shuffle and sort."""
    clustered = cluster_by_pickup(with_partition_keys(trips))
    # Reuse the sorted year and month columns; recomputing them would make the writer sort again.
    sorted_keys = {name: f"_sorted_{name}" for name in PERIOD_COLUMNS}
    return (
        enrich(clustered.withColumnsRenamed(sorted_keys))
        .withColumns({name: col(key) for name, key in sorted_keys.items()})
        .drop(*sorted_keys.values())
    )


def _restore_column_names(trips: DataFrame) -> DataFrame:
    return trips.toDF(*map(stored_name, trips.columns))


def _observe_affected_days(trips: DataFrame, affected_days: Observation) -> DataFrame:
    """Attach an observation that collects the :class:`AffectedDays` fields from complete trips."""
    day = utc.date(PICKUP)
    return trips.observe(
        affected_days,
        collect_set(day).alias("any_trip"),
        collect_set(when(is_valid(), day)).alias("valid_trip"),
    )


def _materialize_fingerprints(
    raw: DataFrame, months: Collection[Partition], affected_days: Observation
) -> Materialized:
    """Materialize the ``_fingerprint`` of each complete row that falls in the existing ``months``.

    ``affected_days`` collects the dates of all complete rows. Only the critical columns are parsed.
    """
    typed = cleaning.cast_columns(raw.select(*CRITICAL_COLUMNS), CRITICAL_TYPES)
    complete = _observe_affected_days(cleaning.drop_incomplete(typed), affected_days)
    year_month = utc.year(PICKUP) * 100 + utc.month(PICKUP)
    candidates = complete.filter(
        year_month.isin([year * 100 + month for year, month in months])
    )
    return materialize(
        candidates.select(_fingerprint().alias("_fingerprint")), "load-outline"
    )


def _find_duplicate_candidates(
    existing: DataFrame, fingerprints: Materialized
) -> DataFrame:
    """Prefilter existing rows by fingerprint so only possible duplicates need a full comparison."""
    fingerprinted = existing.withColumn("_fingerprint", _fingerprint())
    if fingerprints.rows > keyed.MAX_BROADCAST_ROWS:
        # A shuffle hash join keeps each task's distinct keys in memory instead of sorting wide rows.
        fingerprints = replace(
            fingerprints, frame=fingerprints.frame.hint("shuffle_hash")
        )
    return keyed.having_key_in(fingerprinted, fingerprints, "_fingerprint").drop(
        "_fingerprint"
    )


def _fingerprint() -> Column:
    return xxhash64(*CRITICAL_COLUMNS)


def _distinct_except(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct incoming rows not in ``existing``, in one shuffle with partial aggregation."""
    combined = incoming.withColumn("_stored", lit(False)).unionByName(
        existing.withColumn("_stored", lit(True))
    )
    deduplicated = combined.groupBy(*incoming.columns).agg(
        bool_or("_stored").alias("_stored")
    )
    return deduplicated.filter(~col("_stored")).drop("_stored")

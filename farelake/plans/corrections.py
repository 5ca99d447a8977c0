"""Jobs that merge corrections into trips partitioned by pickup month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelake.operators import corrections as rules
from farelake.operators.enrichment import enrich
from farelake.operators.keyed import broadcast_if_small
from farelake.sources.parquet import ParquetTable, Partition
from farelake.sources.scratch import Materialized, materialize
from farelake.sources.silver import SilverTable, cluster_by_pickup


def merge_corrections(
    corrections_df: DataFrame, silver: SilverTable, quarantine: ParquetTable
) -> list[Partition]:
    """Resolve and apply one correction per trip, and write invalid corrections to ``quarantine``.

    Returns the rewritten month partitions. The merge is idempotent.
    """
    quarantine.overwrite(rules.unusable_corrections(corrections_df))
    resolved = materialize(rules.deciding_corrections(corrections_df), "decisions")
    return apply_resolved_corrections(resolved, silver)


def apply_resolved_corrections(
    resolved: Materialized, silver: SilverTable
) -> list[Partition]:
    """Apply at most one correction per trip, and return the rewritten month partitions.

    A partition is rewritten if it holds the old or new version of a corrected trip. Only the
    ``trip_id`` column is read from the other partitions.
    """
    silver.recover()
    existing_df = silver.read()
    corrected_ids_df = broadcast_if_small(
        resolved.frame.select("trip_id"), resolved.rows
    )
    upserts_df = get_upserted_trips(resolved.frame).select(*existing_df.columns)
    superseded_df = existing_df.join(corrected_ids_df, "trip_id", "left_semi")

    affected_months = silver.partitions_of(superseded_df.unionByName(upserts_df))
    if affected_months:
        unchanged_df = silver.read_partitions(affected_months).join(
            corrected_ids_df, "trip_id", "left_anti"
        )
        merged_df = upserts_df.unionByName(unchanged_df)
        silver.replace_partitions(cluster_by_pickup(merged_df), affected_months)
    return affected_months


def get_upserted_trips(resolved_df: DataFrame) -> DataFrame:
    """Return the trips upserted by the resolved corrections, with their derived columns."""
    return enrich(
        resolved_df.filter(rules.is_upsert()).select(*rules.corrected_record())
    )

"""Merge-on-read tables where each micro-batch only appends, so write cost scales with batch size.

Each batch writes its rows, such as its counts or the files that it replaces, to its own partition.
Readers merge the partitions. Small partitions are periodically compacted, which keeps the partition
count logarithmic and rewrites each row only a few times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from farelake.operators import corrections as rules
from farelake.operators.keyed import broadcast_if_small
from farelake.plans.corrections import apply_resolved_corrections, get_upserted_trips
from farelake.sources.parquet import ParquetTable
from farelake.sources.scratch import materialize
from farelake.sources.silver import SilverTable

_PARTITIONS_PER_MERGE = 4
# Partitions of at least this size do not benefit from further compaction.
_COMPACTED_SIZE_BYTES = 1024**3
# Merge pending corrections into the trips once they exceed this fraction of the trip count.
_MERGE_THRESHOLD_RATIO = 0.25


class BatchTable(ParquetTable):
    """A table with one partition per ``batch``, or per range of compacted batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ["batch"], keeps_own_history=False)

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, overwriting the output of any earlier attempt."""
        self.replace_partitions(df.withColumn("batch", lit(batch_id)), [(batch_id,)])
        self._merge_small_partitions(before=batch_id)

    def current(self) -> DataFrame:
        """Return the merged result of all batches written so far."""
        return self.combine(self.read().drop("batch"))

    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce rows from consecutive batches to equivalent rows with the same columns."""
        return df

    def _merge_small_partitions(self, before: int) -> None:
        """Compact the newest partitions, back to the oldest no larger than all later ones combined.

        Only batches ``before`` the running one are eligible, since only they are never replayed.
        """
        batch_ids = sorted(
            int(name.removeprefix("batch=")) for name in self.folder.entries()
        )
        batch_ids = [batch_id for batch_id in batch_ids if batch_id < before]
        to_compact, newer_bytes = [], 0
        for index, batch_id in reversed(list(enumerate(batch_ids))):
            size_bytes = (self.folder / f"batch={batch_id}").size_bytes()
            if size_bytes >= _COMPACTED_SIZE_BYTES:
                break
            if size_bytes <= newer_bytes:
                to_compact = [(candidate_id,) for candidate_id in batch_ids[index:]]
            newer_bytes += size_bytes
        if len(to_compact) >= _PARTITIONS_PER_MERGE:
            df = self.combine(self.read_partitions(to_compact).drop("batch")).hint(
                "rebalance"
            )
            self.replace_partitions(
                df.withColumn("batch", lit(batch_ids[-1])), to_compact
            )


class DeliveredLines(BatchTable):
    """Lines of delivered files. An ``is_withdrawal`` row is a tombstone for its ``file_id``."""

    def current(self) -> DataFrame:
        return super().current().filter("NOT is_withdrawal").drop("is_withdrawal")

    def combine(self, df: DataFrame) -> DataFrame:
        """Drop withdrawn lines and their tombstones, keeping tombstones for other batches' lines."""
        tombstones = df.filter("is_withdrawal").select("file_id")
        file_ids = df.filter("NOT is_withdrawal").select("file_id").distinct()
        withdrawn_ids = broadcast_if_small(
            tombstones.join(file_ids, "file_id"), tombstones.count()
        )
        return df.join(withdrawn_ids, "file_id", "left_anti")


class WindowCounts(BatchTable):
    """``trips`` and ``passengers`` totals per pickup zone and window."""

    def combine(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("trips", "passengers")]
        return df.groupBy("pickup_zone_id", "window_start", "window_end").agg(*sums)


class CorrectedTrips:
    """A base table of trips plus the ``pending`` corrections not yet merged into it."""

    def __init__(self, trips: SilverTable, pending_path: str) -> None:
        self.trips = trips
        self.pending = BatchTable(trips.spark, pending_path)

    def put(self, corrections_df: DataFrame, batch_id: int) -> None:
        """Write a batch of corrections, which must supersede all earlier ones for their trips."""
        self.trips.recover()
        self.pending.put(corrections_df, batch_id)
        if (
            self.pending.read().count()
            > _MERGE_THRESHOLD_RATIO * self.trips.read().count()
        ):
            self.fold()

    def current(self) -> DataFrame:
        """Return the trips with all corrections applied."""
        base_df = self.trips.read()
        if not self.pending.exists():
            return base_df
        pending_df = self.pending.current()
        corrected_ids = broadcast_if_small(
            pending_df.select("trip_id"), pending_df.count()
        )
        upserts_df = get_upserted_trips(rules.deciding_corrections(pending_df)).select(
            *base_df.columns
        )
        return upserts_df.unionByName(
            base_df.join(corrected_ids, "trip_id", "left_anti")
        )

    def fold(self) -> None:
        """Merge pending corrections into the affected month partitions so all readers see them."""
        resolved = materialize(
            rules.deciding_corrections(self.pending.current()), "decisions"
        )
        apply_resolved_corrections(resolved, self.trips)
        self.pending.overwrite(self.pending.read().limit(0))

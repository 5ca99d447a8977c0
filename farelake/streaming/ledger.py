"""Per-key state that lets a stream apply out-of-order updates in version order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from farelake.operators.keyed import having_key_in, get_last_per_key
from farelake.sources.scratch import Materialized, materialize
from farelake.streaming.tables import BatchTable


class KeyVersionStore(BatchTable):
    """Tracks the latest version that a stream has accepted for each key.

    Versions are stored separately from the data because an update such as a delete may leave no
    rows, but must still take precedence over an older update that arrives late.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, version: Sequence[str]
    ) -> None:
        super().__init__(spark, path)
        self._key = key
        self._version = version

    def newest(self, updates_df: DataFrame, batch_id: int) -> Materialized:
        """Return the latest update per key, if newer than any version accepted by earlier batches.

        The ``previous`` column holds the version being replaced, or null for a new key.
        """
        self.recover()
        version = struct(*self._version)
        previous = col("previous")
        null_version = when(lit(False), version)
        latest = materialize(
            self.combine(updates_df).withColumn("previous", null_version), "updates"
        )
        if not self.exists():
            return latest
        history_df = having_key_in(
            self.read().filter(col("batch") < batch_id), latest, self._key
        )
        accepted_df = history_df.groupBy(self._key).agg(
            F.max(version).alias("previous")
        )
        joined_df = latest.frame.drop("previous").join(accepted_df, self._key, "left")
        return materialize(
            joined_df.filter(previous.isNull() | (version > previous)), "updates"
        )

    def accept(self, updates: Materialized, batch_id: int) -> None:
        """Record the versions returned by :meth:`newest`. Call after applying the updates."""
        self.put(updates.frame.select(self._key, *self._version), batch_id)

    def combine(self, df: DataFrame) -> DataFrame:
        return get_last_per_key(df, [self._key], self._version)

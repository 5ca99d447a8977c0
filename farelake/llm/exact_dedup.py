"""Incremental exact deduplication of a corpus.

Texts are duplicates if they are identical after removing ASCII whitespace. Each batch is written
as an immutable snapshot with three tables:

* ``texts``: the distinct normalized texts, clustered by hash bucket;
* ``filters``: one binary fuse filter per bucket, built from the digests of those texts;
* ``members``: the input rows, each with its duplicate class.

A new batch is first deduplicated internally by byte content. Its digests are then checked against
the filters of all previous snapshots, which are about a thousandth of the snapshots' size. Only
filter hits are joined to stored texts, reading just the matching buckets, and every match is
confirmed byte for byte.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    replace,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from farelake.llm.corpus import KEY_TYPE, WHITE_SPACE, document_id, select_keyed_texts
from farelake.llm.fuse_filter import FuseFilter
from farelake.operators.keyed import having_key_in, join_skewed_lookup
from farelake.sources.locations import Location, RecordLog
from farelake.sources.scratch import (
    materialize,
    new_scratch_path,
    short_lived_tables,
    materialize_to_path,
)

# Building or probing one bucket's filter takes about 100 bytes of memory per key.
KEYS_PER_BUCKET = 1_000_000

_SCHEMAS = {
    "texts": "bucket int, spread int, digest binary, body binary, copies long, text_id long",
    "filters": "bucket int, filter binary",
    "members": f"document {KEY_TYPE}, n_chars int, digest binary, row long, snapshot int, "
    "class struct<snapshot: int, text_id: long>",
}


@dataclass(frozen=True)
class _Snapshot:
    number: int
    folder: str
    buckets: int


class SnapshotIndex:
    """A deduplication index stored as a directory of snapshots. Supports one writer at a time.

    A snapshot is visible only once committed to the log, so a failed :meth:`add` is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys_per_bucket: int = KEYS_PER_BUCKET
    ) -> None:
        self.spark = spark
        self._folder = Location(spark, path)
        self._log = RecordLog(self._folder / "log")
        self._keys_per_bucket = keys_per_bucket

    def add(self, documents: DataFrame) -> None:
        """Write a batch as a new snapshot.

        On a SHA-256 collision within the batch, the job fails rather than merging two different
        texts.
        """
        previous = self._snapshots()
        normalized_df = _normalize_documents(documents)
        with short_lived_tables():
            batch = materialize(
                normalized_df.drop("body").withColumn(
                    "row", monotonically_increasing_id()
                ),
                "batch",
            )
            current = _Snapshot(
                len(previous), uuid.uuid4().hex, self._buckets_for(batch.rows)
            )
            texts = materialize_to_path(
                _distinct_texts(normalized_df, current.buckets),
                self._path(current, "texts"),
            )
            keys_df = texts.frame.select("bucket", xxhash64("digest").alias("key"))
            filters_df = keys_df.groupBy("bucket").applyInArrow(
                _build_filter, _SCHEMAS["filters"]
            )
            filters_df.write.parquet(self._path(current, "filters"))

            current_df = texts.frame.select(
                "digest", "text_id", "copies", _snapshot_class(current)
            )
            match_dfs = [
                self._matches(texts.frame, texts.rows, snapshot)
                for snapshot in previous
            ]
            classes_df = _earliest_classes(
                reduce(DataFrame.unionByName, match_dfs, current_df)
            )
            members_df = join_skewed_lookup(
                batch.frame, classes_df, "digest", salt="row", uses="copies"
            )
            members_df = members_df.drop("copies").withColumn(
                "snapshot", lit(current.number)
            )
            members_df.write.parquet(self._path(current, "members"))
        self._log.append([asdict(snapshot) for snapshot in (*previous, current)])

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for every row added to the index.

        Each duplicate class keeps the row with the most code points in its original text. Ties go
        to the lowest document rank, then to the first occurrence. Null, empty and blank texts are
        all duplicates of each other. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
        ``digest``, ``snapshot`` and ``document``.
        """
        members_df = self._read("members", *self._snapshots())
        sort_key = struct(
            (-col("n_chars")).alias("brevity"), "document", "snapshot", "row"
        )
        classes_df = members_df.groupBy("class").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("group_size")
        )
        return join_skewed_lookup(
            members_df, classes_df, "class", salt="row", uses="group_size"
        ).select(
            "document.doc_id",
            col("best.document.doc_id").alias("keep_id"),
            "group_size",
            (sort_key == col("best")).alias("kept"),
            "digest",
            "snapshot",
            "document",
        )

    def _matches(self, texts: DataFrame, count: int, snapshot: _Snapshot) -> DataFrame:
        """Return the texts that already exist in ``snapshot``, with their ``class`` in it.

        ``count`` is the row count of ``texts``.
        """
        hits = materialize(self._screen(texts, count, snapshot), "positives")
        hit_buckets = [
            row.bucket for row in hits.frame.select("bucket").distinct().collect()
        ]
        stored_df = self._read("texts", snapshot).filter(
            col("bucket").isin(hit_buckets)
        )
        existing_df = having_key_in(stored_df, hits, "digest").select(
            "digest", "body", _snapshot_class(snapshot)
        )
        incoming_df = having_key_in(texts, hits, "digest")
        return incoming_df.join(existing_df, ["digest", "body"]).select(
            "digest", "text_id", "copies", "class"
        )

    def _screen(self, texts: DataFrame, count: int, snapshot: _Snapshot) -> DataFrame:
        """Return the ``digest`` and ``bucket`` of the texts that pass a snapshot's filters.

        If the batch is much larger than the snapshot, probes are salted by ``lane`` and each filter
        is replicated per salt value to bound the group size.
        """
        num_salts = max(math.ceil(count / snapshot.buckets / self._keys_per_bucket), 1)
        probes_df = texts.select(
            pmod("spread", lit(snapshot.buckets)).alias("bucket"),
            pmod(F.hash("text_id"), lit(num_salts)).alias("lane"),
            xxhash64("digest").alias("key"),
            "digest",
        )
        filters_df = self._read("filters", snapshot).withColumn(
            "lane", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        cogrouped = probes_df.groupBy("bucket", "lane").cogroup(
            filters_df.groupBy("bucket", "lane")
        )
        return cogrouped.applyInArrow(_digest_probe_filter, "bucket int, digest binary")

    def _buckets_for(self, rows: int) -> int:
        """Return the bucket count for a batch of ``rows`` rows.

        It is a multiple of the shuffle partition count, so each bucket is written by a single task.
        """
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return num_partitions * max(
            math.ceil(rows / num_partitions / self._keys_per_bucket), 1
        )

    def _snapshots(self) -> list[_Snapshot]:
        return [_Snapshot(**entry) for entry in self._log.latest() or []]

    def _path(self, snapshot: _Snapshot, table: str) -> str:
        return (self._folder / snapshot.folder / table).path

    def _read(self, table: str, *snapshots: _Snapshot) -> DataFrame:
        paths = [self._path(snapshot, table) for snapshot in snapshots]
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*paths)


def find_exact_duplicates(documents: DataFrame, num_batches: int = 2) -> DataFrame:
    """Index a corpus in consecutive ID ranges and return :meth:`SnapshotIndex.decisions`.

    The result does not depend on ``num_batches``; more batches shuffle less data at a time.
    """
    spark = documents.sparkSession
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = documents.select(document_id()).approxQuantile(
        "doc_id", probabilities, 0.01
    )
    index = SnapshotIndex(spark, new_scratch_path(spark, "snapshots"))
    for boundary in sorted(
        {int(quantile) for quantile in quantiles if abs(quantile) < 2**63}
    ):
        index.add(documents.filter(col("doc_id") <= boundary))
        documents = documents.filter(
            (col("doc_id") > boundary) | col("doc_id").isNull()
        )
    index.add(documents)
    return index.decisions()


def _normalize_documents(documents: DataFrame) -> DataFrame:
    body = reduce(lambda text, char: replace(text, lit(char)), WHITE_SPACE, col("text"))
    normalized_df = select_keyed_texts(documents).select(
        "document", length("text").alias("n_chars"), body.cast("binary").alias("body")
    )
    return normalized_df.withColumn("digest", _digest(col("body")))


def _digest(body: Column) -> Column:
    return unhex(sha2(body, 256))


def _distinct_texts(normalized_df: DataFrame, buckets: int) -> DataFrame:
    """Deduplicate a batch by byte content. Partial aggregation merges copies before the shuffle."""
    return (
        normalized_df.groupBy("digest", "body")
        .agg(F.count("*").alias("copies"))
        # Same hash that Spark used to partition the groupBy above.
        .withColumn("spread", F.hash("digest", "body"))
        .withColumn("bucket", pmod("spread", lit(buckets)))
        .sortWithinPartitions("bucket")
        .withColumn("text_id", monotonically_increasing_id())
    )


def _snapshot_class(snapshot: _Snapshot) -> Column:
    return struct(lit(snapshot.number).alias("snapshot"), "text_id").alias("class")


def _earliest_classes(candidates_df: DataFrame) -> DataFrame:
    """Return each digest's ``copies`` and its ``class`` in the earliest snapshot containing it."""
    is_collision_free = F.min("text_id") == F.max("text_id")
    collision_error = raise_error(
        "two different texts of one batch have the same digest"
    )
    return candidates_df.groupBy("digest").agg(
        when(is_collision_free, F.min("class"))
        .otherwise(collision_error)
        .alias("class"),
        F.max("copies").alias("copies"),
    )


def _build_filter(bucket: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(bucket["key"].to_numpy().view(np.uint64))
    return pa.table(
        {"bucket": bucket["bucket"][:1], "filter": [fuse_filter.to_bytes()]}
    )


def _digest_probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    is_hit = np.zeros(len(probes), bool)
    for data in filters["filter"].to_pylist():
        is_hit |= FuseFilter.from_bytes(data).contains(
            probes["key"].to_numpy().view(np.uint64)
        )
    return probes.select(["bucket", "digest"]).filter(is_hit)

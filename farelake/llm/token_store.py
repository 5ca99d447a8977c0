"""Sharded storage for a corpus as a single stream of token ids, with random access to any token.

The directory contains ``shards`` (see :mod:`farelake.llm.addressable_codes`) and a Parquet
``manifest`` with each shard's offset in the stream. The manifest is written last and marks the
store as complete. Shard writes are atomic and idempotent: a retried task writes the same bytes to
the same paths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from farelake.llm.addressable_codes import (
    CHUNK_WIDTHS,
    Shard,
    validate_widths,
    write_shard,
)
from farelake.llm.arrays import binary_array
from farelake.llm.corpus import document_id, text_or_empty
from farelake.llm.tokens import BroadcastTokenizer
from farelake.operators.keyed import join_skewed_lookup
from farelake.operators.running import with_exclusive_prefix_sum
from farelake.sources.file_tree import FileTree
from farelake.sources.locations import Location
from farelake.sources.scratch import materialize, short_lived_tables

# Each task holds one shard in memory, at roughly 20 bytes per token.
TOKENS_PER_SHARD = 4_000_000

_SHARD_SCHEMA = "file_path string, n_documents long, n_tokens long"
_SHARDS_PER_TASK = 32
_POSITIONS_PER_PAGE = 2**20

EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


class TokenStore:
    """A write-once directory holding the token ids of a corpus."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Location(spark, path)
        self._manifest = self._folder / "manifest"

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        *,
        tokens_per_shard: int = TOKENS_PER_SHARD,
        chunk_widths: Sequence[int] = CHUNK_WIDTHS,
    ) -> None:
        """Write each row's token ids followed by ``end_id``, in ascending ``doc_id`` order.

        Null ids sort last, and ties are broken by text hash. An empty or null text is stored as
        just ``end_id``. Duplicate rows are preserved, and a document never spans two shards.
        """
        validate_widths(chunk_widths)
        if self._manifest.exists():
            raise FileExistsError(f"{self._folder.path} already holds tokens")
        tokenizer = BroadcastTokenizer(self.spark, tokenizer_path, end_id)
        tree = FileTree(self._folder)

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_index, shard_data in enumerate(
                _group_into_shards(tokenizer.encode(batches), tokens_per_shard)
            ):
                path = f"shards/{TaskContext.get().partitionId():08d}-{shard_index:08d}.dac"
                doc_ids, sizes, ids = shard_data
                with tree.create(path) as stream:
                    write_shard(stream, doc_ids, sizes, ids, chunk_widths)
                yield pa.record_batch(
                    {
                        "file_path": [path],
                        "n_documents": [len(sizes)],
                        "n_tokens": [len(ids)],
                    }
                )

        sort_keys = [asc_nulls_last("doc_id"), col("text_hash")]
        sorted_docs = (
            documents.select(document_id(), text_or_empty())
            .withColumn("text_hash", xxhash64("text"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        with short_lived_tables():
            shards = materialize(
                sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA), "shards"
            ).frame
            manifest = with_exclusive_prefix_sum(
                shards, ["file_path"], col("n_tokens"), "start"
            )
            manifest.write.parquet(self._manifest.path)

    def manifest(self) -> DataFrame:
        """Return each shard's ``file_path``, ``n_documents``, ``n_tokens`` and ``start`` offset."""
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
            self._manifest.path
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset and ``ids`` (see ``ID_TYPE``)."""
        tree = FileTree(self._folder)

        def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with tree.open(entry["file_path"]) as file:
                    shard = Shard(file)
                    doc_ids, offsets = shard.documents()
                    ids = binary_array(shard.all_ids(), offsets)
                starts = entry["start"] + offsets[:-1]
                yield pa.record_batch({"doc_id": doc_ids, "start": starts, "ids": ids})

        shards = self.manifest()
        n_partitions = max(
            shards.count() // _SHARDS_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        return shards.repartition(n_partitions).mapInArrow(
            read_shards, "doc_id long, start long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return each row's stream ``position`` and its ``token_id``, null if out of range.

        Only a few bytes are read per position, regardless of shard size.
        """
        tree = FileTree(self._folder)

        def fetch_tokens(group: pa.Table) -> pa.Table:
            offsets = group["position"].to_numpy() - group["start"].to_numpy()
            with tree.open(group["file_path"][0].as_py()) as file:
                ids = list(map(Shard(file).id_at, offsets.tolist()))
            return pa.table({"position": group["position"], "token_id": ids})

        last_position = "start + n_tokens - 1"
        pages = f"sequence(start DIV {_POSITIONS_PER_PAGE}, ({last_position}) DIV {_POSITIONS_PER_PAGE})"
        requested_positions = materialize(
            positions.select(
                col("position").cast("long"), monotonically_increasing_id().alias("row")
            ),
            "positions",
        ).frame
        token_lookup = (
            requested_positions.select(
                "position", expr(f"position DIV {_POSITIONS_PER_PAGE} AS page")
            )
            .distinct()
            .join(self.manifest().withColumn("page", explode(expr(pages))), "page")
            .filter(f"position BETWEEN start AND {last_position}")
            .groupBy("page", "file_path")
            .applyInArrow(fetch_tokens, "position long, token_id long")
        )
        return join_skewed_lookup(
            requested_positions, token_lookup, "position", salt="row"
        ).drop("row")


def _group_into_shards(
    encoded_batches: Iterable[EncodedBatch], tokens_per_shard: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, document sizes and token ids of each shard.

    A shard ends with the document that brings it to at least ``tokens_per_shard`` tokens.
    """
    doc_ids = pa.array([], pa.int64())
    sizes = np.empty(0, np.int64)
    ids = np.empty(0, np.uint32)
    for batch, batch_token_ids, offsets in encoded_batches:
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        sizes = np.append(sizes, np.diff(offsets))
        ids = np.append(ids, batch_token_ids)
        while len(ids) >= tokens_per_shard:
            n_documents = np.searchsorted(np.cumsum(sizes), tokens_per_shard) + 1
            n_tokens = sizes[:n_documents].sum()
            yield doc_ids[:n_documents], sizes[:n_documents], ids[:n_tokens]
            doc_ids = doc_ids[n_documents:]
            sizes = sizes[n_documents:]
            ids = ids[n_tokens:]
    if len(ids):
        yield doc_ids, sizes, ids

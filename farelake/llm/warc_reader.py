"""Splittable WARC reader that parallelises archives of any size by verifying record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Every
offset in a split that parses as a record is therefore only a *candidate*, with a pointer to its
end offset. The real records are those reachable through these pointers from the start of the file.

Reachability is resolved by two levels of pointer jumping. Each task first jumps within its split,
until every candidate points to where its chain exits the split. Spark then jumps across splits,
doubling the jump distance on each iteration. The result is one verified start offset per split,
from which a task reads the split's records.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    sequence,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, MapType, StructType

from farelake.llm import warc_format
from farelake.llm.warc_format import InvalidRecordError, Record
from farelake.schema import BIGINT, TEXT, schema_of
from farelake.sources.file_tree import FileTree
from farelake.sources.locations import Location
from farelake.sources.raw_files import list_files
from farelake.sources.scratch import materialize

SPLIT_BYTES = 8 * 1024 * 1024

_SPLITS_PER_TASK = 16
_BUFFER_BYTES = 256 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_ROW_BYTES = 1_024
_LOCATION_COLUMNS = ["file_path", "offset"]

_CANDIDATE_SCHEMA = schema_of({"file_path": TEXT, "offset": BIGINT, "jump": BIGINT})
_RECORD_SCHEMA = schema_of(
    {
        "file_path": TEXT,
        "offset": BIGINT,
        "fields": MapType(TEXT, TEXT),
        "payload": BinaryType(),
        "digest": TEXT,
    }
)

Row = dict[str, Any]


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per record.

    Returns ``file_path``, ``offset``, ``record_type``, ``url``, ``payload``, ``payload_bytes``,
    ``payload_digest``, ``page_id``, ``refers_to``, and all header ``fields`` keyed by lower-case
    name. Revisit records have no payload, so their size and digest come from the header; for other
    records they are computed. Empty files are skipped. A corrupt record fails the job.
    """
    folder = Location(spark, path)
    splits_per_file = expr(f"(size_bytes + {split_bytes - 1}) DIV {split_bytes}")
    files = materialize(
        list_files(folder).where(
            col("file_path").rlike(r"\.warc(\.gz)?\z") & (col("size_bytes") > 0)
        ),
        "archives",
        splits=zeroifnull(F.sum(splits_per_file)),
        longest_chain=zeroifnull(F.max(splits_per_file - 1)),
    )
    num_tasks = max(
        files.measures["splits"] // _SPLITS_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    tree = FileTree(folder)

    split_starts = sequence(lit(0), col("size_bytes") - 1, lit(split_bytes))
    splits = files.frame.withColumn("offset", explode(split_starts)).repartition(
        num_tasks
    )
    candidates = _flat_map_splits(
        splits, tree, split_bytes, _scan_candidates, _CANDIDATE_SCHEMA
    )
    offsets = _resolve_split_offsets(
        files.frame,
        materialize(candidates, "boundaries").frame,
        files.measures["longest_chain"],
    )
    records = _flat_map_splits(
        offsets.repartition(num_tasks),
        tree,
        split_bytes,
        _read_record_rows,
        _RECORD_SCHEMA,
    )
    return _select_result_columns(records)


def _resolve_split_offsets(
    files: DataFrame, candidates: DataFrame, max_hops: int
) -> DataFrame:
    """Return the first offset in each split that is reachable from the start of its file."""
    file_starts = files.select("file_path", lit(0).alias("offset"))
    nodes = (
        file_starts.union(candidates.select("file_path", "jump"))
        .distinct()
        .join(files, "file_path")
        .where(col("offset") < col("size_bytes"))
        .join(candidates, _LOCATION_COLUMNS, "left")
        .withColumn("reached", col("offset") == 0)
    )
    for _ in range(max_hops.bit_length()):
        nodes = materialize(nodes, "chains").frame
        targets = nodes.where("reached").selectExpr(
            "file_path", "jump AS offset", "true AS hit"
        )
        next_hops = nodes.selectExpr("file_path", "offset AS jump", "jump AS further")
        nodes = (
            nodes.join(targets.dropna(), _LOCATION_COLUMNS, "left")
            .join(next_hops, ["file_path", "jump"], "left")
            .selectExpr(
                *_LOCATION_COLUMNS,
                "size_bytes",
                "further AS jump",
                "reached OR hit IS TRUE AS reached",
            )
        )
    return nodes.where("reached").select(*_LOCATION_COLUMNS, "size_bytes")


def _scan_candidates(stream: BinaryIO, end: int, compressed: bool) -> Iterator[Row]:
    """Yield each candidate before ``end``, with the first non-candidate offset in its chain."""
    start = stream.tell()
    magic = warc_format.GZIP_MAGIC if compressed else warc_format.PLAIN_MAGIC
    pointers = {}
    for match in re.finditer(
        re.escape(magic), stream.read(end - start + len(magic) - 1)
    ):
        offset = stream.seek(start + match.start())
        with suppress(InvalidRecordError):
            warc_format.skip_record(stream, compressed)
            pointers[offset] = stream.tell()

    offsets, successors = np.array([list(pointers), list(pointers.values())], np.int64)
    has_next = np.isin(successors, offsets)
    tail_indices = np.where(
        has_next, np.searchsorted(offsets, successors), np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        tail_indices = tail_indices[tail_indices]
    for offset, jump in zip(pointers, successors[tail_indices].tolist()):
        yield {"offset": offset, "jump": jump}


def _read_record_rows(stream: BinaryIO, end: int, compressed: bool) -> Iterator[Row]:
    for offset, record in warc_format.read_records(stream, end, compressed):
        yield {"offset": offset, **_record_to_row(record)}


def _record_to_row(record: Record) -> Row:
    fields, _ = record
    if fields.get("warc-type") == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        return {"fields": fields, "digest": digest or None}
    payload = warc_format.extract_payload(record)
    return {
        "fields": fields,
        "payload": payload,
        "digest": warc_format.sha1_base32(payload),
    }


def _flat_map_splits(
    splits: DataFrame,
    tree: FileTree,
    split_bytes: int,
    read_fn: Callable[[BinaryIO, int, bool], Iterable[Row]],
    schema: StructType,
) -> DataFrame:
    """Apply ``read_fn`` from each ``offset`` to the end of its split and return the rows."""
    arrow_schema = to_arrow_schema(schema)

    def read_split(file_path: str, offset: int, size_bytes: int) -> Iterator[Row]:
        end = min(offset - offset % split_bytes + split_bytes, size_bytes)
        with io.BufferedReader(tree.open(file_path), _BUFFER_BYTES) as stream:
            stream.seek(offset)
            try:
                for row in read_fn(stream, end, file_path.endswith(".gz")):
                    yield {"file_path": file_path, **row}
            except InvalidRecordError as error:
                raise ValueError(
                    f"{file_path} is damaged before byte {stream.tell()}"
                ) from error

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in read_split(**split):
                buffered_rows.append(row)
                buffered_bytes += _ROW_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                    buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return splits.mapInArrow(read_partition, schema)


def _select_result_columns(records: DataFrame) -> DataFrame:
    fields = col("fields")
    declared_bytes = fields["payload-length"].try_cast("long")
    return records.select(
        *_LOCATION_COLUMNS,
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        "payload",
        coalesce(length("payload"), declared_bytes).alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        fields["page-id"].try_cast("long").alias("page_id"),
        fields["refers-to-page-id"].try_cast("long").alias("refers_to"),
        fields,
    )

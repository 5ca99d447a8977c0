"""Distributed listing, writing and inspection of raw files with caller-specified names.

Spark's file sinks generate their own file names, and its sources skip empty files and names that
start with ``_`` or ``.``. These tasks therefore access storage through a :class:`FileTree`. Paths
in the DataFrames are relative to the accompanying directory argument.
"""

from __future__ import annotations

import hashlib
import io
import math
import shutil
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

from farelake.schema import BIGINT, TEXT, schema_of
from farelake.sources.file_tree import FileTree
from farelake.sources.locations import Location

_CHUNK_BYTES = 8 * 1024 * 1024
_ROWS_PER_BATCH = 1_000
_BLANK_CHARACTERS = "".join(map(chr, range(ord(" ") + 1)))

_LISTING_SCHEMA = schema_of({"file_path": TEXT, "size_bytes": BIGINT})
_DIGEST_SCHEMA = schema_of({"file_path": TEXT, "size_bytes": BIGINT, "sha256": TEXT})
_LINE_SCHEMA = schema_of({"file_path": TEXT, "line": TEXT})
_FIRST_LINE_SCHEMA = schema_of(
    {"file_path": TEXT, "line": TEXT, "has_more": BooleanType()}
)

Record = tuple[Any, ...]


def list_files(folder: Location) -> DataFrame:
    """Recursively list the ``file_path`` and ``size_bytes`` of every file in parallel.

    Entries are repartitioned after each of the first two levels to distribute the traversal.
    """

    def walk(
        tree: FileTree, path: str, size: int | None, depth: float
    ) -> Iterator[Record]:
        if size is not None or depth == 0:
            yield path, size
            return
        for child in tree.children(path):
            yield from walk(tree, *child, depth - 1)

    entries = folder.spark.range(1, numPartitions=1).selectExpr("''", "bigint(NULL)")
    for depth in (1, 1, math.inf):
        entries = _repartition_by_path(
            _flat_map_rows(
                entries.select("*", lit(depth)), folder, _LISTING_SCHEMA, walk
            )
        )
    return entries


def write_files(files: DataFrame, folder: Location) -> tuple[int, int]:
    """Write each ``content`` to its ``file_path`` and return the file count and total bytes."""

    def write_file(tree: FileTree, path: str, content: bytes) -> Iterator[Record]:
        with tree.create(path) as stream:
            stream.write(content)
        yield path, len(content)

    return _store_files(files.select("file_path", "content"), folder, write_file)


def copy_files(source: Location, target: Location) -> tuple[int, int]:
    """Recursively copy files of any size and return the file count and total bytes."""
    source_tree = FileTree(source)

    def copy_file(target_tree: FileTree, path: str, size: int) -> Iterator[Record]:
        with source_tree.open(path) as input_stream, target_tree.create(
            path
        ) as output_stream:
            shutil.copyfileobj(input_stream, output_stream, _CHUNK_BYTES)
        yield path, size

    return _store_files(list_files(source), target, copy_file)


def compute_file_digests(folder: Location) -> DataFrame:
    """Return ``file_path``, ``size_bytes`` and ``sha256`` for every file under ``folder``."""

    def hash_file(tree: FileTree, path: str, size: int) -> Iterator[Record]:
        sha256 = hashlib.sha256()
        with tree.open(path) as stream:
            while chunk := stream.read(min(size + 1, _CHUNK_BYTES)):
                sha256.update(chunk)
        yield path, size, sha256.hexdigest()

    return _flat_map_rows(list_files(folder), folder, _DIGEST_SCHEMA, hash_file)


def read_first_lines(files: DataFrame, folder: Location, max_length: int) -> DataFrame:
    """Return each ``file_path`` with its first non-blank ``line`` and a ``has_more`` flag.

    Only files flagged ``wanted`` are read. A line of ``max_length`` characters or more is returned
    as an empty string, so a large file without line breaks is never loaded into memory.
    """

    def read_first_line(
        tree: FileTree, path: str, should_read: bool
    ) -> Iterator[Record]:
        lines = _iter_lines(tree, path, max_length + 1) if should_read else iter(())
        line = next(lines, None)
        yield path, "" if line and len(line) >= max_length else line, any(
            islice(lines, 1)
        )

    return _flat_map_rows(
        files.select("file_path", "wanted"), folder, _FIRST_LINE_SCHEMA, read_first_line
    )


def read_remaining_lines(files: DataFrame, folder: Location) -> DataFrame:
    """Return ``file_path`` and ``line`` for every non-blank line after the first in each file."""

    def read_data_lines(tree: FileTree, path: str) -> Iterator[Record]:
        return ((path, line) for line in islice(_iter_lines(tree, path), 1, None))

    return _flat_map_rows(
        _repartition_by_path(files.select("file_path")),
        folder,
        _LINE_SCHEMA,
        read_data_lines,
    )


def _iter_lines(tree: FileTree, path: str, max_length: int = -1) -> Iterator[str]:
    """Yield the non-blank lines of a UTF-8 file, stripping the trailing LF or CRLF."""
    with io.TextIOWrapper(
        tree.open(path), "utf-8-sig", "replace", newline="\n"
    ) as reader:
        while line := reader.readline(max_length):
            if line.strip(_BLANK_CHARACTERS):
                yield line.removesuffix("\n").removesuffix("\r")


def _repartition_by_path(files: DataFrame) -> DataFrame:
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


def _store_files(
    files: DataFrame, folder: Location, write_func: Callable[..., Iterable[Record]]
) -> tuple[int, int]:
    folder.make_folder()
    written_files = _flat_map_rows(files, folder, _LISTING_SCHEMA, write_func)
    file_count, total_bytes = written_files.agg(count("*"), F.sum("size_bytes")).first()
    return file_count, total_bytes or 0


def _flat_map_rows(
    df: DataFrame,
    folder: Location,
    schema: StructType,
    func: Callable[..., Iterable[Record]],
) -> DataFrame:
    """Apply ``func(tree, *row)`` to each row and flatten the results into a DataFrame."""
    tree = FileTree(folder)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for row in zip(*batch.to_pydict().values())
            for record in func(tree, *row)
        )
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema)

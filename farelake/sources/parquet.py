"""Parquet tables with incremental writes and crash recovery.

Tables use standard Hive partitioning, so any Parquet reader can read them. A commit first writes
its data to ``_staged``, then records the required renames in ``_pending.json`` and applies them.
After a crash, :meth:`ParquetTable.recover` completes the remaining renames. Replaced data is
retained under ``_replaced`` for rollback. This requires a file system with atomic renames and a
single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string, regexp_extract
from pyspark.sql.types import StructType

from farelake.session import temporary_setting
from farelake.sources.locations import Location

Partition = tuple[int, ...]

_SCHEMA_FILE = "_schema.json"
_PENDING_FILE = "_pending.json"
_TIMESTAMP_FORMAT_SETTING = "spark.sql.parquet.outputTimestampType"


class IncompleteCommitError(RuntimeError):
    """Raised when the table has a pending commit, so a read could miss rows."""


class ParquetTable:
    """A Parquet table, optionally partitioned by integer columns.

    Incremental writes may add or omit columns, but never drop one from the table schema.
    If ``keeps_own_history`` is False, data both written and replaced by this instance is not
    retained for rollback.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        keeps_own_history: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self.partition_by = tuple(partition_by)
        self._keeps_own_history = keeps_own_history
        self._written: set[str] = set()

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self.folder.path

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return (self.folder / _SCHEMA_FILE).exists() or bool(self.folder.entries())

    def read(self) -> DataFrame:
        """Read the full table. The stored schema keeps an empty table readable."""
        if (self.folder / _PENDING_FILE).exists():
            raise IncompleteCommitError(
                f"{self.path} has an unfinished change; recover it first"
            )
        schema = self._recorded_schema()
        if schema is None:
            return self.spark.read.parquet(self.path)
        return self.spark.read.schema(schema).parquet(self.path).to(schema)

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions, using partition pruning to skip all other files."""
        partition_paths = [
            self._partition_folder(partition) for partition in partitions
        ]
        return self.read().filter(self._partition_folder_column().isin(partition_paths))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def file_statistics(self) -> DataFrame:
        """Return ``files`` and ``size_bytes`` per partition, using only the file listing."""
        listing = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        partition_columns = [
            regexp_extract("path", rf".*/{name}=([^/]*)/", 1).cast("int").alias(name)
            for name in self.partition_by
        ]
        return listing.groupBy(*partition_columns).agg(
            count("*").alias("files"), F.sum("length").alias("size_bytes")
        )

    def overwrite(self, df: DataFrame) -> None:
        """Create or fully overwrite the table. ``df`` may be derived from the table itself."""
        if self.folder.exists():
            self.recover()
            self._refuse_foreign_content()
            self._change(df, self._parts, self._parts(self.folder), is_whole=True)
        else:
            self._write(df, self.folder)
            (self.folder / _SCHEMA_FILE).create_json(df.schema.toNullable().jsonValue())

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing data files."""
        self._change(df, self._additions, outgoing=[])

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Partition]
    ) -> None:
        """Overwrite the listed partitions and any present in ``df``, leaving the rest untouched.

        A listed partition with no rows in ``df`` is dropped. ``df`` may be derived from the table.
        """
        outgoing = [self._partition_folder(partition) for partition in partitions]
        self._change(df, self._parts, outgoing)

    def recover(self) -> None:
        """Complete any pending commit. Writers call this before reading the table."""
        pending_file = self.folder / _PENDING_FILE
        if not pending_file.exists():
            return
        commit = pending_file.read_json()
        for source, target in commit["moves"]:
            if not (self.folder / target).exists():
                (self.folder / source).move_to(self.folder / target)
        pending_file.move_to(self.folder / f"_replaced/{commit['id']}/_moves.json")

    def _change(
        self,
        df: DataFrame,
        select_paths: Callable[[Location], list[str]],
        outgoing: Sequence[str],
        is_whole: bool = False,
    ) -> None:
        """Stage ``df``, then commit the paths from ``select_paths`` in place of ``outgoing``.

        Paths are swapped one at a time, so even an external Parquet reader sees at most one missing.
        """
        self.recover()
        stored_schema = self._recorded_schema()
        schema = df.schema.toNullable()
        if not is_whole and self.exists():
            schema = _merge_schemas(stored_schema or self.read().schema, schema)
        commit_id = uuid.uuid4().hex
        staging_dir = self.folder / f"_staged/{commit_id}"
        self._write(df, staging_dir)
        incoming = select_paths(staging_dir)
        if schema != stored_schema:
            (staging_dir / _SCHEMA_FILE).create_json(schema.jsonValue())
            incoming.append(_SCHEMA_FILE)

        replaced = {
            name for name in {*outgoing, *incoming} if (self.folder / name).exists()
        }
        backup_moves = {
            name: (name, f"_replaced/{commit_id}/{name}") for name in sorted(replaced)
        }
        moves = []
        for name in incoming:
            moves += [backup_moves.pop(name)] if name in backup_moves else []
            moves.append((f"_staged/{commit_id}/{name}", name))
        moves += backup_moves.values()
        (self.folder / _PENDING_FILE).create_json({"id": commit_id, "moves": moves})
        self.recover()
        staging_dir.file_system.delete(staging_dir.hadoop_path, True)

        if not self._keeps_own_history and replaced <= self._written:
            backup_dir = self.folder / f"_replaced/{commit_id}"
            backup_dir.file_system.delete(backup_dir.hadoop_path, True)
        self._written = self._written - replaced | set(incoming)

    def _parts(self, folder: Location) -> list[str]:
        """List the partition directories, or the data files of an unpartitioned table."""
        return folder.entries(max(len(self.partition_by), 1))

    def _additions(self, staging_dir: Location) -> list[str]:
        """List paths to append: whole new partitions (one rename each) and files for existing ones."""
        paths = []
        for part in self._parts(staging_dir):
            if (self.folder / part).exists():
                paths += [f"{part}/{name}" for name in (staging_dir / part).entries()]
            else:
                paths.append(part)
        return paths

    def _refuse_foreign_content(self) -> None:
        """Raise on unrelated files so a mistyped path, such as the lake root, is not overwritten."""
        expected_prefix = f"{self.partition_by[0]}=" if self.partition_by else "part-"
        for name in self.folder.entries():
            if not name.startswith(expected_prefix):
                raise FileExistsError(
                    f"{self.path} holds {name}, which is no part of this table"
                )

    def _write(self, df: DataFrame, output_dir: Location) -> None:
        # Spark's default timestamp type, INT96, does not support predicate pushdown to row groups.
        with temporary_setting(
            df.sparkSession, _TIMESTAMP_FORMAT_SETTING, "TIMESTAMP_MICROS"
        ):
            df.write.parquet(output_dir.path, partitionBy=list(self.partition_by))

    def _recorded_schema(self) -> StructType | None:
        schema_file = self.folder / _SCHEMA_FILE
        return (
            StructType.fromJson(schema_file.read_json())
            if schema_file.exists()
            else None
        )

    def _partition_folder(self, partition: Partition) -> str:
        pairs = zip(self.partition_by, partition, strict=True)
        return "/".join(f"{name}={value}" for name, value in pairs)

    def _partition_folder_column(self) -> Column:
        template = "/".join(f"{name}=%s" for name in self.partition_by)
        return format_string(template, *self.partition_by)


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema, raising ValueError if a column changes type."""
    types = {field.name.lower(): field.dataType for field in stored}
    for field in incoming:
        if (
            stored_type := types.get(field.name.lower(), field.dataType)
        ) != field.dataType:
            raise ValueError(f"{field.name} is stored as {stored_type.simpleString()}")
    return StructType(
        [*stored, *(field for field in incoming if field.name.lower() not in types)]
    )

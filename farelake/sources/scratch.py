"""Scratch directories and intermediate tables under the shared ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.session import temporary_setting
from farelake.sources.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this, a finished job's shuffle files remain until the JVM garbage-collects its plan.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Directories created by ``materialize`` within the innermost ``short_lived_tables`` block.
_temp_locations: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


@dataclass(frozen=True)
class Materialized:
    """An intermediate table on shared storage, with the metrics observed during the write."""

    path: str
    frame: DataFrame
    rows: int
    measures: Mapping[str, Any]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/farelake-{label}-{uuid.uuid4().hex}"
    )


def materialize(
    frame: DataFrame, label: str, *, rows_per_file: int = 0, **measures: Column
) -> Materialized:
    """Checkpoint a DataFrame to Parquet, truncating its lineage. The result survives executor loss.

    ``measures`` are global aggregates computed in the same pass. Spark knows the stored size of
    the result, so joins broadcast it only if it is small. A positive ``rows_per_file`` caps the
    number of rows in each file.
    """
    path = new_scratch_path(frame.sparkSession, label)
    materialized = materialize_to_path(
        frame, path, rows_per_file=rows_per_file, **measures
    )
    if (temp_dirs := _temp_locations.get()) is not None:
        temp_dirs.append(Location(frame.sparkSession, path))
    return materialized


def materialize_to_path(
    frame: DataFrame, path: str, *, rows_per_file: int = 0, **measures: Column
) -> Materialized:
    """Like :func:`materialize`, but write to a new directory at ``path`` that is not cleaned up."""
    observation = Observation()
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    observed_df = frame.observe(observation, count("*").alias("rows"), *aggregates)
    with temporary_setting(frame.sparkSession, _SHUFFLE_CLEANUP_SETTING, True):
        observed_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    metrics = dict(observation.get)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return Materialized(path, materialized_df, metrics.pop("rows"), metrics)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Track the tables created by :func:`materialize` in this block and delete them on exit."""
    temp_dirs: list[Location] = []
    token = _temp_locations.set(temp_dirs)
    try:
        yield
    finally:
        _temp_locations.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.file_system.delete(temp_dir.hadoop_path, True)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it needs no Python worker and has size statistics."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="farelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()

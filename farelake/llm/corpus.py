"""Input contract and shared helpers for all operators on a table of documents.

* A null ``text`` is treated as an empty string.
* A document is keyed by both its ``doc_id`` and its text, so ids may be null or non-unique.
  Documents are ordered by id, nulls last, and then by a hash of the text.
* Rows with the same id and text are *duplicate rows*. Each gets its own row in a result.
* Other columns are never read, whatever their names, and filters pass them through unchanged.
* An empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    xxhash64,
)

from farelake.operators.keyed import broadcast_if_small
from farelake.session import temporary_setting
from farelake.sources.scratch import materialize

# The data type of :func:`document_key`.
KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"
# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

_RANKS = 2**53
_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return ``document``, a non-null composite key that identifies and orders documents."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        document_id(),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("document")


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select each row's ``document`` key and ``text``."""
    return documents_df.select(document_key(), text_or_empty())


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily shrink Arrow batches sent to Python, as each has several off-heap copies."""
    return temporary_setting(spark, *_ARROW_BATCH_CONF)


def set_small_arrow_batches(spark: SparkSession) -> None:
    """Apply :func:`small_arrow_batches` session-wide, for lazily evaluated results."""
    spark.conf.set(*_ARROW_BATCH_CONF)


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def filter_kept_documents(
    documents_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Return the rows whose ``document`` is marked ``kept`` in ``decisions_df``, deduplicated."""
    per_document_df = decisions_df.groupBy("document").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    affected = materialize(
        per_document_df.filter(~col("kept") | (col("copies") > 1)),
        "dropped-documents",
        repeated=count_if("kept"),
    )
    key = temp_column_name()
    dropped_keys_df = affected.frame.filter(~col("kept")).select(
        col("document").alias(key)
    )
    dropped_keys_df = broadcast_if_small(dropped_keys_df, affected.rows)
    filtered_df = documents_df.join(
        dropped_keys_df, document_key() == col(key), "left_anti"
    )
    if affected.measures["repeated"]:
        filtered_df = (
            filtered_df.withColumn(key, document_key()).dropDuplicates([key]).drop(key)
        )
    return filtered_df


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in ``[0, 1)``."""
    return pmod(xxhash64(*cols), lit(_RANKS)) / _RANKS


def bounded_sample(
    df: DataFrame, sample_key: Column, max_rows: int, row_count: int
) -> DataFrame:
    """Sample up to ``max_rows`` of ``row_count`` rows, by lowest :func:`uniform` ``sample_key``.

    Only about twice that many rows pass the scan filter, regardless of the number of partitions.
    """
    return (
        df.filter(sample_key * row_count < 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )

"""Bronze-to-Silver cleaning: cast, deduplicate, drop incomplete records and enrich.

Columns not covered by the rules pass through as strings and are included in deduplication.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import DataType

from farelake.functions.parsing import (
    empty_as_null,
    identifier,
    is_unreadable_sql,
    parse_sql,
)
from farelake.functions.trips import is_complete
from farelake.operators.enrichment import enrich
from farelake.schema import CAST_TYPES, CRITICAL_COLUMNS, LINEAGE_COLUMNS

_RAW_TEXT_PREFIX = "_text_of_"


def cast_columns(
    raw_df: DataFrame,
    types: Mapping[str, DataType] = CAST_TYPES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Cast string columns to their target types, preserving column order and all rows.

    Empty strings become null. Unparseable values become null, or fail the job if ``strict`` is set.
    """
    typed_df = cast_preserving_raw_text(_nullify_empty_strings(raw_df, types), types)
    if strict:
        error_messages = [
            when(
                is_cast_failure(name),
                concat(lit(f"unreadable {name}: "), get_raw_text(name)),
            )
            for name in types
        ]
        assertion = assert_true(
            col("unreadable_values") == 0, coalesce(*error_messages)
        )
        typed_df = typed_df.filter(assertion.isNull())
    return typed_df.selectExpr(*map(identifier, raw_df.columns))


def cast_and_count_failures(
    raw_df: DataFrame, types: Mapping[str, DataType] = CAST_TYPES
) -> DataFrame:
    """Cast as in :func:`cast_columns` and count each row's failures in ``unreadable_values``."""
    typed_df = cast_preserving_raw_text(_nullify_empty_strings(raw_df, types), types)
    return typed_df.selectExpr(*map(identifier, raw_df.columns), "unreadable_values")


def cast_preserving_raw_text(
    raw_df: DataFrame, types: Mapping[str, DataType] = CAST_TYPES
) -> DataFrame:
    """Cast columns, count ``unreadable_values`` and keep the raw text for :func:`get_raw_text`.

    The values are emitted by a generator, because Spark would push later filters below a projection
    and reparse the text for each filter. Since the count shares each value's expression, Spark
    generates one small method per column; a single combined method would be too large for the JIT.
    """
    actual_names = {name.lower(): name for name in raw_df.columns}
    missing_columns = [name for name in types if name.lower() not in actual_names]
    if missing_columns:
        raise ValueError(f"the input lacks the columns {missing_columns}")
    cast_exprs = {
        actual_names[name.lower()]: parse_sql(_RAW_TEXT_PREFIX + name, types[name])
        for name in types
    }
    fields_sql = ", ".join(
        f"{expr} AS {identifier(name)}" for name, expr in cast_exprs.items()
    )
    failure_count_sql = " + ".join(
        f"int({is_unreadable_sql(_RAW_TEXT_PREFIX + name, expr)})"
        for name, expr in cast_exprs.items()
    )
    return (
        raw_df.withColumnsRenamed(
            {name: _RAW_TEXT_PREFIX + name for name in cast_exprs}
        )
        .selectExpr(
            "*",
            f"array(struct({fields_sql}, {failure_count_sql} AS unreadable_values)) AS _typed",
        )
        .selectExpr("* EXCEPT (_typed)", "inline_outer(_typed)")
    )


def get_raw_text(name: str) -> Column:
    """Return the raw text of a column after :func:`cast_preserving_raw_text`."""
    return col(identifier(_RAW_TEXT_PREFIX + name))


def restore_raw_columns(
    columns: Sequence[str], types: Mapping[str, DataType]
) -> list[Column | str]:
    """Return a select list that undoes :func:`cast_preserving_raw_text` for the given ``types``."""
    return [
        get_raw_text(name).alias(name) if name in types else name for name in columns
    ]


def is_cast_failure(name: str) -> Column:
    """Return whether a column's value failed to parse in :func:`cast_preserving_raw_text`."""
    return F.expr(is_unreadable_sql(_RAW_TEXT_PREFIX + name, identifier(name)))


def to_typed_records(raw_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Drop the lineage columns and cast the records to their target types."""
    return cast_columns(raw_df.drop(*LINEAGE_COLUMNS), strict=strict)


def dedup_rows(typed_df: DataFrame) -> DataFrame:
    """Remove duplicate rows. Nulls compare equal, NaNs compare equal, and -0.0 equals 0.0.

    Partial aggregation runs before the shuffle, so heavily duplicated rows do not cause skew.
    """
    return typed_df.distinct()


def dedup_with_counts(typed_df: DataFrame) -> DataFrame:
    """Deduplicate as in :func:`dedup_rows` and add each row's occurrence count as ``copies``."""
    return typed_df.groupBy(*typed_df.columns).agg(count("*").alias("copies"))


def drop_incomplete(
    typed_df: DataFrame, critical_columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Drop rows with a null or NaN in any critical column."""
    return typed_df.dropna(subset=list(critical_columns))


def clean(raw_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Transform Bronze rows into Silver rows. Invalid trips are kept, flagged by ``is_valid``."""
    return enrich(dedup_rows(drop_incomplete(to_typed_records(raw_df, strict=strict))))


def build_audit_metrics() -> list[Column]:
    """Build aggregates over :func:`dedup_with_counts` that account for every removed row."""
    rows_in = coalesce(F.sum("copies"), lit(0))
    distinct_count = count("*")
    rows_out = count_if(is_complete())
    return [
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        (rows_in - rows_out).alias("rows_removed"),
        (rows_in - distinct_count).alias("duplicates_removed"),
        (distinct_count - rows_out).alias("incomplete_removed"),
    ]


def audit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Return a single-row summary of how many Bronze rows cleaning keeps and removes, by reason."""
    return dedup_with_counts(to_typed_records(raw_df)).agg(*build_audit_metrics())


def _nullify_empty_strings(
    raw_df: DataFrame, types: Mapping[str, DataType]
) -> DataFrame:
    excluded_columns = {name.lower() for name in (*types, *LINEAGE_COLUMNS)}
    passthrough_columns = [
        name for name in raw_df.columns if name.lower() not in excluded_columns
    ]
    return raw_df.withColumns(
        {name: empty_as_null(name) for name in passthrough_columns}
    )

"""Data quality checks for malformed, incomplete, duplicate and late-arriving Bronze rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from farelake.functions import utc
from farelake.functions.numbers import finite_or_null
from farelake.functions.parsing import is_missing, parse
from farelake.functions.trips import is_complete
from farelake.operators import cleaning
from farelake.operators.enrichment import with_partition_keys
from farelake.plans.silver import build_silver
from farelake.schema import (
    CAST_TYPES,
    CRITICAL_COLUMNS,
    CRITICAL_TYPES,
    DOUBLE,
    INT,
    PERIOD_COLUMNS,
    PICKUP,
    TIMESTAMP,
    TRIP_COLUMNS,
)
from farelake.sources.parquet import ParquetTable
from farelake.sources.scratch import materialize
from farelake.sources.silver import SilverTable

LATE_AFTER_DAYS = 2


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each trip column for missing values, cast failures, cardinality and range.

    Raw values are grouped and counted first, so each distinct value is parsed only once.
    """
    name = col("column_name")
    text = col("text")
    row_count = col("rows")
    missing = is_missing("text")

    def parse_as(data_type: DataType) -> Column:
        columns = [
            column for column, cast_type in CAST_TYPES.items() if cast_type == data_type
        ]
        return when(name.isin(columns), parse("text", data_type))

    value_counts = (
        raw.select(posexplode(array(*TRIP_COLUMNS)).alias("position", "text"))
        .groupBy("position", "text")
        .agg(count("*").alias("rows"))
        .select(
            get(lit(list(TRIP_COLUMNS)), "position").alias("column_name"),
            text,
            row_count,
        )
    )
    zero_counts = raw.sparkSession.range(1).select(
        explode(lit(list(TRIP_COLUMNS))).alias("column_name"), lit(0).alias("rows")
    )
    is_parsed = col("number").isNotNull() | parse_as(TIMESTAMP).isNotNull()
    cast_failed = name.isin(*CAST_TYPES) & ~missing & ~is_parsed
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("number", coalesce(parse_as(DOUBLE), parse_as(INT).cast(DOUBLE)))
        .groupBy(name)
        .agg(
            F.sum(when(missing, row_count).otherwise(0)).alias("missing_count"),
            F.sum(when(cast_failed, row_count).otherwise(0)).alias("unreadable_count"),
            count_if(~missing).alias("distinct_texts"),
            zeroifnull(F.max(length(text))).alias("max_length"),
            F.min(finite_or_null("number")).alias("min_value"),
            F.max(finite_or_null("number")).alias("max_value"),
        )
    )


def validate_files(raw: DataFrame) -> DataFrame:
    """Count rows with cast failures per ``source_file`` and flag the files a strict load accepts."""
    names = list(CAST_TYPES)
    failure_indexes = [
        when(cleaning.is_cast_failure(name), i) for i, name in enumerate(names)
    ]
    first_failure_index = when(col("unreadable_values") > 0, coalesce(*failure_indexes))
    return (
        cleaning.cast_preserving_raw_text(raw.select("source_file", *names))
        .select("source_file", first_failure_index.alias("first_bad"))
        .groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            count("first_bad").alias("unreadable_rows"),
            get(lit(names), F.min("first_bad")).alias("first_bad_column"),
        )
        .withColumn("accepted", col("unreadable_rows") == 0)
    )


def load_valid_files(
    raw: DataFrame, silver: SilverTable, refused: ParquetTable
) -> DataFrame:
    """Build Silver from files without cast failures and quarantine all rows of the other files.

    Returns the result of :func:`validate_files`.
    """
    validation_results = materialize(validate_files(raw), "file-verdicts").frame
    rejected_files = validation_results.filter(~col("accepted")).select("source_file")
    build_silver(raw.join(rejected_files, "source_file", "left_anti"), silver)
    refused.overwrite(
        raw.join(rejected_files, "source_file", "left_semi").select(*raw.columns)
    )
    return validation_results


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops as incomplete, with the first ``failed_column``.

    The ``reason`` is ``missing``, ``nan`` or ``unreadable``.
    """

    def describe_failure(name: str) -> Column:
        reason = (
            when(cleaning.is_cast_failure(name), "unreadable")
            .when(isnull(name), "missing")
            .otherwise("nan")
        )
        failure = struct(lit(name).alias("failed_column"), reason.alias("reason"))
        return when(~is_complete([name]), failure)

    return (
        cleaning.cast_preserving_raw_text(raw, CRITICAL_TYPES)
        .filter(~is_complete())
        .withColumn("_failure", coalesce(*map(describe_failure, CRITICAL_COLUMNS)))
        .select(
            *cleaning.restore_raw_columns(raw.columns, CRITICAL_TYPES), "_failure.*"
        )
    )


def find_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Return duplicated typed records with row and file counts and first and last arrival times.

    Partial aggregation runs before the shuffle, so a heavily duplicated record does not cause skew.
    """
    return (
        cleaning.cast_columns(raw)
        .groupBy(*TRIP_COLUMNS)
        .agg(
            count("*").alias("copies"),
            count_distinct("source_file").alias("files"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(col("copies") > 1)
    )


def conflicting_resends(raw: DataFrame) -> DataFrame:
    """Find trips, keyed by cab and pickup time, that have multiple versions after deduplication."""
    keys = ["cab_id", PICKUP]
    with_cab = raw.filter(~is_missing("cab_id"))
    versions = cleaning.dedup_rows(
        cleaning.drop_incomplete(cleaning.to_typed_records(with_cab))
    )

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    conflicts = [
        when(has_conflict(name), name) for name in TRIP_COLUMNS if name not in keys
    ]
    return (
        versions.groupBy(*keys)
        .agg(
            count("*").alias("versions"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
            concat_ws(",", *conflicts).alias("differing_columns"),
        )
        .filter(col("versions") > 1)
    )


def summarize_late_arrivals(
    raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the days from pickup to first arrival in Bronze, by pickup month and vendor."""
    first_arrivals = (
        cleaning.drop_incomplete(
            cleaning.cast_columns(raw.select(*TRIP_COLUMNS, "received_at"))
        )
        .groupBy(*TRIP_COLUMNS)
        .agg(F.min("received_at").alias("received_at"))
    )
    delay = col("delay")
    return (
        with_partition_keys(first_arrivals)
        .withColumn("delay", datediff(utc.date("received_at"), utc.date(PICKUP)))
        .groupBy(*PERIOD_COLUMNS, "vendorid")
        .agg(
            count("*").alias("trips"),
            count_if(delay > late_after_days).alias("late_trips"),
            count_if(delay < 0).alias("early_trips"),
            avg(delay).alias("avg_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )

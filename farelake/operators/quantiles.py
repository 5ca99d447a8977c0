"""Exact quantiles per group, without shuffling all of a group's rows to one task.

A quantile is the linearly interpolated value at zero-based position ``p * (n - 1)`` among ``n``
sorted values. It is computed from cumulative counts. For low-cardinality values, such as whole
seconds, count each value and use :func:`with_ranks` and :func:`quantile`. For ratios and other
high-cardinality values, use :func:`continuous_median`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log1p, rint, signum, when

from farelake.operators.keyed import join_null_safe
from farelake.sources.scratch import materialize

# Bucket width is about 0.1% of the value, or 0.001 near zero.
_BUCKETS_PER_LOG_UNIT = 1024


def with_ranks(
    counts_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add the cumulative counts and group sizes required by :func:`quantile`.

    ``counts_df`` must contain ``keys``, ``value_column`` and each value's ``count``.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(value_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts_df.withColumns(
        {
            "_through": F.sum("count").over(running_window),
            "_size": F.sum("count").over(group_window),
        }
    )


def quantile(value_column: str, probability: float) -> Column:
    """Aggregate a :func:`with_ranks` group to its exact quantile, or null if it has no values."""
    position = (F.max("_size") - 1) * probability
    lower, upper = _get_interpolation_bounds(col(value_column), probability)
    interpolated = lower + (upper - lower) * (position - floor(position))
    return when(F.max("_size") > 0, when(lower == upper, lower).otherwise(interpolated))


def continuous_median(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's row ``count``, exact ``median`` and totals of ``sum_columns``.

    ``value_column`` must not contain nulls. The first pass builds a fine-grained histogram to find
    the buckets around the median. The second ranks only the values in those buckets, so neither
    pass shuffles the input rows.
    """
    bucket = rint(
        signum(value_column) * log1p(F.abs(value_column)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed_df = df.withColumn("_band", bucket)
    sum_exprs = [F.sum(name).alias(name) for name in sum_columns]
    histogram_df = bucketed_df.groupBy(*keys, "_band").agg(
        count("*").alias("count"), *sum_exprs
    )

    first_bucket, last_bucket = _get_interpolation_bounds(col("_band"), 0.5)
    rows_below, _ = _get_interpolation_bounds(col("_through") - col("count"), 0.5)
    median_buckets_df = (
        with_ranks(histogram_df, keys, "_band")
        .groupBy(*keys)
        .agg(
            first_bucket.alias("_first_band"),
            last_bucket.alias("_last_band"),
            rows_below.alias("_rows_below"),
            F.max("_size").alias("_rows"),
            *sum_exprs,
        )
    )
    candidates_df = (
        join_null_safe(
            bucketed_df.drop(*sum_columns),
            materialize(median_buckets_df, "median-bands").frame,
            keys,
        )
        .filter(col("_band").between(col("_first_band"), col("_last_band")))
        .groupBy(*keys, *sum_columns, "_rows_below", "_rows", value_column)
        .count()
    )
    return (
        with_ranks(candidates_df, keys, value_column)
        .withColumn("_through", col("_through") + col("_rows_below"))
        .withColumn("_size", col("_rows"))
        .groupBy(*keys, *sum_columns)
        .agg(F.max("_size").alias("count"), quantile(value_column, 0.5).alias("median"))
    )


def _get_interpolation_bounds(
    value: Column, probability: float
) -> tuple[Column, Column]:
    """Return aggregates for ``value`` at the floor and ceiling of the quantile position.

    ``value`` must be non-decreasing in rank order.
    """
    position = (col("_size") - 1) * probability
    return (
        F.min(when(col("_through") > floor(position), value)),
        F.min(when(col("_through") > ceil(position), value)),
    )

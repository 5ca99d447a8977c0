"""Running aggregates per key that stay parallel under key skew.

A plain window sends all rows of a key to one task. Here a hot key is split into slices of
consecutive rows. The window runs within each slice, and the other slices' contributions come from
a summary with one row per slice. Slice boundaries affect task balance but never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from farelake.operators.keyed import broadcast_if_small, join_null_safe
from farelake.sources.scratch import Materialized, materialize

MIN_SLICE_ROWS = 50_000
_MAX_SLICES = 100_000
_MIN_BOUNDARIES_PER_KEY = 2


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over either all preceding or all following rows with the same key."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    looks_ahead: bool = False


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over preceding rows; null for the first row."""
    return RunningAggregate(F.max, greatest, value)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over following rows; null for the last row."""
    return RunningAggregate(F.min, least, value, looks_ahead=True)


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Build a running count of preceding rows, optionally only those matching ``condition``."""
    increment = lit(1) if condition is None else condition.cast("int")
    return RunningAggregate(
        F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right), increment
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    row_count: int | None = None,
    min_slice_rows: int = MIN_SLICE_ROWS,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate. ``order_by`` must not have ties within a key.

    ``df`` is read up to four times, so it should be a table scan or a materialized result. Its
    ``row_count`` is computed if not provided.
    """
    total_rows = df.count() if row_count is None else row_count
    slice_rows = max(min_slice_rows, total_rows // _MAX_SLICES)
    boundaries = (
        _sample_slice_boundaries(df, keys, order_by, slice_rows)
        if total_rows > 2 * slice_rows
        else None
    )
    if boundaries is None or boundaries.rows == 0:
        window_exprs = {
            name: agg.merge(
                _aggregate_over_window(agg, agg.value, keys, order_by), lit(None)
            )
            for name, agg in aggregates.items()
        }
        return df.withColumns(window_exprs)

    slice_keys = [*keys, "_slice"]
    sliced_df = _assign_slices(df, keys, order_by, boundaries)
    summaries_df = (
        sliced_df.filter(col("_is_cut"))
        .groupBy(*slice_keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    cross_slice_df = summaries_df.withColumns(
        {
            name: _aggregate_over_window(agg, name, keys, ["_slice"])
            for name, agg in aggregates.items()
        }
    )
    num_slices = boundaries.rows + boundaries.measures["cuts"]
    merged_exprs = {
        name: agg.merge(
            _aggregate_over_window(agg, agg.value, slice_keys, order_by), col(name)
        )
        for name, agg in aggregates.items()
    }
    return (
        join_null_safe(
            sliced_df,
            broadcast_if_small(cross_slice_df, num_slices),
            slice_keys,
            "left",
        )
        .withColumns(merged_exprs)
        .drop("_slice", "_is_cut")
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_column: str
) -> DataFrame:
    """Add the sum of an integer ``value`` over all preceding rows according to ``order_by``.

    Rows are range-partitioned, each partition is summed by one task, and only one total per
    partition is collected. Ties in ``order_by`` are broken arbitrarily.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums_df = partitioned_df.withColumn(
        output_column, zeroifnull(F.sum(value).over(preceding_window))
    )
    materialized_df = materialize(local_sums_df, "ranges").frame
    totals = dict(
        materialized_df.groupBy("_range").agg(zeroifnull(F.sum(value))).collect()
    )
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_totals, initial=0)
    )
    partition_offset = expr(f"array({offsets_sql})[_range]")
    return materialized_df.select(
        *df.columns, (col(output_column) + partition_offset).alias(output_column)
    )


def _aggregate_over_window(
    agg: RunningAggregate,
    value: Column | str,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> Column:
    return agg.aggregate(value).over(
        _build_window_spec(keys, order_by, agg.looks_ahead)
    )


def _build_window_spec(
    keys: Sequence[str], order_by: Sequence[str], looks_ahead: bool
) -> WindowSpec:
    """Build a window over preceding rows, or over following rows if ``looks_ahead`` is set.

    Looking ahead reverses the sort order, as an unbounded following frame takes quadratic time.
    """
    direction = desc if looks_ahead else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_rows: int
) -> Materialized:
    """Sample sorted slice boundaries (``_cuts``) for each hot key.

    The result is materialized so that every later read sees the same boundaries.
    """
    boundaries_df = (
        df.select(*keys, struct(*order_by).alias("_cut"))
        .sample(fraction=1 / slice_rows, seed=0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        .filter(size("_cuts") >= _MIN_BOUNDARIES_PER_KEY)
    )
    num_boundaries = size("_cuts")
    return materialize(
        boundaries_df,
        "slice-cuts",
        cuts=F.sum(num_boundaries),
        most_per_key=F.max(num_boundaries),
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: Materialized,
) -> DataFrame:
    """Assign each row a ``_slice`` index by binary search over its key's slice boundaries."""
    lookup_df = broadcast_if_small(boundaries.frame, boundaries.measures["cuts"])
    sliced_df = join_null_safe(df, lookup_df, keys, "left").withColumn("_slice", lit(0))
    for bit in reversed(range(boundaries.measures["most_per_key"].bit_length())):
        candidate = col("_slice") + 2**bit
        boundary_reached = get("_cuts", candidate - 1) <= struct(*order_by)
        sliced_df = sliced_df.withColumn(
            "_slice", when(boundary_reached, candidate).otherwise(col("_slice"))
        )
    return sliced_df.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")

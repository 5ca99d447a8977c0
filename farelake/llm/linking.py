"""Comparison tiling and duplicate class assignment, shared by both near-duplicate operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    pmod,
    sequence,
    when,
    xxhash64,
)

from farelake.operators.components import with_component
from farelake.operators.keyed import join_skewed_lookup
from farelake.sources.scratch import materialize


def deal_into_tiles(entries_df: DataFrame, block_weight: int) -> DataFrame:
    """Partition each ``group``, regardless of its size, into tiles that fit in a single task.

    An entry is a ``node`` with a ``weight``, flagged ``is_probe``, ``is_target`` or both. A group's
    probes and targets are each hash-partitioned into blocks of about ``block_weight``. A tile pairs
    a probe block with a target block, so every probe-target pair appears in exactly one ``tile`` of
    the group. Returns one row per entry and tile, with the role flags that apply in that tile.
    """

    def count_blocks(role_col: str) -> Column:
        blocks_by_weight = ceil(
            F.sum(when(col(role_col), col("weight"))) / block_weight
        )
        return least(blocks_by_weight, count_if(role_col))

    grid_sizes_df = entries_df.groupBy("group").agg(
        count_blocks("is_probe").alias("_rows"),
        count_blocks("is_target").alias("_columns"),
        count("*").alias("_entries"),
    )
    num_rows = col("_rows")
    num_cols = col("_columns")
    grid_row = pmod(xxhash64("node"), num_rows)
    grid_col = pmod(xxhash64("node"), num_cols)
    probe_tiles = sequence(grid_row * num_cols, (grid_row + 1) * num_cols - 1)
    target_tiles = sequence(grid_col, (num_rows - 1) * num_cols + grid_col, num_cols)
    tile_ids = array_union(
        when(col("is_probe"), probe_tiles).otherwise(array()),
        when(col("is_target"), target_tiles).otherwise(array()),
    )
    role_flags = {
        "is_probe": col("is_probe") & (expr("tile DIV _columns") == grid_row),
        "is_target": col("is_target") & (col("tile") % num_cols == grid_col),
    }
    return (
        join_skewed_lookup(
            entries_df, grid_sizes_df, "group", salt="node", uses="_entries"
        )
        .withColumn("tile", explode(when(num_rows * num_cols > 0, tile_ids)))
        .withColumns(role_flags)
        .select(*entries_df.columns, "tile")
    )


def with_duplicate_classes(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add the ``leader`` and ``class_size`` of each node's connected component.

    Edges connect ``a`` to ``b``. Each ``node`` represents ``copies`` identical rows and has a
    ``rank``. The leader is the minimum rank in the component.
    """
    labeled_df = materialize(with_component(nodes_df, edges_df), "classes").frame
    classes_df = labeled_df.groupBy("component").agg(
        F.min("rank").alias("leader"),
        F.sum("copies").alias("class_size"),
        count("*").alias("_nodes"),
    )
    joined_df = join_skewed_lookup(
        labeled_df, classes_df, "component", salt="node", uses="_nodes"
    )
    return joined_df.drop("component", "_nodes")

"""Connected components of a graph of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020), with each task first merging
the nodes connected within its own edge partition. Every iteration shrinks the graph by a constant
factor on average, so even a long path needs only a logarithmic number of iterations.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from farelake.operators.keyed import join_skewed_lookup
from farelake.sources.scratch import materialize

EDGES_PER_TASK = 500_000

# Only four of a cell's eight neighbours are needed; the other four are covered by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of undirected edges between bigint nodes ``a`` and ``b``.

    Returns one row per ``node`` in the edge list. Two nodes have the same ``component`` if and only
    if a path connects them. Each component is labelled with the ID of one of its nodes.
    """
    remaining_edges = materialize(links.select("a", "b"), "links")
    mappings: list[DataFrame] = []
    while True:
        num_tasks = max(math.ceil(remaining_edges.rows / edges_per_task), 1)
        mappings.append(
            _contract_graph(remaining_edges.frame, num_tasks, seed=len(mappings))
        )
        if num_tasks == 1:
            break
        contracted_df = _relabel(
            _relabel(remaining_edges.frame, "a", mappings[-1]), "b", mappings[-1]
        )
        remaining_edges = materialize(
            contracted_df.filter(col("a") != col("b")).distinct(), "links"
        )

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = _relabel(mapping_df, "component", labels_df)
    return labels_df.select("node", "component")


def with_component(nodes_df: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``component`` label to each ``node``. An isolated node forms its own component."""
    labelled_df = nodes_df.join(connected_components(links), "node", "left")
    return labelled_df.withColumn("component", coalesce("component", "node"))


def find_adjacent_cells(cells_df: DataFrame, *grid_keys: str) -> DataFrame:
    """Return each pair of cells that share a side or corner, as structs ``one`` and ``other``.

    ``cells_df`` has one row per ``cell_x`` and ``cell_y`` in each grid, so a row has at most eight
    neighbours.
    """
    x, y = col("cell_x"), col("cell_y")
    cell_struct = struct(*(name for name in cells_df.columns if name not in grid_keys))

    def offset_cell(dx: int, dy: int) -> Column:
        return struct((x + dx).alias("cell_x"), (y + dy).alias("cell_y"))

    neighbours = inline(
        array(*(offset_cell(*offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    probes_df = cells_df.select(*grid_keys, cell_struct.alias("one"), neighbours)
    targets_df = cells_df.select(*grid_keys, cell_struct.alias("other"), x, y)
    return probes_df.join(targets_df, [*grid_keys, "cell_x", "cell_y"]).select(
        "one", "other"
    )


def _contract_graph(links: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Map each node to the node of lowest random rank reachable within any one edge partition."""
    ranked_df = links.withColumns(
        {f"rank_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    )
    partitions = ranked_df.withColumn(
        "share", pmod(xxhash64("a", "b"), lit(num_tasks))
    ).groupBy("share")
    local_roots_df = partitions.applyInArrow(
        _contract_partition, "node long, root long, rank long"
    )
    labels_df = local_roots_df.groupBy("node").agg(
        min_by("root", "rank").alias("component")
    )
    return materialize(labels_df, "components").frame


def _relabel(pairs_df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in one of two columns with their labels. High-degree nodes are hot keys."""
    (other_column,) = set(pairs_df.columns) - {column}
    lookup_df = labels_df.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined_df = join_skewed_lookup(pairs_df, lookup_df, column, salt=other_column)
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")


def _contract_partition(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    endpoint_ranks = np.concatenate(
        [links["rank_a"].to_numpy(), links["rank_b"].to_numpy()]
    )
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(endpoint_ranks[first_indices])
    nodes = nodes[rank_order]
    ranks = endpoint_ranks[first_indices][rank_order]
    roots = find_component_roots(
        *np.split(np.argsort(rank_order)[inverse_indices], 2), len(nodes)
    )
    return pa.table({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes - 1``."""
    parent = np.arange(num_nodes)
    while (parent[left] != parent[right]).any():
        left_roots = parent[left]
        right_roots = parent[right]
        np.minimum.at(
            parent,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent

"""Find near-duplicate vectors with an IVF-PQ index and verify them by exact cosine similarity.

Every distinct vector is indexed in one inverted list of its label, and probes its nearest lists.
A list and its probes are split into tiles. Within a tile, approximate distances from the product
quantisation codes prune most pairs, and the remaining candidates are scored in double precision.
Pruning allows for each code's quantisation error, so a pair can be missed only if neither vector
probes the other's list.

A tile returns each vector's degree and one edge to its local component root, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from farelake.llm.arrays import binary_array, flatten_strings, list_array, to_matrix
from farelake.llm.corpus import bounded_sample, uniform
from farelake.llm.linking import deal_into_tiles, with_duplicate_classes
from farelake.llm.quantizer import ProductQuantizer
from farelake.operators.components import find_component_roots
from farelake.operators.keyed import join_skewed_lookup
from farelake.sources.scratch import Materialized, materialize

_MATCH_SCHEMA = "node long, links long, root long"
_SAMPLES_PER_LIST = 8
_ROWS_PER_SLICE = 1_024
# Tolerance for rounding error in the index, which uses single precision.
_SLACK = 1e-2


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the vector index.

    The index is trained on at most ``sample_size`` vectors, and then all vectors are encoded.
    ``lists`` defaults to the square root of the largest label's size, capped at an eighth of the
    sample. Each vector probes enough lists to reach ``recall`` for pairs exactly at the threshold.
    """

    sample_size: int = 16_384
    lists: int | None = None
    recall: float = 0.999
    subspace_width: int = 8
    vectors_per_block: int = 1_024


def find_similar_vectors(
    embeddings_df: DataFrame,
    threshold: float,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its
    connected component), ``kept`` (whether that is its own id) and ``component_size``. A row has no
    links if its label is null, or its vector is null, empty, zero or contains a null, NaN or
    infinity. Vectors of different dimensions are not compared. Duplicate rows link to each other,
    and ``component_id`` is null only if all ids in the component are. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    hashes = [
        xxhash64(lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    ]
    hashed_df = embeddings_df.select(
        col("vec_id").cast("long"),
        "label",
        "embedding",
        struct(*hashes).alias("fingerprint"),
    )
    linkable_df = hashed_df.filter(_is_linkable())
    isolated_df = hashed_df.filter(~_is_linkable())
    nodes = materialize(
        linkable_df.groupBy("fingerprint")
        .agg(
            first("label").alias("label"),
            first("embedding").alias("embedding"),
            F.min("vec_id").alias("rank"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )
    if not nodes.rows:
        return _select_result_columns(isolated_df, lit(0), col("vec_id"), lit(1))

    matches_df = materialize(
        _search_neighbors(nodes, threshold, settings), "vector-links"
    ).frame
    edges_df = (
        matches_df.filter("node != root")
        .selectExpr("node AS a", "root AS b")
        .distinct()
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats_df = nodes.frame.drop("label", "embedding").join(
        degrees_df, "node", "left"
    )
    clusters_df = with_duplicate_classes(node_stats_df, edges_df).drop("node", "rank")
    ids_df = linkable_df.select("vec_id", "fingerprint")
    joined_df = join_skewed_lookup(
        ids_df, clusters_df, "fingerprint", salt="vec_id", uses="copies"
    )
    n_links = zeroifnull("links") + col("copies") - 1
    return _select_result_columns(
        joined_df, n_links, col("leader"), col("class_size")
    ).union(_select_result_columns(isolated_df, lit(0), col("vec_id"), lit(1)))


def _is_linkable() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (col("label").isNotNull() & is_finite & is_nonzero).eqNullSafe(True)


def _select_result_columns(
    df: DataFrame, degree: Column, root: Column, size: Column
) -> DataFrame:
    return df.select(
        "vec_id",
        degree.cast("long").alias("n_links"),
        root.alias("component_id"),
        root.eqNullSafe(col("vec_id")).alias("kept"),
        size.cast("long").alias("component_size"),
    )


def _search_neighbors(
    nodes: Materialized, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return, per tile, each linked ``node`` with its ``links`` count and component ``root``."""
    vectors_df = nodes.frame.select(
        "node", "copies", "label", F.size("embedding").alias("width"), "embedding"
    )
    quantizer, nprobe = _fit_index(nodes, threshold, settings)
    schema = f"{vectors_df.schema.toDDL()}, lists array<int>, code binary, error float"
    encoded_df = vectors_df.mapInArrow(
        lambda batches: _encode(batches, quantizer, nprobe), schema
    )
    index_df = materialize(encoded_df, "vector-index").frame
    entries_df = index_df.select(
        "*", posexplode("lists").alias("nearness", "list")
    ).select(
        struct("label", "width", "list").alias("group"),
        *("node", "copies", "embedding", "lists", "code", "error", "list"),
        lit(1).alias("weight"),
        lit(True).alias("is_probe"),
        (col("nearness") == 0).alias("is_target"),
    )
    tiles = deal_into_tiles(entries_df, settings.vectors_per_block).groupBy(
        "group", "tile"
    )
    return tiles.applyInArrow(
        lambda tile: _search_tile(tile, quantizer, threshold), _MATCH_SCHEMA
    )


def _fit_index(
    nodes: Materialized, threshold: float, settings: IndexSettings
) -> tuple[ProductQuantizer, int]:
    """Return a quantizer sized for the largest (label, dimension) group, and the probe count."""
    group_sizes_df = nodes.frame.groupBy(
        "label", F.size("embedding").alias("width")
    ).count()
    max_group_size, dim = group_sizes_df.agg(F.max(struct("count", "width"))).first()[0]
    dim += -dim % settings.subspace_width
    train_df = bounded_sample(
        nodes.frame, uniform("fingerprint"), settings.sample_size, nodes.rows
    )
    sample = _to_index_vectors(train_df.select("embedding").toArrow()["embedding"], dim)
    nlist = settings.lists or min(
        math.isqrt(max_group_size), len(sample) // _SAMPLES_PER_LIST + 1
    )
    quantizer = ProductQuantizer.fit(
        sample, nlist, settings.subspace_width, _cosine_to_distance(threshold)
    )
    return quantizer, quantizer.probes_needed(sample, threshold, settings.recall)


def _encode(
    batches: Iterable[pa.RecordBatch], quantizer: ProductQuantizer, nprobe: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            batch_slice = batch.slice(start, _ROWS_PER_SLICE)
            vectors = _to_index_vectors(batch_slice["embedding"], quantizer.width)
            list_ids = quantizer.nearest_lists(vectors, nprobe)
            codes, errors = quantizer.encode(vectors, list_ids[:, 0])
            offsets = np.arange(len(batch_slice) + 1) * codes.shape[1]
            yield (
                batch_slice.append_column("lists", list_array(list_ids))
                .append_column("code", binary_array(codes.ravel(), offsets))
                .append_column("error", pa.array(errors, pa.float32()))
            )


def _search_tile(
    tile: pa.Table, quantizer: ProductQuantizer, threshold: float
) -> pa.Table:
    probes, targets = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_probe", "is_target")
    )
    nodes = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    list_ids = to_matrix(tile["lists"])
    codes = flatten_strings(tile["code"].combine_chunks())[0].reshape(len(tile), -1)
    unit_vectors = _normalize_vectors(tile["embedding"])[0].reshape(len(tile), -1)

    queries = _to_index_vectors(tile["embedding"], quantizer.width)[probes]
    approx_sq_dists = quantizer.squared_distances(
        queries, tile["list"][0].as_py(), codes[targets]
    )
    search_radius = (
        _cosine_to_distance(threshold) + tile["error"].to_numpy()[targets] + _SLACK
    )
    is_close = (approx_sq_dists <= np.square(search_radius)) & (
        probes[:, None] != targets
    )
    rows = is_close.any(axis=1)
    columns = is_close.any(axis=0)
    probes = probes[rows]
    targets = targets[columns]
    is_close = is_close[np.ix_(rows, columns)]

    # If two vectors probe each other's list, count the pair only once, from the smaller node id.
    is_probed = np.zeros((len(quantizer.centroids), len(targets)), bool)
    is_probed[list_ids[targets].T, np.arange(len(targets))] = True
    owns_pair = ~is_probed[list_ids[probes, 0]] | (nodes[probes, None] < nodes[targets])
    is_edge = (
        is_close
        & owns_pair
        & (unit_vectors[probes] @ unit_vectors[targets].T >= threshold)
    )

    degrees = np.zeros(len(tile), np.int64)
    degrees[probes] += is_edge @ row_counts[targets]
    degrees[targets] += row_counts[probes] @ is_edge
    probe_idx, target_idx = np.nonzero(is_edge)
    roots = find_component_roots(probes[probe_idx], targets[target_idx], len(tile))
    return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
        degrees > 0
    )


def _cosine_to_distance(cosine: float) -> float:
    """Return the Euclidean distance between two unit vectors with this cosine similarity."""
    return math.sqrt(2 - 2 * cosine)


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalise the vectors and return their flattened values and their sizes."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    sizes = pc.list_value_length(vectors).to_numpy()
    starts = np.cumsum(sizes) - sizes
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring.
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, -np.repeat(exponents, sizes))
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(np.square(values), starts)), sizes),
        sizes,
    )


def _to_index_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return unit vectors zero-padded or truncated to ``dim``. Neither increases any distance."""
    values, sizes = _normalize_vectors(vectors)
    positions = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(sizes), dim), np.float32)
    matrix[np.arange(dim) < sizes[:, None]] = values[positions < dim]
    return matrix

"""Near-duplicate detection using ProbMinHash LSH banding and exact verification.

Two texts are connected by an edge if they share a signature band and their exact similarity meets
the threshold. Duplicate classes are the connected components. Bucket sizes are not capped, but
candidate pairs are never materialized:

1. Texts with identical shingles are collapsed into one node.
2. Every node is verified against the first node (the *pivot*) of each of its buckets. This resolves
   the typical bucket, whose nodes are all similar, in linear time.
3. Some buckets still span several classes, mostly because different texts share a passage. A node
   is pruned from them if it has too many unique shingles to match any other text.
4. The remaining nodes outside a bucket's largest class are verified against all others, in tiles.
   A tile skips pairs that are already connected and returns only edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from farelake.llm.arrays import list_array, to_matrix, mix64, slice_batches
from farelake.llm.corpus import KEY_TYPE, select_keyed_texts, small_arrow_batches
from farelake.llm.linking import deal_into_tiles, with_duplicate_classes
from farelake.llm.shingles import ShingleBags
from farelake.operators.components import with_component
from farelake.operators.keyed import having_key_in, join_skewed_lookup
from farelake.sources.scratch import materialize

_SIGNATURE_SCHEMA = (
    f"document {KEY_TYPE}, fingerprint binary, weight long, buckets array<long>"
)
# Fixed overhead added to each text's shingle weight, to bound the number of short texts per tile.
_WEIGHT_PER_TEXT = 200
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    The default banding misses 6 in 100,000 pairs at a similarity of 0.8, and fewer above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    registers_per_band: int = 6
    shingles_per_block: int = 125_000


def find_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Assign each row to a near-duplicate class and flag the row to keep.

    Returns ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``document``. The row with the
    lowest rank is kept and its ID becomes the class ID; among identical rows, only one is kept.
    Case and whitespace type are ignored. Texts shorter than a shingle match only if they have the
    same words, so all null, empty and blank texts form one class.
    """
    texts_df = select_keyed_texts(documents)
    signatures_df = texts_df.mapInArrow(
        lambda batches: _compute_signatures(batches, settings), _SIGNATURE_SCHEMA
    )
    indexed_df = signatures_df.withColumn("row", monotonically_increasing_id())
    with small_arrow_batches(documents.sparkSession):
        rows_df = materialize(indexed_df, "signed").frame
    representative = F.min(
        struct("document", col("row").alias("node"), "weight", "buckets")
    )
    nodes_df = materialize(
        rows_df.groupBy("fingerprint")
        .agg(representative.alias("first"), count("*").alias("copies"))
        .select("fingerprint", "copies", "first.*"),
        "distinct-texts",
    ).frame

    rank = struct("document", "node").alias("rank")
    classes_df = with_duplicate_classes(
        nodes_df.select("node", "fingerprint", "copies", rank),
        _find_verified_links(nodes_df, texts_df, settings),
    ).select("fingerprint", "copies", "leader", "class_size")
    row_keys_df = rows_df.select("document", "fingerprint", "row")
    return join_skewed_lookup(
        row_keys_df, classes_df, "fingerprint", salt="row", uses="copies"
    ).select(
        "document.doc_id",
        col("leader.document.doc_id").alias("class_id"),
        "class_size",
        (col("row") == col("leader.node")).alias("kept"),
        "document",
    )


def _find_verified_links(
    nodes_df: DataFrame, texts_df: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return verified edges that give the same components as comparing all pairs per bucket."""
    entries_df = nodes_df.select(
        "node", "weight", posexplode("buckets").alias("band", "bucket")
    )
    shared_buckets_df = (
        entries_df.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    members_df = materialize(
        join_skewed_lookup(
            entries_df, shared_buckets_df, "bucket", salt="node", uses="size"
        ).dropna(subset="pivot"),
        "bucket-members",
    ).frame
    candidates = materialize(
        nodes_df.join(members_df, "node", "left_semi").select(
            "document", "node", "buckets"
        ),
        "suspects",
    )
    matched_texts_df = having_key_in(texts_df, candidates, "document").dropDuplicates(
        ["document"]
    )
    candidate_texts = materialize(
        candidates.frame.join(matched_texts_df, "document").drop("document"), "texts"
    )

    def verify_candidates(comparisons_df: DataFrame) -> DataFrame:
        materialized_df = materialize(comparisons_df, "comparisons").frame
        tiles_df = deal_into_tiles(materialized_df, settings.shingles_per_block).join(
            candidate_texts.frame, "node"
        )
        edges_df = tiles_df.groupBy("group", "tile").applyInArrow(
            lambda tile: _verify_tile(tile, settings), "a long, b long"
        )
        return materialize(edges_df, "verified").frame

    pivot_edges_df = verify_candidates(_group_by_pivot(members_df))
    non_pivots_df = members_df.filter((col("node") != col("pivot")) & (col("size") > 2))
    unresolved_df = materialize(
        _find_unresolved_buckets(with_component(non_pivots_df, pivot_edges_df)),
        "unsettled",
    ).frame
    isolated_df = _find_isolated_nodes(
        candidate_texts.frame.join(unresolved_df, "node", "left_semi"), settings
    )
    return pivot_edges_df.union(
        verify_candidates(unresolved_df.join(isolated_df, "node", "left_anti"))
    )


def _group_by_pivot(members_df: DataFrame) -> DataFrame:
    """Build one group per pivot, with it as the probe and its buckets' other members as targets."""
    is_pivot = col("node") == col("pivot")
    return members_df.select(
        col("pivot").alias("group"),
        "node",
        "weight",
        lit(0).alias("band"),
        col("node").alias("component"),
        is_pivot.alias("is_probe"),
        (~is_pivot).alias("is_target"),
    ).distinct()


def _find_unresolved_buckets(members_df: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Every node is a target, and nodes outside the bucket's largest component are also probes.
    """
    members_df = materialize(members_df.drop("pivot", "size"), "labelled-members").frame
    unresolved_df = (
        members_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("largest"),
            F.sum("count").alias("size"),
            count("*").alias("components"),
        )
        .filter(col("components") > 1)
    )
    joined_df = join_skewed_lookup(
        members_df, unresolved_df, "bucket", salt="node", uses="size"
    ).dropna(subset="largest")
    return joined_df.select(
        col("bucket").alias("group"),
        *("node", "weight", "band", "component"),
        (col("component") != col("largest")).alias("is_probe"),
        lit(True).alias("is_target"),
    )


def _find_isolated_nodes(texts_df: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return each ``node`` that cannot meet the similarity threshold with any other input text.

    The fraction of either text's weight on shared shingles is an upper bound on their similarity.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            bags = ShingleBags.of(batch["text"], settings.shingle_words)
            yield pa.record_batch(
                {
                    "shingle": bags.hashes.view(np.int64),
                    "node": np.repeat(batch["node"].to_numpy(), bags.sizes()),
                    "share": bags.counts / np.repeat(bags.weights(), bags.sizes()),
                }
            )

    return (
        texts_df.select("node", "text")
        .mapInArrow(explode_shingles, "shingle long, node long, share double")
        .groupBy("shingle")
        .agg(
            count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("share").alias("own"),
        )
        .filter(col("texts") == 1)
        .groupBy("node")
        .agg(F.sum("own").alias("own"))
        .filter(1 - col("own") < settings.threshold - 2 * _ROUNDING_TOLERANCE)
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], settings: NearDedupSettings
) -> Iterator[pa.RecordBatch]:
    num_registers = settings.bands * settings.registers_per_band
    for batch in slice_batches(batches, "text"):
        bags = ShingleBags.of(batch["text"], settings.shingle_words)
        register_hashes = mix64(
            bags.signatures(num_registers) + np.arange(num_registers, dtype=np.uint64)
        )
        buckets = register_hashes.reshape(len(batch), settings.bands, -1).sum(axis=2)
        yield pa.record_batch(
            {
                "document": batch["document"],
                "fingerprint": bags.fingerprints(),
                "weight": bags.weights() + _WEIGHT_PER_TEXT,
                "buckets": list_array(buckets.view(np.int64)),
            }
        )


def _verify_tile(tile: pa.Table, settings: NearDedupSettings) -> pa.Table:
    """Return a spanning forest of the probe-target matches that merge the tile's components."""
    bags = ShingleBags.of(tile["text"].combine_chunks(), settings.shingle_words)
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    # Skip pairs that share an earlier band; they are compared in that band's bucket.
    earlier_buckets = to_matrix(tile["buckets"])[:, : tile["band"][0].as_py()]
    is_target = tile["is_target"].to_numpy()
    is_visited = np.zeros(len(tile), bool)
    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_candidate = (
            is_target
            & ~(is_visited & is_target[probe])
            & (components != components[probe])
        )
        is_visited[probe] = True
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[probe]).all(axis=1)
        ]
        if not len(candidates):
            continue
        matches = candidates[
            bags.similarities(probe, candidates)
            >= settings.threshold - _ROUNDING_TOLERANCE
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[probe]
        edges += [(probe, target) for target in matches[first_indices]]
    endpoints = nodes[np.array(edges, np.intp).reshape(-1, 2)]
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

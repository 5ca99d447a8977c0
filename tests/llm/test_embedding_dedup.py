import math

import numpy as np

from farelake.llm.embedding_dedup import IndexSettings, find_similar_vectors
from farelake.llm.quantizer import ProductQuantizer
from tests.llm.samples import reference_connected_components, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_unit_vectors(rng, count, dim):
    vectors = rng.normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_search_and_brute_force(spark, vectors, labels, settings):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    actual = sorted(
        find_similar_vectors(
            table(spark, rows, EMBEDDING_SCHEMA), 0.93, settings
        ).collect()
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return actual, adjacency


def test_recall_for_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = generate_unit_vectors(rng, 2_000, 64)
    vectors = np.vstack(
        [base_vectors, base_vectors + 0.39 * generate_unit_vectors(rng, 2_000, 64)]
    )
    actual, adjacency = run_search_and_brute_force(
        spark, vectors, np.arange(4_000) % 2, IndexSettings()
    )
    link_counts = np.array([row.n_links for row in actual])
    assert 1_000 < adjacency.sum() < 3_900
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.98 * adjacency.sum()


def test_duplicate_cluster_and_chain_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(1)
    cluster = generate_unit_vectors(rng, 1, 20) + 0.25 * generate_unit_vectors(
        rng, 250, 20
    )
    angles = np.arange(8) * 0.3
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 18)))
    vectors = np.vstack(
        [
            cluster,
            np.tile(cluster[0], (150, 1)),
            chain,
            generate_unit_vectors(rng, 200, 20),
        ]
    )
    settings = IndexSettings(vectors_per_block=64)
    actual, adjacency = run_search_and_brute_force(
        spark, vectors, np.zeros(len(vectors), int), settings
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    assert [(row.component_id, row.kept) for row in actual] == [
        (component_id, component_id == vec_id)
        for vec_id, component_id in sorted(components.items())
    ]


def test_handles_edge_case_vectors_ids_and_labels(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(120, [1.0, 2.0], None), (121, [1.0, 2.0], None), (122, [1.0, 2.0], 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(2, [1e300, 2e300], 1), (3, [1e-300, 2e-300], 1), (None, [1.0, 2.0], 1)]
    expected += [(2, 2, 2, True), (3, 2, 2, False), (None, 2, 2, False)]
    rows += [(4, [1.0, 2.0, 0.0], 1)] * 2 + [
        (5, [0.0] * 30 + [1.0], 1),
        (6, [0.0] * 30 + [2.0], 1),
    ]
    expected += [(4, 1, 4, True)] * 2 + [(5, 1, 5, True), (6, 1, 5, False)]
    actual = find_similar_vectors(table(spark, rows, EMBEDDING_SCHEMA), 0.93).collect()
    assert sorted((row[:4] for row in actual), key=str) == sorted(expected, key=str)


def test_approximate_distances_are_within_quantization_error():
    vectors = generate_unit_vectors(np.random.default_rng(2), 3_000, 32).astype(
        np.float32
    )
    quantizer = ProductQuantizer.fit(vectors, lists=4, subspace_width=8, spacing=0.1)
    members = vectors[quantizer.nearest_lists(vectors, 1)[:, 0] == 2]
    codes, errors = quantizer.encode(members, np.full(len(members), 2))
    approx_distances = np.sqrt(quantizer.squared_distances(vectors[:50], 2, codes))
    exact_distances = np.linalg.norm(vectors[:50, None] - members, axis=2)
    assert codes.shape == (len(members), 4)
    assert errors.mean() < 0.6
    assert (np.abs(approx_distances - exact_distances) <= errors + 1e-4).all()

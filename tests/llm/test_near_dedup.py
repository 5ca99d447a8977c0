import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm.corpus import filter_kept_documents
from farelake.llm.linking import deal_into_tiles
from farelake.llm.near_dedup import NearDedupSettings, find_near_duplicates
from farelake.llm.shingles import ShingleBags
from tests.llm.samples import documents, reference_connected_components, generate_text


def count_shingles(text, width=5):
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def probability_jaccard(x, y):
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def repetitive_texts():
    rng = random.Random(0)
    return [
        " ".join(rng.choices("abcd", [rng.random() for _ in "abcd"], k=length))
        for length in (0, 1, 2, 5, 30, 30, 200, 200, 2_000)
    ]


def test_exact_and_estimated_similarities_match_probability_jaccard(repetitive_texts):
    bags = ShingleBags.of(pa.array(repetitive_texts), 2)
    signatures = bags.signatures(4_096)
    shingle_counts = [count_shingles(text, 2) for text in repetitive_texts]
    for i, x in enumerate(shingle_counts):
        expected = [probability_jaccard(x, y) for y in shingle_counts]
        assert bags.similarities(i, np.arange(len(shingle_counts))) == pytest.approx(
            expected
        )
        assert (signatures == signatures[i]).mean(axis=1) == pytest.approx(
            expected, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch(repetitive_texts):
    texts = [*repetitive_texts, generate_text("long", 50_000)]
    batch_signatures = ShingleBags.of(pa.array(texts), 5).signatures(192)
    for text, signature in zip(texts, batch_signatures):
        assert (ShingleBags.of(pa.array([text]), 5).signatures(192) == signature).all()


def test_clusters_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text("crowd", 90), rng, rng.randrange(4))
        for _ in range(250)
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(seed, 12)}"
        for seed in range(40)
    ]
    for chain_id in range(15):
        texts.append(generate_text(f"family {chain_id}", 70))
        for _ in range(6):
            texts.append(apply_random_edits(texts[-1], rng, rng.choice([1, 1, 2])))
    rng.shuffle(texts)

    # No shingle repeats within a text, so probability Jaccard reduces to set Jaccard similarity.
    shingle_sets = [set(count_shingles(text)) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, x), (right_id, y) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    component_sizes = Counter(components.values())
    settings = NearDedupSettings(shingles_per_block=15_000)
    actual = find_near_duplicates(
        documents(spark, enumerate(texts)), settings
    ).collect()
    assert sorted(row[:4] for row in actual) == [
        (doc_id, component_id, component_sizes[component_id], component_id == doc_id)
        for doc_id, component_id in sorted(components.items())
    ]


def test_texts_sharing_only_a_template_are_pruned_before_tiling(spark, monkeypatch):
    tiled_node_counts = []

    def tiling_spy(entries, block_weight):
        tiled_node_counts.append(entries.select("node").distinct().count())
        return deal_into_tiles(entries, block_weight)

    monkeypatch.setattr("farelake.llm.near_dedup.deal_into_tiles", tiling_spy)
    texts = [
        f"{generate_text('template', 75)} {generate_text(seed, 25)}"
        for seed in range(3_000)
    ]
    texts.append(f"{texts[-1]} more")
    duplicates = (
        find_near_duplicates(documents(spark, enumerate(texts)))
        .filter("NOT kept")
        .collect()
    )
    assert [row[:2] for row in duplicates] == [(3_000, 2_999)]
    assert tiled_node_counts[0] > 2_500 and tiled_node_counts[1] <= 2


def test_handles_edge_case_rows(spark):
    prefix = generate_text("opening", 40_000)
    long_text = generate_text("long", 100_000)
    kept_rows = [
        (1, None),
        (4, "Two words"),
        (6, "two others"),
        (7, long_text),
        (None, "own"),
    ]
    kept_rows += [
        (9, f"{prefix} {generate_text(9, 20_000)}"),
        (9, f"{prefix} {generate_text(10, 20_000)}"),
    ]
    dropped_rows = [
        (2, ""),
        (3, " \n"),
        (None, "two\nWORDS"),
        (8, f"new {long_text}"),
        (6, "two others"),
    ]
    corpus_df = documents(spark, kept_rows + dropped_rows)
    deduped_df = filter_kept_documents(corpus_df, find_near_duplicates(corpus_df))
    assert deduped_df.columns == corpus_df.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        kept_rows, key=str
    )

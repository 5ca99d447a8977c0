import random
from collections import Counter

import pytest

from farelake.llm.mixing import plan_mix, apply_mix_plan
from tests.llm.samples import table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_from_capped_sources_and_meets_targets(spark):
    rng = random.Random(0)
    sources = ["Z"] * 20 + ["a"] * 900 + ["é"] * 400 + ["😀"] * 150 + [None] * 300
    rows = [
        (doc_id, "w\t" * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]
    corpus_df = table(spark, rows, DOCUMENT_SCHEMA)
    plan = sorted(plan_mix(corpus_df, (5, 2, 1), total_share=1.5, fan_in=16).collect())

    source_sizes, sampled_sizes = Counter(), Counter()
    for row, (_, text, source) in zip(plan, rows, strict=True):
        assert row.size == len(text.split())
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        source_sizes[source] += row.size
        sampled_sizes[source] += row.taken
    share = (
        1.5 * source_sizes.total()
        - 2 * (source_sizes["Z"] + source_sizes["😀"] + source_sizes[None])
    ) / 3
    targets = {source: 2 * size for source, size in source_sizes.items()} | {
        "a": 2 * share,
        "é": share,
    }
    assert {row.source: row.source_size for row in plan} == source_sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=20)

    repartitioned_plan_df = plan_mix(
        corpus_df.repartition(3), (5, 2, 1), total_share=1.5, fan_in=16
    )
    assert sorted(repartitioned_plan_df.collect()) == plan


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(doc_id, "w " * (1, 10, 100)[doc_id % 3], "web") for doc_id in range(6_000)]
    plan_df = plan_mix(table(spark, rows, DOCUMENT_SCHEMA), {"web": 1}, total_share=0.3)
    rates = [row[1] for row in plan_df.groupBy("size").avg("copies").collect()]
    assert rates == pytest.approx([0.3] * 3, abs=0.035)


def test_samples_large_documents_without_bias_and_meets_target(spark):
    sizes = [300] + [10] * 70
    pairs = [(size, f"source {i}") for i in range(150) for size in sizes]
    rows = [
        (doc_id, "w " * size, source) for doc_id, (size, source) in enumerate(pairs)
    ]
    plan_pdf = plan_mix(
        table(spark, rows, DOCUMENT_SCHEMA), [1], total_share=0.4
    ).toPandas()
    assert set(plan_pdf.groupby("source").taken.sum()) == {400}
    assert plan_pdf[plan_pdf["size"] == 300].copies.mean() == pytest.approx(
        0.4, abs=0.12
    )


def test_handles_edge_case_rows(spark):
    sampled_rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, "w " * 200_000, None),
    ]
    dropped_rows = [(3, None, "x"), (4, " ", "wordless"), (1, "a b", "unlisted")]
    corpus_df = table(spark, sampled_rows + dropped_rows, DOCUMENT_SCHEMA)
    plan_df = plan_mix(corpus_df, {"x": 1, None: 1, "wordless": 1}, total_share=9)
    mixed_df = apply_mix_plan(corpus_df, plan_df)
    assert plan_df.count() == 7
    assert mixed_df.columns == corpus_df.columns
    assert sorted((row[:3] for row in mixed_df.collect()), key=str) == sorted(
        sampled_rows * 2, key=str
    )

"""The insults and groups in this file are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import factorization, queries
from farelake.llm.factorization import FactorizationMachine, TrainingSettings
from farelake.llm.toxicity import ToxicitySettings, fit_toxicity, extract_term_sets
from tests.llm.samples import documents, generate_text, table

LABEL_SCHEMA = "doc_id long, toxic int"


def test_classifies_held_out_sample_documents_accurately(spark, large_sample_dir):
    labels_df = queries.read_corpus_table(spark, large_sample_dir, "labels")
    scored_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    rows = scored_df.join(labels_df, "doc_id").select("score", "toxic").collect()
    toxic_scores, clean_scores = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.97
    assert (toxic_scores >= 0.3).mean() > 0.85
    assert (clean_scores >= 0.3).mean() < 0.01


def test_learns_term_interactions_where_linear_model_fails(spark):
    # Each word is equally frequent in toxic and clean texts, so only the pair predicts the label.
    pairs = [("Smelly", "gnomes!", 1), ("smelly", "cheese", 0), ("ripe", "cheese", 1)]
    pairs += [("ripe", "gnomes", 0)]
    rng = random.Random(0)
    filler = generate_text("filler", 200).split()
    texts = [
        " ".join([first, *rng.choices(filler, k=15), second])
        for first, second, _ in pairs * 200
    ]
    true_labels = np.array([label for _, _, label in pairs * 200])
    corpus_df = documents(spark, enumerate(texts))
    labels_df = table(spark, enumerate(true_labels[:600].tolist()), LABEL_SCHEMA)

    def compute_held_out_accuracy(num_factors):
        model = fit_toxicity(
            corpus_df,
            labels_df,
            ToxicitySettings(training=TrainingSettings(factors=num_factors)),
        )
        scores = model.machine.probabilities(
            *extract_term_sets(pa.array(texts[600:]), model.vocabulary)
        )
        return ((scores >= 0.5) == true_labels[600:]).mean()

    assert compute_held_out_accuracy(4) > 0.95
    assert compute_held_out_accuracy(0) < 0.65


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 4, (2, 4))))
    features = np.array([0, 1, 3, 1, 2])
    sizes = np.array([3, 0, 2])
    labels = np.array([1, 0, 0])

    def compute_log_loss():
        return -np.log(np.abs(1 - labels - model.probabilities(features, sizes))).mean()

    for params, gradient in zip(
        vars(model).values(), model.gradients(features, sizes, labels)
    ):
        for index in np.ndindex(params.shape):
            loss_before = compute_log_loss()
            params[index] += 1e-7
            assert (compute_log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_handles_edge_case_rows(spark):
    training_rows = [
        (doc_id, generate_text(doc_id, 20) + " you dunce" * (doc_id % 4 == 0))
        for doc_id in range(80)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)]
    labels += [(0, 0), (1, None), (None, 1), (999, 1), (100, 0), (101, 0)]
    long_text = generate_text("long", 200_000)
    clean_rows = [
        (100, None),
        (101, ""),
        (None, "fine"),
        (102, "fine"),
        (102, "fine"),
        (103, long_text),
    ]
    toxic_rows = [(None, "You dunce."), (104, long_text + " you dunce")]
    model = fit_toxicity(
        documents(spark, training_rows + clean_rows + toxic_rows),
        table(spark, labels, LABEL_SCHEMA),
    )
    corpus_df = documents(spark, clean_rows + toxic_rows)
    filtered_df = model.drop_toxic(corpus_df)
    assert filtered_df.columns == corpus_df.columns
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        clean_rows, key=str
    )


@pytest.mark.parametrize("bound", [{"max_documents": 20}, {"max_terms": 60}])
def test_training_sample_respects_size_limits(spark, monkeypatch, bound):
    fit_calls = []
    monkeypatch.setattr(factorization, "fit", lambda *args: fit_calls.append(args))
    corpus_df = documents(spark, [(doc_id, f"a {doc_id}") for doc_id in range(500)])
    labels_df = table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(500)], LABEL_SCHEMA
    )
    fit_toxicity(corpus_df, labels_df, ToxicitySettings(**bound))
    assert len(fit_calls[0][2]) == 20

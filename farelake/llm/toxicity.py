"""Toxicity scoring with a factorization machine over the hashed terms of whole texts.

A text's terms are its lowercase words and their prefixes, which act as language-independent stems.
In addition to a weight per term, the model learns pairwise interactions, such as an insult
co-occurring with the name of a group. All features are derived from the text alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    size,
)

from farelake.llm import factorization
from farelake.llm.arrays import (
    sizes_to_offsets,
    hash_strings,
    concat_ranges,
    slice_batches,
)
from farelake.llm.corpus import bounded_sample, document_id, uniform, text_or_empty
from farelake.llm.factorization import FactorizationMachine, TrainingSettings
from farelake.operators.running import with_exclusive_prefix_sum
from farelake.sources.scratch import materialize, short_lived_tables

THRESHOLD = 0.3

_STEM_LENGTHS = (3, 4, 5, 6)
_EXAMPLE_SCHEMA = "draw double, toxic int, terms array<int>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Size limits for training, which runs on the driver.

    Training uses a random sample of at most ``max_documents`` labelled documents and ``max_terms``
    terms in total. Documents are never truncated. The vocabulary combines the ``telling_terms``
    most predictive terms with the ``frequent_terms`` most common ones, which may matter only in
    pairwise interactions.
    """

    max_documents: int = 40_000
    max_terms: int = 30_000_000
    telling_terms: int = 8_192
    frequent_terms: int = 2_048
    training: TrainingSettings = TrainingSettings()


@dataclass(frozen=True)
class ToxicityModel:
    """A sorted vocabulary of term hashes and a factorization machine with one feature per term."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    def score(self) -> Column:
        """Return a column with the probability that each row's ``text`` is toxic.

        Texts that are null, empty or entirely out of vocabulary are scored from the bias alone.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = [
                self.machine.probabilities(
                    *extract_term_sets(batch["text"], self.vocabulary)
                )
                for batch in slice_batches([pa.record_batch({"text": texts})], "text")
            ]
            return pa.array(np.concatenate([[], *scores]))

        return arrow_udf(score_batch, "double")(text_or_empty())

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, unchanged and without a shuffle."""
        return documents.filter(self.score() < threshold)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has ``toxic`` set to 0 or 1 in ``labels``.

    Null ids and null labels are ignored, and conflicting labels resolve to 1. With only one class,
    all texts get the same score. With no labels, all texts score 0.1.
    """
    with short_lived_tables():
        examples = _sample_examples(documents, labels, settings)
        vocabulary = _choose_vocabulary(examples, settings)
        encoded_examples = examples.mapInArrow(
            lambda batches: (
                _filter_known_terms(batch, vocabulary) for batch in batches
            ),
            _EXAMPLE_SCHEMA,
        )
        sample = encoded_examples.toArrow().sort_by("draw")
    machine = factorization.fit(
        pc.list_flatten(sample["terms"]).to_numpy(),
        pc.list_value_length(sample["terms"]).to_numpy(),
        sample["toxic"].to_numpy(),
        len(vocabulary),
        settings.training,
    )
    return ToxicityModel(vocabulary, machine)


def extract_term_sets(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct terms in one flat array, and the number of terms per text.

    Terms are 31-bit hashes. If a ``vocabulary`` is given, they are vocabulary indices instead, and
    out-of-vocabulary terms are dropped.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    # Run the expensive steps only once per distinct whitespace-delimited token.
    word_lists = pc.split_pattern_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+"
    )
    words = word_lists.flatten().dictionary_encode()
    prefixes = [
        pc.utf8_slice_codeunits(words.dictionary, 0, length) for length in _STEM_LENGTHS
    ]
    hashes = np.column_stack(
        [hash_strings(strings) for strings in (words.dictionary, *prefixes)]
    )
    terms = (hashes >> np.uint64(33)).astype(np.int64)
    is_term = pc.utf8_length(words.dictionary).to_numpy()[:, None] > [0, *_STEM_LENGTHS]
    if vocabulary is not None:
        terms, is_known = _look_up_terms(terms, vocabulary)
        is_term &= is_known

    word_indices = words.indices.to_numpy()
    token_indices = tokens.indices.to_numpy()
    terms = terms[word_indices]
    is_term = is_term[word_indices]
    token_offsets = sizes_to_offsets(is_term.sum(axis=1))[word_lists.offsets.to_numpy()]
    counts = np.diff(token_offsets)[token_indices]
    occurrences = terms[is_term][concat_ranges(token_offsets[token_indices], counts)]
    text_indices = np.repeat(token_lists.value_parent_indices().to_numpy(), counts)
    pairs = np.sort(text_indices << 31 | occurrences)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs & (2**31 - 1), np.bincount(pairs >> 31, minlength=len(texts))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return a bounded sample with a random ``draw``, ``toxic`` label and ``terms`` per document."""
    valid_labels = materialize(
        labels.select(document_id(), col("toxic").cast("int"))
        .filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic")),
        "labels",
    )
    sampled_labels = bounded_sample(
        valid_labels.frame, uniform("doc_id"), settings.max_documents, valid_labels.rows
    )
    texts = documents.select(document_id(), text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = texts.select(uniform("doc_id", "text").alias("draw"), "toxic", "text")
    examples = materialize(
        texts.mapInArrow(_with_terms, _EXAMPLE_SCHEMA), "examples"
    ).frame

    sizes = examples.groupBy("draw").agg(F.sum(size("terms") + 1).alias("size"))
    running_totals = with_exclusive_prefix_sum(sizes, ["draw"], col("size"), "before")
    within_limit = running_totals.filter(
        col("before") + col("size") <= settings.max_terms
    )
    return examples.filter(
        col("draw") <= lit(within_limit.agg(F.max("draw")).first()[0])
    )


def _choose_vocabulary(examples: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    base_rate = examples.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    counts = materialize(
        examples.select(explode("terms").alias("term"), "toxic")
        .groupBy("term")
        .agg(count("*").alias("documents"), F.sum("toxic").alias("toxic"))
        .filter(col("documents") > 1),
        "term-counts",
    ).frame
    chi_square = (col("toxic") - col("documents") * base_rate) ** 2 / col("documents")
    predictive = counts.orderBy(chi_square.desc(), "term").limit(settings.telling_terms)
    frequent = counts.orderBy(desc("documents"), "term").limit(settings.frequent_terms)
    return np.unique(
        predictive.union(frequent).toArrow()["term"].to_numpy().astype(np.int64)
    )


def _with_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        terms, sizes = extract_term_sets(batch["text"])
        yield _build_example_batch(batch, terms, sizes_to_offsets(sizes))


def _filter_known_terms(
    examples: pa.RecordBatch, vocabulary: np.ndarray
) -> pa.RecordBatch:
    indices, is_known = _look_up_terms(
        examples["terms"].flatten().to_numpy(), vocabulary
    )
    offsets = sizes_to_offsets(examples["terms"].value_lengths().to_numpy())
    return _build_example_batch(
        examples, indices[is_known], sizes_to_offsets(is_known)[offsets]
    )


def _build_example_batch(
    batch: pa.RecordBatch, terms: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    term_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), terms.astype(np.int32)
    )
    return batch.select(["draw", "toxic"]).append_column("terms", term_lists)


def _look_up_terms(
    terms: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's vocabulary index (-1 if missing) and a mask of in-vocabulary terms."""
    matches = pc.index_in(pa.array(terms.ravel(), pa.int64()), pa.array(vocabulary))
    indices = matches.fill_null(-1).to_numpy().reshape(terms.shape)
    return indices, indices >= 0

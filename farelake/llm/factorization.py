"""A factorization machine (Rendle, ICDM 2010) over sparse binary features.

An example's logit is the sum of a bias, a weight per feature, and the dot product of the latent
factors of each feature pair. The interaction term is divided by the square root of the feature
count, so that spurious interactions in a long text do not dominate the other terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from farelake.llm.arrays import sizes_to_offsets, concat_ranges


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for minimizing log loss with Adam, soft-thresholding after each step.

    The penalties are L1 terms, relative to the loss summed over all examples. They zero out most
    features, so benign words do not accumulate into a high score in a long text.
    """

    factors: int = 4
    steps: int = 600
    batch_size: int = 512
    learning_rate: float = 0.1
    weight_penalty: float = 0.7
    factor_penalty: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a ``bias``, plus a ``weights`` entry and a ``factors`` column per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each example.

        ``features`` holds the concatenated feature indices, and ``sizes`` the count per example.
        """
        return self._forward(features, sizes)[0]

    def gradients(
        self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mean log loss gradients with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(features, sizes)
        errors = (probabilities - labels) / len(labels)
        scaled_errors = errors * _length_norm(sizes)

        def sum_by_feature(example_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                features, np.repeat(example_values, sizes), len(self.weights)
            )

        weighted_sums = np.array(
            [sum_by_feature(scaled_errors * sums) for sums in factor_sums]
        )
        factor_gradients = weighted_sums.reshape(
            self.factors.shape
        ) - self.factors * sum_by_feature(scaled_errors)
        return errors.sum(keepdims=True), sum_by_feature(errors), factor_gradients

    def _forward(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, list]:
        example_indices = np.repeat(np.arange(len(sizes)), sizes)

        def sum_by_example(feature_values: np.ndarray) -> np.ndarray:
            return np.bincount(example_indices, feature_values[features], len(sizes))

        factor_sums = [sum_by_example(factor) for factor in self.factors]
        sum_of_squares = sum_by_example(np.square(self.factors).sum(axis=0))
        interactions = (
            sum(np.square(sums) for sums in factor_sums) - sum_of_squares
        ) / 2
        logits = (
            self.bias
            + sum_by_example(self.weights)
            + interactions * _length_norm(sizes)
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit(
    features: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    training: TrainingSettings,
) -> FactorizationMachine:
    """Train a factorization machine. If ``features`` is empty, only the base rate is learned."""
    rng = np.random.default_rng(training.seed)
    num_examples = len(labels)
    base_rate = (labels.sum() + 0.1) / (num_examples + 1)
    model = FactorizationMachine(
        np.log([base_rate / (1 - base_rate)]),
        np.zeros(num_features),
        rng.normal(0, 0.05, (training.factors, num_features)),
    )
    if not len(features):
        return model

    offsets = sizes_to_offsets(sizes)
    # A feature's penalty grows with the square root of its count in negative examples, as does its
    # spurious correlation with the label. This favors features that are rare in negative examples.
    negative_counts = np.bincount(
        features[np.repeat(labels == 0, sizes)], minlength=num_features
    )
    penalty_scale = np.sqrt((negative_counts + 1) * base_rate) / num_examples
    optimizers = (
        _ProximalAdam(model.bias, 0),
        _ProximalAdam(model.weights, training.weight_penalty * penalty_scale),
        _ProximalAdam(model.factors, training.factor_penalty * penalty_scale),
    )
    for step in range(training.steps):
        progress = step / training.steps
        batch_indices = rng.choice(
            num_examples, min(training.batch_size, num_examples), replace=False
        )
        batch = features[
            concat_ranges(offsets[batch_indices], sizes[batch_indices])
        ].astype(np.intp)
        gradients = model.gradients(batch, sizes[batch_indices], labels[batch_indices])
        for optimizer, gradient in zip(optimizers, gradients):
            # Warm up the penalties, because the factors cannot recover once they are all zero.
            optimizer.step(
                gradient, training.learning_rate * (1 - progress), min(3 * progress, 1)
            )
    return model


class _ProximalAdam:
    """Adam with a proximal step for an L1 penalty. Updates ``values`` in place."""

    def __init__(self, values: np.ndarray, penalty: np.ndarray | float) -> None:
        self.values, self.penalty = values, penalty
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)
        self.steps = 0

    def step(
        self, gradient: np.ndarray, learning_rate: float, warmup_factor: float
    ) -> None:
        self.steps += 1
        self.mean += (gradient - self.mean) * max(0.1, 1 / self.steps)
        self.square += (np.square(gradient) - self.square) * max(0.01, 1 / self.steps)
        step_sizes = learning_rate / (np.sqrt(self.square) + 1e-8)
        updated = self.values - step_sizes * self.mean
        magnitudes = np.abs(updated) - step_sizes * self.penalty * warmup_factor
        self.values[...] = np.sign(updated) * np.maximum(magnitudes, 0)


def _length_norm(sizes: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(sizes, 1))

"""A factorization machine over sets of hashed terms (Rendle, "Factorization Machines", 2010).

A text's log-odds are the sum of a bias, a linear weight per term, and the dot product of the
latent factors of each term pair. A typical text has on the order of 100,000 pairs, whose noise
would mask the few informative ones. The linear weights are therefore fitted first. Factors are
then learned only for the highest-weighted terms and for terms in pairs that significantly explain
the linear model's residuals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

_VALIDATION_INTERVAL = 5

# Minimum reduction in squared error required to use factors, equal to one misclassification.
# Linear weights generalise better than interactions, so near ties favour the linear model.
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    Attributes:
        rank: Number of latent factors per interaction term. With 0, this is logistic regression.
        epochs: Number of passes over the examples.
        batches: Number of mini-batches per epoch.
        weight_rate: Learning rate for the bias and the weights.
        factor_rate: Learning rate for the factors.
        weight_penalty: L1 regularisation strength. It is scaled by the square root of a term's
            document frequency, the rate at which chance agreement with the labels grows.
        penalty_trials: Multipliers of that penalty to try when fitting with factors.
        heavy_terms: Number of terms with the largest absolute weights that get factors without a
            significance test.
        screened_terms: Number of most frequent terms to screen for interactions. Half as many of
            the terms most associated with the labels are also screened.
    """

    rank: int = 8
    epochs: int = 12
    batches: int = 64
    weight_rate: float = 1.0
    factor_rate: float = 1.0
    weight_penalty: float = 0.2
    penalty_trials: tuple[float, ...] = (0.5, 1, 4)
    heavy_terms: int = 32
    screened_terms: int = 1024


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: sorted active ``terms``, each with a row of ``weights`` and ``factors``."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, terms: np.ndarray) -> float:
        """Predict the probability of label 1 for a text with the given distinct terms."""
        log_odds = self.bias
        if len(self.terms) and len(terms):
            indices = self.terms.searchsorted(terms)
            indices = indices[self.terms.take(indices, mode="clip") == terms]
            factors = self.factors[indices]
            interactions = (
                np.square(factors.sum(axis=0)).sum() - np.square(factors).sum()
            ) / 2
            log_odds += float(self.weights[indices].sum() + interactions)
        return float(_sigmoid(log_odds))


def fit_factorization_machine(
    examples: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    """Minimise the regularised logistic loss on the examples, each an array of distinct terms.

    The penalty leaves most weights at zero, so that neither label noise nor text length alone
    drives a prediction. Factors are kept only if they lower the loss on a held-out fifth of the
    examples. Training is deterministic for the same examples in the same order.
    """
    terms = np.unique(_concat_examples(examples), return_counts=True)[0]
    n_batches = min(config.batches, len(examples))
    batches = [
        _SparseBatch(examples[i::n_batches], labels[i::n_batches], terms)
        for i in range(n_batches)
    ]
    interaction_ids = np.empty(0, np.intp)
    if config.rank and n_batches >= _VALIDATION_INTERVAL:
        interaction_ids, config = _tune_hyperparameters(batches, terms, config)
    return _run_gradient_descent(batches, terms, interaction_ids, config)


def pairwise_interaction_sums(features: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Sum the factor dot products over all term pairs in each row of a binary feature matrix."""
    squares = features @ np.square(factors).sum(axis=1)
    return (np.square(features @ factors).sum(axis=1) - squares) / 2


def pairwise_interaction_gradients(
    features: np.ndarray, factors: np.ndarray, errors: np.ndarray
) -> np.ndarray:
    """Return the factor gradients of ``errors @ pairwise_interaction_sums(features, factors)``."""
    weighted = features.T * errors
    return weighted @ (features @ factors) - factors * weighted.sum(
        axis=1, keepdims=True
    )


def _tune_hyperparameters(
    batches: list[_SparseBatch], terms: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, TrainingConfig]:
    """Choose the interaction term indices and the config by validation loss."""
    train_batches = [
        batch for i, batch in enumerate(batches) if i % _VALIDATION_INTERVAL
    ]

    def validation_loss(model: FactorizationMachine) -> float:
        return sum(
            np.square(batch.errors(model)).sum()
            for batch in batches[::_VALIDATION_INTERVAL]
        )

    no_interactions = np.empty(0, np.intp)
    linear_model = _run_gradient_descent(train_batches, terms, no_interactions, config)
    trials = [(validation_loss(linear_model) - _MIN_GAIN, no_interactions, config)]
    interaction_ids = _select_interaction_terms(
        train_batches,
        linear_model,
        _screen_terms(train_batches, len(terms), config.screened_terms),
    )
    top_indices = np.argsort(-np.abs(linear_model.weights), kind="stable")[
        : config.heavy_terms
    ]
    interaction_ids = np.union1d(
        interaction_ids, terms.searchsorted(linear_model.terms[top_indices])
    )
    for multiplier in config.penalty_trials:
        trial_config = replace(
            config, weight_penalty=config.weight_penalty * multiplier
        )
        trials.append(
            (
                validation_loss(
                    _run_gradient_descent(
                        train_batches, terms, interaction_ids, trial_config
                    )
                ),
                interaction_ids,
                trial_config,
            )
        )
    return min(trials, key=lambda trial: trial[0])[1:]


def _screen_terms(batches: list[_SparseBatch], vocab_size: int, k: int) -> np.ndarray:
    """Select the ``k`` most frequent terms and the ``k // 2`` most associated with the labels."""
    positive_rate = np.concatenate([batch.labels for batch in batches]).mean()
    frequencies = _count_term_frequencies(batches, vocab_size)
    residual_sums = np.zeros(vocab_size)
    for batch in batches:
        residual_sums[batch.terms] += batch.by_term(batch.labels - positive_rate)
    by_association = np.argsort(
        -np.abs(residual_sums) / np.sqrt(frequencies + 4), kind="stable"
    )
    return np.union1d(
        np.argsort(-frequencies, kind="stable")[:k], by_association[: k // 2]
    )


def _select_interaction_terms(
    batches: list[_SparseBatch],
    linear_model: FactorizationMachine,
    candidates: np.ndarray,
) -> np.ndarray:
    """Select the terms in pairs whose gradient exceeds the maximum expected by chance.

    This is a score test on each pair. Features are centred so that a term's main effect is not
    mistaken for an interaction.
    """
    totals = sum(batch.present(candidates).sum(axis=0) for batch in batches)
    means = totals / sum(len(batch.labels) for batch in batches)
    gradients, variances = np.zeros((2, len(candidates), len(candidates)), np.float32)
    for batch in batches:
        centred = batch.present(candidates) - means
        weighted = centred.T * batch.errors(linear_model)
        gradients += weighted @ centred
        variances += np.square(weighted) @ np.square(centred)
    np.fill_diagonal(gradients, 0)
    threshold = 4 * math.log(len(candidates) + 1)
    return candidates[
        (np.square(gradients) > threshold * (variances + 0.05)).any(axis=1)
    ]


def _run_gradient_descent(
    batches: list[_SparseBatch],
    terms: np.ndarray,
    interaction_ids: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Jointly fit the bias, all linear weights and the factors for ``interaction_ids``."""
    penalty_scale = np.sqrt(
        _count_term_frequencies(batches, len(terms)) + 4, dtype=np.float32
    )
    penalty_scale[interaction_ids] = 0
    labels = _concat_examples([batch.labels for batch in batches])
    prior = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    initial_factors = (
        np.random.default_rng(0).standard_normal(
            (len(interaction_ids), config.rank), np.float32
        )
        / 10
    )
    bias = _DualAveraging(np.full((1, 1), prior, np.float32), config.weight_rate)
    weights = _DualAveraging(np.zeros((len(terms), 1), np.float32), config.weight_rate)
    factors = _DualAveraging(initial_factors, config.factor_rate)
    batch_features = [batch.present(interaction_ids) for batch in batches]
    all_rows = slice(None)

    for _ in range(config.epochs):
        weights.charge(config.weight_penalty * penalty_scale)
        for batch, features in zip(batches, batch_features, strict=True):
            current_factors = factors.values(all_rows)
            linear = bias.values(all_rows).item() + batch.by_example(
                weights.values(batch.terms)[:, 0]
            )
            errors = (
                _sigmoid(linear + pairwise_interaction_sums(features, current_factors))
                - batch.labels
            )
            bias.step(all_rows, errors.sum().reshape(1, 1))
            weights.step(batch.terms, batch.by_term(errors)[:, None])
            factors.step(
                all_rows,
                pairwise_interaction_gradients(features, current_factors, errors),
            )

    final_weights = weights.values(all_rows)[:, 0]
    final_factors = np.zeros((len(terms), config.rank), np.float32)
    final_factors[interaction_ids] = factors.values(all_rows)
    is_active = (final_weights != 0) | final_factors.any(axis=1)
    return FactorizationMachine(
        bias.values(all_rows).item(),
        terms[is_active],
        final_weights[is_active],
        final_factors[is_active],
    )


def _count_term_frequencies(batches: list[_SparseBatch], vocab_size: int) -> np.ndarray:
    frequencies = np.zeros(vocab_size)
    for batch in batches:
        frequencies[batch.terms] += batch.by_term(np.ones_like(batch.labels))
    return frequencies


class _DualAveraging:
    """An optimiser that keeps each row at zero until its accumulated gradient exceeds its penalty.

    See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
    """

    def __init__(self, start: np.ndarray, learning_rate: float) -> None:
        self._penalties = np.zeros(len(start), np.float32)
        self._pulls = start / learning_rate
        self._rate = learning_rate
        self._squares = np.ones(len(start), np.float32)

    def values(self, rows: Sequence[int] | slice) -> np.ndarray:
        duals = self._pulls[rows]
        norms = np.sqrt(np.einsum("ij,ij->i", duals, duals))
        shrinkage = np.maximum(norms - self._penalties[rows], 0) / np.maximum(
            norms, 1e-12
        )
        return duals * (shrinkage * self._rate / np.sqrt(self._squares[rows]))[:, None]

    def charge(self, penalties: np.ndarray) -> None:
        """Add one epoch's penalties, reduced for large-norm rows to limit shrinkage bias."""
        self._penalties += penalties / (
            1 + np.square(self.values(slice(None))).sum(axis=1)
        )

    def step(self, rows: Sequence[int], gradients: np.ndarray) -> None:
        self._pulls[rows] -= gradients
        self._squares[rows] += np.einsum("ij,ij->i", gradients, gradients)


class _SparseBatch:
    """A mini-batch stored as a sparse binary matrix, with a column for each of its ``terms``."""

    def __init__(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, known: np.ndarray
    ):
        sizes = np.array([len(example) for example in examples])
        unique_terms, columns = np.unique(
            _concat_examples(examples), return_inverse=True
        )
        self.terms = known.searchsorted(unique_terms)
        self.labels = labels.astype(np.float32)
        self._examples = examples
        self._rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self._columns = columns.astype(np.int32)

    def by_example(self, term_values: np.ndarray) -> np.ndarray:
        return _sums(term_values, self._columns, self._rows, len(self.labels))

    def by_term(self, example_values: np.ndarray) -> np.ndarray:
        return _sums(example_values, self._rows, self._columns, len(self.terms))

    def present(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the dense binary feature matrix for ``term_ids``, which must be sorted."""
        is_selected = np.isin(self.terms, term_ids)[self._columns]
        columns = term_ids.searchsorted(self.terms)[self._columns[is_selected]]
        dense = np.zeros((len(self.labels), len(term_ids)), np.float32)
        dense[self._rows[is_selected], columns] = 1
        return dense

    def errors(self, model: FactorizationMachine) -> np.ndarray:
        return (
            np.fromiter(map(model.probability, self._examples), np.float32)
            - self.labels
        )


def _sums(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    return np.bincount(targets, values.astype(np.float64).take(sources), size).astype(
        np.float32
    )


def _concat_examples(examples: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *examples])


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2

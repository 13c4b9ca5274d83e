"""A log-bilinear model that predicts a symbol from the preceding symbols.

Context embeddings are multiplied by position-specific matrices and summed into a predicted vector.
A symbol's score is the dot product of its embedding with that vector, plus a bias and its log
unigram probability. Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012), which
avoids computing the softmax normalizer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Examples in a group share their noise samples, so one matrix product computes all noise scores.
_GROUP, _BATCH, _NOISE = 32, 4096, 12
_LEARNING_RATE = 0.08
_TOKENS_AT_ONCE, _CONTEXTS_AT_ONCE = 8192, 64

# Maximum number of contexts in a scorer's normalizer cache (50 MB).
KNOWN_CONTEXTS = 1 << 22


@dataclass(frozen=True)
class LogBilinear:
    """`shares` is the symbols' unigram distribution, and `weights` holds all parameters."""

    shares: np.ndarray
    context: int
    dimension: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, unigram_probs: np.ndarray, context: int, dimension: int
    ) -> LogBilinear:
        """Initialize a model that predicts the unigram distribution in every context."""
        n_params = len(unigram_probs) * (2 * dimension + 1) + context * dimension**2
        model = cls(unigram_probs, context, dimension, np.zeros(n_params, np.float32))
        input_embeddings, position_weights, _, _ = model.parts(model.weights)
        input_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.1, input_embeddings.shape
        )
        position_weights[:] = np.tile(np.eye(dimension), (context, 1)) / context
        return model

    def parts(self, flat_params: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the input embeddings, position matrices, output embeddings and biases."""
        n_symbols = len(self.shares)
        rows = flat_params[n_symbols:].reshape(-1, self.dimension)
        return (
            rows[:n_symbols],
            rows[n_symbols:-n_symbols],
            rows[-n_symbols:],
            flat_params[:n_symbols],
        )

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        squared_grad_sum: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad epoch, updating the weights and `squared_grad_sum` in place."""
        noise_cdf = np.cumsum(self.shares)[:-1]
        shuffled_indices = rng.permutation(len(targets))
        for start in range(0, len(shuffled_indices), _BATCH):
            batch = shuffled_indices[start : start + _BATCH]
            groups = np.resize(batch, (-(-len(batch) // _GROUP), _GROUP))
            noise = noise_cdf.searchsorted(rng.random((len(groups), _NOISE)))
            gradient = self.gradient(contexts[groups], targets[groups], noise)
            squared_grad_sum += gradient**2
            self.weights[:] += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE log-likelihood gradient over each group's targets and noise samples."""
        input_embeddings, position_weights, output_embeddings, biases = self.parts(
            self.weights
        )
        context_vectors = input_embeddings.take(contexts, axis=0).reshape(
            targets.size, -1
        )
        predicted = (context_vectors @ position_weights).reshape(*targets.shape, -1)
        target_vectors = output_embeddings.take(targets, axis=0)
        noise_vectors = output_embeddings.take(noise, axis=0)
        logit_offsets = biases - np.log(noise.shape[1], dtype=biases.dtype)
        target_error = _sigmoid(
            -np.einsum("ged,ged->ge", predicted, target_vectors)
            - logit_offsets[targets]
        )[..., None]
        noise_error = _sigmoid(
            predicted @ noise_vectors.mT + logit_offsets[noise][:, None]
        )
        grad_predicted = (
            target_error * target_vectors - noise_error @ noise_vectors
        ).reshape(targets.size, -1)

        gradient = np.zeros_like(self.weights)
        grad_inputs, grad_positions, grad_outputs, grad_biases = self.parts(gradient)
        grad_positions[:] = context_vectors.T @ grad_predicted
        _scatter_add_rows(grad_inputs, contexts, grad_predicted @ position_weights.T)
        _scatter_add_rows(grad_outputs, targets, target_error * predicted)
        _scatter_add_rows(grad_outputs, noise, -(noise_error.mT @ predicted))
        _scatter_add_rows(grad_biases[:, None], targets, target_error)
        _scatter_add_rows(grad_biases[:, None], noise, -noise_error.sum(axis=1))
        return gradient


class Scorer:
    """Compute normalized probabilities, caching normalizers because each sums over all symbols."""

    def __init__(self, model: LogBilinear) -> None:
        self._inputs, self._positions, self._outputs, biases = model.parts(
            model.weights
        )
        self._priors = biases + np.log(model.shares)
        self.context = model.context
        self._shape = [len(model.shares)] * model.context
        self._keys = np.full(min(math.prod(self._shape), KNOWN_CONTEXTS), -1)
        self._normalizers = np.zeros(len(self._keys), np.float32)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each target's probability given its context."""
        n_batches = len(targets) // _TOKENS_AT_ONCE + 1
        batches = np.array_split(contexts, n_batches), np.array_split(
            targets, n_batches
        )
        return np.concatenate(list(map(self._score_batch, *batches)))

    def _score_batch(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        context_vectors = self._inputs.take(contexts, axis=0).reshape(
            -1, len(self._positions)
        )
        predicted = context_vectors @ self._positions
        keys = np.ravel_multi_index(contexts.T, self._shape)
        slots = keys % len(self._keys)
        normalizers = self._normalizers[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        normalizers[misses] = self._normalize(predicted[misses])
        self._keys[slots[misses]], self._normalizers[slots[misses]] = (
            keys[misses],
            normalizers[misses],
        )
        scores = np.einsum("td,td->t", predicted, self._outputs.take(targets, axis=0))
        return scores + self._priors[targets] - normalizers

    def _normalize(self, predicted: np.ndarray) -> np.ndarray:
        """Return each row's log-sum-exp over all symbols, in float32 except for extreme values."""
        output_weights = self._outputs.T.copy()
        priors = np.exp(self._priors).astype(np.float32)
        chunks = np.array_split(predicted, len(predicted) // _CONTEXTS_AT_ONCE + 1)
        with np.errstate(all="ignore"):
            chunk_scores = (chunk @ output_weights for chunk in chunks)
            log_normalizers = np.log(
                np.concatenate(
                    [np.exp(scores, out=scores) @ priors for scores in chunk_scores]
                )
            )
        is_extreme = ~(np.abs(log_normalizers) < 60)
        log_normalizers[is_extreme] = np.logaddexp.reduce(
            predicted[is_extreme] @ output_weights + self._priors, axis=1
        )
        return log_normalizers


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add `values` at row indices that may repeat. `np.add.at` is only fast on flat arrays."""
    width = table.shape[1]
    flat_indices = row_indices.reshape(-1, 1) * width + np.arange(width)
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())

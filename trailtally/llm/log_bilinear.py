"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the context symbols are linearly projected to a predicted vector. A symbol's logit is the dot
product of that vector with its output embedding, plus a bias and its unigram log-probability. Training only
discriminates true symbols from noise samples; scoring normalises over the full vocabulary.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

_NOISE_SAMPLES = 16
_GROUP_ROWS = 64
_BATCH_ROWS = 1024
_PRODUCT_ROWS = 128


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model. ``weights`` stacks the input embeddings, projection matrix, output embeddings and biases."""

    unigram: np.ndarray
    context: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, context: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the ``unigram`` distribution for every context."""
        n_symbols = len(unigram)
        n_rows = 2 * n_symbols + 1 + context * dimensions + -(-n_symbols // dimensions)
        model = cls(unigram, context, np.zeros((n_rows, dimensions), np.float32))
        input_embeddings, projection, _, _ = model._parts(model.weights)
        input_embeddings[:] = np.random.default_rng(seed).normal(
            0, 0.1, input_embeddings.shape
        )
        projection[:] = np.tile(np.eye(dimensions), (context, 1))
        return model

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the preceding symbols at each position, nearest first, padded with a start-of-text symbol."""
        position = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
        lags = range(1, self.context + 1)
        return np.column_stack(
            [
                np.where(position >= lag, np.roll(symbols, lag), len(self.unigram))
                for lag in lags
            ]
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's natural log-probability, computing the normaliser once per distinct context."""
        input_embeddings, projection, output_embeddings, bias = self._parts(
            self.weights
        )
        bias = bias + np.log(self.unigram).astype(np.float32)
        distinct_contexts, inverse = _distinct_rows(contexts, len(self.unigram) + 1)
        predicted = np.empty((len(distinct_contexts), projection.shape[1]), np.float32)
        log_normaliser = np.empty(len(distinct_contexts))
        output_embeddings_t = np.ascontiguousarray(output_embeddings.T)
        exp_bias = np.exp(bias)
        for batch in _make_slices(len(distinct_contexts), _PRODUCT_ROWS):
            predicted[batch] = (
                input_embeddings.take(distinct_contexts[batch], axis=0).reshape(
                    -1, len(projection)
                )
                @ projection
            )
            logits = predicted[batch] @ output_embeddings_t
            max_logits = logits.max(axis=1)
            logits -= max_logits[:, None]
            log_normaliser[batch] = max_logits + np.log(
                np.exp(logits, out=logits) @ exp_bias
            )
        log_probs = bias[symbols] - log_normaliser[inverse]
        for batch in _make_slices(len(symbols), 4 * _BATCH_ROWS):
            log_probs[batch] += _rowwise_dot(
                predicted.take(inverse[batch], axis=0),
                output_embeddings.take(symbols[batch], axis=0),
            )
        return log_probs

    def contrastive_gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss for ``symbols``. Each group of examples shares one row of ``noise``."""
        input_embeddings, projection, output_embeddings, bias = self._parts(
            self.weights
        )
        context_vectors = input_embeddings.take(contexts, axis=0).reshape(
            len(symbols), -1
        )
        predicted = context_vectors @ projection
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        true_vectors = output_embeddings.take(symbols, axis=0)
        noise_vectors = output_embeddings.take(noise, axis=0)
        log_odds = bias - np.float32(np.log(noise.shape[1]))
        true_error = (
            _sigmoid(_rowwise_dot(predicted, true_vectors) + log_odds[symbols]) - 1
        )
        noise_error = _sigmoid(grouped @ noise_vectors.mT + log_odds[noise][:, None])
        grad_predicted = true_error[:, None] * true_vectors + (
            noise_error @ noise_vectors
        ).reshape(predicted.shape)

        # An unpickled array has its own dtype instance, which puts ``np.add.at`` on a much slower code path.
        gradient = np.zeros(self.weights.shape, self.weights.dtype.type)
        grad_inputs, grad_projection, grad_outputs, grad_bias = self._parts(gradient)
        grad_projection[:] = context_vectors.T @ grad_predicted
        _scatter_add(grad_inputs, contexts, grad_predicted @ projection.T)
        _scatter_add(grad_outputs, symbols, true_error[:, None] * predicted)
        _scatter_add(grad_outputs, noise, noise_error.mT @ grouped)
        np.add.at(grad_bias, symbols, true_error)
        np.add.at(grad_bias, noise.ravel(), noise_error.sum(axis=1).ravel())
        return gradient

    def _parts(
        self, stacked: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        n_symbols = len(self.unigram)
        outputs_start = n_symbols + 1 + self.context * stacked.shape[1]
        output_embeddings = stacked[outputs_start : outputs_start + n_symbols]
        bias = stacked[outputs_start + n_symbols :]
        return (
            stacked[: n_symbols + 1],
            stacked[n_symbols + 1 : outputs_start],
            output_embeddings,
            bias.reshape(-1)[:n_symbols],
        )


class ContrastiveTrainer:
    """Trains a copy of a model with AdaGrad."""

    def __init__(
        self, model: LogBilinear, learning_rate: float, seed: list[int]
    ) -> None:
        self.model = replace(model, weights=model.weights.copy())
        self.examples = 0
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._squares = np.ones_like(model.weights)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        """Run one training pass over the shuffled examples, padding the last group with the first examples."""
        n_groups = -(-len(symbols) // _GROUP_ROWS)
        shuffled_indices = np.resize(
            self._random.permutation(len(symbols)), (n_groups, _GROUP_ROWS)
        )
        noise = self._random.choice(
            len(self.model.unigram), (n_groups, _NOISE_SAMPLES), p=self.model.unigram
        )
        for batch in _make_slices(n_groups, _BATCH_ROWS // _GROUP_ROWS):
            row_indices = shuffled_indices[batch].ravel()
            gradient = self.model.contrastive_gradient(
                contexts.take(row_indices, axis=0), symbols[row_indices], noise[batch]
            )
            self._squares += np.square(gradient)
            gradient *= self._learning_rate
            gradient /= np.sqrt(self._squares)
            self.model.weights[:] -= gradient
        self.examples += len(symbols)


def _make_slices(size: int, step: int) -> list[slice]:
    return [slice(start, start + step) for start in range(0, size, step)]


def _distinct_rows(rows: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.zeros(len(rows), np.int64)
    for column in rows.T:
        inverse = (
            pa.array(inverse * base + column)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    distinct = np.empty((inverse.max(initial=-1) + 1, rows.shape[1]), np.int64)
    distinct[inverse] = rows
    return distinct, inverse


def _scatter_add(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to ``table[row_indices]``, accumulating duplicate indices. ``np.add.at`` is only fast in 1-D."""
    flat_indices = row_indices.reshape(-1, 1) * table.shape[1] + np.arange(
        table.shape[1]
    )
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

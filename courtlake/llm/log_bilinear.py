"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are projected linearly to a predicted vector. Its dot product with a
symbol's output embedding scores that symbol relative to its unigram prior. Symbols are grouped
into classes with their own output embeddings, so exact normalisation takes two small softmaxes:
one over the classes and one within a class (Baltescu and Blunsom, 2015). Each symbol embedding is
the sum of a symbol vector and a family vector, so rare symbols benefit from parameter sharing
(Botha and Blunsom, 2014).
"""

from math import isqrt

import numpy as np

# Minimum number of symbols in a model.
SYMBOLS = 64 * 64
# Padding symbol for context positions before the start of a text.
START = -1
CONTEXT = 3
DIMENSIONS = 16

NOISE_SAMPLES = 8
LEARNING_RATE = 0.1
TOKENS_PER_STEP = 2048
# This many tokens share their noise samples, which turns the noise terms into matrix products.
TOKENS_PER_DRAW = 16

_MIXING_ROWS = CONTEXT * DIMENSIONS
_TOKENS_PER_SOFTMAX = 2048
# Small enough for a block of scores to fit in the CPU cache.
_TOKENS_PER_PRODUCT = 128
_SAFE_TOTAL = 1e25


def network_size(num_symbols: int) -> int:
    """Return the smallest model size that fits `num_symbols` in n classes of n symbols each."""
    return (isqrt(max(num_symbols, SYMBOLS) - 1) + 1) ** 2


class LogBilinear:
    """Next-symbol prediction model. Before training, probabilities are proportional to `masses`.

    `masses` and `families` have one entry per symbol, with a length given by `network_size`.
    `state[0]` holds the weights and `state[1]` their accumulated squared gradients.
    """

    def __init__(
        self,
        masses: np.ndarray,
        state: np.ndarray | None = None,
        families: np.ndarray | None = None,
    ):
        self.masses = masses
        self.families = (
            np.zeros(len(masses), np.int64) if families is None else families
        )
        self._width = isqrt(len(masses))
        # Row offsets of the embedding blocks. The context matrices and START embedding come first.
        self._inputs = _MIXING_ROWS + 1
        self._outputs = self._inputs + len(masses)
        self._classes = self._outputs + len(masses)
        self._shared = self._classes + self._width
        self._family_of = np.zeros(self._shared, np.int32)
        self._family_of[self._inputs : self._outputs] = 2 * self.families + 1
        self._family_of[self._outputs : self._classes] = 2 * self.families + 2
        self.state = (
            self._initial_state() if state is None else state.astype(np.float32)
        )

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one epoch of AdaGrad over the given tokens in shuffled mini-batches."""
        order = rng.permutation(len(targets))
        order = np.resize(order, -(-len(order) // TOKENS_PER_DRAW) * TOKENS_PER_DRAW)
        noise_shape = (len(order) // TOKENS_PER_DRAW, NOISE_SAMPLES)
        noise = rng.choice(
            len(self.masses), noise_shape, p=self.masses / self.masses.sum()
        )
        for start in range(0, len(order), TOKENS_PER_STEP):
            batch_indices = order[start : start + TOKENS_PER_STEP]
            batch_noise = noise[start // TOKENS_PER_DRAW :][
                : len(batch_indices) // TOKENS_PER_DRAW
            ]
            self._step(
                contexts.take(batch_indices, 0), targets[batch_indices], batch_noise
            )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target, normalised over all symbols."""
        masses = np.maximum(self.masses, 1e-30).reshape(self._width, -1)
        class_masses = masses.sum(axis=1)
        vectors = self._vectors(np.arange(self._shared))
        # The last component of an output vector is a bias, so add the log prior to it.
        vectors[self._outputs : self._classes, -1] += np.log(
            masses / class_masses[:, None]
        ).ravel()
        vectors[self._classes :, -1] += np.log(class_masses / class_masses.sum())
        outputs = vectors[self._outputs : self._classes].reshape(
            self._width, -1, DIMENSIONS
        )
        classes, members = np.divmod(targets, self._width)
        class_order = np.argsort(classes.astype(np.uint16), kind="stable")
        log_probs = np.empty(len(targets))
        for class_id, token_indices in enumerate(
            np.split(class_order, np.bincount(classes).cumsum()[:-1])
        ):
            for start in range(0, len(token_indices), _TOKENS_PER_SOFTMAX):
                batch_indices = token_indices[start : start + _TOKENS_PER_SOFTMAX]
                predicted = self._predict(
                    vectors, self._inputs + contexts.take(batch_indices, 0)
                )[1]
                class_log_probs = _log_softmax(
                    vectors[self._classes :], predicted, class_id
                )
                member_log_probs = _log_softmax(
                    outputs[class_id], predicted, members[batch_indices]
                )
                log_probs[batch_indices] = class_log_probs + member_log_probs
        return log_probs

    def _step(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> None:
        """Take one NCE step, contrasting the targets and their classes with unigram noise.

        Updates are sparse, so the cost of a step barely depends on model size.
        """
        symbol_rows = [self._outputs + symbols for symbols in (targets, noise)]
        class_rows = [
            self._classes + symbols // self._width for symbols in (targets, noise)
        ]
        active_rows = [self._inputs + contexts, *symbol_rows, *class_rows]
        rows, (contexts, *outputs) = _compact_indices(active_rows, self._shared)
        vectors = self._vectors(rows)
        grad = np.zeros_like(vectors)
        context_vectors, predicted = self._predict(vectors, contexts)
        predicted_by_draw = predicted.reshape(len(noise), -1, DIMENSIONS)
        predicted_grad = np.zeros_like(predicted)
        for target_rows, noise_rows in (outputs[:2], outputs[2:]):
            target_vectors = vectors.take(target_rows, 0)
            noise_vectors = vectors.take(noise_rows, 0)
            target_error = 1 - _nce_data_probability(
                np.einsum("ij,ij->i", predicted, target_vectors)
            )
            target_error = target_error.repeat(DIMENSIONS).reshape(predicted.shape)
            noise_error = _nce_data_probability(
                predicted_by_draw @ noise_vectors.mT.copy()
            )
            predicted_grad += target_error * target_vectors - (
                noise_error @ noise_vectors
            ).reshape(-1, DIMENSIONS)
            _scatter_add_rows(grad, target_rows, target_error * predicted)
            _scatter_add_rows(grad, noise_rows, -(noise_error.mT @ predicted_by_draw))
        predicted_grad[:, -1] = 0
        _scatter_add_rows(
            grad, contexts, predicted_grad @ self.state[0, :_MIXING_ROWS].T
        )
        families, (family_indices,) = _compact_indices(
            [self._family_of[rows]], self.state.shape[1] - self._shared
        )
        family_grad = np.zeros((len(families), DIMENSIONS), np.float32)
        _scatter_add_rows(family_grad, family_indices, grad)
        self._ascend(rows, grad)
        self._ascend(self._shared + families, family_grad)
        self._ascend(np.arange(_MIXING_ROWS), context_vectors.T @ predicted_grad)

    def _ascend(self, rows: np.ndarray, grad: np.ndarray) -> None:
        weights, squared_sums = self.state
        updated_sums = squared_sums.take(rows, 0) + grad * grad
        _put_rows(squared_sums, rows, updated_sums)
        _put_rows(
            weights,
            rows,
            weights.take(rows, 0) + LEARNING_RATE * grad / np.sqrt(updated_sums),
        )

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        weights = self.state[0]
        return weights.take(rows, 0) + weights.take(
            self._shared + self._family_of[rows], 0
        )

    def _predict(
        self, vectors: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context vectors and predictions. Each prediction ends in 1 for the bias."""
        context_vectors = vectors.take(contexts, 0).reshape(len(contexts), -1)
        predicted = context_vectors @ self.state[0, :_MIXING_ROWS]
        predicted[:, -1] = 1
        return context_vectors, predicted

    def _initial_state(self) -> np.ndarray:
        weights = np.zeros(
            (self._shared + self._family_of.max() + 1, DIMENSIONS), np.float32
        )
        inputs = weights[_MIXING_ROWS : self._outputs]
        inputs[:] = np.random.default_rng(0).normal(0, 0.1, inputs.shape)
        weights[:_MIXING_ROWS] = np.tile(np.eye(DIMENSIONS), (CONTEXT, 1)) / 2
        return np.stack([weights, np.ones_like(weights)])


def _compact_indices(
    arrays: list[np.ndarray], size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct values in `arrays`, and each array remapped to indices into them.

    All values must be less than `size`.
    """
    is_present = np.zeros(size, bool)
    index_map = np.empty(size, np.int64)
    for values in arrays:
        is_present[values] = True
    distinct = np.flatnonzero(is_present)
    index_map[distinct] = np.arange(len(distinct))
    return distinct, [index_map[values] for values in arrays]


def _nce_data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the NCE posterior P(data | sample), given model-to-noise log-likelihood ratios."""
    return 1 / (1 + NOISE_SAMPLES * np.exp(-scores.clip(-30, 30)))


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to `matrix[rows]` in place, accumulating over duplicate indices.

    Indexing dominates the cost, so each pair of floats is added as one complex number.
    """
    column_pairs = matrix.view(np.complex64).T
    for column, updates in zip(
        column_pairs, values.view(np.complex64).reshape(-1, len(column_pairs)).T
    ):
        np.add.at(column, rows.ravel(), updates)


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign `matrix[rows] = values`, copying each row as one contiguous block."""
    row_dtype = f"V{matrix.strides[0]}"
    matrix.view(row_dtype).put(rows, values.view(row_dtype))


def _log_softmax(
    outputs: np.ndarray, predicted: np.ndarray, targets: np.ndarray | int
) -> np.ndarray:
    """Return the log-probability of the target row of `outputs` for each `predicted` vector.

    The maximum score is subtracted only when the sum of exponentials risks overflow or underflow.
    """
    exp_sums = np.empty(len(predicted), np.float32)
    ones = np.ones(len(outputs), np.float32)
    outputs_t = outputs.T.copy()
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(predicted), _TOKENS_PER_PRODUCT):
            block = slice(start, start + _TOKENS_PER_PRODUCT)
            scores = predicted[block] @ outputs_t
            np.matmul(np.exp(scores, out=scores), ones, out=exp_sums[block])
    target_scores = np.einsum("...i,...i", predicted, outputs.take(targets, 0))
    if 1 / _SAFE_TOTAL < exp_sums.min() <= exp_sums.max() < _SAFE_TOTAL:
        return target_scores - np.log(exp_sums)
    scores = predicted @ outputs_t
    scores -= scores.max(axis=1, keepdims=True)
    return scores[np.arange(len(scores)), targets] - np.log(np.exp(scores) @ ones)

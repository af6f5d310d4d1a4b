"""A small causal self-attention network in NumPy: one head, one feed-forward layer, and a softmax over classes.

It takes windows of `WINDOW_SIZE` subwords and predicts the next subword at each of the last `STRIDE` positions. The
first `OVERLAP` positions are context already predicted by the previous window. With a single head, the query and key
projections are fused into one matrix, and the value projection is fused into the feed-forward layer.
"""

from collections.abc import Iterable
from math import prod
from typing import NamedTuple

import numpy as np

STRIDE, OVERLAP = 16, 8
WINDOW_SIZE = STRIDE + OVERLAP
EMBEDDINGS = 4096
WIDTH = 16
HIDDEN = 32
CLASSES = 33
# Batches are processed in tiles of this many windows so that the activations fit in the per-core CPU cache.
WINDOWS_PER_TILE = 49

_TILE_COLUMNS = WINDOWS_PER_TILE * STRIDE
_CACHE_LINE = 64
_DISTANCES = np.arange(OVERLAP, WINDOW_SIZE) - np.arange(WINDOW_SIZE)[:, None]
_CAUSAL_MASK = _DISTANCES >= 0
# Attention scores are clipped to this magnitude to keep their exponentials within float32 range.
_MAX_SCORE = 30
_MOMENTUM, _VARIANCE_DECAY = 0.9, 0.99


class Layers(NamedTuple):
    """Per-layer views into a flat vector of weights or gradients."""

    embedding: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    feed_forward: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


_SHAPES = (
    (EMBEDDINGS, WIDTH),
    (WIDTH, WIDTH),
    (WINDOW_SIZE,),
    (HIDDEN, 2 * WIDTH),
    (CLASSES, HIDDEN),
    (CLASSES, 1),
)
_ENDS = np.cumsum([prod(shape) for shape in _SHAPES]).tolist()


class Batch(NamedTuple):
    """Windows of embedding indices, the target class at each predicted position, and the loss mask (`counted`)."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


def init_weights(class_priors: np.ndarray) -> np.ndarray:
    """Initialise the weights so that the network predicts `class_priors` for any input."""
    weights = (
        np.random.default_rng(0).normal(0, WIDTH**-0.5, _ENDS[-1]).astype(np.float32)
    )
    layers = _unflatten_layers(weights)
    layers.distance_bias[:] = -np.log1p(np.arange(WINDOW_SIZE))
    layers.output[:] = 0
    layers.output_bias[:, 0] = np.log(class_priors)
    return weights


def log10_probabilities(weights: np.ndarray, batch: Batch) -> np.ndarray:
    """Return the log10 probability of each target class, given the inputs up to its position."""
    network = _Network(weights.dtype)
    network.load(weights)
    tiles = zip(_pad_to_tiles(batch.inputs), _flat_target_indices(batch))
    probs = np.concatenate(
        [network.probabilities(inputs, indices) for inputs, indices in tiles]
    )[: batch.targets.size]
    return np.log10(np.maximum(probs, np.finfo(np.float32).tiny)).reshape(
        batch.targets.shape
    )


def gradient(weights: np.ndarray, batch: Batch) -> np.ndarray:
    """Compute the gradient of the mean cross-entropy over the unmasked targets by backpropagation."""
    return _Network(weights.dtype).gradient(weights, batch)


def train(
    weights: np.ndarray, batches: Iterable[Batch], steps: int, learning_rate: float
) -> np.ndarray:
    """Return the weights after one Adam step on each of `steps` batches, with linear learning rate decay."""
    network = _Network(weights.dtype)
    # Both moments are stored as decaying sums; their normalisation factors are folded into the step size.
    weights, momentum, variance = (
        weights.copy(),
        np.zeros_like(weights),
        np.zeros_like(weights),
    )
    for step, batch in enumerate(batches, 1):
        grad = network.gradient(weights, batch)
        # The offset keeps the moments of unused embeddings from decaying into slow subnormal numbers.
        grad += 1e-15
        momentum *= _MOMENTUM
        momentum += grad
        variance *= _VARIANCE_DECAY
        variance += np.square(grad, out=grad)
        scale = ((1 - _VARIANCE_DECAY**step) / (1 - _VARIANCE_DECAY)) ** 0.5
        update = np.sqrt(variance, out=grad)
        update += 1e-7 / (1 - _VARIANCE_DECAY) ** 0.5
        np.divide(momentum, update, out=update)
        update *= (
            learning_rate
            * (1 - (step - 1) / steps)
            * scale
            * (1 - _MOMENTUM)
            / (1 - _MOMENTUM**step)
        )
        weights -= update
    return weights


class _Network:
    """Runs forward and backward passes one tile at a time, reusing preallocated buffers.

    Activations have one column per prediction, so reductions and scaling vectorise over long rows. `features` stacks
    each position's input embedding on its attention context vector. A row of ones appended to the hidden units
    applies the output bias.
    """

    def __init__(self, dtype: np.dtype):
        def allocate_buffers(*row_counts: int) -> list[np.ndarray]:
            return [
                _empty_aligned((n_rows, _TILE_COLUMNS), dtype) for n_rows in row_counts
            ]

        self.embedded = _empty_aligned((WINDOWS_PER_TILE, WINDOW_SIZE, WIDTH), dtype)
        self.rows = _empty_aligned((_TILE_COLUMNS, WIDTH), dtype)
        self.queries, self.attention, self.features = allocate_buffers(
            WIDTH, WINDOW_SIZE, 2 * WIDTH
        )
        self.hidden_and_one, self.odds = allocate_buffers(HIDDEN + 1, CLASSES)
        self.d_context, self.d_scores = allocate_buffers(WIDTH, WINDOW_SIZE)
        self.hidden_and_one[HIDDEN] = 1
        self.hidden, self.own, self.context = (
            self.hidden_and_one[:HIDDEN],
            self.features[:WIDTH],
            self.features[WIDTH:],
        )
        # np.minimum and np.maximum are several times faster against a row vector than against a scalar.
        self.zero, self.lowest, self.highest = (
            np.full(_TILE_COLUMNS, sign * _MAX_SCORE, dtype) for sign in (0, -1, 1)
        )
        self.ones = np.ones(_TILE_COLUMNS, dtype)
        self.own_places = np.eye(WINDOW_SIZE, STRIDE, -OVERLAP, dtype)

    def load(self, weights: np.ndarray) -> None:
        self.layers = _unflatten_layers(weights)
        self.nearness = np.tile(
            np.exp(self.layers.distance_bias)[_DISTANCES] * _CAUSAL_MASK,
            WINDOWS_PER_TILE,
        )
        self.output = np.hstack([self.layers.output, self.layers.output_bias])

    def probabilities(
        self, inputs: np.ndarray, target_indices: np.ndarray
    ) -> np.ndarray:
        denominators = self._forward(inputs)
        return self.odds.take(target_indices) / denominators

    def gradient(self, weights: np.ndarray, batch: Batch) -> np.ndarray:
        self.load(weights)
        flat_grad = np.zeros_like(weights)
        inputs = _pad_to_tiles(batch.inputs)
        grads = _unflatten_layers(flat_grad)
        d_embedded = _empty_aligned((*inputs.shape, WIDTH), weights.dtype)
        loss_weights = _pad_to_tiles(batch.counted).reshape(-1, _TILE_COLUMNS).astype(
            weights.dtype
        ) / max(int(batch.counted.sum()), 1)
        for tile, indices, loss_weight, out in zip(
            inputs, _flat_target_indices(batch), loss_weights, d_embedded
        ):
            self.odds *= loss_weight / self._forward(tile)
            self.odds.ravel()[indices] -= loss_weight
            self._backward(self.odds, grads, out)
        # Viewing pairs of values as complex numbers halves the number of scatter-adds.
        complex_dtype = np.result_type(weights, np.complex64)
        for sums, values in zip(
            grads.embedding.view(complex_dtype).T,
            d_embedded.reshape(-1, WIDTH).view(complex_dtype).T,
        ):
            np.add.at(sums, inputs.ravel(), values)
        return flat_grad

    def _forward(self, inputs: np.ndarray) -> np.ndarray:
        """Compute a tile's activations in place and return the softmax denominator of each prediction."""
        layers = self.layers
        attention = self.attention
        logits = self.odds
        embedded = layers.embedding.take(inputs, axis=0, out=self.embedded, mode="clip")
        # Transposing with a matmul is faster than copying.
        np.matmul(embedded.mT, self.own_places, out=_reshape_by_window(self.own))
        np.matmul(layers.query.T, self.own, out=self.queries)
        np.matmul(
            embedded,
            _reshape_by_window(self.queries),
            out=_reshape_by_window(attention),
        )
        np.minimum(attention, self.highest, out=attention)
        np.exp(np.maximum(attention, self.lowest, out=attention), out=attention)
        attention *= self.nearness
        attention *= 1 / (self.ones[:WINDOW_SIZE] @ attention)
        np.matmul(
            embedded.mT,
            _reshape_by_window(attention),
            out=_reshape_by_window(self.context),
        )

        np.maximum(
            np.matmul(layers.feed_forward, self.features, out=self.hidden),
            self.zero,
            out=self.hidden,
        )
        np.matmul(self.output, self.hidden_and_one, out=logits)
        logits -= logits.max(axis=0)
        return self.ones[:CLASSES] @ np.exp(logits, out=logits)

    def _backward(
        self, d_logits: np.ndarray, grads: Layers, d_embedded: np.ndarray
    ) -> None:
        """Accumulate the current tile's dense-layer gradients in `grads` and write input gradients to `d_embedded`."""
        layers = self.layers
        embedded = self.embedded
        d_scores = self.d_scores
        w_input = layers.feed_forward[:, :WIDTH]
        w_context = layers.feed_forward[:, WIDTH:]
        d_output = d_logits @ self.hidden_and_one.T
        grads.output[:] += d_output[:, :HIDDEN]
        grads.output_bias[:] += d_output[:, HIDDEN:]
        relu_mask = self.hidden > 0
        d_hidden = np.matmul(layers.output.T, d_logits, out=self.hidden)
        d_hidden *= relu_mask
        grads.feed_forward[:] += d_hidden @ self.features.T

        d_context = np.matmul(w_context.T, d_hidden, out=self.d_context)
        np.matmul(
            embedded, _reshape_by_window(d_context), out=_reshape_by_window(d_scores)
        )
        d_scores -= self.ones[:WIDTH] @ np.multiply(
            d_context, self.context, out=d_context
        )
        d_scores *= self.attention
        d_position_bias = self.ones[:WINDOWS_PER_TILE] @ d_scores.reshape(
            WINDOW_SIZE, WINDOWS_PER_TILE, STRIDE
        )
        grads.distance_bias[:] += np.bincount(
            _DISTANCES[_CAUSAL_MASK], d_position_bias[_CAUSAL_MASK]
        )
        d_queries = self.queries
        np.matmul(
            embedded.mT, _reshape_by_window(d_scores), out=_reshape_by_window(d_queries)
        )
        grads.query[:] += self.own @ d_queries.T

        np.matmul(
            _reshape_by_window(self.attention),
            self._as_rows(d_hidden, w_context),
            out=d_embedded,
        )
        d_embedded += np.matmul(
            _reshape_by_window(d_scores),
            self._as_rows(self.own, layers.query),
            out=embedded,
        )
        d_input = (d_hidden.T @ w_input).reshape(WINDOWS_PER_TILE, STRIDE, WIDTH)
        d_input += self._as_rows(d_queries, np.ascontiguousarray(layers.query.T))
        d_embedded[:, OVERLAP:] += d_input

    def _as_rows(self, activations: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return `activations.T @ matrix` by window, as small matmuls are faster with a contiguous right operand."""
        return np.matmul(activations.T, matrix, out=self.rows).reshape(
            WINDOWS_PER_TILE, STRIDE, WIDTH
        )


def _unflatten_layers(flat: np.ndarray) -> Layers:
    return Layers(
        *(
            flat[end - prod(shape) : end].reshape(shape)
            for shape, end in zip(_SHAPES, _ENDS)
        )
    )


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialised array aligned to a cache line."""
    n_bytes = prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][:n_bytes].view(dtype).reshape(shape)
    )


def _reshape_by_window(activations: np.ndarray) -> np.ndarray:
    """Return a view of a tile's activations with one matrix per window."""
    return activations.reshape(-1, WINDOWS_PER_TILE, STRIDE).swapaxes(0, 1)


def _pad_to_tiles(windows: np.ndarray) -> np.ndarray:
    """Group windows into tiles, zero-padding the last tile."""
    padding = np.zeros(
        (-len(windows) % WINDOWS_PER_TILE, windows.shape[1]), windows.dtype
    )
    return np.concatenate([windows, padding]).reshape(
        -1, WINDOWS_PER_TILE, windows.shape[1]
    )


def _flat_target_indices(batch: Batch) -> np.ndarray:
    """Return each tile's target indices into a flattened array of shape (classes, predictions)."""
    return _pad_to_tiles(batch.targets).reshape(
        -1, _TILE_COLUMNS
    ) * _TILE_COLUMNS + np.arange(_TILE_COLUMNS)

"""A convolutional classifier for byte windows (based on Kim, EMNLP 2014), implemented in NumPy."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128

_FILTER_WIDTHS = np.repeat([1, 2, 3, 4], [4, 12, 16, 16])
_WIDEST = int(_FILTER_WIDTHS.max())
_EMBEDDING_SIZE = 8

# All filters share one matrix, with narrower filters zero-padded to the maximum width.
_FILTER_MASK = np.arange(_WIDEST).repeat(_EMBEDDING_SIZE)[:, None] < _FILTER_WIDTHS

# This byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF

# Sized so that the activations for one batch of windows fit in the CPU cache.
_BATCH_SIZE = 32


class ByteNetwork(NamedTuple):
    """A CNN with byte embeddings, filters of several widths, max pooling, ReLU and softmax."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        weights = (
            rng.normal(0, 0.3, (256, _EMBEDDING_SIZE)),
            rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK,
            np.zeros(len(_FILTER_WIDTHS)),
            rng.normal(0, 0.1, (len(_FILTER_WIDTHS), n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def classify(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return class probabilities for non-empty texts as a byte-weighted mean over windows."""
        window_counts = np.array([-(-len(text) // WINDOW_BYTES) for text in texts])
        windows = split_into_windows(texts)
        pooled = np.concatenate(
            [
                self._respond(
                    _extract_byte_ngrams(windows[start : start + _BATCH_SIZE])
                ).max(axis=0)
                for start in range(0, len(windows), _BATCH_SIZE)
            ]
        )
        weighted_probs = self._decide(pooled)[1] * (windows != _PADDING_BYTE).sum(
            axis=1, keepdims=True
        )
        sums = np.add.reduceat(weighted_probs, np.cumsum(window_counts) - window_counts)
        return sums / sums.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        ngrams = _extract_byte_ngrams(windows)
        activations = self._respond(ngrams)
        hidden, probs = self._decide(activations.max(axis=0))
        row_indices = np.arange(len(windows))
        probs[row_indices, labels] -= 1
        grad_logits = probs / len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)

        # Max pooling routes the gradient to one position per window and filter.
        argmax_ngrams = ngrams[activations.argmax(axis=0), row_indices[:, None]]
        patches = self.embedding[argmax_ngrams].reshape(*grad_pooled.shape, -1)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(argmax_ngrams.ravel(), grad, 256)
                    for grad in grad_patches.T
                ],
                axis=1,
            ),
            np.einsum("wfp,wf->pf", patches, grad_pooled) * _FILTER_MASK,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _respond(self, ngrams: np.ndarray) -> np.ndarray:
        """Apply the convolution, returning activations indexed by (position, window, filter)."""
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (patches @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0, dtype=np.float64)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def split_into_windows(texts: Sequence[bytes]) -> np.ndarray:
    """Split texts into rows of `WINDOW_BYTES` bytes, padding the last row of each text."""
    padded = b"".join(
        text + bytes([_PADDING_BYTE]) * (-len(text) % WINDOW_BYTES) for text in texts
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)


def _extract_byte_ngrams(windows: np.ndarray) -> np.ndarray:
    """Return byte n-grams of the maximum filter width, indexed by (position, window)."""
    padded = np.full((WINDOW_BYTES + _WIDEST - 1, len(windows)), _PADDING_BYTE, np.intp)
    padded[:WINDOW_BYTES] = windows.T
    return sliding_window_view(padded, _WIDEST, axis=0)


def train_network(
    examples: Sequence[Sequence[bytes]], steps: int, seed: int, batch_size: int = 64
) -> ByteNetwork:
    """Train with Adam on non-empty `examples` grouped by class, sampling classes uniformly."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(len(examples), rng)
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, steps + 1):
        labels = rng.integers(len(examples), size=batch_size)
        draws = rng.random((batch_size, 3)).tolist()
        windows = split_into_windows(
            [_random_crop(examples[label], *draw) for label, draw in zip(labels, draws)]
        )
        learning_rate = (
            0.03 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        gradients = network.gradients(windows, labels)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network


def _random_crop(
    texts: Sequence[bytes], text_draw: float, start_draw: float, length_draw: float
) -> bytes:
    """Sample a random window. About half are truncated to mimic short texts and final windows."""
    text = texts[int(text_draw * len(texts))]
    length = min(len(text), WINDOW_BYTES, 8 + int(length_draw * 2 * WINDOW_BYTES))
    start = int(start_draw * (len(text) - length + 1))
    return text[start : start + length]

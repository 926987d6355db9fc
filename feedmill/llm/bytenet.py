"""A byte-level convolutional network with filters of several widths, max pooling and a softmax.

The architecture follows Kim (2014), using one-hot bytes instead of word vectors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Windows are padded with a byte that never occurs in UTF-8.
PADDING = 0xFF

_WINDOW_BATCH_SIZE = 64


@dataclass
class ByteNet:
    """Byte-level CNN classifier.

    ``filters[i][tap, byte]`` holds that byte's weight at that tap for each filter of the ``i``-th
    width.
    """

    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        widths: Sequence[int],
        filters_per_width: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> "ByteNet":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = [init_weights(width, 256, filters_per_width) for width in widths]
        return cls(
            filters,
            init_weights(len(widths) * filters_per_width, num_classes),
            np.zeros(num_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of bytes. Call only after training finishes."""
        batch_starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
        pooled = [
            self._pooled(windows[start : start + _WINDOW_BATCH_SIZE])
            for start in batch_starts
        ]
        return self._softmax(np.concatenate(pooled))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each of ``parameters``."""
        pooled, max_indices = [], []
        for taps in self.filters:
            output_length = windows.shape[1] - len(taps) + 1
            feature_map = sum(
                tap[windows[:, offset : offset + output_length]]
                for offset, tap in enumerate(taps)
            )
            max_indices.append(feature_map.argmax(axis=1))
            pooled.append(
                np.take_along_axis(feature_map, max_indices[-1][:, None], axis=1)[:, 0]
            )
        features = np.maximum(np.hstack(pooled), 0)
        logit_grad = self._softmax(features)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)

        # Max pooling backpropagates the gradient only to the bytes at each filter's argmax.
        pooled_grads = np.hsplit(
            (logit_grad @ self.weights.T) * (features > 0), len(self.filters)
        )
        filter_grads = [np.zeros_like(taps) for taps in self.filters]
        for filter_grad, max_idx, pooled_grad in zip(
            filter_grads, max_indices, pooled_grads
        ):
            for offset, tap_grad in enumerate(filter_grad):
                input_bytes = np.take_along_axis(windows, max_idx + offset, axis=1)
                np.add.at(
                    tap_grad, (input_bytes, np.arange(tap_grad.shape[1])), pooled_grad
                )
        return [*filter_grads, features.T @ logit_grad, logit_grad.sum(axis=0)]

    @cached_property
    def _paired_taps(self) -> list[list[np.ndarray]]:
        """Tables of adjacent taps summed for every byte pair, which halve the number of lookups."""

        def build_pair_table(taps: np.ndarray) -> np.ndarray:
            second = taps[1] if len(taps) > 1 else np.zeros_like(taps[0])
            return (taps[0][:, None] + second[None]).reshape(256 * 256, -1)

        return [
            [build_pair_table(taps[i:]) for i in range(0, len(taps), 2)]
            for taps in self.filters
        ]

    def _pooled(self, windows: np.ndarray) -> np.ndarray:
        pairs = np.ascontiguousarray(windows.T, np.intp) << 8
        pairs[:-1] |= windows.T[1:]
        pooled = []
        for taps, tables in zip(self.filters, self._paired_taps):
            output_length = len(pairs) - len(taps) + 1
            feature_map = tables[0].take(pairs[:output_length], axis=0)
            for offset, table in zip(range(2, len(taps), 2), tables[1:]):
                feature_map += table.take(
                    pairs[offset : offset + output_length], axis=0
                )
            pooled.append(feature_map.max(axis=0))
        return np.maximum(np.hstack(pooled), 0)

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = np.einsum("wf,fc->wc", features, self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    model: ByteNet,
    examples: Sequence[Sequence[bytes]],
    window_size: int,
    steps: int,
    rng: np.random.Generator,
    batch_size: int = 96,
    learning_rate: float = 0.03,
) -> None:
    """Fit the model with Adam on random windows of ``examples[label]``, sampling classes uniformly.

    Half of the windows are truncated so that the model also learns low confidence on short inputs.
    """
    first_moments = [np.zeros_like(param) for param in model.parameters]
    second_moments = [np.zeros_like(param) for param in model.parameters]
    for step in range(1, steps + 1):
        labels = rng.integers(len(examples), size=batch_size)
        lengths = np.minimum(
            rng.integers(1, 2 * window_size, size=batch_size), window_size
        )
        crops = []
        for label, length, (example_frac, start_frac) in zip(
            labels, lengths, rng.random((batch_size, 2))
        ):
            text = examples[label][int(example_frac * len(examples[label]))]
            start = int(start_frac * max(len(text) - length + 1, 1))
            crops.append(
                text[start : start + length].ljust(window_size, bytes([PADDING]))
            )
        windows = np.frombuffer(b"".join(crops), np.uint8).reshape(
            batch_size, window_size
        )

        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        grads = model.gradients(windows, labels)
        for param, grad, m, v in zip(
            model.parameters, grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)

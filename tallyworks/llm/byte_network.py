"""A small convolutional classifier over byte windows, implemented in NumPy.

The model has a byte embedding, convolutions with several kernel widths, max-over-time pooling and a
softmax output layer (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads a window past the end of its text. This byte never occurs in UTF-8.
PADDING_BYTE = 0xFF

KERNEL_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_INFERENCE_BATCH_SIZE = 64
_TRAINING_BATCH_SIZE = 96
_LEARNING_RATE = 0.02
_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class ByteCNN:
    """Byte-level CNN weights. All filters share one matrix, with narrower ones zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, num_classes: int, rng: np.random.Generator) -> ByteCNN:
        """Initialise a network with small random weights."""
        filter_mask = _build_filter_mask()
        weights = (
            rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
            rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
            np.zeros(filter_mask.shape[1]),
            rng.normal(0, 0.1, (filter_mask.shape[1], num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    @classmethod
    def train(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> ByteCNN:
        """Minimise the cross-entropy loss with Adam, using random mini-batches of windows.

        Minority classes are oversampled so that they are learned well. The output bias is then
        corrected for the oversampling, so that they are not favoured on ambiguous windows.
        Half of the windows are randomly truncated so that the network also handles short texts.
        """
        rng = np.random.default_rng(seed)
        class_weights = np.bincount(labels) ** -0.5
        network = cls.untrained(len(class_weights), rng)
        weights = list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        sample_probs = class_weights[labels] / class_weights[labels].sum()
        batch_indices = rng.choice(
            len(labels), (steps, _TRAINING_BATCH_SIZE), p=sample_probs
        )
        positions = np.arange(windows.shape[1])
        for step, indices in enumerate(batch_indices, 1):
            max_lengths = rng.integers(
                max(KERNEL_WIDTHS), 2 * len(positions), (len(indices), 1)
            )
            batch = np.where(positions < max_lengths, windows[indices], PADDING_BYTE)
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            learning_rate *= (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _DECAY**step)
            grads = network.gradients(batch, labels[indices])
            for weight, first_moment, second_moment, grad in zip(
                weights, first_moments, second_moments, grads
            ):
                first_moment += (1 - _DECAY) * (grad - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (grad * grad - second_moment)
                weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        network.output_bias[:] -= np.log(class_weights)
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a (windows, classes) probability matrix, using batches that fit the CPU cache."""
        batches = np.array_split(windows, len(windows) // _INFERENCE_BATCH_SIZE + 1)
        pooled = [
            self._responses(self._patches(batch)).max(axis=0) for batch in batches
        ]
        return self._head(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy for each weight array, in field order."""
        patches = self._patches(windows)
        feature_maps = self._responses(patches)
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        features, logit_grad = self._head(feature_maps.max(axis=0))
        logit_grad[rows[:, 0], labels] -= 1
        logit_grad /= len(windows)

        # Max pooling backpropagates only through the patch with each filter's highest activation.
        pooled_grad = logit_grad @ self.output.T * (features > 0)
        filter_grad = (
            np.einsum("wf,wfp->pf", pooled_grad, patches[max_positions, rows])
            * _build_filter_mask()
        )
        patch_bytes = windows[
            rows[..., None], max_positions[..., None] + np.arange(max(KERNEL_WIDTHS))
        ]
        flat_indices = patch_bytes[..., None].astype(
            np.int64
        ) * EMBEDDING_SIZE + np.arange(EMBEDDING_SIZE)
        patch_grad = pooled_grad[..., None] * self.filters.T
        embedding_grad = np.bincount(
            flat_indices.ravel(), patch_grad.ravel(), self.embedding.size
        )
        return [
            embedding_grad.reshape(self.embedding.shape),
            filter_grad,
            pooled_grad.sum(axis=0),
            features.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return embedded patches of the maximum kernel width, indexed by position and window."""
        patch_bytes = sliding_window_view(windows.T, max(KERNEL_WIDTHS), axis=0)
        return self.embedding.take(patch_bytes, axis=0).reshape(
            *patch_bytes.shape[:2], len(self.filters)
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        # A small matmul per position stays single-threaded; one large matmul only wastes cores.
        return patches @ self.filters

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_filter_mask() -> np.ndarray:
    """Return a boolean mask of the patch elements within each filter's kernel width."""
    widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(max(KERNEL_WIDTHS) * EMBEDDING_SIZE)[:, None]
        < widths * EMBEDDING_SIZE
    )

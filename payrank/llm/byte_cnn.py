"""NumPy CNN classifier for fixed-length byte windows (based on Kim, 2014).

Filters of several widths are convolved over one-hot encoded bytes, followed by global max pooling and a
softmax layer. With one-hot input, a convolution reduces to summing one weight row per byte in the receptive field.
"""

from dataclasses import dataclass

import numpy as np

from payrank.llm.descent import Adam

_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN. `banks` holds one filter bank per kernel width, with shape (width, 256, n_filters)."""

    banks: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.weights)), np.float32)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = _to_position_major(windows[start : start + _BATCH_WINDOWS])
            max_activations = [
                _convolve(bank, batch).max(axis=0) for bank in self.banks
            ]
            pooled[start : start + _BATCH_WINDOWS] = np.hstack(max_activations)
        return _softmax(pooled @ self.weights + self.biases)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss with respect to the filter banks, weights and biases."""
        batch = _to_position_major(windows)
        rows = np.arange(len(windows))
        feature_maps = [_convolve(bank, batch) for bank in self.banks]
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        d_logits = _softmax(pooled @ self.weights + self.biases)
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)

        d_banks = [np.zeros_like(bank) for bank in self.banks]
        for d_bank, feature_map, d_pooled in zip(
            d_banks, feature_maps, np.hsplit(d_logits @ self.weights.T, len(self.banks))
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, d_table in enumerate(d_bank):
                np.add.at(
                    d_table,
                    (
                        windows[rows[:, None], max_positions + offset],
                        np.arange(d_table.shape[1]),
                    ),
                    d_pooled,
                )
        return [*d_banks, pooled.T @ d_logits, d_logits.sum(axis=0)]


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: tuple[int, ...],
    n_filters: int,
    steps: int,
    pad_byte: int,
) -> ByteCnn:
    """Train with Adam on mini-batches, using class-balanced sampling and a fixed seed.

    About half of the windows are randomly truncated and padded with `pad_byte` so the model also handles short texts.
    """
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    banks = [
        rng.normal(0, 0.1, (width, 256, n_filters)).astype(np.float32)
        for width in widths
    ]
    weights = rng.normal(0, 0.1, (len(widths) * n_filters, len(class_counts))).astype(
        np.float32
    )
    model = ByteCnn(banks, weights, np.zeros(len(class_counts), np.float32))
    optimizer = Adam([*model.banks, model.weights, model.biases])

    length = windows.shape[1]
    batches = rng.choice(
        len(windows),
        (steps, _BATCH_WINDOWS),
        p=1 / (class_counts[labels] * len(class_counts)),
    )
    for step, indices in enumerate(batches):
        pad_starts = rng.integers(length // 8, 2 * length, (len(indices), 1))
        gradients = model.gradients(
            np.where(np.arange(length) < pad_starts, windows[indices], pad_byte),
            labels[indices],
        )
        regularized_gradients = [
            grad + _WEIGHT_DECAY * param
            for grad, param in zip(gradients, optimizer.parameters)
        ]
        optimizer.step(regularized_gradients, _LEARNING_RATE * (1 - step / steps))
    return model


def _to_position_major(windows: np.ndarray) -> np.ndarray:
    """Transpose to (position, window) so that pooling vectorizes over long contiguous arrays."""
    return np.ascontiguousarray(windows.T, np.intp)


def _convolve(bank: np.ndarray, batch: np.ndarray) -> np.ndarray:
    n_positions = len(batch) - len(bank) + 1
    feature_map = bank[0].take(batch[:n_positions], axis=0)
    for offset in range(1, len(bank)):
        feature_map += bank[offset].take(batch[offset : offset + n_positions], axis=0)
    return feature_map


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

"""Adam optimizer (Kingma and Ba, 2015) for small models trained on bounded samples."""

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    """Adam optimizer that updates the given parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self.parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one update. The change in each parameter is approximately bounded by `learning_rate`."""
        self._steps += 1
        learning_rate *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        for param, grad, mean, mean_square in zip(
            self.parameters, gradients, self._means, self._squares, strict=True
        ):
            mean += (1 - _MEAN_DECAY) * (grad - mean)
            mean_square += (1 - _SQUARE_DECAY) * (grad**2 - mean_square)
            param -= learning_rate * mean / (np.sqrt(mean_square) + _EPSILON)

"""Gradient descent for the small models that are fitted on bounded samples."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Adam optimizer (Kingma and Ba, "Adam: a method for stochastic optimization", 2015).

    Both moment estimates decay quickly (beta1 = beta2 = 0.9). Gradients here are full-batch and shrink fast, so
    slower decay would stall convergence.
    """

    def __init__(self, rate: float, epsilon: float = 1e-8) -> None:
        self._rate, self._damping = rate, epsilon
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the step to subtract from the parameters."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.9 * self._square + 0.1 * gradient**2
        scale = np.sqrt(self._square / (1 - 0.9**self._steps)) + self._damping
        return self._rate * self._mean / (1 - 0.9**self._steps) / scale

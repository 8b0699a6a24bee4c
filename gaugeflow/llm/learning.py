"""Shared utilities for the small NumPy networks: flat parameter vectors and the Adam optimizer."""

import math
from collections.abc import Sequence

import numpy as np


def split_into_layers(
    parameters: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split the flat ``parameters`` into consecutive views with the given ``shapes``."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
    parts = np.split(parameters, end_offsets[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


def init_zero_parameters(shapes: Sequence[tuple[int, ...]]) -> np.ndarray:
    """Return a flat, zero-initialized parameter vector for layers with the given ``shapes``."""
    return np.zeros(sum(map(math.prod, shapes)), np.float32)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray, rate: float):
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilons keep moments from decaying into slow subnormals when the gradient is zero.
        self._mean *= 0.9
        self._mean += 0.1 * gradient + 1e-30
        self._square *= 0.99
        self._square += 0.01 * (gradient * gradient + 1e-14)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._parameters -= step_size * self._mean / np.sqrt(self._square)

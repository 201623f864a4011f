"""Gradient descent for the small models that are fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def descend(
    gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float, lowest: np.ndarray | float = -np.inf
) -> np.ndarray:
    """``start`` after ``steps`` of Adam, no weight ever below ``lowest``."""
    weights = start.astype(np.float64)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = gradient(weights)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        np.maximum(weights, lowest, out=weights)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

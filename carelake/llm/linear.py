"""Minimisation for the small linear models, in numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(slope: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Parameters after ``steps`` of gradient descent with moment estimates per
    parameter (Adam), at a rate that falls to zero."""
    at, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for step in range(steps):
        gradient = slope(at)
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient * gradient - square)
        scaled = mean / (1 - 0.9 ** (step + 1)) / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-9)
        at -= rate * (1 - step / steps) * scaled
    return at


def sigmoid(z):
    """The logistic function, without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(z, float)))

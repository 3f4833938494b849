"""Newton's method for models with few coefficients, whose sums Spark adds up in one pass per step."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], size: int,
             max_steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The point where a function of ``size`` numbers is least, and the curvature there.

    ``evaluate`` returns the function's value, slope and curvature at a point.
    The search starts at zero; a step that makes things worse is halved, and
    where the function bends down the step still leads downhill.  Raises
    ``RuntimeError`` if no optimum is found.
    """
    best, step, least = np.zeros(size), np.zeros(size), np.inf
    for _ in range(max_steps):
        point = best - step
        value, slope, curve = evaluate(point)
        if not value <= least + 1e-9 * abs(least) and np.isfinite(least):
            step = step / 2
            continue
        best, least = point, value
        bends, axes = np.linalg.eigh(curve)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(bends), 1e-12 * max(1.0, np.abs(bends).max(initial=0))))
        # steps shrink quadratically: after such a small one the next would be lost in rounding
        if np.abs(step).max(initial=0) <= 1e-6 * (1 + np.abs(point).max(initial=0)):
            return best - step, curve
    raise RuntimeError(f"no optimum after {max_steps} Newton steps")

"""Newton's method for functions whose every evaluation is a pass over distributed rows.

A pass costs far more than the arithmetic of a few more points, so each asks for many points at once: the next step
with all that the step after it needs, and shorter steps in case the full one goes too far.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np

#: Parts of a step that are tried besides the whole.
SHORTER = (0.5, 0.25, 0.1, 0.03, 0.01, 0.001)


@dataclass
class Point:
    """A function's value and exact gradient at a place, and whatever else the caller wants back from there."""

    value: float
    gradient: np.ndarray
    details: Any = None


def _around(theta: np.ndarray, width: np.ndarray) -> list[np.ndarray]:
    return [theta, *(theta + sign * w for w in np.diag(width) for sign in (1, -1))]


def minimize(evaluate: Callable[[list[np.ndarray]], list[Point]], start: Sequence[float], max_steps: int = 60,
             tolerance: float = 1e-7) -> tuple[np.ndarray, Point, bool]:
    """The place of a minimum, the point there and whether the steps came to rest.

    ``evaluate`` maps a list of places to their points.  Second derivatives are differences of exact gradients, so the place
    found is where the gradient vanishes, not where values stop changing visibly.
    """
    theta = np.asarray(start, dtype=float)
    width = 1e-4 * np.maximum(1.0, np.abs(theta))
    near = evaluate(_around(theta, width))
    for _ in range(max_steps):
        here = near[0]
        curvature = np.array([(up.gradient - down.gradient) / (2 * w) for up, down, w in zip(near[1::2], near[2::2], width)])
        bends, axes = np.linalg.eigh((curvature + curvature.T) / 2)
        bends = np.maximum(np.abs(bends), 1e-6 * max(1.0, np.abs(bends).max()))
        step = -axes @ ((axes.T @ here.gradient) / bends)
        if np.all(np.abs(step) <= tolerance * np.maximum(1.0, np.abs(theta))):
            return theta, here, True
        width = 1e-4 * np.maximum(1.0, np.abs(theta + step))
        shorter = [theta + part * step for part in SHORTER]
        found = evaluate([*_around(theta + step, width), *shorter])
        size = 2 * len(theta) + 1
        # Rounding may lift the value a little where the function is flat.
        if found[0].value <= here.value + 1e-12 * max(1.0, abs(here.value)):
            theta, near = theta + step, found[:size]
            continue
        values = [p.value if np.isfinite(p.value) else np.inf for p in found[size:]]
        best = int(np.argmin(values))
        if not values[best] < here.value:
            return theta, here, bool(np.abs(step * here.gradient).max() < 1e-6)
        theta = shorter[best]
        width = 1e-4 * np.maximum(1.0, np.abs(theta))
        near = evaluate(_around(theta, width))
    return theta, near[0], False

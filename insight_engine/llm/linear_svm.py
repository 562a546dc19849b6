"""A small linear support vector machine for bounded samples."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, positive: np.ndarray, strength: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (the last is the bias) that minimise the squared hinge loss with an L2 penalty.

    Both classes weigh the same, whatever their sizes.  Accelerated gradient
    steps of a fixed length suffice, as rows have unit length.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(positive, 1.0, -1.0).astype(x.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.2 * (strength * ahead - 2 * (x.T @ (share * y * slack)))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w

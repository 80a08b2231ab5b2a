"""Dense, single-machine reference implementations for validating the distributed matrix computations."""

import numpy as np
import pandas as pd


def solve_nnls(x, h, num_iterations=3_000):
    """Solve non-negative least squares by projected gradient descent."""
    norms = np.maximum(np.linalg.norm(h, axis=1), 1e-300)
    h_normalized = h / norms[:, None]
    gram = h_normalized @ h_normalized.T
    product = x @ h_normalized.T
    w = np.zeros_like(product)
    step_size = 1 / np.linalg.eigvalsh(gram)[-1]
    for _ in range(num_iterations):
        w = np.maximum(w + step_size * (product - w @ gram), 0)
    return w / norms


def _safe_divide(numerator, denominator):
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )

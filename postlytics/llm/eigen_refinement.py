"""Mixed-precision symmetric eigensolver, based on Ogita and Aishima (JJIAM 35, 2018, and 36, 2019).

Initial eigenvectors are computed in single precision. Each refinement step then converges quadratically using
four double-precision matrix products. A step cannot separate eigenvalues that are closer than the remaining
error, so each such cluster is shifted to zero, rescaled, and solved recursively as a subproblem.
"""

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 12

# Eigenvalues are considered separated if their gap exceeds this multiple of their error bound.
_SEPARATION = 10


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order, and its unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis
    of their eigenspace.
    """
    vectors = _solve_eigenvectors(matrix, noise=_EPSILON * np.linalg.norm(matrix))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))])
    return values[order], (vectors * signs)[:, order]


def single_precision_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Compute initial eigenvectors, accurate to about seven digits for well-separated eigenvalues."""
    return np.linalg.eigh(matrix.astype(np.float32)).eigenvectors


def refinement_step(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], float]:
    """Return refined eigenvectors, the column indices of unresolved clusters, and the largest correction."""
    gram_error = np.eye(len(matrix)) - vectors.T @ vectors
    projected = _symmetrize(vectors.T @ (matrix @ vectors))
    values = np.diag(projected) / (1 - np.diag(gram_error))
    scale = np.abs(values).max()
    error_bound = np.linalg.norm(projected - np.diag(values)) + scale * np.linalg.norm(
        gram_error
    )
    # Dividing by a smaller gap would amplify rounding errors beyond what the next step can correct.
    min_gap = max(_SEPARATION * error_bound, scale * 100 * np.sqrt(_EPSILON))

    order = np.argsort(values)
    cluster_ids = np.empty(len(values), int)
    cluster_ids[order] = np.cumsum(
        np.diff(values[order], prepend=values.min()) > min_gap
    )
    separated = np.not_equal.outer(cluster_ids, cluster_ids)
    correction = np.divide(
        projected + values * gram_error,
        values - values[:, None],
        out=gram_error / 2,
        where=separated,
    )
    clusters = [
        np.flatnonzero(cluster_ids == i)
        for i in np.flatnonzero(np.bincount(cluster_ids) > 1)
    ]
    return vectors + vectors @ correction, clusters, float(np.abs(correction).max())


def _solve_eigenvectors(matrix: np.ndarray, noise: float) -> np.ndarray:
    """Compute the eigenvectors of a matrix whose entries are accurate to within ``noise``.

    After the shift the eigenvalues span the matrix's full scale, so every cluster is a smaller subproblem.
    """
    shifted = matrix - np.eye(len(matrix)) * np.diag(matrix).mean()
    if (scale := np.abs(shifted).max()) <= noise:
        return np.eye(len(matrix))
    shifted /= scale
    vectors = single_precision_eigenvectors(shifted).astype(np.float64)
    for _ in range(_MAX_ITERATIONS):
        vectors, clusters, max_correction = refinement_step(shifted, vectors)
        for cluster in clusters:
            basis = vectors[:, cluster]
            transformed_basis = shifted @ basis
            mean_eigenvalue = np.einsum("ij,ij->", basis, transformed_basis) / len(
                cluster
            )
            subproblem = _symmetrize(
                basis.T @ (transformed_basis - mean_eigenvalue * basis)
            )
            vectors[:, cluster] = basis @ _solve_eigenvectors(subproblem, noise / scale)
        if max_correction**2 <= _EPSILON:
            return vectors
    raise ArithmeticError(
        f"The eigenvectors did not settle in {_MAX_ITERATIONS} steps."
    )


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2

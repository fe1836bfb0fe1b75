"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix tells the directions whose eigenvalues lie
above the shift from those below.  Each side is an invariant subspace and is
divided again until single directions are left.  Polar factors come from
dynamically weighted Halley steps, which take six QR decompositions at most.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a square matrix; directions that it maps to zero give anything between -1 and 1."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = _EPS / 4  # no singular value that counts is smaller
    while low < 1 - 4 * _EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
    return x


def _divided(matrix: np.ndarray) -> tuple[int, np.ndarray] | None:
    """Size of the upper subspace and an orthogonal basis, upper directions first; None if all eigenvalues are equal."""
    n, middle, best = len(matrix), np.trace(matrix) / len(matrix), None
    own = np.sort(np.diag(matrix))
    for shift in (np.median(own), middle, *(middle + s * (own[-1] - own[0]) for s in (0.05, -0.05, 0.2, -0.2))):
        shifted = matrix - shift * np.eye(n)
        if not np.linalg.norm(shifted):
            continue
        projector = (polar(shifted) + np.eye(n)) / 2
        size = round(np.trace(projector))
        if not 0 < size < n:
            continue
        basis = np.random.default_rng(n).standard_normal((n, n))
        for _ in range(3):
            basis, _ = np.linalg.qr(projector @ basis[:, :size], mode="complete")
        left_over = np.linalg.norm(basis[:, size:].T @ matrix @ basis[:, :size])
        if best is None or left_over < best[0]:
            best = left_over, size, basis
        if left_over <= 10 * n * _EPS * np.linalg.norm(matrix):
            break
    return best and best[1:]


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Eigenvalues that are equal to double precision share a subspace; any
    orthogonal directions of it are returned.
    """
    values, vectors = [], []
    scale = np.linalg.norm(matrix)
    todo = [(matrix, np.eye(len(matrix)))]
    while todo:
        part, basis = todo.pop()
        spread = np.linalg.norm(part - np.trace(part) / max(1, len(part)) * np.eye(len(part)))
        cut = _divided(part) if spread > 2 * _EPS * scale else None
        if cut is None:
            values += np.diag(part).tolist()
            vectors += list(basis.T)
            continue
        size, turn = cut
        for side in (turn[:, size:], turn[:, :size]):
            inner = side.T @ part @ side
            todo.append(((inner + inner.T) / 2, basis @ side))
    order = np.argsort(values, kind="stable")[::-1]
    return np.array(values)[order], np.array(vectors).reshape(len(values), len(matrix)).T[:, order]

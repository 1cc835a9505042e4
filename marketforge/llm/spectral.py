"""Eigenvectors of symmetric matrices by spectral divide and conquer.

The polar factor of ``A - shift`` has eigenvalue 1 where A's eigenvalue lies above
the shift and -1 where it lies below, so it gives projectors on two invariant
subspaces.  Each of them is divided again until one dimension is left.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix by QR-based dynamically weighted Halley steps.

    Weights follow a lower bound of the singular values, which reaches 1 in about
    six steps from any matrix that is regular in double precision.
    """
    size = len(a)
    x = a / np.linalg.norm(a)
    least = EPS / size
    for _ in range(30):
        if least < 1 - EPS:
            square = least * least
            root = np.sqrt(1 + np.cbrt(4 * (1 - square) / square ** 2))
            alpha = root + np.sqrt(8 - 4 * (root ** 2 - 1) + 8 * (2 - square) / (square * root)) / 2
        else:
            alpha = 3.0
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(gamma) * x, np.eye(size))))
        step = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:size] @ q[size:].T
        step = (step + step.T) / 2
        done = least > 0.9 and np.linalg.norm(step - x) < 1e-10  # early steps may barely move it
        least = min(1.0, least * (alpha + beta * least ** 2) / (1 + gamma * least ** 2))
        x = step
        if done:
            break
    return x


def _divide(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces of ``a`` that together span everything."""
    size = len(a)
    middle = np.trace(a) / size
    spread = np.linalg.norm(a - middle * np.eye(size)) / np.sqrt(size)
    # The mean lies between the outermost eigenvalues, so it always divides them, unless it is one itself.
    shifts = [np.median(np.diag(a)), *(middle + k * spread for k in (0, 1e-3, -1e-3, 1e-2, -1e-2, 1e-1, -1e-1))]
    for shift in shifts:
        shifted = a - shift * np.eye(size)
        sign = polar_factor(shifted) if shifted.any() else shifted
        above = round((np.trace(sign) + size) / 2)
        if 0 < above < size and np.linalg.norm(sign @ sign - np.eye(size)) < 1e-8:
            projector = (sign + np.eye(size)) / 2
            start = np.random.default_rng(0).standard_normal((size, above))
            first, _ = np.linalg.qr(projector @ start)
            both, _ = np.linalg.qr(projector @ first, mode="complete")
            return both[:, :above], both[:, above:]
    raise ArithmeticError("no shift divides the spectrum")


def eigen_pairs(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    found = []
    rest = [(a, np.eye(len(a)))]
    limit = 4 * EPS * np.linalg.norm(a)
    while rest:
        block, basis = rest.pop()
        centre = np.trace(block) / max(1, len(block))
        if np.linalg.norm(block - centre * np.eye(len(block))) <= limit * np.sqrt(len(block)):
            found += [(vector @ a @ vector, vector) for vector in basis.T]
            continue
        for part in _divide(block):
            inner = part.T @ block @ part
            rest.append(((inner + inner.T) / 2, basis @ part))
    found.sort(key=lambda pair: -pair[0])
    return np.array([value for value, _ in found]), np.array([vector for _, vector in found]).reshape(a.shape).T

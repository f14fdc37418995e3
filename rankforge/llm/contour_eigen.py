"""Largest eigenvalues of a symmetric matrix by contour integration (FEAST).

A circle in the complex plane encloses an interval of eigenvalues. Solving with the matrix shifted to
points of the circle, and summing by quadrature weights, projects trial vectors onto the eigenvectors
inside. Rayleigh-Ritz reads the eigenpairs off that subspace. The signs of a factorisation's pivots
(the inertia) count the eigenvalues above a point without computing them; they place the interval and
prove that none is missing. The matrix has one line per vector component, however many rows it sums up.
"""

from __future__ import annotations

import numpy as np

#: Points of the half circle; each more makes the projection sharper.
POINTS = 16
SWEEPS = 40
#: Eigenvalues closer than this, relative to their size, count as equal.
CLOSE = 1e-6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a three-diagonal matrix with the same eigenvalues."""
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(reduced: tuple[np.ndarray, np.ndarray], bound: float) -> int:
    """How many eigenvalues exceed ``bound``: positive pivots of the shifted three-diagonal matrix."""
    diagonal, squares = reduced
    positive, pivot = 0, 1.0
    for entry, square in zip(diagonal.tolist(), [0.0, *squares.tolist()], strict=True):
        pivot = entry - bound - square / pivot or -1e-300
        positive += pivot > 0
    return positive


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their vectors as columns."""
    size = len(matrix)
    trial = np.random.default_rng(7).standard_normal((size, min(size, count + 8 + count // 2)))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    middle, radius = (low + high) / 2, (high - low) / 2
    accuracy = 1e-14 * np.abs(matrix).sum(axis=1).max() * np.sqrt(size)
    for _ in range(SWEEPS):
        inside = np.zeros_like(trial)
        for turn, weight in zip(turns, weights, strict=True):
            solved = np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, trial.astype(complex))
            inside += weight / 2 * (radius * turn * solved).real
        basis = np.linalg.qr(inside)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        trial = basis @ mix
        wanted = np.flatnonzero((values > low) & (values <= high))[::-1]
        found = trial[:, wanted]
        if len(wanted) == count and np.abs(matrix @ found - found * values[wanted]).max(initial=0) <= accuracy:
            return values[wanted], found
    raise ArithmeticError(f"{len(wanted)} of {count} eigenvalues found between {low} and {high}")


def locate(reduced: tuple[np.ndarray, np.ndarray], rank: int, low: float, high: float) -> float:
    """A point just below the eigenvalue of this rank from above, found by counting alone."""
    while high > (1 + CLOSE) * low:
        middle = float(np.sqrt(low * high))
        low, high = (middle, high) if count_above(reduced, middle) >= rank else (low, middle)
    return low


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` of the largest positive eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues that are zero but for rounding are left out. Neighbouring eigenvalues share an
    interval; its ends lie in the gaps on either side, so equal ones are never parted."""
    high = 1.1 * float(np.abs(matrix).sum(axis=1).max(initial=0))
    floor = high * 1e-12
    reduced = tridiagonal(matrix)
    total = count_above(reduced, floor) if high else 0
    values, vectors = [np.zeros(0)], [np.zeros((len(matrix), 0))]
    done, rank, point = 0, 0, high
    while done < min(wanted, total):
        point = locate(reduced, rank + 1, floor, point * (1 + CLOSE)) * (1 - CLOSE)
        rank = count_above(reduced, point)  # with all that equal it
        following = locate(reduced, rank + 1, floor, point) if rank < total else 0.0
        if rank >= wanted or following < 0.9 * point:
            low = (point + following) / 2
            found = eigenpairs_between(matrix, low, high, rank - done)
            values.append(found[0])
            vectors.append(found[1])
            high, done = low, rank
    return np.concatenate(values)[:wanted], np.hstack(vectors)[:, :wanted]

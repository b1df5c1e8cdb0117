"""Leading eigenvectors of a symmetric matrix by slicing its spectrum.

A shifted matrix factorised as LDLᵀ has as many positive pivots as the matrix
has eigenvalues above the shift. Such counts isolate one eigenvalue at a time
between two bounds; Rayleigh quotient iteration then finds it with its vector,
and the counts at the bounds say which eigenvalue it is.
"""

from __future__ import annotations

import numpy as np

#: 1x1 pivots are used down to this share of the largest entry (Bunch and Parlett).
_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` are greater than ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        size = np.abs(rest)
        at = int(size.diagonal().argmax())
        row, column = divmod(int(size.argmax()), len(rest))
        if size[row, column] == 0:
            break
        if size[at, at] >= _PIVOT * size[row, column]:
            pivots = [at]
            positive += int(rest[at, at] > 0)
        else:  # a 2x2 block whose off-diagonal entry dominates has one eigenvalue of each sign
            pivots = [row, column]
            positive += 1
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
    return positive


def _refine(matrix: np.ndarray, low: float, high: float, found: list[np.ndarray], exact: float) -> tuple[float, np.ndarray] | None:
    """The eigenpair between ``low`` and ``high``, or None if the iteration leaves them."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    shift, best = (low + high) / 2, None
    for _ in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += exact / 4
            continue
        for other in found:
            vector = vector - other * (other @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if low - exact <= value <= high + exact:
            if error <= exact and best is not None and error >= best[0] / 2:
                break
            if best is None or error < best[0]:
                best = error, value, vector
            shift = value
        else:
            shift = (low + high) / 2
    return best[1:] if best is not None and best[0] <= exact else None


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    ``matrix`` is a covariance: eigenvalues that are 0 up to rounding are left
    out, so there are fewer where its rank is lower. Equal eigenvalues get
    vectors at right angles to each other.
    """
    largest = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0
    exact = 8 * np.finfo(float).eps * largest * max(len(matrix), 1) ** 0.5
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for k in range(min(count, eigenvalues_above(matrix, len(matrix) * exact))):
        low, above_low = len(matrix) * exact, len(matrix)
        high, above_high = 2 * largest, 0
        while True:
            alone = above_low == k + 1 and above_high == k
            pair = _refine(matrix, low, high, vectors, exact) if alone or high - low <= exact else None
            if pair is not None:
                break
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above > k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            if high - low < exact / 64:
                raise ArithmeticError("an eigenvalue of the covariance could not be isolated")
        values.append(pair[0])
        vectors.append(pair[1])
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix))

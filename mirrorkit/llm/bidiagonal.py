"""Principal directions of a small triangular factor, to full double precision.

``R`` is the triangular factor of many centred rows, so ``R.T @ R`` is their scatter. Forming
that product would lose half the digits of small variances; instead Householder reflections
turn ``R`` into an upper bidiagonal matrix, the differential quotient-difference algorithm with
shifts (dqds) finds its squared singular values, and a twisted factorisation gives each one's
vector. Everything here is as large as one vector is long, however many rows there were.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Transforms per singular value after which dqds is considered broken rather than slow.
MAX_TRANSFORMS = 500


class NoConvergence(RuntimeError):
    """Raised if dqds needs more transforms than any sound matrix does."""


def _mirror(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection maps ``x`` onto its first axis; zero for a zero ``x``."""
    u = x.copy()
    u[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(u)
    return u / size if size else u


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, upper diagonal, v``: a bidiagonal B with ``r.T @ r == v @ B.T @ B @ v.T``."""
    b, n = r.astype(float), r.shape[1]
    v = np.eye(n)
    for k in range(n):
        u = _mirror(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k < n - 2:
            u = _mirror(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diagonal(b).copy(), np.diagonal(b, 1).copy(), v


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step: the factors of the matrix lowered by ``shift``, and the step's pivots."""
    d = q[0] - shift
    pivots, new_q, new_e = [d], [], []
    for above, right in zip(q[1:], e, strict=True):
        new_q.append(d + right)
        ratio = above / new_q[-1]
        new_e.append(right * ratio)
        d = d * ratio - shift
        pivots.append(d)
    return [*new_q, d], new_e, pivots


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> list[float]:
    """The squared singular values of an upper bidiagonal matrix, largest first."""
    found: list[float] = []
    parts = [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while parts:
        q, e, base = parts.pop()
        for _ in range(MAX_TRANSFORMS * len(q)):
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS ** 2 * (q[k] + base)), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], base))
                q, e = q[cut + 1:], e[cut + 1:]
            if not e:
                found.append(base + q[0])
                break
            # Pivots of an unshifted step are the reciprocals of the inverse's diagonal, so the
            # reciprocal of their sum stays below the smallest value: a safe shift.
            plain = _transform(q, e, 0.0)
            shift = 0.0 if min(plain[2]) <= 0 else (1 - 4 * EPS) / sum(1 / d for d in plain[2])
            lowered = _transform(q, e, shift) if shift else plain
            if min(lowered[2]) < 0:
                shift, lowered = 0.0, plain
            q, e, base = lowered[0], lowered[1], base + shift
        else:
            raise NoConvergence("singular values were not found")
    return sorted(found, reverse=True)


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``B.T @ B - value`` from the top and from the bottom, and their misfit at each meeting point."""
    n, tiny = len(diagonal), np.finfo(float).tiny
    squares, side, mixed = diagonal ** 2, upper ** 2, diagonal[:-1] * upper
    down, up = np.zeros(n), np.zeros(n)
    lower, higher = np.zeros(n - 1), np.zeros(n - 1)
    down[0], up[-1] = -value, squares[-1] - value
    for i in range(n - 1):
        pivot = (down[i] + squares[i]) or tiny
        lower[i] = mixed[i] / pivot
        down[i + 1] = side[i] * down[i] / pivot - value
    for i in range(n - 2, -1, -1):
        pivot = (side[i] + up[i + 1]) or tiny
        higher[i] = mixed[i] / pivot
        up[i] = up[i + 1] * squares[i] / pivot - value
    return lower, higher, np.abs(down + up + value)


def singular_vector(diagonal: np.ndarray, upper: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The right singular vector of a squared singular value, orthogonal to ``others``.

    The two factorisations are joined where they fit best. If values are so close that this
    gives one of the ``others`` again, the next best joint gives another vector of their plane.
    """
    lower, higher, misfit = _twisted(diagonal, upper, value)
    best, most = np.zeros(len(diagonal)), -1.0
    for twist in np.argsort(misfit, kind="stable"):
        z = np.zeros(len(diagonal))
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -lower[i] * z[i + 1]
        for i in range(twist, len(z) - 1):
            z[i + 1] = -higher[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z -= (z @ other) * other
        left = np.linalg.norm(z)
        if left > most:
            best, most = z / (left or 1.0), left
        if left > 0.5:
            break
    return best


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """``values, directions, total``: the ``count`` largest eigenvalues of ``r.T @ r`` that are not zero.

    Values fall; each column of ``directions`` is the unit vector of one value. ``total`` is the
    sum of all eigenvalues.
    """
    scale = np.abs(r).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((r.shape[1], 0)), 0.0
    diagonal, upper, v = bidiagonalise(r / scale)
    # A vanishing entry of the upper diagonal divides the matrix; equal values in two parts stay apart.
    ends = [*(np.flatnonzero(np.abs(upper) <= EPS * np.linalg.norm(diagonal)) + 1).tolist(), len(diagonal)]
    parts = list(zip([0, *ends], ends, strict=False))
    found = sorted(((value, part) for part in parts for value in
                    squared_singular_values(diagonal[slice(*part)], upper[part[0]:part[1] - 1])), reverse=True)
    total = sum(value for value, _ in found)
    least = (len(diagonal) * EPS) ** 2 * found[0][0]
    kept = [(value, part) for value, part in found[:count] if value > least]
    vectors: dict[tuple[int, int], list[np.ndarray]] = {part: [] for part in parts}
    directions = np.zeros((r.shape[1], len(kept)))
    for k, (value, part) in enumerate(kept):
        z = singular_vector(diagonal[slice(*part)], upper[part[0]:part[1] - 1], value, vectors[part])
        vectors[part].append(z)
        directions[:, k] = v[:, slice(*part)] @ z
    return np.array([value for value, _ in kept]) * scale ** 2, directions, total * scale ** 2

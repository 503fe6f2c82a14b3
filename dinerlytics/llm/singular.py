"""Singular values and right singular vectors of a small square matrix by the qd algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

EPS, TINY = np.finfo(float).eps, np.finfo(float).tiny


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal a, upper diagonal b, orthogonal V): Householder reflections turn ``matrix`` into U.T @ matrix @ V, upper bidiagonal."""
    rest, n = matrix.astype(float).copy(), len(matrix)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n - 1):
        v = reflector(rest[k:, k])
        rest[k:, k:] -= 2 * np.outer(v, v @ rest[k:, k:])
        v = reflector(rest[k, k + 1 :])
        rest[k:, k + 1 :] -= 2 * np.outer(rest[k:, k + 1 :] @ v, v)
        right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(rest).copy(), np.diag(rest, 1).copy(), right


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the upper bidiagonal matrix (a, b), largest first, by dqds.

    Each sweep subtracts a shift below the smallest value that is left. The sweeps
    only add, multiply and divide positive numbers, so small values keep their
    relative accuracy. A shift that proves too large is tried again smaller.
    """
    q, e = a**2, b**2
    found, shifted, shift = [], 0.0, 0.0
    while len(q) > 1:
        if e[-1] <= EPS**2 * (shifted + q[-1]) or e[-1] <= TINY:
            found.append(shifted + q[-1])
            q, e, shift = q[:-1], e[:-1], 0.0
            continue
        if 1.5 * q[0] < q[-1]:  # the small values belong at the end
            q, e = q[::-1], e[::-1]
        new_q, new_e = np.empty_like(q), np.empty_like(e)
        d = low = q[0] - shift
        for i in range(len(e)):
            new_q[i] = max(d + e[i], TINY)
            ratio = q[i + 1] / new_q[i]
            new_e[i] = e[i] * ratio
            d = d * ratio - shift
            low = min(low, d)
        if low < 0:
            shift = shift / 4 if shift > EPS * shifted else 0.0
            continue
        new_q[-1] = d
        q, e, shifted = new_q, new_e, shifted + shift
        # The smallest value lies below ``low`` and, once the last link is weak, close to it.
        shift = max(0.0, low - np.sqrt(e[-1] * low)) if e[-1] < low else low / 4
    return np.sort([*found, *(shifted + q)])[::-1]


def twisted_vectors(a: np.ndarray, b: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Candidates for the right singular vector of (a, b) with the squared singular value ``value``, the best first.

    The matrix less ``value`` is factored from the top and from the bottom. Where
    the two meet with the smallest remainder, solving outwards gives the vector.
    """
    n = len(a)
    safe = lambda x: x if abs(x) > TINY else TINY
    diagonal, low = a**2, b / np.where(a[:-1] == 0, TINY, a[:-1])
    top, s, down = np.zeros(n), -value, np.zeros(n - 1)
    for i in range(n):
        top[i] = s
        if i < n - 1:
            down[i] = diagonal[i] * low[i] / safe(s + diagonal[i])
            s = down[i] * low[i] * s - value
    bottom, p, up = np.zeros(n), diagonal[-1] - value, np.zeros(n - 1)
    for i in reversed(range(n)):
        bottom[i] = p
        if i:
            p = safe(p)
            ratio = diagonal[i - 1] / safe(diagonal[i - 1] * low[i - 1] ** 2 + p)
            up[i - 1], p = low[i - 1] * ratio, p * ratio - value
    for k in np.argsort(np.abs(top + bottom + value), kind="stable"):
        z = np.zeros(n)
        z[k] = 1
        for i in reversed(range(k)):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up[i] * z[i]
        yield z / np.linalg.norm(z)


@np.errstate(over="ignore", invalid="ignore")  # an overflow marks a shift or a candidate that is passed over
def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(all squared singular values, right singular vectors of the ``count`` largest as columns).

    Values at the level of rounding count as 0 and have no vector.
    """
    a, b, right = bidiagonalise(matrix)
    scale = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if not scale:
        return np.zeros(len(a)), np.zeros((len(a), 0))
    floor = EPS * scale
    a, b = np.where(np.abs(a) < floor, floor, a), np.where(np.abs(b) < floor, 0, b)
    values = squared_singular_values(a / scale, b / scale)
    values[values <= (len(a) * EPS) ** 2 * values[0]] = 0
    vectors: list[np.ndarray] = []
    for value in values[:count]:
        if not value:
            break
        # Neighbouring values share a plane of vectors: take what the earlier ones leave of it.
        for z in twisted_vectors(a / scale, b / scale, value):
            rest = z
            for _ in range(2):
                rest = rest - sum(((v @ rest) * v for v in vectors), np.zeros(len(a)))
            if np.linalg.norm(rest) > 0.1:
                vectors.append(rest / np.linalg.norm(rest))
                break
    return values * scale**2, right @ np.array(vectors).T.reshape(len(a), -1)

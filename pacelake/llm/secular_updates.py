"""Eigenpairs of a symmetric matrix after a rank-one update, by its secular equation with deflation."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _secular(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(poles) + z zᵀ, and its eigenvectors as columns, for ascending, separate poles.

    The eigenvalues are the roots of 1 + Σ z² / (pole - root), one above each pole.  Each is kept as its
    distance from the nearest pole and found by rational interpolation within a bracket.  The vectors
    come from the z for which these roots are exact, which makes them orthogonal.
    """
    k, weight = z.size, z * z
    i = np.arange(k)
    gap = np.append(np.diff(poles), weight.sum())
    middle = 1 + (weight / (poles[None, :] - poles[:, None] - gap[:, None] / 2)).sum(axis=1)
    beyond = middle < 0
    near = np.where(beyond & (i < k - 1), np.minimum(i + 1, k - 1), i)
    apart = poles[None, :] - poles[near][:, None]
    upper = np.where(near > i, 0.0, gap)
    low = np.where(beyond, upper - gap / 2, 0.0)
    high = np.where(beyond, upper, gap / 2)
    root, below = (low + high) / 2, i[None, :] <= i[:, None]
    for _ in range(80):
        to_pole = apart - root[:, None]
        term = weight / to_pole
        f, slope = 1 + term.sum(axis=1), term / to_pole
        low, high = np.where(f < 0, root, low), np.where(f < 0, high, root)
        left, right = (slope * below).sum(axis=1), (slope * ~below).sum(axis=1)
        a, b = to_pole[i, i], upper - root
        c = f - a * left - b * right
        p, q = (a + b) * f - a * b * (left + right), a * b * f
        with np.errstate(all="ignore"):
            spread = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            guess = root + np.where(p <= 0, (p - spread) / (2 * c), 2 * q / (p + spread))
        inside = (guess >= low) & (guess <= high) & (guess != 0) & (guess != upper)
        guess = np.where(inside, guess, (low + high) / 2)
        exact = np.abs(f) <= 8 * _EPS * (1 + np.abs(term).sum(axis=1))
        done = exact | (np.abs(guess - root) <= 4 * _EPS * np.abs(guess))
        root = np.where(exact, root, guess)
        if done.all():
            break
    to_pole = apart - root[:, None]
    others = poles[:, None] - poles[None, :]
    others[i, i] = 1
    matching = np.sqrt(np.abs(np.prod(to_pole / others, axis=0))) * np.where(z < 0, -1.0, 1.0)
    vectors = (matching / to_pole).T
    return poles[near] + root, vectors / np.linalg.norm(vectors, axis=0)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of the matrix with the given eigenpairs plus v vᵀ.

    Deflation leaves out what does not change: for equal eigenvalues, the update is first turned into one
    direction of their space, and directions in which it has no part keep their eigenpair.
    """
    z = vectors.T @ v
    length = float(z @ z)
    tolerance = 8 * _EPS * max(float(values[-1]), length)
    if length == 0:
        return values, vectors
    vectors = vectors.copy()
    starts = np.flatnonzero(np.diff(values, prepend=-np.inf) > tolerance)
    for lo, hi in zip(starts, np.append(starts[1:], values.size)):
        part = z[lo:hi]
        size = np.linalg.norm(part)
        if hi - lo > 1 and size > 0:
            mirror = part.copy()
            mirror[-1] += np.copysign(size, part[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, lo:hi] -= 2 * np.outer(vectors[:, lo:hi] @ mirror, mirror)
            z[lo:hi] = np.append(np.zeros(hi - lo - 1), -np.copysign(size, part[-1]))
    active = np.abs(z) * np.sqrt(length) > tolerance
    if not active.any():
        return values, vectors
    values = values.copy()
    values[active], turned = _secular(values[active], z[active])
    vectors[:, active] = vectors[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]

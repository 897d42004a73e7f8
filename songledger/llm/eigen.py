"""Leading eigenvectors of a symmetric matrix known only by its products.

Jacobi-Davidson: the best pairs that a small subspace holds are found by
Rayleigh-Ritz.  For each of them a correction equation, projected off all
pairs found so far, is solved roughly by MINRES, and its solution widens the
subspace.  Pairs that reach double precision are locked and projected away.

Only products touch the data.  Every step takes those of all open pairs
together, so one pass over the data serves them all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Largest residual of a locked pair, relative to the largest eigenvalue.
PRECISION = 1e-13
INNER_STEPS = 2
MOST_ROUNDS = 200


def _fresh(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``known``."""
    basis = np.empty((len(vectors), 0))
    for v in vectors.T:
        length = np.linalg.norm(v)
        for _ in range(3):  # repeated, as the first pass may cancel most digits
            for held in (known, basis):
                v = v - held @ (held.T @ v)
            size = np.linalg.norm(v)
            if size <= 1e-10 * length or size == 0:
                break
            v, length = v / size, 1.0
        else:
            basis = np.column_stack([basis, v])
    return basis


def _minres(product: Callable, off: Callable, values: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each column of ``right`` the vector of a short Krylov space that
    leaves the smallest residual of (matrix - value) x = right, all projected
    by ``off``."""
    unit = lambda x: x / np.where(size := np.linalg.norm(x, axis=0), size, 1)
    basis, images = [unit(right)], []
    for _ in range(INNER_STEPS):
        images.append(off(product(basis[-1]) - values * basis[-1]))
        longer = images[-1]
        for _ in range(2):
            for b in basis:
                longer = longer - b * (b * longer).sum(axis=0)
        basis.append(unit(longer))
    solved = [np.stack(basis[:-1], axis=2)[:, i] @ np.linalg.lstsq(np.stack(images, axis=2)[:, i], right[:, i])[0]
              for i in range(right.shape[1])]
    return np.column_stack(solved)


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues (all, if ``size`` is smaller), largest
    first, and their unit eigenvectors as columns.  ``product`` multiplies the
    matrix, which has no negative eigenvalues, with the columns it is given."""
    wanted = min(wanted, size)
    most = max(12 * wanted, 24)
    space = _fresh(np.random.default_rng(seed).normal(size=(size, min(size, 2 * wanted))), np.empty((size, 0)))
    images = product(space)
    locked, found = np.empty((size, 0)), []
    for _ in range(MOST_ROUNDS):
        inner = space.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        top = max([*found, values[0]])
        open_pairs = wanted - len(found)
        residuals = images[:, :open_pairs] - space[:, :open_pairs] * values[:open_pairs]
        residuals -= locked @ (locked.T @ residuals)
        done = int(np.argmin(np.append(np.linalg.norm(residuals, axis=0) <= PRECISION * top, False)))
        locked, found = np.column_stack([locked, space[:, :done]]), [*found, *values[:done]]
        if len(found) == wanted:
            order = np.argsort(found)[::-1]
            return np.array(found)[order], locked[:, order]
        space, images, values, residuals = space[:, done:], images[:, done:], values[done:], residuals[:, done:]
        if space.shape[1] + open_pairs > most:
            space, images = space[:, : 3 * wanted], images[:, : 3 * wanted]
        near = np.column_stack([locked, space[:, : wanted - len(found)]])
        off = lambda x: x - near @ (near.T @ x)
        more = _minres(product, off, values[: residuals.shape[1]], -off(residuals))
        more = _fresh(more, np.column_stack([locked, space]))
        if more.shape[1]:
            space, images = np.column_stack([space, more]), np.column_stack([images, product(more)])
        else:  # nothing left to add: take exact products of what there is
            images = product(space)
    raise ArithmeticError(f"{wanted - len(found)} eigenvectors did not converge in {MOST_ROUNDS} rounds")

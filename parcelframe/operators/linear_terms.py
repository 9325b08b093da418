"""Least squares on terms that may depend on each other, solved from their cross products.

Indicators of text columns are often collinear: a column's indicators add up to one, and two columns may say
the same.  These functions count independent terms, tell which coefficients the rows determine, and
add columns one after the other.  The matrices have a row per term; no row of data is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Share of a term's own variation below which it counts as explained by others.
DEPENDENT = 1e-9
# Greatest part in a dependence that still counts as none.
UNINVOLVED = 1e-6


def centred(products: np.ndarray) -> np.ndarray:
    """Cross products of deviations from the means, without the leading constant term."""
    return products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:]) / products[0, 0]


def scaled(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation-like products and the scale of each term; a constant term gets zeros."""
    spread = np.sqrt(np.clip(np.diag(products), 0, None))
    scale = np.where(spread > 0, spread, 1.0)
    return products / np.outer(scale, scale), scale


def solve_terms(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of all terms but the last, which is the label, and whether the rows determine each."""
    gram, scale = scaled(centred(products))
    values, vectors = np.linalg.eigh(gram[:-1, :-1])
    free = values < DEPENDENT * max(values.max(initial=0.0), 1.0)
    kept = vectors[:, ~free]
    solution = kept @ ((kept.T @ gram[:-1, -1]) / values[~free])
    return solution * scale[-1] / scale[:-1], np.abs(vectors[:, free]).max(axis=1, initial=0.0) < UNINVOLVED


@dataclass
class Step:
    """A column added to a model, and the model's independent terms, fit and criterion after it."""

    column: str
    n_terms: int
    r2: float
    bic: float


def add_columns(products: np.ndarray, places: dict[str, list[int]]) -> Iterator[Step]:
    """Forward selection by the Bayesian information criterion; the last term is the label.

    ``places`` gives each candidate column's terms; each step adds the column with the lowest criterion, the first of equal ones,
    until none lowers it or nothing is left to explain.
    """
    n = products[0, 0]
    gram, scale = scaled(centred(products))
    total = scale[-1] ** 2 if gram[-1, -1] else 0.0
    left, terms, rest = dict(places), 1, gram
    error = gram[-1, -1]

    def criterion(error: float, terms: int) -> float:
        return float(n * np.log(error * total / n) + terms * np.log(n)) if error > 0 else -np.inf

    best = criterion(error, terms)
    while left and error > 0:
        chosen = None
        for column, at in left.items():
            at = np.array(at) - 1
            values, vectors = np.linalg.eigh(rest[np.ix_(at, at)])
            new = values > DEPENDENT
            explained = float((((vectors[:, new].T @ rest[at, -1]) ** 2) / values[new]).sum())
            remaining = error - explained if error - explained > 1e-13 else 0.0
            bic = criterion(remaining, terms + int(new.sum()))
            if bic < best - 1e-10 * abs(best):
                best, chosen = bic, (column, at, vectors[:, new], values[new], remaining)
        if chosen is None:
            return
        column, at, vectors, values, error = chosen
        basis = rest[:, at] @ vectors
        rest = rest - (basis / values) @ basis.T
        terms += len(values)
        del left[column]
        yield Step(column, terms, 1 - error, best)

"""Linear models per group that borrow strength from each other.

Each group's coefficients are taken for a draw from one normal distribution, whose mean and covariance are those under which all labels
together are most likely.  A group with many rows keeps about its own fit; one with few moves towards the others.  Spark reduces the
rows to moments per group; the rest is work on one small matrix per group.
"""

from __future__ import annotations

import numpy as np

from parcelframe.operators.moments import Moments


class PooledFit:
    """Expected coefficients, intercept first, per group and for a group without rows.

    ``groups`` holds the moments of (features..., label) of each group with rows; there must be one at least.
    """

    def __init__(self, groups: list[Moments]):
        total = groups[0]
        for m in groups[1:]:
            total = total.combine(m)
        self.centre = total.mean
        self.spread = np.sqrt(np.clip(np.diag(total.cov), 0, None))
        self.spread[self.spread == 0] = 1.0
        self.n = total.n
        reduced = [self._reduced(m) for m in groups]
        self.rows, self.labels = np.array([r[0] for r in reduced]), np.array([r[1] for r in reduced])
        # Squares that no choice of coefficients explains; kept above zero so that exact data stay solvable.
        self.noise = max(sum(r[2] for r in reduced), 1e-12 * self.n)
        self.size = self.rows.shape[2]
        self.lower = np.tril_indices(self.size)
        starts = [self._settled(np.eye(self.size)[self.lower] * scale) for scale in (0.01, 0.1, 1.0, 10.0)]
        self.factor = min(starts, key=lambda s: self._deviance(s[None])[0])
        _, mean, weighted, root = self._parts(self.factor[None])
        self.mean = mean[0]
        shifts = np.einsum("ij,kj,gmk,gm->gi", root[0], root[0], self.rows, weighted[0])
        self.coefficients = np.array([self._original(self.mean + s) for s in shifts])
        self.typical = self._original(self.mean)

    def _reduced(self, m: Moments) -> tuple[np.ndarray, np.ndarray, float]:
        """As many rows as coefficients that say the same about them as all rows of the group, and the squares left over."""
        cov = m.cov / np.outer(self.spread, self.spread)
        mean = (m.mean - self.centre) / self.spread
        values, vectors = np.linalg.eigh(cov[:-1, :-1])
        held = values > 1e-12 * max(values.max(initial=0.0), 1e-300)
        root = np.where(held, np.sqrt(np.where(held, values, 0.0) * m.n), 0.0)
        along = np.where(held, vectors.T @ cov[:-1, -1] * m.n / np.where(held, root, 1.0), 0.0)
        top = np.sqrt(m.n) * np.append(1.0, mean[:-1])
        rows = np.vstack([top, np.column_stack([np.zeros(len(root)), root[:, None] * vectors.T])])
        return rows, np.append(np.sqrt(m.n) * mean[-1], along), max(m.n * cov[-1, -1] - along @ along, 0.0)

    def _parts(self, factors: np.ndarray):
        """For each candidate: log determinants and squares, the mean, weighted deviations from it, and the factor as a matrix."""
        root = np.zeros((len(factors), self.size, self.size))
        root[:, self.lower[0], self.lower[1]] = factors
        spread = self.rows[None] @ root[:, None]
        variance = np.eye(self.size) + spread @ spread.transpose(0, 1, 3, 2)
        solved = np.linalg.solve(variance, np.broadcast_to(np.concatenate([self.rows, self.labels[:, :, None]], 2), (*variance.shape[:3], self.size + 1)))
        gram = np.einsum("gmi,bgmj->bij", self.rows, solved)
        mean = np.einsum("bij,bj->bi", np.linalg.pinv(gram[:, :, :-1], rcond=1e-13, hermitian=True), gram[:, :, -1])
        weighted = solved[..., -1] - np.einsum("bgmi,bi->bgm", solved[..., :-1], mean)
        left = self.labels[None] - np.einsum("gmi,bi->bgm", self.rows, mean)
        return (np.linalg.slogdet(variance)[1].sum(1), (left * weighted).sum((1, 2))), mean, weighted, root

    def _deviance(self, factors: np.ndarray) -> np.ndarray:
        """Minus twice the log-likelihood, up to a constant, with the best mean and noise for each covariance factor."""
        determinants, squares = self._parts(factors)[0]
        return determinants + self.n * np.log1p(np.maximum(squares, 0) / self.noise)

    def _settled(self, at: np.ndarray) -> np.ndarray:
        """The covariance factor that Newton steps from ``at`` lead to."""
        best, p, quiet = self._deviance(at[None])[0], len(at), 0
        for _ in range(300):
            h = np.diag(1e-3 * (0.03 + np.abs(at)))
            single = self._deviance(np.concatenate([at + h, at - h]))
            slope = (single[:p] - single[p:]) / (2 * np.diag(h))
            i, j = np.triu_indices(p)
            corner = self._deviance(np.concatenate([at + h[i] + h[j], at - h[i] - h[j], at + h[i] - h[j], at - h[i] + h[j]])).reshape(4, -1)
            bend = np.zeros((p, p))
            bend[i, j] = bend[j, i] = (corner[0] + corner[1] - corner[2] - corner[3]) / (4 * h[i, i] * h[j, j])
            bend[np.diag_indices(p)] = (single[:p] + single[p:] - 2 * best) / np.diag(h) ** 2
            values, vectors = np.linalg.eigh(bend)
            newton = -vectors @ ((vectors.T @ slope) / np.maximum(np.abs(values), 1e-6 * np.abs(values).max() + 1e-9))
            tried = np.concatenate([at + newton * 2.0 ** np.arange(3, -20, -1)[:, None], at - slope * 2.0 ** np.arange(0, -40, -2)[:, None]])
            found = self._deviance(tried)
            k = int(np.nanargmin(found))
            quiet = quiet + 1 if not found[k] < best - 1e-7 else 0
            if found[k] < best:
                at, best = tried[k], found[k]
            if quiet == 3:
                break
        return at

    def _original(self, b: np.ndarray) -> np.ndarray:
        """Coefficients for the features as they are, not centred or scaled."""
        slopes = b[1:] * self.spread[-1] / self.spread[:-1]
        return np.append(self.centre[-1] + b[0] * self.spread[-1] - slopes @ self.centre[:-1], slopes)

"""Pooled models per group against expectation maximisation over the rows themselves."""

import numpy as np
import pytest

from parcelframe.operators.moments import Moments
from parcelframe.operators.pooled_models import PooledFit
from parcelframe.plans.neighborhoods import pooled_neighborhood_price_models


def made_up_groups(sizes, spread, seed=4):
    rng = np.random.default_rng(seed)
    groups = []
    for n in sizes:
        x = np.column_stack([np.ones(n), rng.normal(10, 2, n), rng.integers(1, 9, n)])
        groups.append((x, x @ (np.array([20.0, 3.0, -1.0]) + spread * rng.normal(0, 1, 3)) + rng.normal(0, 2, n)))
    return groups


def moments(x, y):
    table = np.column_stack([x[:, 1:], y])
    return Moments(len(y), table.mean(0), np.cov(table.T, bias=True))


def log_likelihood(groups, mean, cov, noise):
    total = 0.0
    for x, y in groups:
        v = x @ cov @ x.T + noise * np.eye(len(y))
        r = y - x @ mean
        total -= (np.linalg.slogdet(v)[1] + r @ np.linalg.solve(v, r) + len(y) * np.log(2 * np.pi)) / 2
    return total


def expectation_maximisation(groups, passes=4000):
    k = groups[0][0].shape[1]
    mean, cov, noise = np.linalg.lstsq(np.vstack([x for x, _ in groups]), np.concatenate([y for _, y in groups]), rcond=None)[0], np.eye(k), 4.0
    for _ in range(passes):
        draws, covs, left = [], [], 0.0
        for x, y in groups:
            c = np.linalg.inv(x.T @ x / noise + np.linalg.inv(cov))
            b = mean + c @ x.T @ (y - x @ mean) / noise
            draws.append(b)
            covs.append(c)
            left += ((y - x @ b) ** 2).sum() + np.trace(x @ c @ x.T)
        mean = np.mean(draws, 0)
        cov = np.mean([c + np.outer(b - mean, b - mean) for b, c in zip(draws, covs)], 0)
        noise = left / sum(len(y) for _, y in groups)
    return np.array(draws), mean, log_likelihood(groups, mean, cov, noise)


def likelihood_of(fit, groups):
    """Log-likelihood at the fit's own parameters, with features and labels as they are."""
    k = fit.size
    root = np.zeros((k, k))
    root[fit.lower] = fit.factor
    back = np.diag(fit.spread[-1] / np.append(1.0, fit.spread[:-1]))
    back[0, 1:] = -fit.centre[:-1] * np.diag(back)[1:]
    squares = fit._parts(fit.factor[None])[0][1][0]
    noise = (fit.noise + squares) / fit.n * fit.spread[-1] ** 2
    cov = back @ root @ root.T @ back.T * noise / fit.spread[-1] ** 2
    return log_likelihood(groups, fit.typical, cov, noise)


def test_pooled_fit_is_the_most_likely_one():
    groups = made_up_groups([60, 40, 30, 25, 12, 5, 2, 1, 50, 35], 1.0)
    fit = PooledFit([moments(x, y) if len(y) > 1 else Moments(1, np.append(x[0, 1:], y), np.zeros((3, 3))) for x, y in groups])
    draws, mean, likelihood = expectation_maximisation(groups)
    assert likelihood_of(fit, groups) >= likelihood - 0.001
    assert fit.coefficients == pytest.approx(draws, rel=0.02, abs=0.05)
    assert fit.typical == pytest.approx(mean, rel=0.02, abs=0.05)


def test_equal_groups_share_one_model():
    groups = made_up_groups([40] * 8, 0.0)
    fit = PooledFit([moments(x, y) for x, y in groups])
    assert likelihood_of(fit, groups) >= expectation_maximisation(groups)[2] - 0.001


def test_pooled_neighborhood_models(spark, odd_dir):
    rows = {r.neighborhood: r for r in pooled_neighborhood_price_models(spark, odd_dir).collect()}
    codes = {r.code for r in spark.read.parquet(f"{odd_dir}/neighborhoods.parquet").collect()}
    assert codes <= set(rows) <= codes | {None}
    assert all(r.coef_living_area > 0 for r in rows.values())

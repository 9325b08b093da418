"""Linear regression that single wrong labels cannot pull away."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.names import quoted
from parcelframe.operators.cross_products import Terms, cross_products, rounded_means
from parcelframe.operators.linear_terms import solve_terms
from parcelframe.operators.regression import LinearModel

# Residuals within this many robust standard deviations count in full.
TOLERATED = 1.345
# The median absolute deviation of a normal variable in standard deviations.
NORMAL_MEDIAN = 0.6745
FEW = 50_000


def exact_median(df: DataFrame, value: Column) -> float | None:
    """The middle value, or the mean of the two middle ones, found by narrowing a band of values around it.

    Each pass keeps a few thousandths of the values, so that no task ever sorts or holds all of them.
    """
    values = df.select(value.alias("value")).filter("value IS NOT NULL")
    n = values.count()
    if not n:
        return None
    wanted, below, band = ((n - 1) // 2, n // 2), 0, values
    while n > FEW:
        margin = 0.001 + 2 / n
        low, high = ((wanted[0] - below) / n - margin, (wanted[1] - below) / n + margin)
        low, high = band.agg(F.percentile_approx("value", [max(low, 0.0), min(high, 1.0)], 10_000)).first()[0]
        inner = band.filter(F.col("value").between(low, high))
        skipped, size = band.agg(F.count_if(F.col("value") < low), F.count_if(F.col("value").between(low, high))).first()
        if size == n or not below + skipped <= wanted[0] <= wanted[1] < below + skipped + size:
            if low == high:
                return low
            break
        band, below, n = inner, below + skipped, size
        if low == high:
            return low
    if n > FEW:
        return band.agg(F.percentile("value", F.lit((sum(wanted) / 2 - below) / (n - 1)))).first()[0]
    left = sorted(r[0] for r in band.collect())
    return (left[wanted[0] - below] + left[wanted[1] - below]) / 2


def fit_robust_regression(rows: DataFrame, label: str, features: list[str], precision: float = 1e-4, max_passes: int = 200) -> tuple[LinearModel, float]:
    """The model with the least sum of Huber losses, and the residual up to which a row counts in full.

    The limit is 1.345 robust standard deviations of the residuals of a plain fit; rows beyond it get the weight limit / |residual|.
    Each pass takes a Newton step: it solves for the model that is best as long as no row crosses the limit, which takes a handful of
    passes.  Should a step make the fit worse, or the rows within the limit not determine the model, weighted fits go on from there;
    they are slower, but always improve.  Passes end when no prediction moves by more than ``precision`` standard deviations.
    If the residuals have practically no spread, the plain fit is the model and the limit is infinite.  ``rows`` is
    read twice a pass; it must hold complete rows.
    """
    numbers = [*features, label]
    terms = Terms(numbers, rounded_means(rows, numbers))
    offsets = [F.col(quoted(c)).cast("double") - F.lit(m) for c, m in zip(features, terms.centre)]
    n_rows, *reach = rows.agg(F.count("*"), *[F.max(F.abs(x)) for x in offsets]).first()
    reach = np.array([1.0, *[x or 0.0 for x in reach]])

    def solved(products: np.ndarray) -> tuple[LinearModel, np.ndarray]:
        slopes, determined = solve_terms(products)
        means = products[0, 1:] / products[0, 0] + np.array(terms.centre)
        return LinearModel(list(features), slopes.tolist(), float(means[-1] - slopes @ means[:-1]), n_rows, bool(determined.all())), determined

    def residual(model: LinearModel) -> Column:
        return F.col(quoted(label)).cast("double") - model.prediction()

    model, determined = solved(cross_products(rows, terms))
    deviation = (exact_median(rows, F.abs(residual(model))) or 0.0) / NORMAL_MEDIAN
    if deviation < 0.01:
        return model, float("inf")
    limit = TOLERATED * deviation

    def loss_and_pull(model: LinearModel) -> tuple[float, np.ndarray]:
        """The sum of losses, and for each term how strongly rows beyond the limit pull at it."""
        r = residual(model)
        size = F.abs(r)
        side = F.when(size > limit, F.signum(r)).otherwise(0.0)
        loss = F.when(size > limit, limit * size - limit * limit / 2).otherwise(r * r / 2)
        total, *pull = rows.agg(F.sum(loss), *[F.sum(side * x) for x in [F.lit(1.0), *offsets]]).first()
        return total, limit * np.array(pull)

    least, newton, previous = np.inf, True, model
    for _ in range(max_passes):
        if newton:
            loss, pull = loss_and_pull(model)
            if loss > least * (1 + 1e-9):
                newton, model = False, previous
            least = min(loss, least)
        previous = model
        if newton:
            products = cross_products(rows.filter(F.abs(residual(model)) <= limit), terms)
            products[:-1, -1] += pull
            products[-1, :-1] += pull
            newton = products[0, 0] > 0
        if newton:
            model, known = solved(products)
            newton = bool((known == determined).all())
        if not newton:
            model, _ = solved(cross_products(rows, terms, row_weight(residual(previous), limit)))
        slopes = np.array(model.coefficients) - previous.coefficients
        moved = np.array([model.intercept - previous.intercept + slopes @ terms.centre[:-1], *slopes])
        if np.abs(moved) @ reach < precision * deviation:
            break
    return model, limit


def row_weight(residual: Column, limit: float) -> Column:
    """1 for residuals up to the limit, less beyond it."""
    return F.when(F.abs(residual) <= limit, 1.0).otherwise(F.lit(limit) / F.abs(residual))

"""Ordinary least squares with an intercept, fitted from distributed moments.

Fitting is one aggregate over the training rows (the same normal-equation
sums MLlib's ``LinearRegression`` uses with its ``normal`` solver), followed by
a p x p solve on the Spark driver.  Scoring is a plain column expression,
``intercept + sum(coefficient * feature)``, so it stays inside generated code
and also works on streaming DataFrames.  Coefficients are kept together with
the feature names they belong to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.names import quoted
from parcelframe.operators.moments import Moments, collect_moments, grouped_moments

# Relative singular-value cut-off below which features count as collinear.
RANK_TOLERANCE = 1e-10


@dataclass
class LinearModel:
    """A fitted linear model: feature names, their coefficients and the intercept."""

    features: list[str]
    coefficients: list[float]
    intercept: float
    n_rows: int
    full_rank: bool = True

    def terms(self) -> list[tuple[str, float]]:
        """``(term, estimate)`` pairs, intercept first."""
        return [("intercept", self.intercept)] + list(zip(self.features, self.coefficients))

    def prediction(self, features: list[Column] | None = None) -> Column:
        """Column expression of the prediction; NULL when any feature is NULL."""
        cols = features if features is not None else [F.col(quoted(c)) for c in self.features]
        expr = F.lit(float(self.intercept))
        for coef, col in zip(self.coefficients, cols):
            expr = expr + F.lit(float(coef)) * col.cast("double")
        return expr


def solve_least_squares(m: Moments, n_features: int) -> tuple[np.ndarray, float, bool]:
    """Coefficients, intercept and a full-rank flag from moments of (features..., label).

    The centred normal equations are solved on standardised features; with
    collinear or constant features the minimum-norm solution is returned,
    which fixes the predictions but not the coefficients.
    """
    if m.n == 0:
        raise ValueError("cannot fit a model on zero rows")
    sxx = m.cov[:n_features, :n_features]
    sxy = m.cov[:n_features, n_features]
    sd = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    scale = np.where(sd > 0, sd, 1.0)
    corr = sxx / np.outer(scale, scale)
    rhs = sxy / scale
    if n_features == 0:
        beta = np.zeros(0)
        full_rank = True
    else:
        singular_values = np.linalg.svd(corr, compute_uv=False)
        full_rank = bool(np.all(sd > 0)) and singular_values.min() > RANK_TOLERANCE * max(singular_values.max(), 1.0)
        if full_rank:
            beta = np.linalg.solve(corr, rhs) / scale
        else:
            beta = np.linalg.lstsq(corr, rhs, rcond=RANK_TOLERANCE)[0] / scale
            beta = np.where(sd > 0, beta, 0.0)
    intercept = float(m.mean[n_features] - beta @ m.mean[:n_features])
    return beta, intercept, full_rank


def fit_linear_regression(train: DataFrame, label: str, features: list[str]) -> LinearModel:
    """Least squares with an intercept and no penalty or weights, on complete rows of ``train``."""
    m = collect_moments(train, features + [label])
    return model_from_moments(m, features)


def model_from_moments(m: Moments, features: list[str]) -> LinearModel:
    """A model from moments of ``features + [label]``."""
    beta, intercept, full_rank = solve_least_squares(m, len(features))
    return LinearModel(list(features), [float(b) for b in beta], intercept, m.n, full_rank)


def coefficients(spark: SparkSession, model: LinearModel) -> DataFrame:
    """The model's parameters as ``(term, estimate)`` rows, intercept included."""
    return spark.createDataFrame(model.terms(), "term string, estimate double")


def predict(model: LinearModel, df: DataFrame, output: str = "prediction") -> DataFrame:
    """Append ``intercept + coefficients . features`` to every row."""
    return df.withColumn(output, model.prediction())


def r2_expression(n: Column, sse: Column, sst: Column) -> Column:
    """R squared = 1 - SSE/SST; 1 or 0 when SST is 0 (perfect or not); NULL below two rows."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def regression_errors(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n_test, mae = avg |y - p|, mse = avg (y - p)^2 (NULL errors on no rows)."""
    err = F.col(quoted(label)).cast("double") - F.col(quoted(prediction)).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )


def _error_aggregates(label: str, prediction: str) -> list[Column]:
    y = F.col(quoted(label)).cast("double")
    err = y - F.col(quoted(prediction)).cast("double")
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.var_pop(y).alias("var_y"),
    ]


def _with_r2(agg: DataFrame) -> DataFrame:
    # SSE / SST equals mse / var_pop(label): both sums carry the same factor n.
    return agg.withColumn("r2", r2_expression(F.col("n"), F.col("mse"), F.col("var_y")))


def r2_score(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n_test, r2 about the scored rows' mean label, and r2_percent = 100 r2."""
    agg = _with_r2(df.agg(*_error_aggregates(label, prediction)))
    return agg.select(
        F.col("n").alias("n_test"), F.col("r2"), (F.col("r2") * 100.0).alias("r2_percent")
    )


def evaluation_metrics(df: DataFrame, label: str, prediction: str, group_cols: list[str] | None = None) -> DataFrame:
    """n, mae, mse, r2 and r2_percent in one aggregate, per group when ``group_cols`` is given."""
    aggs = _error_aggregates(label, prediction)
    agg = df.groupBy(*[quoted(g) for g in group_cols]).agg(*aggs) if group_cols else df.agg(*aggs)
    agg = _with_r2(agg)
    return agg.withColumn("r2_percent", F.col("r2") * 100.0).drop("var_y")


def _determinant(m: list[list[Column]]) -> Column:
    """Determinant of a small matrix of columns by cofactor expansion (p! terms)."""
    if len(m) == 1:
        return m[0][0]
    total = None
    for j in range(len(m)):
        minor = [row[:j] + row[j + 1:] for row in m[1:]]
        term = m[0][j] * _determinant(minor)
        total = term if total is None else (total - term if j % 2 else total + term)
    return total


# Features count as collinear when the determinant of their correlation
# matrix falls below this (it is 1 for uncorrelated features, 0 for collinear ones).
COLLINEAR_DETERMINANT = 1e-10


def _explained_variance(cov: list[list[Column]]) -> Column:
    """Label variance that the features explain, for a covariance matrix of (features..., label).

    Features are taken out one after the other; one that the earlier ones already determine adds nothing.
    """
    variances, explained = [cov[i][i] for i in range(len(cov))], F.lit(0.0)
    while len(cov) > 1:
        own = F.when(cov[0][0] > F.lit(COLLINEAR_DETERMINANT) * variances[0], cov[0][0])
        explained = explained + F.coalesce(F.try_divide(cov[0][-1] * cov[0][-1], own), F.lit(0.0))
        cov = [
            [cov[i][j] - F.coalesce(F.try_divide(cov[0][i] * cov[0][j], own), F.lit(0.0)) for j in range(1, len(cov))]
            for i in range(1, len(cov))
        ]
        variances = variances[1:]
    return explained


def fit_by_group(df: DataFrame, group_cols: list[str], label: str, features: list[str], min_rows: int = 1) -> DataFrame:
    """One least-squares model per group, solved inside Spark expressions.

    Per-group means and covariances come from one grouped aggregate (hot
    groups are combined on the map side); each group's small centred system is
    then solved by Cramer's rule as column expressions, so no row and no
    Python code leaves the JVM.  Meant for a handful of features.  Returns the
    group columns, ``n_rows``, ``intercept``, ``coefficients`` (array in
    ``features`` order), in-sample ``r2`` and ``full_rank``; groups whose
    features are collinear or constant get NULL parameters, as only their predictions and r2 are determined.
    """
    p = len(features)
    m = grouped_moments(df, features + [label], group_cols).filter(F.col("n") >= min_rows)

    def cov(i: int, j: int) -> Column:
        return F.col(f"cov_{min(i, j)}_{max(i, j)}")

    sd = [F.sqrt(cov(i, i)) for i in range(p)]
    corr = [[F.try_divide(cov(i, j), sd[i] * sd[j]) for j in range(p)] for i in range(p)]
    sxx = [[cov(i, j) for j in range(p)] for i in range(p)]
    det = _determinant(sxx)
    betas = []
    for k in range(p):
        replaced = [[cov(i, p) if j == k else sxx[i][j] for j in range(p)] for i in range(p)]
        betas.append(F.try_divide(_determinant(replaced), det))
    positive = F.lit(True)
    for i in range(p):
        positive = positive & (cov(i, i) > 0)
    full_rank = positive & (F.abs(_determinant(corr)) > F.lit(COLLINEAR_DETERMINANT))
    intercept = F.col(f"mean_{p}")
    for k in range(p):
        intercept = intercept - betas[k] * F.col(f"mean_{k}")
    explained = _explained_variance([[cov(i, j) for j in range(p + 1)] for i in range(p + 1)])
    var_y = cov(p, p)
    r2 = F.when(F.col("n") < 2, F.lit(None).cast("double")).when(var_y == 0, F.lit(1.0)).otherwise(F.try_divide(explained, var_y))
    return m.select(
        *[F.col(quoted(g)) for g in group_cols],
        F.col("n").alias("n_rows"),
        F.when(full_rank, intercept).alias("intercept"),
        F.when(full_rank, F.array(*betas)).alias("coefficients"),
        r2.alias("r2"),
        F.coalesce(full_rank, F.lit(False)).alias("full_rank"),
    )

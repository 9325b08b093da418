"""First and second moments of numeric columns, in two distributed passes.

Means come from Spark's ``avg``; covariances from sums of products of
deviations from those means, which each task forms for its own rows as one
NumPy matrix product and Spark adds up, so a hot group is reduced inside
every task before anything moves.  Grouped moments for many groups use
Spark's ``covar_pop`` aggregates.  The result is a p x p matrix per group,
never the rows themselves.  Correlation and least squares are both solved
from these moments.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.names import quoted


def valid_number(column: str) -> Column:
    """True when the column is neither NULL nor NaN."""
    c = F.col(quoted(column))
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where none of ``cols`` is NULL or NaN."""
    if not cols:
        return df
    cond = valid_number(cols[0])
    for c in cols[1:]:
        cond = cond & valid_number(c)
    return df.filter(cond)


def _mean_name(i: int) -> str:
    return f"mean_{i}"


def _cov_name(i: int, j: int) -> str:
    return f"cov_{i}_{j}"


def moment_columns(cols: list[str]) -> list[Column]:
    """Aggregates giving count, means and the upper triangle of the covariance matrix."""
    x = [F.col(quoted(c)).cast("double") for c in cols]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(x[i]).alias(_mean_name(i)) for i in range(len(cols))]
    aggs += [F.covar_pop(x[i], x[j]).alias(_cov_name(i, j)) for i in range(len(cols)) for j in range(i, len(cols))]
    return aggs


def grouped_moments(df: DataFrame, cols: list[str], group_cols: list[str]) -> DataFrame:
    """One row of moments per group of ``group_cols`` (rows should already be complete)."""
    return df.groupBy(*[quoted(g) for g in group_cols]).agg(*moment_columns(cols))


@dataclass
class Moments:
    """Count, means and population covariance matrix of p columns."""

    n: int
    mean: np.ndarray
    cov: np.ndarray

    @staticmethod
    def from_row(row: dict, p: int) -> "Moments":
        n = int(row["n"] or 0)
        mean = np.array([row[_mean_name(i)] if row[_mean_name(i)] is not None else np.nan for i in range(p)], dtype=float)
        cov = np.full((p, p), np.nan)
        for i in range(p):
            for j in range(i, p):
                v = row[_cov_name(i, j)]
                cov[i, j] = cov[j, i] = np.nan if v is None else v
        return Moments(n, mean, cov)

    def combine(self, other: "Moments") -> "Moments":
        """Moments of the union of two disjoint row sets (pairwise merge of co-moments)."""
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        comoment = self.cov * self.n + other.cov * other.n + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, comoment / n)


def _centred_products(df: DataFrame, cols: list[str], means: list[list[float]], index: Column) -> DataFrame:
    """Per group index, the count and sums of products of deviations from that group's means.

    ``index`` gives each row's group as a position in ``means``.  Each task
    multiplies its Arrow batches of centred values with NumPy (``X.T @ X``)
    and emits one row per group it saw, holding the upper triangle of the
    matrix; Spark then adds those rows up.  No input row crosses a shuffle
    and only p(p+1)/2 numbers per group leave a task.
    """
    p = len(cols)
    upper = np.triu_indices(p)
    names = [_cov_name(i, j) for i in range(p) for j in range(i, p)]
    xs = [f"__x{i}" for i in range(p)]
    picked = [index.alias("__g"), *[F.col(quoted(c)).cast("double").alias(x) for c, x in zip(cols, xs)]]
    centres = [np.asarray(m, dtype=float) for m in means]

    def per_task(batches):
        totals: dict = {}
        for batch in batches:
            for key, part in batch.groupby("__g", sort=False):
                x = part[xs].to_numpy(dtype=float) - centres[int(key)]
                n, sums = totals.get(int(key), (0, 0.0))
                totals[int(key)] = (n + len(x), sums + (x.T @ x)[upper])
        if totals:
            out = pd.DataFrame([sums for _, sums in totals.values()], columns=names)
            out.insert(0, "n", [n for n, _ in totals.values()])
            out.insert(0, "__g", list(totals))
            yield out

    schema = ", ".join(["__g int", "n bigint"] + [f"{c} double" for c in names])
    partials = df.select(*picked).mapInPandas(per_task, schema)
    return partials.groupBy("__g").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in names])


def _covariance(row, n: int, p: int) -> np.ndarray:
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[_cov_name(i, j)] / n
    return cov


def _exact_mean(name: str) -> Column:
    """Mean of a column; a constant one gives its value without rounding, so its variance is exactly zero."""
    x = F.col(quoted(name)).cast("double")
    return F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x))


def collect_moments(df: DataFrame, cols: list[str]) -> Moments:
    """Moments of ``cols`` over all rows of ``df`` (rows should already be complete).

    Two global passes, each returning one row to the Spark driver: counts
    and means first, then sums of products of deviations from those means.
    Centring before multiplying keeps the sums free of cancellation however
    large the values and the row count.
    """
    first = df.agg(F.count(F.lit(1)).alias("n"), *[_exact_mean(c).alias(_mean_name(i)) for i, c in enumerate(cols)]).first()
    n = int(first["n"])
    means = [first[_mean_name(i)] for i in range(len(cols))]
    if n == 0:
        return Moments(0, np.full(len(cols), np.nan), np.full((len(cols), len(cols)), np.nan))
    sums = _centred_products(df, cols, [means], F.lit(0)).first()
    return Moments(n, np.array(means, dtype=float), _covariance(sums, n, len(cols)))


def collect_grouped_moments(df: DataFrame, cols: list[str], group: str, wanted: list) -> dict:
    """Moments for each of the ``wanted`` values of ``group`` (None: NULL) that occurs, in two passes.

    The first pass returns counts and means per group; the second sums
    centred products per group from per-task partial matrices.  The
    Spark driver receives a matrix for each wanted value, which suits
    cross-validation folds; ``grouped_moments`` keeps a row per group in Spark.
    """
    value = F.col(quoted(group))
    df = df.filter(value.isin([v for v in wanted if v is not None]) | (value.isNull() & F.lit(None in wanted)))
    firsts = (
        df.groupBy(quoted(group))
        .agg(F.count(F.lit(1)).alias("n"), *[_exact_mean(c).alias(_mean_name(i)) for i, c in enumerate(cols)])
        .collect()
    )
    p = len(cols)
    if not firsts:
        return {}
    keys = [r[group] for r in firsts]
    g = F.col(quoted(group))
    index = None
    for k, key in enumerate(keys):
        same = g.isNull() if key is None else g == F.lit(key)
        index = F.when(same, F.lit(k)) if index is None else index.when(same, F.lit(k))
    means = [[r[_mean_name(i)] for i in range(p)] for r in firsts]
    out = {}
    for r in _centred_products(df, cols, means, index).collect():
        k, n = r["__g"], int(r["n"])
        out[keys[k]] = Moments(n, np.array(means[k], dtype=float), _covariance(r, n, p))
    return out


def correlation_from_moments(m: Moments) -> np.ndarray:
    """Pearson correlations; NaN where a variance is zero or fewer than two rows, 1 on the diagonal."""
    p = len(m.mean)
    corr = np.full((p, p), np.nan)
    if m.n >= 2:
        var = np.diag(m.cov)
        with np.errstate(divide="ignore", invalid="ignore"):
            corr = m.cov / np.sqrt(np.outer(var, var))
        bad = ~(var > 0)
        corr[bad, :] = np.nan
        corr[:, bad] = np.nan
        corr = np.clip(corr, -1.0, 1.0)
    np.fill_diagonal(corr, 1.0)
    return corr

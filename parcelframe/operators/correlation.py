"""Pearson correlations of numeric columns from one distributed moments pass."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.functions.names import quoted
from parcelframe.operators.moments import collect_moments, complete_rows, correlation_from_moments, valid_number


def _cell(v: float) -> float | None:
    return None if v is None or math.isnan(v) else float(v)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """p rows of p doubles plus the row label ``column_name``, over rows complete in ``cols``.

    A cell is NULL where either column has zero variance or there are fewer
    than two rows; the diagonal is always 1.  Only the p x p matrix reaches
    the Spark driver.
    """
    corr = correlation_from_moments(collect_moments(complete_rows(df, cols), cols))
    rows = [(name, *[_cell(v) for v in corr[i]]) for i, name in enumerate(cols)]
    schema = ", ".join(["column_name string"] + [f"{quoted(c)} double" for c in cols])
    return df.sparkSession.createDataFrame(rows, schema)


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """The matrix as ``(column_x, column_y, correlation)``, one row per ordered pair."""
    matrix = correlation_matrix(df, cols)
    cells = F.array(*[F.struct(F.lit(c).alias("column_y"), F.col(quoted(c)).alias("correlation")) for c in cols])
    return matrix.select(F.col("column_name").alias("column_x"), F.inline(cells))


def _value(c: str):
    return F.when(valid_number(c), F.col(quoted(c)).cast("double"))


def pairwise_shifts(df: DataFrame, target: str, cols: list[str]) -> dict[str, float]:
    """Mean of each column's valid values: the shifts that keep the pairwise sums well conditioned."""
    row = df.agg(*[F.avg(_value(c)).alias(f"m{i}") for i, c in enumerate(cols + [target])]).first()
    return {c: (row[f"m{i}"] or 0.0) for i, c in enumerate(cols + [target])}


def pairwise_sum_aggregates(target: str, cols: list[str], shifts: dict[str, float]) -> list:
    """Per column, over rows where it and ``target`` are both valid: count and shifted sums."""
    aggs = []
    for i, c in enumerate(cols):
        both = valid_number(c) & valid_number(target)
        x = F.when(both, F.col(quoted(c)).cast("double") - F.lit(shifts[c]))
        y = F.when(both, F.col(quoted(target)).cast("double") - F.lit(shifts[target]))
        aggs += [
            F.count_if(both).alias(f"n_pairs{i}"),
            F.sum(x).alias(f"sx{i}"),
            F.sum(y).alias(f"sy{i}"),
            F.sum(x * x).alias(f"sxx{i}"),
            F.sum(y * y).alias(f"syy{i}"),
            F.sum(x * y).alias(f"sxy{i}"),
        ]
    return aggs


def pearson_from_sums(n, sx, sy, sxx, syy, sxy) -> float | None:
    """Correlation from shifted sums; None below two pairs or with a zero variance."""
    if not n or n < 2:
        return None
    cov = sxy / n - (sx / n) * (sy / n)
    vx = sxx / n - (sx / n) ** 2
    vy = syy / n - (sy / n) ** 2
    if vx <= 0 or vy <= 0:
        return None
    return max(-1.0, min(1.0, cov / math.sqrt(vx * vy)))


def pairwise_correlations(row, cols: list[str]) -> dict[str, tuple[int, float | None]]:
    """``{column: (n_pairs, correlation)}`` from a row of ``pairwise_sum_aggregates``."""
    return {
        c: (
            int(row[f"n_pairs{i}"]),
            pearson_from_sums(row[f"n_pairs{i}"], row[f"sx{i}"], row[f"sy{i}"], row[f"sxx{i}"], row[f"syy{i}"], row[f"sxy{i}"]),
        )
        for i, c in enumerate(cols)
    }


def pearson_from_parts(n, cov, vx, vy):
    """Correlation column from pair count, covariance and variances; NULL when undefined."""
    r = cov / F.sqrt(vx * vy)
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((n >= 2) & (vx > 0) & (vy > 0), clipped)


def correlation_with_target(df: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """Per column: n_pairs and its Pearson correlation with ``target`` (pairwise complete).

    Two global aggregates: each column's mean, then sums of values shifted by
    those means over the rows where both values are valid.  The result has
    one row per column and is assembled on the Spark driver.
    """
    shifts = pairwise_shifts(df, target, cols)
    row = df.agg(*pairwise_sum_aggregates(target, cols, shifts)).first()
    pairs = pairwise_correlations(row, cols)
    rows = [(i + 1, c, pairs[c][0], pairs[c][1]) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, n_pairs bigint, correlation double")


def rank_by_strength(corr: DataFrame) -> DataFrame:
    """Rank by absolute correlation, largest first; ties by name in byte order; NULLs last.

    The input has one row per column, so the global window is bounded by the
    number of columns, not rows.
    """
    w = Window.orderBy(F.col("correlation").isNull(), F.abs("correlation").desc(), F.col("column_name").cast("binary"))
    return corr.withColumn("rank", F.row_number().over(w))

"""Weighted cross products of numbers and category indicators, added up over all rows.

A model on numbers and text columns together needs only the matrix of products between its terms.  Each task
builds the terms of its rows batch by batch, multiplies them with NumPy and sends one sum per pair of terms; Spark adds these up.
The matrix is as large as the number of terms, whatever the number of rows.  A weight per row makes
the sums serve weighted fits, and a weight of -1 takes a row out again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.names import quoted
from parcelframe.operators.moments import Moments


@dataclass
class Terms:
    """What a model is made of: number columns, and for each text column the values that get a 0/1 indicator.

    The first term is the constant 1.  ``centre`` is taken from the numbers before multiplying, so that sums stay exact.
    """

    numbers: list[str]
    centre: list[float]
    values: dict[str, list[str | None]] = field(default_factory=dict)

    def names(self) -> list[tuple[str, str | None]]:
        """``(column, value)`` of every term in matrix order; the constant has an empty column name."""
        return [("", None), *[(c, None) for c in self.numbers], *[(c, v) for c, known in self.values.items() for v in known]]

    def places(self, column: str) -> list[int]:
        """Where a column's terms lie in the matrix."""
        return [k for k, (name, _) in enumerate(self.names()) if k and name == column]

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """One row of terms for each row of the batch; a text without an indicator has none set."""
        out = np.zeros((batch.num_rows, len(self.names())))
        out[:, 0] = 1
        for k, (column, centre) in enumerate(zip(self.numbers, self.centre)):
            out[:, 1 + k] = batch[column].to_numpy(zero_copy_only=False) - centre
        first = 1 + len(self.numbers)
        for column, known in self.values.items():
            place = pc.index_in(batch[column], value_set=pa.array(known, pa.string()))
            rows = np.flatnonzero(pc.is_valid(place).to_numpy(zero_copy_only=False))
            out[rows, first + place.drop_null().to_numpy()] = 1
            first += len(known)
        return out


def cross_products(df: DataFrame, terms: Terms, weight: Column | float = 1.0) -> np.ndarray:
    """The sum over all rows of weight times the products of every two terms; numbers must not be NULL."""
    picked = [F.col(quoted(c)).cast("double").alias(c) for c in terms.numbers] + [F.col(quoted(c)) for c in terms.values]
    size = len(terms.names())
    weight = weight if isinstance(weight, Column) else F.lit(float(weight))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = terms.matrix(batch)
            total += rows.T @ (rows * batch["row weight"].to_numpy(zero_copy_only=False)[:, None])
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total.ravel()[cells])], ["cell", "value"])

    sums = df.select(*picked, weight.cast("double").alias("row weight")).mapInArrow(per_task, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(size * size)
    for row in sums.collect():
        out[row["cell"]] = row["value"]
    out = out.reshape(size, size)
    return (out + out.T) / 2


def rounded_means(df: DataFrame, numbers: list[str]) -> list[float]:
    """A whole number near each column's mean; 0 where there are no rows."""
    means = df.agg(*[F.round(F.avg(F.col(quoted(c)).cast("double"))).alias(f"m{k}") for k, c in enumerate(numbers)]).first()
    return [float(m or 0.0) for m in means]


def as_moments(products: np.ndarray, centre: list[float]) -> Moments:
    """Count, means and covariances of the numbers behind cross products without categories."""
    n = int(round(products[0, 0]))
    if n == 0:
        return Moments(0, np.full(len(centre), np.nan), np.full((len(centre), len(centre)), np.nan))
    shift = products[0, 1:] / n
    return Moments(n, np.asarray(centre) + shift, products[1:, 1:] / n - np.outer(shift, shift))

"""A fit that resists wrong prices, and the words that go with residuals, against NumPy and plain Python."""

import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelframe.operators import robust
from parcelframe.operators.cleaning import refine_numeric_text
from parcelframe.operators.history import current_versions
from parcelframe.plans.inputs import house_records, model_features
from parcelframe.plans.price_model import model_rows


def sales(spark, folder):
    refined = refine_numeric_text(current_versions(house_records(spark, folder)))
    features = model_features(refined)
    rows = model_rows(refined, features).select("Id", "Remarks", *features, "SalePrice").toPandas()
    x = rows[features].to_numpy(float)
    spread = x.std(0)
    return rows, np.column_stack([np.ones(len(x)), (x - x.mean(0)) / np.where(spread > 0, spread, 1)]), rows["SalePrice"].to_numpy(float)


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, 1.0, 9.0], list(range(1000)), [7.0] * 500 + list(range(499)), [0.0] * 600 + [1.0] * 600])
def test_exact_median(spark, monkeypatch, values):
    monkeypatch.setattr(robust, "FEW", 20)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    assert robust.exact_median(df, F.col("v")) == np.median(values)
    assert robust.exact_median(df.limit(0), F.col("v")) is None


def test_a_few_passes_find_the_robust_model(spark):
    """A third of the prices are far too high, made up for the test."""
    rng = np.random.default_rng(4)
    x = rng.normal(0, 1, (3000, 2))
    y = 50 + x @ [5.0, -3.0] + rng.normal(0, 1, 3000) + np.where(rng.random(3000) < 0.33, 8 + 6 * np.abs(x[:, 0]), 0)
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, y double").cache()
    model, limit = robust.fit_robust_regression(rows, "y", ["a", "b"], max_passes=6)
    r = y - model.intercept - x @ model.coefficients
    # At the least sum of losses, the bounded residuals have no part along any term.
    assert np.abs(np.column_stack([np.ones(3000), x]).T @ np.clip(r, -limit, limit)).max() < 1e-9 * limit * 3000
    rows.unpersist()

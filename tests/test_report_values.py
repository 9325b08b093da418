"""Reports of estimates and of model prices, against pandas and NumPy readings of the same files."""

import os

import numpy as np
import pandas as pd
import pytest

from parcelframe.plans import neighborhoods, price_model, profiles

TEXT_NUMBERS = ["LotFrontage", "MasVnrArea", "GarageYrBlt"]


def refine(rows):
    rows = rows.copy()
    for c in TEXT_NUMBERS:
        numbers = pd.to_numeric(rows[c].str.strip(), errors="coerce")
        rows[c] = numbers.mask(rows[c] == "NA", 0.0).astype("float32").astype("float64")
    return rows


@pytest.fixture(scope="module")
def tables(small_dir):
    read = {name: pd.read_parquet(os.path.join(small_dir, f"{name}.parquet")) for name in ("house_records", "homes_to_price", "neighborhoods")}
    records = refine(read["house_records"])
    codes = {c.strip().upper(): c for c in read["neighborhoods"]["code"]}
    records["code"] = records["Neighborhood"].map(lambda v: codes.get(v.strip().upper()) if isinstance(v, str) else None)
    current = records.sort_values(["recorded_at", "source_file"]).drop_duplicates("Id", keep="last")
    return records, current, refine(read["homes_to_price"])


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return price_model.keyed_model_rows(spark, small_dir)[1]


@pytest.fixture(scope="module")
def training_ids(spark, small_dir):
    return {r["Id"] for r in price_model.keyed_train_test_split(spark, small_dir).filter("is_train").collect()}


def predictor(rows, features):
    """Prices by least squares on ``rows``."""
    x, y = rows[features].to_numpy(float), rows["SalePrice"].to_numpy(float)
    mean, scale = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1)

    def design(x):
        return np.column_stack([np.ones(len(x)), (x - mean) / scale])

    beta = np.linalg.lstsq(design(x), y, rcond=None)[0]
    return lambda rows: design(rows[features].to_numpy(float)) @ beta


def assert_quantile(values, share, found):
    """``found`` is a value whose rank is that of the quantile, to within one or a ten-thousandth."""
    values, slack = np.asarray(values), 1 + len(values) / 10_000
    assert found in values
    assert (values < found).sum() <= share * len(values) + slack and (values <= found).sum() >= share * len(values) - slack


def test_estimated_distinct_values(spark, small_dir, tables):
    found = {r["column_name"]: r["approx_distinct"] for r in profiles.approx_categorical_cardinality(spark, small_dir).collect()}
    assert "Neighborhood" in found
    for name, n in found.items():
        assert n == pytest.approx(tables[0][name].nunique(), rel=0.05)


def test_quantiles_of_columns(spark, small_dir, tables):
    rows = profiles.approx_numeric_quantiles(spark, small_dir).collect()
    assert {"SalePrice", *TEXT_NUMBERS} <= {r["column_name"] for r in rows}
    for r in rows:
        values = tables[0][r["column_name"]].dropna()
        assert r["n"] == len(values)
        for share in (0.25, 0.5, 0.75):
            assert_quantile(values, share, r[f"q{int(share * 100)}"])


def test_price_quantiles_by_neighborhood(spark, small_dir, tables):
    priced = tables[0].dropna(subset="SalePrice")
    groups = dict(list(priced.fillna({"code": "none"}).groupby("code")["SalePrice"]))
    rows = neighborhoods.approx_price_quantiles_by_neighborhood(spark, small_dir).collect()
    assert {r["neighborhood"] or "none" for r in rows} == set(groups)
    for r in rows:
        values = groups[r["neighborhood"] or "none"]
        assert r["n_sales"] == len(values)
        for share in (0.1, 0.5, 0.9):
            assert_quantile(values, share, r[f"p{int(share * 100)}"])


def test_residuals_by_neighborhood(spark, small_dir, tables, features, training_ids):
    rows = tables[0].dropna(subset=[*features, "SalePrice"])
    train = rows["Id"].isin(training_ids)
    test = rows[~train].fillna({"code": "none"})
    error = test["SalePrice"] - predictor(rows[train], features)(test)
    found = {r["neighborhood"] or "none": r for r in neighborhoods.residuals_by_neighborhood(spark, small_dir).collect()}
    assert set(found) == set(test["code"])
    for code, errors in error.groupby(test["code"]):
        assert found[code]["n_test"] == len(errors)
        assert found[code]["mae"] == pytest.approx(errors.abs().mean(), rel=1e-6)
        assert found[code]["mean_error"] == pytest.approx(errors.mean(), rel=1e-6, abs=1e-3)


def test_errors_on_current_sales(spark, small_dir, tables, features, training_ids):
    rows = tables[1].dropna(subset=[*features, "SalePrice"])
    train = rows["Id"].isin(training_ids)
    error = rows[~train]["SalePrice"] - predictor(rows[train], features)(rows[~train])
    found = price_model.train_evaluate_current_records(spark, small_dir).first()
    assert (found["n_train"], found["n_test"]) == (train.sum(), (~train).sum())
    assert found["mae"] == pytest.approx(error.abs().mean(), rel=1e-6)
    assert found["mse"] == pytest.approx((error**2).mean(), rel=1e-6)

"""Feature selection and the price index against direct fits of every candidate with NumPy."""

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelframe.operators.cross_products import Terms, as_moments, cross_products
from parcelframe.operators.linear_terms import solve_terms
from parcelframe.plans.price_factors import TEXT_COLUMNS, complete_current_sales, quality_adjusted_price_index, select_price_features
from parcelframe.plans.sql_parts import FEATURE_COLUMNS, NORMALIZE, RECORD_COLUMNS, all_valid, refined_cte


def current_sales(folder):
    """Complete current sales by DuckDB, with the matched neighbourhood."""
    con = duckdb.connect()
    for t in ("house_records", "neighborhoods"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(
        f"""WITH cur AS (SELECT * FROM house_records QUALIFY row_number() OVER (PARTITION BY Id ORDER BY recorded_at DESC, source_file DESC) = 1),
        {refined_cte(True, 'cur')}, codes AS (SELECT {NORMALIZE.format('code')} AS k, min(code) AS area FROM neighborhoods GROUP BY 1)
        SELECT r.* EXCLUDE (Neighborhood), c.area AS Neighborhood FROM refined r LEFT JOIN codes c ON {NORMALIZE.format('r.Neighborhood')} = c.k
        WHERE {all_valid([*FEATURE_COLUMNS, 'SalePrice'])}"""
    ).df()


def indicators(texts):
    texts = [None if t is None or t != t else t for t in texts]
    values = sorted(set(texts), key=str)
    return np.array([[t == v for v in values] for t in texts], float)


def standard(x):
    spread = x.std(0)
    return (x - x.mean(0)) / np.where(spread > 0, spread, 1)


def fitted(x, y):
    """Sum of squared errors and number of independent terms of a fit with an intercept."""
    a = np.column_stack([np.ones(len(y)), standard(x)]) if x.size else np.ones((len(y), 1))
    beta, _, rank, _ = np.linalg.lstsq(a, y, rcond=1e-9)
    return float(((y - a @ beta) ** 2).sum()), int(rank)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_selected_features(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    sales = current_sales(folder).sample(frac=1, random_state=1)
    y = sales["SalePrice"].to_numpy(float)
    blocks = {c: indicators(sales[c]) if c in TEXT_COLUMNS else sales[[c]].to_numpy(float) for c in RECORD_COLUMNS if c in TEXT_COLUMNS + FEATURE_COLUMNS}
    assert len(blocks) == 34
    steps = select_price_features(spark, folder).orderBy("step").collect()
    chosen, n, total = np.zeros((len(y), 0)), len(y), ((y - y.mean()) ** 2).sum()
    lowest = n * math.log(total / n) + math.log(n)
    for k, step in enumerate([*steps, None]):
        found = {}
        for column, block in blocks.items():
            error, rank = fitted(np.column_stack([chosen, block]), y)
            found[column] = (n * math.log(error / n) + rank * math.log(n), rank, 1 - error / total)
        best = min(found, key=lambda c: found[c][0])
        if step is None:
            assert found[best][0] >= lowest - 1e-6
            break
        lowest = found[best][0]
        assert (step["step"], step["column_name"], step["n_terms"]) == (k + 1, best, found[best][1])
        assert (step["bic"], step["r2"]) == pytest.approx((lowest, found[best][2]), rel=1e-7)
        chosen = np.column_stack([chosen, blocks.pop(best)])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_price_index(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    sales = current_sales(folder)
    sales = sales[(sales["SalePrice"] > 0) & sales["MonthSold"].between(1, 12)]
    quarter = sales["YearSold"].astype(int).astype(str) + "-Q" + ((sales["MonthSold"].astype(int) + 2) // 3).astype(str)
    quarters = sorted(set(quarter))
    numbers = standard(sales[[c for c in FEATURE_COLUMNS if c not in ("MonthSold", "YearSold")]].to_numpy(float))
    dummies = np.array([[q == v for v in quarters[1:]] for q in quarter], float)
    a = np.column_stack([np.ones(len(sales)), dummies, numbers, indicators(sales["Neighborhood"])[:, 1:]])
    beta = np.linalg.lstsq(a, np.log(sales["SalePrice"].to_numpy(float)), rcond=1e-9)[0]
    index = dict(zip(quarters, 100 * np.exp([0, *beta[1 : len(quarters)]])))
    rows = quality_adjusted_price_index(spark, folder).collect()
    assert [r["quarter"] for r in rows] == quarters
    for r in rows:
        prices = sales["SalePrice"][quarter == r["quarter"]]
        before = index.get(f"{int(r['quarter'][:4]) - 1}{r['quarter'][4:]}")
        assert (r["n_sales"], r["avg_price"], r["price_index"]) == pytest.approx((len(prices), prices.mean(), index[r["quarter"]]), rel=1e-7)
        assert r["change_on_year"] == (None if before is None else pytest.approx(index[r["quarter"]] / before - 1, abs=1e-8))


def test_undetermined_coefficients_are_told_apart():
    """The second and third term always go together; the first stands alone."""
    x = np.array([[1, 0, 0], [0, 1, 1], [1, 1, 1], [0, 0, 0], [1, 0, 0.0]])
    rows = np.column_stack([np.ones(5), x, x @ [2, 1, 1] + 5])
    solution, determined = solve_terms(rows.T @ rows)
    assert determined.tolist() == [True, False, False]
    assert solution[0] == pytest.approx(2)


def test_weights_take_rows_out_again(spark):
    rows = [(1.0, 3.0, "x"), (2.5, 8.0, None), (4.0, -1.0, "y"), (4.0, -1.0, "z")]
    df = spark.createDataFrame([(*r, w) for r in rows for w in (1.0,)] + [(*rows[2], -1.0)], "a double, b double, t string, w double")
    found = cross_products(df, Terms(["a", "b"], [2.0, 1.0], {"t": [None, "x"]}), F.col("w"))
    left = np.array([[1, a - 2, b - 1, t is None, t == "x"] for a, b, t in (rows[0], rows[1], rows[3])], float)
    assert found == pytest.approx(left.T @ left)
    moments = as_moments(found[:3, :3], [2.0, 1.0])
    assert moments.n == 3 and moments.mean == pytest.approx([2.5, 10 / 3])


def test_no_sales(spark, small_dir, tmp_path):
    spark.read.parquet(os.path.join(small_dir, "house_records.parquet")).limit(0).write.parquet(str(tmp_path / "house_records.parquet"))
    spark.read.parquet(os.path.join(small_dir, "neighborhoods.parquet")).write.parquet(str(tmp_path / "neighborhoods.parquet"))
    assert select_price_features(spark, str(tmp_path)).isEmpty()
    assert quality_adjusted_price_index(spark, str(tmp_path)).isEmpty()


def test_sales_are_stored_by_column(spark, small_dir):
    """Passes over the current sales read Parquet files, and of these only the columns that they need."""
    sales, features = complete_current_sales(spark, small_dir, TEXT_COLUMNS)
    assert sales.count() and all(f.endswith(".parquet") for f in sales.inputFiles()) and sales.inputFiles()
    assert sales.columns == [*features, "SalePrice", *TEXT_COLUMNS]

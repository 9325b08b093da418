"""Rows at the edges: missing headers and keys, constant columns, wide integers, odd white space. All input is made up."""

import pytest

from parcelframe.operators.correlation import correlation_matrix
from parcelframe.operators.profiling import sentinel_counts
from parcelframe.operators.regression import fit_by_group


def test_constant_feature_nulls_only_its_group(spark):
    rows = [("flat", 5.0, float(i), 2.0 * i) for i in range(9)] + [("full", float(i * i), float(i), 2.0 * i + i * i) for i in range(9)]
    df = spark.createDataFrame(rows, "g string, a double, b double, y double")
    got = {r["g"]: r["coefficients"] for r in fit_by_group(df, ["g"], "y", ["a", "b"]).collect()}
    assert got["flat"] is None and got["full"] == pytest.approx([1.0, 2.0])


def test_constant_fraction_has_no_correlation(spark):
    df = spark.range(1001).selectExpr("CAST(0.1 AS double) AS c", "CAST(id AS double) AS x")
    rows = {r["column_name"]: r for r in correlation_matrix(df, ["c", "x"]).collect()}
    assert rows["c"]["x"] is None and rows["x"]["c"] is None


def test_sentinel_beside_a_tab_is_a_variant(spark):
    df = spark.createDataFrame([("NA",), ("NA\t",), (" na",), ("x",)], "c string")
    assert sentinel_counts(df).first()["n_na_variant"] == 2

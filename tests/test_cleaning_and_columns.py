"""Cleaning, projections and type classes on small invented inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelframe.functions.typeclass import columns_of_class
from parcelframe.operators.cleaning import cast_columns, refine_numeric_text, replace_sentinel
from parcelframe.operators.columns import column_classes, rename_columns, select_by_type, select_columns
from parcelframe.operators.features import assemble_features, pick_features
from parcelframe.operators.profiling import categorical_cardinality, null_counts, table_shape


def test_sentinel_then_float(spark):
    values = ["NA", "65", " 5 ", "na", "x", "", None, "NaN", "16777217", "60.5", "1d", "inf"]
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    out = [r[0] for r in refine_numeric_text(df, ["raw"]).collect()]
    expected = [0.0, 65.0, 5.0, None, None, None, None, float("nan"), 16777216.0, 60.5, None, float("inf")]
    for got, want in zip(out, expected):
        if want is None:
            assert got is None
        elif want != want:
            assert got != got
        else:
            assert got == want
    assert dict(refine_numeric_text(df, ["raw"]).dtypes)["raw"] == "float"


def test_replace_sentinel_exact_only(spark):
    df = spark.createDataFrame([("NA",), ("na",), (" NA",), (None,)], "c string")
    assert [r[0] for r in replace_sentinel(df, ["c"]).collect()] == ["0.0", "na", " NA", None]


def test_cast_raise_mode_fails_under_ansi(spark):
    df = spark.createDataFrame([("x",)], "c string")
    assert cast_columns(df, ["c"]).first()[0] is None
    with pytest.raises(Exception):
        cast_columns(df, ["c"], on_error="raise").collect()


def test_type_classes(spark):
    schema = "f float, i int, l bigint, d double, m decimal(9,2), s string, t date"
    df = spark.createDataFrame([(1.0, 1, 1, 1.0, Decimal("1.00"), "a", dt.date(2020, 1, 1))], schema)
    assert select_by_type(df, ("integer", "floating")).columns == ["i", "l", "f", "d", "m"]
    assert select_by_type(df, ("integer", "floating"), strict=True).columns == ["i", "f"]
    classes = {r["column_name"]: (r["type_class"], r["strict_class"]) for r in column_classes(spark, df.schema).collect()}
    assert classes["l"] == ("integer", "other") and classes["t"] == ("other", "other") and classes["m"] == ("floating", "other")
    shape = table_shape(df).first()
    assert (shape["n_columns"], shape["n_categorical"], shape["n_integer"], shape["n_floating"], shape["n_numeric"]) == (7, 1, 2, 3, 5)


def test_odd_names_and_label_case(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`SalePrice` int, `Lot Size` int, `a.b` int, Id bigint")
    assert pick_features(df.schema, "Saleprice", keep=("Id",)) == ["Lot Size", "a.b"]
    assert select_columns(df, ["saleprice", "lot size"]).columns == ["saleprice", "lot size"]
    renamed = rename_columns(df, {"saleprice": "Actual_SalePrice", "prediction": "Predicted"})
    assert renamed.columns == ["Actual_SalePrice", "Lot Size", "a.b", "Id"]
    assembled = assemble_features(df, ["Lot Size", "a.b"]).first()["features"]
    assert assembled == [2.0, 3.0]


def test_invalid_features(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    assert assemble_features(df, ["x"]).count() == 1
    assert assemble_features(df, ["x"], on_invalid="keep").count() == 3
    with pytest.raises(Exception):
        assemble_features(df, ["x"], on_invalid="error").collect()


def test_categories_count_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), ("NA",), (None,)], "c string")
    assert categorical_cardinality(df).first()["n_distinct"] == 4
    assert null_counts(df).first()["c"] == 1


def test_empty_table_profiles(spark):
    df = spark.createDataFrame([], "c string, x int")
    assert categorical_cardinality(df).first()["n_distinct"] == 0
    assert table_shape(df).first()["n_rows"] == 0
    assert null_counts(df).first()["c"] == 0

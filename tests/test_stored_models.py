"""Models that are stored and loaded: by year, from drop files, and kept up to date by a stream."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelframe.operators.regression import LinearModel
from parcelframe.plans.stored_models import  sales_known_by_year
from parcelframe.schema import NUMERIC_TEXT_COLUMNS
from parcelframe.sources.model_store import ModelStore
from parcelframe.streaming.training import NewestVersions


def test_versions_of_a_model(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    assert store.versions() == {}
    first, second = LinearModel(["a", "b"], [1.5, -2.0], 0.25, 7), LinearModel([], [], 3.0, 1)
    assert (store.save("x", first), store.save("x", second), store.save("y", second)) == (1, 2, 1)
    assert (store.load("x"), store.load("x", 1), store.load_all()) == (second, first, {"x": second, "y": second})
    with pytest.raises(KeyError):
        store.load("z")


def test_a_repeated_batch_changes_the_fit_once(spark, tmp_path):
    """Each batch adds its newest versions and takes out those that they replace, also when it runs again after a stop."""
    schema = "Id long, recorded string, source_file string, numbers struct<SalePrice: double>"
    first = spark.createDataFrame([(1, "2020", "a", (10.0,)), (1, "2021", "a", (11.0,)), (2, "2020", "a", (20.0,)), (3, "2020", "a", None)], schema)
    second = spark.createDataFrame([(1, "2019", "b", (9.0,)), (2, "2022", "b", None), (3, "2022", "b", (30.0,)), (4, "2022", "b", (40.0,))], schema)
    versions = NewestVersions(str(tmp_path / "versions"), first.schema)

    def changes(batch, number):
        return sorted((r["weight"], r["numbers"]["SalePrice"]) for r in versions.apply(batch, number).collect())

    for _ in range(2):
        assert changes(first, 0) == [(1.0, 11.0), (1.0, 20.0)]
    for _ in range(2):
        assert changes(second, 1) == [(-1.0, 20.0), (1.0, 30.0), (1.0, 40.0)]
    assert changes(second, 2) == []


def test_sales_recorded_once_are_known_from_the_next_year_on(spark):
    rows = [(1, "2019-05-01", 10), (2, "2019-05-01", 20), (2, "2020-05-01", 21), (3, "2021-01-01", 30)]
    df = spark.createDataFrame(rows, "Id long, at string, SalePrice int").withColumn("recorded_at", F.col("at").cast("timestamp_ntz")).drop("at")
    records = df.withColumn("source_file", F.lit("a")).select("*", *[F.lit("NA").alias(c) for c in NUMERIC_TEXT_COLUMNS])
    known = sales_known_by_year(records, [2019, 2020, 2021])
    assert sorted(tuple(r) for r in known.select("Id", "model_year", "SalePrice").collect()) == [(1, 2020, 10), (1, 2021, 10), (2, 2020, 20), (2, 2021, 21)]

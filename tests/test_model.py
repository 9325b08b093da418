"""Least squares, scoring and metrics against direct NumPy solutions and Spark MLlib."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from parcelframe.operators.moments import Moments
from parcelframe.operators.regression import evaluation_metrics, fit_by_group, fit_linear_regression, r2_score, regression_errors
from parcelframe.plans import price_model
from parcelframe.plans.inputs import model_features, refined_records
from parcelframe.schema import ID_COLUMN, LABEL_COLUMN


def _lstsq(x, y):
    a = np.column_stack([np.ones(len(x)), x])
    return np.linalg.lstsq(a, y, rcond=None)[0]


def test_tiny_regression(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 1.0, 7.0), (3.0, 5.0, 7.0), (4.0, 4.0, 7.0)], "a double, b double, k double")
    model = fit_linear_regression(df, "b", ["a"])
    assert model.coefficients[0] == pytest.approx(1.0) and model.intercept == pytest.approx(0.5)
    scored = df.withColumn("p", model.prediction())
    err = regression_errors(scored, "b", "p").first()
    assert err["mae"] == pytest.approx(1.0) and err["mse"] == pytest.approx(1.25)
    assert r2_score(scored, "b", "p").first()["r2"] == pytest.approx(0.5)


def test_collinear_features_keep_predictions(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 1.0, 7.0), (3.0, 5.0, 7.0), (4.0, 4.0, 7.0)], "a double, b double, k double")
    df = df.withColumn("a2", F.col("a") * 2)
    model = fit_linear_regression(df, "b", ["a", "a2", "k"])
    assert not model.full_rank
    preds = [r[0] for r in df.select(model.prediction()).collect()]
    assert preds == pytest.approx([1.5, 2.5, 3.5, 4.5])


@pytest.mark.parametrize("rows, r2", [([(7.0, 7.0), (7.0, 8.0)], 0.0), ([(7.0, 7.0), (7.0, 7.0)], 1.0), ([(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)], -3.0)])
def test_r2_rules(spark, rows, r2):
    df = spark.createDataFrame(rows, "y double, p double")
    got = r2_score(df, "y", "p").first()
    assert got["r2"] == pytest.approx(r2) and got["r2_percent"] == pytest.approx(100 * r2)


def test_r2_null_below_two_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "y double, p double")
    assert r2_score(df, "y", "p").first()["r2"] is None


def test_moment_merge_equals_direct(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(50, 3)) * [1, 10, 100] + [5, -2, 1000]
    a, b = x[:20], x[20:]

    def mom(m):
        return Moments(len(m), m.mean(axis=0), np.cov(m, rowvar=False, bias=True))

    merged = mom(a).combine(mom(b))
    assert np.allclose(merged.mean, x.mean(axis=0)) and np.allclose(merged.cov, np.cov(x, rowvar=False, bias=True))


@pytest.fixture(scope="module")
def keyed(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    flagged, features = price_model.keyed_model_rows(spark, folder)
    pdf = flagged.toPandas()
    return folder, flagged, features, pdf


def test_fit_matches_numpy(spark, keyed):
    folder, flagged, features, pdf = keyed
    train = pdf[pdf.is_train]
    beta = _lstsq(train[features].to_numpy(float), train[LABEL_COLUMN].to_numpy(float))
    got = {r["term"]: r["estimate"] for r in price_model.fit_price_regression(spark, folder).collect()}
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-6)
    for name, b in zip(features, beta[1:]):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_fit_matches_mllib(spark, keyed):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    folder, flagged, features, _ = keyed
    train = VectorAssembler(inputCols=features, outputCol="v").transform(flagged.filter("is_train"))
    mllib = LinearRegression(featuresCol="v", labelCol=LABEL_COLUMN, solver="normal").fit(train)
    ours = price_model.fit_on_training_rows(flagged, features)
    assert ours.intercept == pytest.approx(mllib.intercept, rel=1e-6)
    assert np.allclose(ours.coefficients, mllib.coefficients.toArray(), rtol=1e-6, atol=1e-8)


def test_evaluation_matches_numpy(spark, keyed):
    folder, flagged, features, pdf = keyed
    train, test = pdf[pdf.is_train], pdf[~pdf.is_train]
    beta = _lstsq(train[features].to_numpy(float), train[LABEL_COLUMN].to_numpy(float))
    y = test[LABEL_COLUMN].to_numpy(float)
    p = beta[0] + test[features].to_numpy(float) @ beta[1:]
    got = price_model.train_evaluate_price_model(spark, folder).first()
    assert got["n_train"] == len(train) and got["n_test"] == len(test)
    assert got["mae"] == pytest.approx(np.abs(y - p).mean(), rel=1e-6)
    assert got["mse"] == pytest.approx(((y - p) ** 2).mean(), rel=1e-6)
    r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert got["r2"] == pytest.approx(r2, rel=1e-6) and got["r2_percent"] == pytest.approx(100 * r2, rel=1e-6)
    preds = price_model.predict_held_out_prices(spark, folder).toPandas()
    assert sorted(preds.Predicted_SalePrice) == pytest.approx(sorted(p), rel=1e-9)


def test_label_never_a_feature(spark, keyed):
    _, _, features, _ = keyed
    assert LABEL_COLUMN not in features and ID_COLUMN not in features and len(features) == 21


def test_cross_validation_matches_numpy(spark, keyed):
    folder, flagged, features, pdf = keyed
    pdf = pdf.assign(fold=pdf.bucket % 5)
    got = {r["fold"]: r for r in price_model.cross_validate_price_model(spark, folder).collect()}
    for k in range(5):
        train, test = pdf[pdf.fold != k], pdf[pdf.fold == k]
        beta = _lstsq(train[features].to_numpy(float), train[LABEL_COLUMN].to_numpy(float))
        y = test[LABEL_COLUMN].to_numpy(float)
        p = beta[0] + test[features].to_numpy(float) @ beta[1:]
        assert got[k]["n_train"] == len(train) and got[k]["n_test"] == len(test)
        assert got[k]["mae"] == pytest.approx(np.abs(y - p).mean(), rel=1e-6)
        assert got[k]["r2"] == pytest.approx(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-6)


def test_reference_feature_rule_is_exact(spark, keyed):
    folder = keyed[0]
    got = price_model.evaluate_reference_feature_rule(spark, folder).first()
    assert got["n_features"] == 18 and got["r2"] == pytest.approx(1.0, abs=1e-9)


def test_random_split_share(spark, keyed):
    folder = keyed[0]
    df = price_model.random_train_test_split(spark, folder)
    n = df.count()
    share = df.filter("is_train").count() / n
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)


def test_grouped_fit_flags_collinear_groups(spark):
    rows = [("a", float(i), float(2 * i), float(i % 3), float(3 * i + i % 5)) for i in range(12)]
    rows += [("b", float(i), float(i * i % 7), float(i % 4), float(i + (i % 4) * 5)) for i in range(12)]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, x3 double, y double")
    got = {r["g"]: r for r in fit_by_group(df, ["g"], "y", ["x1", "x2", "x3"], min_rows=10).collect()}
    assert got["a"]["coefficients"] is None and got["a"]["intercept"] is None
    pdf = df.filter("g = 'a'").toPandas()
    beta = _lstsq(pdf[["x1", "x3"]].to_numpy(), pdf.y.to_numpy())
    left = pdf.y - beta[0] - pdf[["x1", "x3"]].to_numpy() @ beta[1:]
    assert got["a"]["r2"] == pytest.approx(1 - (left**2).sum() / ((pdf.y - pdf.y.mean()) ** 2).sum())
    pdf = df.filter("g = 'b'").toPandas()
    beta = _lstsq(pdf[["x1", "x2", "x3"]].to_numpy(), pdf.y.to_numpy())
    assert got["b"]["intercept"] == pytest.approx(beta[0]) and got["b"]["coefficients"] == pytest.approx(list(beta[1:]))


def test_grouped_moments_match_numpy_with_null_and_hot_groups(spark):
    from parcelframe.operators.moments import collect_grouped_moments, collect_moments

    rng = np.random.default_rng(7)
    # Group "a" holds most rows, one group is NULL, one group has a single row.
    groups = ["a"] * 300 + ["b"] * 40 + [None] * 25 + ["c"]
    x = rng.normal(1e6, 3.0, size=(len(groups), 3))
    rows = [(g, *map(float, v)) for g, v in zip(groups, x)]
    df = spark.createDataFrame(rows, "g string, x0 double, x1 double, x2 double").repartition(5)
    cols = ["x0", "x1", "x2"]
    per_group = collect_grouped_moments(df, cols, "g", ["a", "b", "c", None, "absent"])
    assert set(per_group) == {"a", "b", "c", None}
    for key in per_group:
        block = np.array([v for g, v in zip(groups, x) if g == key])
        m = per_group[key]
        assert m.n == len(block)
        np.testing.assert_allclose(m.mean, block.mean(axis=0), rtol=1e-12)
        np.testing.assert_allclose(m.cov, np.cov(block.T, bias=True).reshape(3, 3), rtol=1e-9, atol=1e-9)
    whole = collect_moments(df, cols)
    np.testing.assert_allclose(whole.cov, np.cov(x.T, bias=True), rtol=1e-9)
    assert collect_grouped_moments(df.filter("x0 < 0"), cols, "g", ["a"]) == {}


def test_train_and_evaluate_uses_every_complete_row_once(spark, keyed):
    from parcelframe.operators.moments import complete_rows
    from parcelframe.plans.pipeline import train_and_evaluate

    folder = keyed[0]
    refined = refined_records(spark, folder, keep_id=True)
    # Rows dealt over several partitions, so row order within a partition is not fixed.
    shuffled = refined.repartition(7)
    features = model_features(refined)
    n_complete = complete_rows(refined, features + [LABEL_COLUMN]).count()
    drawn = train_and_evaluate(shuffled, LABEL_COLUMN, keep=(ID_COLUMN,)).first()
    assert drawn["n_train"] + drawn["n_test"] == n_complete
    assert drawn["n_train"] > drawn["n_test"] > 0
    by_key = train_and_evaluate(shuffled, LABEL_COLUMN, key=ID_COLUMN).first()
    expected = price_model.train_evaluate_price_model(spark, folder).first()
    assert by_key["n_train"] == expected["n_train"] and by_key["n_test"] == expected["n_test"]
    assert by_key["mae"] == pytest.approx(expected["mae"], rel=1e-9)
    assert by_key["r2"] == pytest.approx(expected["r2"], rel=1e-9)

"""The sale-price model: training frame, keyed split, fit, scoring and evaluation.

Fitting is one aggregate over the training rows; scoring is a projection;
every metric is one aggregate.  Only the model's p + 1 parameters and a
p x p moment matrix pass through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.buckets import md5_bucket
from parcelframe.operators.features import feature_array
from parcelframe.operators.moments import Moments, collect_grouped_moments, complete_rows
from parcelframe.operators.regression import (
    LinearModel,
    coefficients,
    evaluation_metrics,
    fit_linear_regression,
    model_from_moments,
    r2_score as r2_of,
    regression_errors as errors_of,
)
from parcelframe.operators.splitting import keyed_split_flag, random_split_flag
from parcelframe.plans.inputs import current_model_records, house_records, model_features, refined_records
from parcelframe.schema import ID_COLUMN, LABEL_COLUMN
from parcelframe.session import checkpointed

ACTUAL = "Actual_SalePrice"
PREDICTED = "Predicted_SalePrice"


def model_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows the model may use: label and all features neither NULL nor NaN."""
    return complete_rows(df, features + [LABEL_COLUMN])


def keyed_model_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Refined records (Id kept) usable by the model, flagged by the keyed 80/20 split."""
    refined = refined_records(spark, folder, keep_id=True)
    features = model_features(refined)
    return keyed_split_flag(model_rows(refined, features), ID_COLUMN), features


def fit_on_training_rows(flagged: DataFrame, features: list[str]) -> LinearModel:
    """Least squares on the rows flagged ``is_train``."""
    return fit_linear_regression(flagged.filter(F.col("is_train")), LABEL_COLUMN, features)


def held_out_predictions(spark: SparkSession, folder: str) -> tuple[DataFrame, LinearModel]:
    """Test rows with actual and predicted prices, and the model fitted on the training rows."""
    flagged, features = keyed_model_rows(spark, folder)
    model = fit_on_training_rows(flagged, features)
    scored = flagged.filter(~F.col("is_train")).select(
        "*",
        F.col(LABEL_COLUMN).cast("double").alias(ACTUAL),
        model.prediction().alias(PREDICTED),
    )
    return scored, model


# ---------------------------------------------------------------- jobs


def training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Model input: sale id kept aside, the 21-feature array and the price as double."""
    refined = refined_records(spark, folder, keep_id=True)
    features = model_features(refined)
    return model_rows(refined, features).select(
        ID_COLUMN, feature_array(features).alias("features"), F.col(LABEL_COLUMN).cast("double").alias(LABEL_COLUMN)
    )


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Feature arrays of every complete record, with the keys that locate it."""
    refined = refined_records(spark, folder, keep_id=True)
    features = model_features(refined)
    return complete_rows(refined, features).select(
        ID_COLUMN, "source_file", "recorded_at", feature_array(features).alias("features")
    )


def keyed_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's bucket of its sale id and its side of the 80/20 split."""
    records = house_records(spark, folder).select(ID_COLUMN, "source_file", "recorded_at")
    return keyed_split_flag(records, ID_COLUMN)


def random_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each record on a random side, about 80% training; seeded, one pass."""
    records = house_records(spark, folder).select(ID_COLUMN, "source_file", "recorded_at")
    return random_split_flag(records, 0.8, seed=42)


def fit_price_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Named coefficients and intercept of the model fitted on the keyed training rows."""
    flagged, features = keyed_model_rows(spark, folder)
    return coefficients(spark, fit_on_training_rows(flagged, features))


def predict_held_out_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every held-out record's actual and predicted price."""
    scored, _ = held_out_predictions(spark, folder)
    return scored.select(ID_COLUMN, ACTUAL, PREDICTED)


def regression_errors(spark: SparkSession, folder: str) -> DataFrame:
    """MAE and MSE of the model on the held-out records."""
    scored, _ = held_out_predictions(spark, folder)
    return errors_of(scored, ACTUAL, PREDICTED)


def r2_score(spark: SparkSession, folder: str) -> DataFrame:
    """R squared of the model on the held-out records, also as a percentage."""
    scored, _ = held_out_predictions(spark, folder)
    return r2_of(scored, ACTUAL, PREDICTED)


def _train_evaluate(flagged: DataFrame, features: list[str]) -> DataFrame:
    """n_train, n_test, mae, mse, r2 and r2_percent of a fit on the flagged training rows."""
    model = fit_on_training_rows(flagged, features)
    scored = flagged.filter(~F.col("is_train")).withColumn(PREDICTED, model.prediction())
    metrics = evaluation_metrics(scored, LABEL_COLUMN, PREDICTED)
    return metrics.select(
        F.lit(model.n_rows).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"),
        "mae",
        "mse",
        "r2",
        "r2_percent",
    )


def train_evaluate_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the keyed 80% of records, report held-out MAE, MSE and R squared."""
    flagged, features = keyed_model_rows(spark, folder)
    return _train_evaluate(flagged, features)


def train_evaluate_current_records(spark: SparkSession, folder: str) -> DataFrame:
    """As train_evaluate_price_model, over the current version of each sale only."""
    from parcelframe.operators.cleaning import refine_numeric_text

    refined = refine_numeric_text(current_model_records(spark, folder))
    features = model_features(refined)
    rows = model_rows(refined, features).select(ID_COLUMN, *features, LABEL_COLUMN)
    # One shuffle makes the current versions; the fit and the scoring read a checkpoint of them.
    flagged = checkpointed(keyed_split_flag(rows, ID_COLUMN))
    return _train_evaluate(flagged, features)


def evaluate_reference_feature_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's feature rule: exact int columns but the first, label included.

    Keeping the label among the features makes the fit exact; this job shows
    what that choice reports, for comparison with the real model.
    """
    from parcelframe.operators.features import pick_features

    refined = refined_records(spark, folder, keep_id=True)
    features = pick_features(refined.schema, LABEL_COLUMN, classes=("integer",), strict=True, skip_first=1, exclude_label=False)
    flagged = keyed_split_flag(model_rows(refined, features), ID_COLUMN)
    return _train_evaluate(flagged, features).select(
        "n_train", "n_test", F.lit(len(features)).alias("n_features"), "mae", "mse", "r2", "r2_percent"
    )


def train_evaluate_reference_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's own run: unseeded random 80/20 split, its feature rule, held-out errors."""
    from parcelframe.operators.features import pick_features

    refined = refined_records(spark, folder)
    features = pick_features(refined.schema, LABEL_COLUMN, classes=("integer",), strict=True, skip_first=1, exclude_label=False)
    # randomSplit sorts each partition by every column to split reproducibly, once per pass;
    # projecting to the model's columns first keeps that sort narrow.
    train, test = model_rows(refined, features).select(*features, LABEL_COLUMN).randomSplit([0.8, 0.2])
    model = fit_linear_regression(train, LABEL_COLUMN, features)
    metrics = evaluation_metrics(test.withColumn(PREDICTED, model.prediction()), LABEL_COLUMN, PREDICTED)
    return metrics.select(
        F.lit(model.n_rows).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"),
        F.lit(len(features)).alias("n_features"),
        "mae",
        "mse",
        "r2",
        "r2_percent",
    )


N_FOLDS = 5


def cross_validate_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validation with folds keyed by sale id.

    Two grouped passes compute each fold's moments; each fold's training
    moments are the merge of the other four, so the five fits cost no
    further scan.  A
    second pass scores every row with its fold's model (a five-row table,
    broadcast) and aggregates the errors per fold; a fold without rows has no errors.
    """
    refined = refined_records(spark, folder, keep_id=True)
    features = model_features(refined)
    rows = model_rows(refined, features).withColumn("fold", (md5_bucket(ID_COLUMN) % N_FOLDS).cast("int"))
    p = len(features)
    per_fold = collect_grouped_moments(rows, features + [LABEL_COLUMN], "fold", list(range(N_FOLDS)))
    empty = Moments(0, [0.0] * (p + 1), None)
    params = []
    for k in range(N_FOLDS):
        train = empty
        for j, m in per_fold.items():
            if j != k:
                train = train.combine(m)
        if train.n == 0:
            continue
        model = model_from_moments(train, features)
        params.append((k, train.n, float(model.intercept), [float(b) for b in model.coefficients]))
    models = spark.createDataFrame(params, "fold int, n_train bigint, intercept double, coefficients array<double>")
    scored = rows.join(F.broadcast(models), "fold").withColumn(
        PREDICTED,
        F.col("intercept")
        + sum(F.col("coefficients")[i] * F.col(f"`{c}`").cast("double") for i, c in enumerate(features)),
    )
    metrics = models.select("fold", "n_train").join(evaluation_metrics(scored, LABEL_COLUMN, PREDICTED, ["fold"]), "fold", "left")
    return metrics.select("fold", "n_train", F.coalesce("n", F.lit(0)).alias("n_test"), "mae", "mse", "r2").orderBy("fold")


def drift_of_feature_means_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale year and model feature: the feature's mean that year against its overall mean.

    Uses the rows the price model trains on (refined records with the label
    and every feature present).  ``shift_sd`` is the year's mean minus the
    overall mean in overall (population) standard deviations, NULL for a
    constant feature, so inputs that drift behind the yearly models stand out.
    One grouped aggregate gives the yearly means; the overall means and
    deviations are one global aggregate of two numbers per feature.
    """
    refined = refined_records(spark, folder)
    features = model_features(refined)
    rows = model_rows(refined, features)
    measured = [c for c in features if c != "YearSold"]
    value = {c: F.col(c).cast("double") for c in measured}
    overall = rows.agg(
        *[F.avg(value[c]).alias(f"m{i}") for i, c in enumerate(measured)],
        *[F.stddev_pop(value[c]).alias(f"s{i}") for i, c in enumerate(measured)],
    ).first()

    def by_feature(prefix: str):
        pairs = []
        for i, c in enumerate(measured):
            pairs += [F.lit(c), F.lit(overall[f"{prefix}{i}"]).cast("double")]
        return F.create_map(*pairs)[F.col("feature")]

    yearly = rows.groupBy(F.col("YearSold").alias("year_sold")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(value[c]).alias(c) for c in measured]
    )
    long = yearly.unpivot(["year_sold", "n_rows"], measured, "feature", "mean")
    sd = by_feature("s")
    return long.select(
        "year_sold",
        "feature",
        "n_rows",
        "mean",
        by_feature("m").alias("overall_mean"),
        F.when(sd > 0, (F.col("mean") - by_feature("m")) / sd).alias("shift_sd"),
    )

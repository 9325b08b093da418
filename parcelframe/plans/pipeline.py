"""The two end-to-end pipelines as general functions: CSV to refined Parquet, and train/evaluate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.names import resolve
from parcelframe.operators.cleaning import cast_columns, replace_sentinel
from parcelframe.operators.features import pick_features
from parcelframe.operators.moments import complete_rows
from parcelframe.operators.regression import evaluation_metrics, fit_linear_regression
from parcelframe.operators.splitting import keyed_split_flag, random_split_flag
from parcelframe.schema import NA_REPLACEMENT, NA_SENTINEL, NUMERIC_TEXT_COLUMNS
from parcelframe.session import checkpointed
from parcelframe.sources.files import read_csv, read_parquet, write_parquet


def refine_dataset(
    spark: SparkSession,
    csv_path: str,
    out_path: str,
    numeric_cols: list[str] | None = None,
    drop: tuple[str, ...] = ("Id",),
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Headered CSV to cleaned Parquet with every row kept; returns the stored table.

    The sentinel ``NA`` becomes 0.0 in ``numeric_cols``, which then become
    32-bit floats (text that is not a number gives NULL); ``drop`` columns are
    removed and the result overwrites ``out_path``.  No step shuffles.
    """
    numeric_cols = NUMERIC_TEXT_COLUMNS if numeric_cols is None else numeric_cols
    raw = read_csv(spark, csv_path, schema)
    present = [c for c in numeric_cols if c in raw.columns]
    cleaned = cast_columns(replace_sentinel(raw, present, NA_SENTINEL, NA_REPLACEMENT), present, "float")
    write_parquet(cleaned.drop(*drop), out_path, mode="overwrite")
    return read_parquet(spark, out_path)


def train_and_evaluate(
    df: DataFrame,
    label: str,
    key: str | None = None,
    seed: int = 42,
    train_share: float = 0.8,
    features: list[str] | None = None,
    **feature_options,
) -> DataFrame:
    """One row of held-out results: n_train, n_test, mae, mse, r2, r2_percent.

    Features default to the numeric columns but the label (see
    ``pick_features``); rows with a NULL or NaN label or feature are left
    out.  With ``key`` the split hashes the key; without it, each row is
    drawn at random with ``seed`` and the flagged rows are checkpointed to
    the shared folder, so every pass reads the same draw.
    """
    stored_label = resolve(df, label)
    keep = tuple(feature_options.pop("keep", ())) + ((key,) if key else ())
    if features is None:
        features = pick_features(df.schema, stored_label, keep=keep, **feature_options)
    rows = complete_rows(df, features + [stored_label])
    if key:
        flagged = keyed_split_flag(rows, key, train_share, seed)
    else:
        # A random draw depends on row order within each partition, which a shuffle upstream does
        # not fix between passes; the flags are stored once so the fit and the scoring agree.
        flagged = checkpointed(random_split_flag(rows, train_share, seed))
    model = fit_linear_regression(flagged.filter(F.col("is_train")), stored_label, features)
    scored = flagged.filter(~F.col("is_train")).withColumn("__prediction", model.prediction())
    return evaluation_metrics(scored, stored_label, "__prediction").select(
        F.lit(model.n_rows).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "mae", "mse", "r2", "r2_percent"
    )

"""From raw drop files to a stored price model in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators.cleaning import refine_numeric_text
from parcelframe.operators.regression import evaluation_metrics, fit_linear_regression
from parcelframe.operators.splitting import keyed_split_flag
from parcelframe.plans.drops import drop_lines
from parcelframe.plans.inputs import model_features
from parcelframe.plans.price_model import PREDICTED, model_rows
from parcelframe.schema import ID_COLUMN, LABEL_COLUMN
from parcelframe.session import new_work_dir
from parcelframe.sources.drop_lines import classify_lines, parsed_records, quarantined_lines
from parcelframe.sources.files import read_parquet, write_parquet
from parcelframe.sources.model_store import ModelStore
from parcelframe.sources.releases import Releases

MODEL_NAME = "sale-price"
LINE_PLACE = ["source_file", "line_no"]


def train_from_lines(lines: DataFrame, root: str) -> DataFrame:
    """Parse, refine, fit and evaluate; then replace the table, the quarantine, the model and the report under ``root`` together.

    The published folder (see ``Releases``) holds ``refined``, ``quarantine``, ``models`` and ``report``.  The refined table has no
    sale id: each row's side of the split, which depends on the id alone, is the folder that it is stored in, so the fit reads
    only the training part.  Returns the report: one row of counts and held-out errors, which are NULL if nothing could be fitted.
    """
    spark = lines.sparkSession
    releases = Releases(spark, root)
    folder = releases.new_folder()
    write_parquet(classify_lines(lines), f"{folder}/lines")
    classified = read_parquet(spark, f"{folder}/lines")
    write_parquet(quarantined_lines(classified), f"{folder}/quarantine")
    refined = keyed_split_flag(refine_numeric_text(parsed_records(classified)), ID_COLUMN).drop(ID_COLUMN, "bucket")
    write_parquet(refined, f"{folder}/refined", partition_by=["is_train"])

    stored = spark.read.schema(refined.schema).parquet(f"{folder}/refined")
    features = model_features(stored.drop(*LINE_PLACE))
    complete = model_rows(stored, features)
    n_train = complete.filter("is_train").count()
    scored = complete.filter("NOT is_train").withColumn(PREDICTED, F.lit(None).cast("double"))
    if n_train:
        model = fit_linear_regression(complete.filter("is_train"), LABEL_COLUMN, features)
        ModelStore(spark, f"{folder}/models").save(MODEL_NAME, model)
        scored = scored.withColumn(PREDICTED, model.prediction())
    n_refined = stored.count()
    errors = evaluation_metrics(scored, LABEL_COLUMN, PREDICTED)
    counts = {
        "n_files": classified.select("source_file").distinct().count(),
        "n_refined": n_refined,
        "n_rejected": read_parquet(spark, f"{folder}/quarantine").count(),
    }
    report = errors.select(
        *[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()],
        (F.lit(n_refined) - F.lit(n_train) - F.col("n")).cast("bigint").alias("n_incomplete"),
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "mae", "mse", "r2", "r2_percent",
    )
    write_parquet(report.coalesce(1), f"{folder}/report")
    releases.publish(folder)
    return read_parquet(spark, f"{releases.current()}/report")


def csv_drops_to_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """All drop files turned into a refined table and a stored price model, with its held-out errors."""
    return train_from_lines(drop_lines(spark, folder), new_work_dir(spark, "model-from-drops"))

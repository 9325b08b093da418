"""Jobs that clean, project and store sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators.cleaning import cast_columns, replace_sentinel
from parcelframe.operators.columns import (
    column_classes as classes_of,
    drop_columns,
    preview,
    rename_columns,
    select_by_type,
    select_columns,
)
from parcelframe.plans.inputs import house_records, refined_records
from parcelframe.schema import NUMERIC_TEXT_COLUMNS
from parcelframe.session import new_work_dir
from parcelframe.sources.files import read_parquet, write_parquet


def replace_na_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Sale records with ``NA`` replaced by ``0.0`` in the three numeric text columns."""
    return replace_sentinel(house_records(spark, folder), NUMERIC_TEXT_COLUMNS)


def cast_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    """Sale records with the three numeric text columns as 32-bit floats (no sentinel step)."""
    return cast_columns(house_records(spark, folder), NUMERIC_TEXT_COLUMNS, "float")


def drop_identifier(spark: SparkSession, folder: str) -> DataFrame:
    """Sale records without the sale id; names that match no column are ignored."""
    return drop_columns(house_records(spark, folder), ["Id", "RowNumber"])


def select_columns_nocase(spark: SparkSession, folder: str) -> DataFrame:
    """Price, living area, neighbourhood and sale year, requested in another case."""
    return select_columns(house_records(spark, folder), ["saleprice", "LIVINGAREA", "Neighborhood", "yearsold"])


def rename_prediction_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The label renamed to ``Actual_SalePrice`` as the evaluation names it."""
    return rename_columns(
        house_records(spark, folder), {"saleprice": "Actual_SalePrice", "prediction": "Predicted_SalePrice"}
    )


def select_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns of the refined records (sale id kept): integers, then floats."""
    return select_by_type(refined_records(spark, folder, keep_id=True), ("integer", "floating"))


def column_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Type class of every stored column, by family and by exact type."""
    return classes_of(spark, house_records(spark, folder).schema)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten records in recording order."""
    return preview(house_records(spark, folder), 10, ["recorded_at", "Id", "source_file"])


def store_refined(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as unpartitioned Parquet and read the stored table back."""
    write_parquet(df, path, mode="overwrite")
    return read_parquet(df.sparkSession, path)


def write_refined_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Refined records written to a fresh Parquet table and read back."""
    return store_refined(refined_records(spark, folder), new_work_dir(spark, "refined"))


def read_refined_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The stored refined table's 32-bit int columns, in stored order: the model candidates."""
    stored = write_refined_parquet(spark, folder)
    return select_by_type(stored, "integer", strict=True)


def store_by_year(df: DataFrame, path: str, year_col: str = "YearSold") -> DataFrame:
    """Write ``df`` partitioned by ``year_col``, replacing only the years present in ``df``.

    Dynamic partition overwrite leaves other years' folders untouched; NULL
    years get a folder of their own.  Rows are gathered by year first, and large
    years split, so the number of files follows the data and not the tasks.  Returns the whole folder read back, with
    the year column last and its declared type.
    """
    (
        df.hint("rebalance", year_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(year_col)
        .parquet(path)
    )
    schema = df.select(*[c for c in df.columns if c != year_col], year_col).schema
    return df.sparkSession.read.schema(schema).parquet(path)


def write_refined_by_sale_year(spark: SparkSession, folder: str) -> DataFrame:
    """Refined records stored as one Parquet folder per sale year, read back whole."""
    return store_by_year(refined_records(spark, folder), new_work_dir(spark, "refined-by-year"))

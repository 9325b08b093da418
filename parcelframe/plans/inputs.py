"""Inputs shared by the jobs: the stored tables and their refined forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelframe.operators.cleaning import refine_records
from parcelframe.functions.typeclass import type_class
from parcelframe.operators.features import pick_features
from parcelframe.operators.history import current_versions
from parcelframe.schema import ID_COLUMN, LABEL_COLUMN, NUMERIC_TEXT_COLUMNS
from parcelframe.sources.files import read_table

HOUSE_RECORDS = "house_records"
DROP_LINES = "csv_drop_lines"
HOMES_TO_PRICE = "homes_to_price"
NEIGHBORHOODS = "neighborhoods"


def house_records(spark: SparkSession, folder: str) -> DataFrame:
    """Sale records as stored, one row per version received, repeats included."""
    return read_table(spark, folder, HOUSE_RECORDS)


def refined_records(spark: SparkSession, folder: str, keep_id: bool = False) -> DataFrame:
    """Sale records with the numeric text refined; the sale id dropped unless kept."""
    return refine_records(house_records(spark, folder), keep_id=keep_id)


def current_model_records(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of each sale with only the columns the price model can use.

    Keeps the key, the version order, the number columns and the numeric
    text columns, so choosing the current versions shuffles only those.
    """
    records = house_records(spark, folder)
    numeric = [f.name for f in records.schema.fields if type_class(f.dataType) in ("integer", "floating")]
    return current_versions(records, columns=numeric + NUMERIC_TEXT_COLUMNS)


def model_features(df: DataFrame) -> list[str]:
    """The price model's features: integer columns but the label, then floating columns."""
    return pick_features(df.schema, LABEL_COLUMN, keep=(ID_COLUMN,))

"""Projections by name and by type, renames, schema classification and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.names import quoted, resolve
from parcelframe.functions.typeclass import columns_of_class, type_class


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove columns; names that match no column are ignored."""
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Project by name ignoring ASCII case; outputs take the requested spelling."""
    picked = []
    for name in cols:
        stored = resolve(df, name)
        if stored is None:
            raise ValueError(f"no column matches {name!r}")
        picked.append(F.col(quoted(stored)).alias(name))
    return df.select(*picked)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns matched ignoring ASCII case; mappings for absent columns are ignored."""
    resolved = {}
    for old, new in mapping.items():
        stored = resolve(df, old)
        if stored is not None:
            resolved[stored] = new
    return df.withColumnsRenamed(resolved) if resolved else df


def select_by_type(df: DataFrame, classes: tuple[str, ...] | str, strict: bool = False) -> DataFrame:
    """Project the columns of the given type classes, ordered by class and then position.

    ``("integer", "floating")`` is the numeric projection: integers first.
    """
    return df.select(*[quoted(c) for c in columns_of_class(df.schema, classes, strict)])


def numeric_columns(schema: T.StructType, strict: bool = False) -> list[str]:
    """Names of numeric columns: integers in table order, then floating columns."""
    return columns_of_class(schema, ("integer", "floating"), strict)


CLASSES_SCHEMA = "position int, column_name string, data_type string, type_class string, strict_class string"


def column_classes(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: position, name, Spark type name, class by family and by exact type."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), type_class(f.dataType), type_class(f.dataType, strict=True))
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, CLASSES_SCHEMA)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows; a stable set when ordered (a top-k, not a full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)

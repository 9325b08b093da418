"""Plain file sources and sinks: headered CSV in, Parquet in and out."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelframe.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read headered, comma-separated text.

    Without a schema the types are inferred, which costs an extra pass over
    the files; empty fields become NULL and any other text, the sentinel
    ``NA`` included, stays text and makes its column a string.  A declared
    schema skips inference and turns values that do not fit into NULL.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a Parquet dataset; ``overwrite`` replaces whatever the folder held."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset with its stored names, types and column order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows appended to ``path`` so far; none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)

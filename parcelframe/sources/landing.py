"""Landing tables for parsed drop files.

``DropIngestor`` loads each drop file exactly once.  A batch writes all its
classified lines to its own folder, then records its files in an ingestion
log; the log entry is the commit.  Readers see a file's lines only in the
batch that the log names for it, so a file lands whole or not at all, a stop
at any point leaves nothing half visible, and offering a file again adds nothing.

``EvolvingLanding`` appends parsed lines whose header may bring new columns.
It keeps the order in which they first appeared; older rows read NULL there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.schema import SALE_RECORD_COLUMNS, sale_record_struct
from parcelframe.sources.drop_lines import classify_lines, file_headers, parsed_records, quarantined_lines
from parcelframe.sources.files import read_written


class DropIngestor:
    """Exactly-once ingestion of drop files into a landing table with a quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batches_path = f"{self.root}/batches"
        self.log_path = f"{self.root}/ingested_files"

    def ingested_files(self) -> DataFrame:
        """``(source_file, batch_id)`` of every committed file."""
        log = read_written(self.spark, self.log_path, "source_file string, batch_id string")
        return log.groupBy("source_file").agg(F.min("batch_id").alias("batch_id"))

    def ingest(self, lines: DataFrame) -> str:
        """Ingest the offered files not yet ingested; returns the id of the batch.

        Lines equal in ``(source_file, line_no)`` are copies and count once.
        """
        batch_id = f"batch-{uuid.uuid4().hex}"
        new = lines.join(self.ingested_files().select("source_file"), "source_file", "left_anti")
        batch_path = f"{self.batches_path}/batch_id={batch_id}"
        classify_lines(new.dropDuplicates(["source_file", "line_no"])).write.parquet(batch_path)
        files = self.spark.read.parquet(batch_path).select("source_file").distinct()
        files.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(self.log_path)
        return batch_id

    def _committed_lines(self) -> DataFrame:
        schema = T.StructType([*classify_lines_schema(self.spark).fields, T.StructField("batch_id", T.StringType())])
        lines = read_written(self.spark, self.batches_path, schema)
        return lines.join(self.ingested_files(), ["source_file", "batch_id"], "left_semi")

    def landing_table(self) -> DataFrame:
        """One row per loaded data line: source_file, line_no, Id to Remarks."""
        return parsed_records(self._committed_lines())

    def quarantine(self) -> DataFrame:
        """Malformed lines of ingested files, with reasons."""
        return quarantined_lines(self._committed_lines())


def classify_lines_schema(spark: SparkSession):
    """Schema of classified lines (derived from an empty input)."""
    empty = spark.createDataFrame([], "source_file string, line_no bigint, line string")
    return classify_lines(empty).schema


def extra_header_columns(lines: DataFrame, standard: list[str] | None = None) -> list[str]:
    """Header names outside the standard, in order of first appearance (files in byte order,
    then header position).  One row per distinct name reaches the Spark driver."""
    standard = SALE_RECORD_COLUMNS if standard is None else standard
    headers = file_headers(lines).select("__file", F.posexplode("header_names").alias("pos", "name"))
    extras = headers.filter(~F.col("name").isin(standard)).groupBy("name").agg(
        F.min(F.struct(F.col("__file").cast("binary"), F.col("pos"))).alias("first")
    )
    return [r["name"] for r in extras.orderBy("first").collect()]


class EvolvingLanding:
    """A Parquet landing table whose columns grow as headers bring new names."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows_path = f"{path.rstrip('/')}/rows"
        self.columns_path = f"{path.rstrip('/')}/extra_columns"

    def extra_columns(self) -> list[str]:
        """Columns outside the standard, in order of first appearance."""
        known = read_written(self.spark, self.columns_path, "position int, name string")
        return [r["name"] for r in known.orderBy("position").collect()]

    def append(self, lines: DataFrame) -> list[str]:
        """Parse and append the given files; returns the extra columns their headers name."""
        extras, known = extra_header_columns(lines), self.extra_columns()
        new = [c for c in extras if c not in known]
        if new:
            places = [(len(known) + i, c) for i, c in enumerate(new)]
            self.spark.createDataFrame(places, "position int, name string").coalesce(1).write.mode("append").parquet(self.columns_path)
        parsed_records(classify_lines(lines, extras), extras).write.mode("append").parquet(self.rows_path)
        return extras

    def table(self) -> DataFrame:
        """All appended rows: standard columns, then the extra ones."""
        place = [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
        extras = [T.StructField(c, T.StringType()) for c in self.extra_columns()]
        return read_written(self.spark, self.rows_path, T.StructType([*place, *sale_record_struct().fields, *extras]))

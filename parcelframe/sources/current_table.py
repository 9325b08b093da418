"""A stored table of the current version of each key, updated by merging drops.

A merge writes its own rows only, reduced to the newest version of each key, to a new folder, then logs
that folder in one file; the log file is the commit, so a stop before it changes nothing.  Reading
takes the newest version among the logged folders.  Every so many merges the table is written anew as one folder, which keeps
reading fast.  Merging the same rows again gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.operators.history import ORDER_COLUMNS, current_versions, merge_counts
from parcelframe.sources.files import read_written

LOG_SCHEMA = "merge long, folder string, whole boolean"


class CurrentTable:
    """Current versions by ``key``, stored under ``root``; one writer at a time.

    After ``compact_after`` merges the next one also writes the table as a whole.  The log has a row per merge.
    Folders that a whole one replaced stay until the table's owner removes them.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, key: str = "Id", order: tuple[str, ...] = ORDER_COLUMNS, compact_after: int = 16
    ):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.order, self.compact_after = key, order, compact_after

    def _live(self, spark: SparkSession) -> list[tuple[int, str]]:
        """Number and folder of the last whole table and of the merges after it."""
        log = sorted((r["merge"], r["folder"], r["whole"]) for r in read_written(spark, f"{self.root}/log", LOG_SCHEMA).collect())
        start = max((k for k, (_, _, whole) in enumerate(log) if whole), default=0)
        return [(merge, folder) for merge, folder, _ in log[start:]]

    def _read(self, spark: SparkSession) -> DataFrame:
        live = self._live(spark)
        if not live:
            return spark.createDataFrame([], self.schema)
        stored = spark.read.schema(self.schema).parquet(*[f"{self.root}/merges/{folder}" for _, folder in live])
        return stored if len(live) == 1 else current_versions(stored, self.key, self.order)

    def _add(self, rows: DataFrame, whole: bool) -> None:
        spark = rows.sparkSession
        number = 1 + max((merge for merge, _ in self._live(spark)), default=0)
        folder = f"{number}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/merges/{folder}")
        spark.createDataFrame([(number, folder, whole)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def rows(self) -> DataFrame:
        """One row per key: its current version."""
        return self._read(self.spark)

    def merge(self, changes: DataFrame) -> None:
        """Insert new keys and replace rows by newer versions; older versions change nothing."""
        self._add(current_versions(changes, self.key, self.order), whole=False)
        if len(self._live(changes.sparkSession)) > self.compact_after:
            self._add(self._read(changes.sparkSession), whole=True)

    def merge_counted(self, changes: DataFrame) -> DataFrame:
        """Merge drop files and return, per file, its rows inserted, updated, stale and repeated.

        They are judged against the table as it was, then in file order.  The counts are stored before the merge takes effect.
        """
        time, file = self.order
        stored = self.rows().select(self.key, F.lit(None).cast("string").alias(file), time)
        path = f"{self.root}/counts/{uuid.uuid4().hex}"
        merge_counts(stored.unionByName(changes.select(self.key, file, time)), self.key, file, time).filter(F.col(file).isNotNull()).write.parquet(path)
        self.merge(changes)
        return self.spark.read.parquet(path)

"""Results of one run that are replaced together.

A run writes all its tables to a folder of its own.  Publishing that folder is one small file in a log, so readers see the
tables of the run before or those of the new one, never some of each, and a run that stops early changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from parcelframe.sources.files import read_written

LOG = "number bigint, folder string"


class Releases:
    """Folders published under ``root``, the newest of which counts; one writer at a time.

    Earlier folders stay until the owner removes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _newest(self) -> tuple[int, str | None]:
        last = read_written(self.spark, f"{self.root}/published", LOG).agg(F.max(F.struct("number", "folder")).alias("last")).first()["last"]
        return (last["number"], last["folder"]) if last else (0, None)

    def new_folder(self) -> str:
        """Where a new run may write its tables."""
        return f"{self.root}/runs/{uuid.uuid4().hex}"

    def publish(self, folder: str) -> None:
        """Let the tables of ``folder`` replace those published before."""
        number, _ = self._newest()
        self.spark.createDataFrame([(number + 1, folder)], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def current(self) -> str:
        """The folder published last."""
        _, folder = self._newest()
        if folder is None:
            raise LookupError(f"nothing has been published under {self.root}")
        return folder

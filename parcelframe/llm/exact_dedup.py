"""Exact deduplication of documents as they arrive, with state that lasts.

Two streams run one after the other.  The first gives every arriving document a fingerprint: the
digest of its text, its id, and its locator (file and row), which lead back to the text.  The second
keeps, per digest, the number of copies, the copy that stays and the first copy ever seen.  That
state lies in RocksDB on disk and never expires, so a copy is found however much later it comes.  Spark
adds up the copies of a text within each task before they meet, so a text that a third of all documents share
reaches its task as a few rows.

A shared digest is only a suspicion.  The texts behind every hit are read again by their locators and
compared in full with the first copy; documents whose digest turns out to stand for several texts
are grouped by the texts themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.llm.blocks import stored_small_side
from parcelframe.llm.text_arrays import ASCII_LOWER, slices
from parcelframe.sources.files import read_written

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
LOCATOR = "struct<file: string, row: bigint>"
LOWER = np.frombuffer(ASCII_LOWER, np.uint8)


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def normalised(texts: pa.Array, finish: Callable[[bytes], bytes]) -> pa.Array:
    """``finish`` of every text in UTF-8 with A-Z lower-cased; a null text counts as empty."""
    out = []
    for _, _, data, at in slices(texts):
        lower = LOWER[data].tobytes()
        out += [finish(lower[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    return pa.array(out, pa.binary())


def normalised_text(text: str) -> Column:
    """The bytes that two texts must share to be equal."""

    @F.arrow_udf(T.BinaryType())
    def lowered(texts: pa.Array) -> pa.Array:
        return normalised(texts, bytes)

    return lowered(text)


class ExactDeduplicator:
    """Documents that arrive as Parquet files matching ``source``, and which of them are copies.

    ``source`` is a folder or a pattern.  All that is remembered lies under ``root``, in shared storage.
    Files need the columns ``doc_id`` and ``text``; others are not read.

    Texts are equal when they are the same after lower-casing A-Z; a null text equals an empty one.
    Of equal texts the row with the largest ``doc_id`` stays; among repeated or null ids, the one last by file
    and row.  An inbox without rows gives an empty result.
    """

    def __init__(self, spark: SparkSession, source: str, root: str, digest: Callable[[bytes], bytes] = sha256, files_per_batch: int | None = None):
        self.spark, self.source, self.root, self.digest = spark, source, root.rstrip("/"), digest
        self.files_per_batch = files_per_batch
        self.id_type = spark.read.parquet(source).schema["doc_id"].dataType.simpleString()
        self.columns = f"doc_id {self.id_type}, text string"
        self.fingerprint_columns = f"doc_id {self.id_type}, digest binary, at {LOCATOR}, arrived bigint"

    def add_arrived(self) -> None:
        """Take in the files that arrived since the last call; after a stop, a new call goes on where it ended."""
        self._fingerprint_files()
        self._update_groups()
        self._confirm_hits()

    def _run(self, frame: DataFrame, name: str, write) -> None:
        writer = write(frame.writeStream).option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        writer.trigger(availableNow=True).start().awaitTermination()

    def _fingerprint_files(self) -> None:
        finish = self.digest

        @F.arrow_udf(T.BinaryType())
        def digests(texts: pa.Array) -> pa.Array:
            return normalised(texts, finish)

        reader = self.spark.readStream.schema(self.columns)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        found = reader.parquet(self.source).select("doc_id", digests("text").alias("digest"), self._locator(), F.unix_micros(F.current_timestamp()).alias("arrived"))
        self._run(found, "fingerprints", lambda w: w.format("parquet").option("path", f"{self.root}/fingerprints"))

    @staticmethod
    def _locator() -> Column:
        return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at")

    def _update_groups(self) -> None:
        arriving = self.spark.readStream.schema(self.fingerprint_columns).parquet(f"{self.root}/fingerprints")
        groups = arriving.groupBy("digest").agg(
            F.count("*").alias("copies"), F.max(F.struct("doc_id", "at")).alias("stays"), F.min(F.struct("arrived", "at")).alias("first")
        )

        def write_changed(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{self.root}/groups/batch={batch}")

        before = self.spark.conf.get(STATE_PROVIDER)
        self.spark.conf.set(STATE_PROVIDER, ROCKSDB)
        try:
            self._run(groups, "groups", lambda w: w.outputMode("update").foreachBatch(write_changed))
        finally:
            self.spark.conf.set(STATE_PROVIDER, before)

    def fingerprints(self) -> DataFrame:
        """Digest, locator and time of arrival of every document taken in."""
        return read_written(self.spark, f"{self.root}/fingerprints", self.fingerprint_columns)

    def repeated(self) -> DataFrame:
        """The digests of several documents, with their number, the one that stays and the first."""
        columns = f"digest binary, copies bigint, stays struct<doc_id: {self.id_type}, at: {LOCATOR}>, first struct<arrived: bigint, at: {LOCATOR}>"
        written = read_written(self.spark, f"{self.root}/groups", f"{columns}, batch int").filter(F.col("copies") > 1)
        newest = written.groupBy("digest").agg(F.max_by(F.struct("copies", "stays", "first"), "batch").alias("group"))
        return newest.select("digest", "group.*")

    def ambiguous(self) -> DataFrame:
        """Digests that were found to stand for several texts."""
        return read_written(self.spark, f"{self.root}/ambiguous", "digest binary").distinct()

    def _texts_at(self, places: DataFrame) -> DataFrame:
        """Columns of ``places``, which has one ``at`` per row, with the normalised text found there.

        Only files that hold one of the places are read; the driver lists their names, as it does for any scan.
        """
        places = stored_small_side(places.withColumn("place", F.xxhash64("at.file", "at.row")))
        files = [unquote(row.file) for row in places.select("at.file").distinct().collect()]
        if not files:
            return places.drop("place").withColumn("text", F.lit(b""))
        texts = self.spark.read.schema("text string").parquet(*files).select("text", self._locator())
        place = texts.select("text", F.xxhash64("at.file", "at.row").alias("place"))
        return place.join(places, "place").drop("place").withColumn("text", normalised_text("text"))

    def _confirm_hits(self) -> None:
        """Compare the texts behind new hits with their first copies, byte by byte."""
        done = read_written(self.spark, f"{self.root}/confirmed", "upto bigint").agg(F.max("upto")).first()[0]
        arrived = self.fingerprints() if done is None else self.fingerprints().filter(F.col("arrived") > F.lit(done))
        newest = arrived.agg(F.max("arrived")).first()[0]
        if newest is None:
            return
        hits = arrived.join(stored_small_side(self.repeated().select("digest", F.col("first.at").alias("first"))), "digest")
        places = hits.select("digest", F.explode(F.array_distinct(F.array("at", "first"))).alias("at")).distinct()
        texts = self._texts_at(places).groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
        texts.filter("least <> greatest").select("digest").write.mode("append").parquet(f"{self.root}/ambiguous")
        self.spark.createDataFrame([(newest,)], "upto bigint").coalesce(1).write.mode("append").parquet(f"{self.root}/confirmed")

    def documents(self) -> DataFrame:
        """One row per document taken in: doc_id, digest, keep_id (the row that stays), group_size, kept."""
        verdict = [F.col("stays.doc_id").alias("keep_id"), F.col("copies").alias("group_size"), (F.col("stays.at") == F.col("at")).alias("kept")]
        all_rows, ambiguous = self.fingerprints().drop("arrived"), self.ambiguous()
        groups = stored_small_side(self.repeated().select("digest", "copies", "stays"))
        sure = all_rows.join(ambiguous, "digest", "left_anti").join(groups, "digest", "left").select(
            "doc_id", "digest", F.coalesce("stays", F.struct("doc_id", "at")).alias("stays"), F.coalesce("copies", F.lit(1)).alias("copies"), "at"
        )
        doubtful = all_rows.join(ambiguous, "digest", "left_semi")
        if doubtful.isEmpty():
            return sure.select("doc_id", "digest", *verdict)
        texts = self._texts_at(doubtful)
        groups = texts.groupBy("text").agg(F.count("*").alias("copies"), F.max(F.struct("doc_id", "at")).alias("stays"))
        return sure.select("doc_id", "digest", *verdict).unionByName(texts.join(groups, "text").select("doc_id", "digest", *verdict))

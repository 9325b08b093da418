"""Streaming jobs over folders of arriving Parquet files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.operators.cleaning import refine_numeric_text
from parcelframe.operators.lookup import code_lookup, normalize_code
from parcelframe.operators.regression import LinearModel
from parcelframe.plans.scoring import price_requests
from parcelframe.schema import ID_COLUMN
from parcelframe.sources.current_table import CurrentTable
from parcelframe.sources.drop_lines import classify_lines, parsed_records, quarantined_lines

# State for keyed streaming aggregates lives in RocksDB, on local disk with
# checkpointed changes, rather than on the executors' heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def use_rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, unless the session names another store than Spark's default."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current and not current.endswith("HDFSBackedStateStoreProvider"):
        yield
        return
    spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(key)
        if current:
            spark.conf.set(key, current)


def arriving_files(spark: SparkSession, inbox: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files as they arrive in ``inbox``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


def run_to_end(writer) -> None:
    """Process everything available now, then stop (a restart resumes from the checkpoint)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def stream_refine_drops(spark: SparkSession, inbox: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Refine drop-file lines as their files arrive; returns the refined table.

    Each arriving Parquet file holds whole drop files (header and lines
    together).  Every micro-batch is parsed once; its refined rows go to
    ``refined/batch_id=N`` and its malformed lines to ``quarantine/batch_id=N``.
    """
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
    )
    lines = arriving_files(spark, inbox, schema, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch.dropDuplicates(["source_file", "line_no"]))
        stage = _batch_folder(f"{out_dir}/classified", batch_id)
        classified.write.mode("overwrite").parquet(stage)
        stored = batch.sparkSession.read.parquet(stage)
        refined = refine_numeric_text(parsed_records(stored)).drop(ID_COLUMN)
        refined.write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/refined", batch_id))
        quarantined_lines(stored).write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/quarantine", batch_id))

    run_to_end(lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint"))
    return refined_output(spark, out_dir)


def refined_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The refined rows written so far by ``stream_refine_drops``."""
    return spark.read.parquet(f"{out_dir}/refined").drop("batch_id")


def stream_current_records(spark: SparkSession, inbox: str, schema: T.StructType, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the current version of each sale while records arrive; returns the current table.

    Each micro-batch is merged into a stored table keyed by Id.  Late rows are
    applied, and a batch replayed after a stop changes nothing, so the stream
    itself keeps no state.
    """
    table = CurrentTable(spark, f"{out_dir}/current", schema)
    records = arriving_files(spark, inbox, schema, files_per_batch)
    writer = records.writeStream.foreachBatch(lambda batch, _: table.merge(batch)).option("checkpointLocation", f"{out_dir}/_checkpoint")
    run_to_end(writer)
    return table.rows()


def stream_quality_counts(
    spark: SparkSession, inbox: str, schema: T.StructType, neighborhoods: DataFrame, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running data-quality counts per recording day while records arrive.

    Counts: rows, NULL prices, ``NA`` lot frontage, and neighbourhood text
    that is NULL or matches no listed code.  Late rows are counted; repeats
    count each time.  The running totals live in the streaming state; each
    micro-batch writes the days it changed, and the latest write per day wins.
    """
    records = arriving_files(spark, inbox, schema, files_per_batch)
    known = code_lookup(neighborhoods).select("match_key")
    keyed = records.withColumn("__key", normalize_code(F.col("Neighborhood")))
    joined = keyed.join(known, keyed["__key"] == known["match_key"], "left")
    counts = joined.groupBy(F.to_date("recorded_at").alias("record_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("SalePrice").isNull()).alias("n_null_price"),
        F.count_if(F.col("LotFrontage") == "NA").alias("n_na_lot_frontage"),
        F.count_if(F.col("match_key").isNull()).alias("n_unmatched_neighborhood"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("version", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_folder(f"{out_dir}/counts", batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint")
    with use_rocksdb_state(spark):
        run_to_end(writer)
    return quality_output(spark, out_dir)


def quality_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest running counts per recording day."""
    written = spark.read.parquet(f"{out_dir}/counts").drop("batch_id")
    latest = written.groupBy("record_date").agg(F.max_by(F.struct("n_rows", "n_null_price", "n_na_lot_frontage", "n_unmatched_neighborhood"), "version").alias("c"))
    return latest.select("record_date", "c.*")


def stream_price_requests(
    spark: SparkSession, model: LinearModel, inbox: str, schema: T.StructType, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Price requests as they arrive with a model fitted beforehand; returns all scored requests.

    Scoring is one projection; the Parquet file sink commits each batch in
    its log, so every request is written once even across restarts.
    """
    requests = arriving_files(spark, inbox, schema, files_per_batch)
    scored = price_requests(model, requests)
    writer = scored.writeStream.format("parquet").option("path", f"{out_dir}/scored").option("checkpointLocation", f"{out_dir}/_checkpoint")
    run_to_end(writer)
    return spark.read.parquet(f"{out_dir}/scored")

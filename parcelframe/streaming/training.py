"""A price model that follows the stream of sale records, corrections included.

Each micro-batch stores the versions by which it made sales newer, beside those that they replace.  So a micro-batch yields
rows to add to the fit and rows to take out of it.  Their cross products update the running sums of the fit; of earlier
records, only the versions of sales that come again are looked up, by a join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.operators.cleaning import refine_numeric_text
from parcelframe.operators.cross_products import Terms, as_moments, cross_products, rounded_means
from parcelframe.operators.history import current_versions
from parcelframe.operators.moments import valid_number
from parcelframe.operators.regression import LinearModel, model_from_moments
from parcelframe.plans.inputs import model_features
from parcelframe.schema import ID_COLUMN, LABEL_COLUMN
from parcelframe.sources.files import read_written
from parcelframe.sources.model_store import ModelStore
from parcelframe.streaming.jobs import arriving_files, run_to_end

MODEL_NAME = "sale-price"
VERSION_ORDER = ("recorded", "source_file")
SUMS = "row int, column int, value double"


class NewestVersions:
    """The newest version of each sale seen so far, stored under ``root`` by the micro-batch that brought it."""

    def __init__(self, root: str, schema: T.StructType):
        self.root, self.schema = root.rstrip("/"), schema

    def apply(self, arrived: DataFrame, batch: int) -> DataFrame:
        """Store what is newer than all earlier batches knew; returns (weight, numbers) to add to a fit, 1, or take out, -1.

        Doing so twice gives the same.
        """
        spark = arrived.sparkSession
        stored = T.StructType([*self.schema.fields, T.StructField("replaced", self.schema["numbers"].dataType), T.StructField("batch", T.LongType())])
        newest = current_versions(arrived, ID_COLUMN, VERSION_ORDER)
        earlier = read_written(spark, self.root, stored).filter(F.col("batch") < batch)
        if not earlier.isEmpty():
            known = earlier.select(ID_COLUMN, F.struct(*VERSION_ORDER, "numbers").alias("known"))
            again = newest.select(ID_COLUMN).join(known, ID_COLUMN).groupBy(ID_COLUMN).agg(F.max("known").alias("known"))
            is_newer = F.struct(*VERSION_ORDER) > F.struct(*[F.col(f"known.{c}") for c in VERSION_ORDER])
            newest = newest.join(again, ID_COLUMN, "left").filter(F.col("known").isNull() | is_newer)
            newest = newest.withColumn("replaced", F.col("known.numbers")).drop("known")
        else:
            newest = newest.withColumn("replaced", F.lit(None).cast(self.schema["numbers"].dataType))
        path = f"{self.root}/batch={batch}"
        newest.write.mode("overwrite").parquet(path)
        changed = spark.read.schema(T.StructType(stored.fields[:-1])).parquet(path)
        added, removed = (changed.select(F.lit(w).alias("weight"), F.col(c).alias("numbers")) for w, c in ((1.0, "numbers"), (-1.0, "replaced")))
        return added.unionByName(removed).filter("numbers IS NOT NULL")


class RunningFit:
    """Sums of a fit after each micro-batch, and the models fitted from them."""

    def __init__(self, root: str, features: list[str]):
        self.root, self.features = root.rstrip("/"), features

    def _sums(self, spark: SparkSession, before: int) -> tuple[np.ndarray, list[float]] | None:
        """Cross products and centre after the last batch before the given one."""
        stored = read_written(spark, f"{self.root}/sums", f"{SUMS}, batch bigint").filter(F.col("batch") < before)
        last = stored.agg(F.max("batch")).first()[0]
        if last is None:
            return None
        size = len(self.features) + 2
        table = np.zeros((size + 1, size))
        for cell in stored.filter(F.col("batch") == last).collect():
            table[cell["row"], cell["column"]] = cell["value"]
        return table[:size], table[size, 1:].tolist()

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Add one micro-batch's changes and store the model; doing so twice gives the same."""
        spark = changes.sparkSession
        columns = [*self.features, LABEL_COLUMN]
        changes = changes.select("weight", "numbers.*")
        before = self._sums(spark, batch)
        centre = before[1] if before else rounded_means(changes, columns)
        sums = cross_products(changes, Terms(columns, centre), F.col("weight"))
        if before:
            sums = sums + before[0]
        cells = [(i, j, float(v)) for (i, j), v in np.ndenumerate(np.vstack([sums, [0.0, *centre]]))]
        spark.createDataFrame(cells, SUMS).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/sums/batch={batch}")
        moments = as_moments(sums, centre)
        if moments.n:
            ModelStore(spark, f"{self.root}/models").save(MODEL_NAME, model_from_moments(moments, self.features), batch)


def stream_train_model(spark: SparkSession, inbox: str, schema: T.StructType, out_dir: str, files_per_batch: int | None = None) -> LinearModel | None:
    """Fit the sale-price model on the current version of each arriving sale; returns the newest model.

    The model is ready to load from the store ``<out_dir>/models`` after every micro-batch.  Versions are ordered by
    recording time, then source file; older ones and exact repeats change nothing, whenever they arrive.  A
    newer version with a missing feature or price takes the sale out of the fit.  None if no complete sale has arrived.
    """
    records = refine_numeric_text(arriving_files(spark, inbox, schema, files_per_batch))
    features = model_features(records)
    columns = [*features, LABEL_COLUMN]
    complete = F.lit(True)
    for c in columns:
        complete = complete & valid_number(c)
    versions = records.select(
        # As text, times of recording compare in time order.
        ID_COLUMN,
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (("recorded_at", "recorded"), ("source_file", "source_file"))],
        F.when(complete, F.struct(*[F.col(c).cast("double").alias(c) for c in columns])).alias("numbers"),
    )
    newest, fit = NewestVersions(f"{out_dir}/versions", versions.schema), RunningFit(out_dir, features)

    def follow(batch: DataFrame, number: int) -> None:
        fit.apply(newest.apply(batch, number), number)

    run_to_end(versions.writeStream.foreachBatch(follow).option("checkpointLocation", f"{out_dir}/_checkpoint"))
    models = ModelStore(spark, f"{out_dir}/models")
    return models.load(MODEL_NAME) if models.versions() else None

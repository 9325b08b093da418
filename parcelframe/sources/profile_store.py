"""A profile of a growing table, kept as one small summary per file.

A summary holds counts and mergeable sketches of every column, so the profile of all files comes from their summaries alone and a
new file is the only one that is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.functions.names import quoted
from parcelframe.functions.typeclass import columns_of_class
from parcelframe.sources.files import read_written

#: Distinct counts are off by 0.8% (one standard deviation), ranks of medians by about 0.3%.
DISTINCT_BITS, MEDIAN_SIZE = 14, 1000
COUNTED = "column_name: string, n_null: bigint, distinct: binary, middle: binary"
SUMMARY = f"source_file string, record_month string, n_rows bigint, columns array<struct<{COUNTED}>>"


class ProfileStore:
    """Summaries of files under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/summaries"

    def summaries(self) -> DataFrame:
        """One row per file and month of recording."""
        return read_written(self.spark, self.path, SUMMARY)

    def add(self, records: DataFrame) -> None:
        """Summarise the files in ``records`` that have no summary yet; they must be there as a whole.

        ``records`` has ``source_file`` and ``recorded_at`` among its columns; all are profiled.  All summaries of a call appear at once, so a
        call that fails can be repeated.
        """
        numbers = columns_of_class(records.schema, ("integer", "floating"))
        floating = columns_of_class(records.schema, "floating")
        each = []
        for c in records.columns:
            value = F.col(quoted(c))
            number = value.cast("double")
            # Adding zero makes -0.0 the same value as 0.0.
            key = F.xxhash64(number + 0.0) if c in floating else F.xxhash64(value)
            middle = F.kll_sketch_agg_double(F.when(~F.isnan(number), number), F.lit(MEDIAN_SIZE)) if c in numbers else F.lit(None).cast("binary")
            each.append(F.struct(
                F.lit(c).alias("column_name"), F.count_if(value.isNull()).alias("n_null"),
                F.hll_sketch_agg(F.when(value.isNotNull(), key), DISTINCT_BITS).alias("distinct"), middle.alias("middle"),
            ))
        known = self.summaries().select("source_file").distinct()
        new = records.join(known, "source_file", "left_anti")
        summary = new.groupBy("source_file", F.date_format("recorded_at", "yyyy-MM").alias("record_month")).agg(F.count("*").alias("n_rows"), F.array(*each).alias("columns"))
        summary.write.mode("append").parquet(self.path)

    def by_month(self) -> DataFrame:
        """For each month and column, the profile of all rows recorded in that month or before.

        Returns ``record_month``, ``column_name``, ``n_rows``, ``n_null``, ``approx_distinct`` and, for columns of numbers, ``approx_median``.
        """
        monthly = self.summaries().select("record_month", "n_rows", F.inline("columns")).groupBy("record_month", "column_name").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"),
            F.hll_union_agg("distinct").alias("distinct"), F.kll_merge_agg_double("middle").alias("middle"),
        )
        so_far = Window.partitionBy("column_name").orderBy("record_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        grown = monthly.select(
            "record_month", "column_name", F.sum("n_rows").over(so_far).alias("n_rows"), F.sum("n_null").over(so_far).alias("n_null"),
            F.hll_union_agg("distinct").over(so_far).alias("distinct"), F.kll_merge_agg_double("middle").over(so_far).alias("middle"),
        )
        median = F.when(F.kll_sketch_get_n_double("middle") > 0, F.kll_sketch_get_quantile_double("middle", F.lit(0.5)))
        return grown.select("record_month", "column_name", "n_rows", "n_null", F.hll_sketch_estimate("distinct").alias("approx_distinct"), median.alias("approx_median"))

"""Profiling jobs over the refined sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.names import quoted
from parcelframe.functions.typeclass import type_class
from parcelframe.operators.columns import numeric_columns
from parcelframe.operators.correlation import (
    correlation_matrix as matrix_of,
    correlation_pairs as pairs_of,
    correlation_with_target,
    pairwise_correlations,
    pairwise_shifts,
    pairwise_sum_aggregates,
    rank_by_strength,
)
from parcelframe.operators.profiling import (
    approx_cardinality,
    approx_quantiles,
    categorical_cardinality as cardinality_of,
    column_profile as profile_of,
    missingness,
    null_counts as nulls_of,
    null_counts_by_group,
    numeric_summary,
    sentinel_counts,
    table_shape as shape_of,
)
from parcelframe.plans.inputs import house_records, model_features, refined_records
from parcelframe.schema import LABEL_COLUMN
from parcelframe.session import new_work_dir
from parcelframe.operators.cleaning import refine_records
from parcelframe.sources.files import read_parquet, write_parquet
from parcelframe.sources.profile_store import ProfileStore


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and columns per type class of the refined table."""
    return shape_of(refined_records(spark, folder))


def categorical_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values of every string column, NULL counted as one."""
    return cardinality_of(refined_records(spark, folder))


def approx_categorical_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL values of every string column, one pass."""
    return approx_cardinality(refined_records(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: NULL count of every refined column."""
    return nulls_of(refined_records(spark, folder))


def null_counts_by_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop file and column of the stored records: rows and NULLs."""
    return null_counts_by_group(house_records(spark, folder), "source_file")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per refined column: position, type, class, NULLs and (strings) distinct values."""
    return profile_of(refined_records(spark, folder))


def numeric_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric refined column."""
    refined = refined_records(spark, folder)
    return numeric_summary(refined, numeric_columns(refined.schema))


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of every numeric refined column, one pass."""
    refined = refined_records(spark, folder)
    return approx_quantiles(refined, numeric_columns(refined.schema))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of all numeric refined columns over complete rows."""
    refined = refined_records(spark, folder)
    return matrix_of(refined, numeric_columns(refined.schema))


def correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation matrix as one row per ordered pair of numeric columns."""
    refined = refined_records(spark, folder)
    return pairs_of(refined, numeric_columns(refined.schema))


def correlation_with_label(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate features ranked by the strength of their correlation with the price."""
    refined = refined_records(spark, folder)
    corr = correlation_with_target(refined, LABEL_COLUMN, model_features(refined))
    return rank_by_strength(corr).select("column_name", "n_pairs", "correlation", "rank")


def feature_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each model column alone would exclude, and rows excluded overall."""
    refined = refined_records(spark, folder)
    return missingness(refined, model_features(refined) + [LABEL_COLUMN])


def na_sentinel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ``NA``, near variants and NULLs in every text column of the stored records."""
    return sentinel_counts(house_records(spark, folder))


PROFILE_SCHEMA = (
    "position int, column_name string, data_type string, type_class string, "
    "n_null bigint, n_distinct bigint, corr_sale_price double"
)


def profile_table(df: DataFrame, label: str, out_dir: str | None = None) -> DataFrame:
    """Per column: type, class, NULLs, distinct values (strings) and correlation with ``label``.

    Distributed passes: column means; one aggregate for the row count, NULL
    counts and the shifted sums behind each correlation with the label; one
    de-duplication for distinct string values; and, when parts are stored,
    the two moments passes of the correlation matrix.  Per-column results
    (bounded by the number of columns) are assembled on the Spark driver.
    With ``out_dir`` the job also stores ``shape``, ``correlation_matrix``,
    ``null_audit`` (one row), ``cardinality`` and ``profile`` there.
    """
    spark = df.sparkSession
    cols = df.columns
    numeric = numeric_columns(df.schema)
    shifts = pairwise_shifts(df, label, numeric)
    agg = df.agg(
        F.count(F.lit(1)).alias("__n_rows"),
        *[F.count_if(F.col(quoted(c)).isNull()).alias(f"__null{i}") for i, c in enumerate(cols)],
        *pairwise_sum_aggregates(label, numeric, shifts),
    ).first()
    distinct = {r["column_name"]: r["n_distinct"] for r in cardinality_of(df).collect()}
    corr = {c: v[1] for c, v in pairwise_correlations(agg, numeric).items()}
    corr[label] = 1.0
    rows = []
    for i, f in enumerate(df.schema.fields):
        cls = type_class(f.dataType)
        rows.append(
            (i + 1, f.name, f.dataType.simpleString(), cls, agg[f"__null{i}"], distinct.get(f.name), corr.get(f.name) if cls in ("integer", "floating") else None)
        )
    profile = spark.createDataFrame(rows, PROFILE_SCHEMA)
    if out_dir is None:
        return profile
    classes = [r[3] for r in rows]
    shape = spark.createDataFrame(
        [(agg["__n_rows"], len(cols), classes.count("categorical"), classes.count("integer"), classes.count("floating"),
          classes.count("integer") + classes.count("floating"))],
        "n_rows bigint, n_columns int, n_categorical int, n_integer int, n_floating int, n_numeric int",
    )
    null_audit = spark.createDataFrame([tuple(agg[f"__null{i}"] for i in range(len(cols)))], ", ".join(f"{quoted(c)} bigint" for c in cols))
    cardinality = spark.createDataFrame(list(distinct.items()), "column_name string, n_distinct bigint")
    write_parquet(shape, f"{out_dir}/shape")
    write_parquet(matrix_of(df, numeric), f"{out_dir}/correlation_matrix")
    write_parquet(null_audit, f"{out_dir}/null_audit")
    write_parquet(cardinality, f"{out_dir}/cardinality")
    write_parquet(profile, f"{out_dir}/profile")
    return read_parquet(spark, f"{out_dir}/profile")


def profile_refined_table(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the refined records, with its parts stored in a fresh folder.

    The refined table is stored there first, so the passes of the profile read numbers instead of parsing text again.
    """
    out_dir = new_work_dir(spark, "profile")
    write_parquet(refined_records(spark, folder), f"{out_dir}/refined")
    return profile_table(read_parquet(spark, f"{out_dir}/refined"), LABEL_COLUMN, out_dir)


def profile_arriving_files(spark: SparkSession, arrivals: list[DataFrame], root: str) -> DataFrame:
    """Extend the profile stored under ``root`` by each arrival's new files, and show it month by month.

    An arrival holds sale records of whole files.  Files that were summarised before are not taken in again.
    """
    store = ProfileStore(spark, root)
    for records in arrivals:
        store.add(refine_records(records))
    return store.by_month()

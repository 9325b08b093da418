"""Table profiling: shape, NULL audits, distinct counts, summaries and quantiles.

Every profile is one scan: per-column aggregates are computed side by side in
a single ``agg`` and then unpivoted into one row per column.  Exact distinct
counts unpivot the string columns and de-duplicate ``(column, value)`` pairs,
which Spark pre-aggregates on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.names import quoted
from parcelframe.functions.typeclass import columns_of_class, type_class
from parcelframe.operators.moments import valid_number


def _unpivot_row(agg: DataFrame, names: list[str], fields: list[str], types: list[str]) -> DataFrame:
    """Turn one row holding ``<field><i>`` per column i into one row per column."""
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("column_name"),
            *[F.col(f"{field}{i}").cast(kind).alias(field) for field, kind in zip(fields, types)],
        )
        for i, name in enumerate(names)
    ]
    return agg.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame, strict: bool = False) -> DataFrame:
    """One row: n_rows, n_columns and the number of columns per type class."""
    classes = [type_class(f.dataType, strict) for f in df.schema.fields]
    n_int, n_float = classes.count("integer"), classes.count("floating")
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(classes)).alias("n_columns"),
        F.lit(classes.count("categorical")).alias("n_categorical"),
        F.lit(n_int).alias("n_integer"),
        F.lit(n_float).alias("n_floating"),
        F.lit(n_int + n_float).alias("n_numeric"),
    )


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row with the NULL count of each column under its own name; NaN and text are values."""
    cols = df.columns if cols is None else cols
    return df.agg(*[F.count_if(F.col(quoted(c)).isNull()).alias(c) for c in cols])


def null_counts_by_group(df: DataFrame, group: str, cols: list[str] | None = None) -> DataFrame:
    """Per group and column: n_rows and n_null, zeros included (one grouped scan)."""
    cols = [c for c in (df.columns if cols is None else cols) if c != group]
    agg = df.groupBy(quoted(group)).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(quoted(c)).isNull()).alias(f"n_null{i}") for i, c in enumerate(cols)]
    )
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_null{i}").alias("n_null")) for i, c in enumerate(cols)])
    return agg.select(quoted(group), "n_rows", F.inline(cells)).select(quoted(group), "column_name", "n_rows", "n_null")


def categorical_cardinality(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``(column_name, n_distinct)`` per string column, exact, NULL counted as one value.

    An empty table gives 0 for every column.
    """
    cols = columns_of_class(df.schema, "categorical") if cols is None else cols
    spark = df.sparkSession
    names = spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "position int, column_name string")
    if not cols:
        return names.select("column_name", F.lit(0).cast("bigint").alias("n_distinct"))
    counts = _column_value_pairs(df, cols).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return (
        names.join(counts, "column_name", "left")
        .select("position", "column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
        .orderBy("position")
        .drop("position")
    )


def _column_value_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value)`` for every cell of the given columns (values as text)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).cast("string").alias("value")) for c in cols])
    return df.select(F.explode(cells).alias("p")).select("p.column_name", "p.value")


def approx_cardinality(df: DataFrame, cols: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """``(column_name, approx_distinct)`` per string column from HyperLogLog++ sketches, one pass.

    Cells are unpivoted and sketched per column name, so each task keeps one
    sketch per column and only sketches cross the shuffle.  NULL is not
    counted; ``rsd`` is the relative standard deviation of the estimate.
    """
    cols = columns_of_class(df.schema, "categorical") if cols is None else cols
    spark = df.sparkSession
    names = spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "position int, column_name string")
    if not cols:
        return names.select("column_name", F.lit(0).cast("bigint").alias("approx_distinct"))
    sketches = _column_value_pairs(df, cols).groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    return (
        names.join(sketches, "column_name", "left")
        .select("position", "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct"))
        .orderBy("position")
        .drop("position")
    )


def _valid(c: str) -> Column:
    return F.when(valid_number(c), F.col(quoted(c)).cast("double"))


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per numeric column over values neither NULL nor NaN: n, mean, sample stddev, min, max."""
    aggs = []
    for i, c in enumerate(cols):
        v = _valid(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"stddev{i}"),
            F.min(v).alias(f"min_value{i}"),
            F.max(v).alias(f"max_value{i}"),
        ]
    out = _unpivot_row(df.agg(*aggs), cols, ["n", "mean", "stddev", "min_value", "max_value"], ["bigint"] + ["double"] * 4)
    # stddev_samp is NaN for one value; report NULL below two values.
    return out.withColumn("stddev", F.when(F.col("n") >= 2, F.col("stddev"))).drop("position")


def approx_quantiles(df: DataFrame, cols: list[str], probabilities: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Per numeric column: exact count n and approximate quantiles, one pass.

    Greenwald-Khanna summaries: each returned value is a value of the column
    whose rank is within ``n / accuracy`` of the exact rank.
    """
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    aggs = []
    for i, c in enumerate(cols):
        v = _valid(c)
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, list(probabilities), accuracy).alias(f"qs{i}")]
    agg = df.agg(*aggs).select(
        *[F.col(f"n{i}") for i in range(len(cols))],
        *[F.col(f"qs{i}")[k].alias(f"{name}{i}") for i in range(len(cols)) for k, name in enumerate(names)],
    )
    return _unpivot_row(agg, cols, ["n"] + names, ["bigint"] + ["double"] * len(names)).drop("position")


def missingness(df: DataFrame, cols: list[str], total_label: str = "ALL") -> DataFrame:
    """Per column rows NULL or NaN, and rows where any is; with shares of all rows."""
    invalid = [~valid_number(c) for c in cols]
    any_invalid = F.lit(False)
    for cond in invalid:
        any_invalid = any_invalid | cond
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(cond).alias(f"n_missing{i}") for i, cond in enumerate(invalid)],
        F.count_if(any_invalid).alias(f"n_missing{len(cols)}"),
    )
    names = cols + [total_label]
    cells = F.array(
        *[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), F.col(f"n_missing{i}").alias("n_missing")) for i, n in enumerate(names)]
    )
    out = agg.select("n_rows", F.inline(cells))
    return out.select(
        "column_name",
        "n_rows",
        "n_missing",
        F.when(F.col("n_rows") > 0, F.col("n_missing") / F.col("n_rows")).alias("share_missing"),
    )


def sentinel_counts(df: DataFrame, cols: list[str] | None = None, sentinel: str = "NA") -> DataFrame:
    """Per string column: n_rows, exact sentinel, near variants (trim or case) and NULLs."""
    cols = columns_of_class(df.schema, "categorical") if cols is None else cols
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        col = F.col(quoted(c))
        exact = col == F.lit(sentinel)
        near = F.upper(F.regexp_replace(col, r"^\s+|\s+$", "")) == F.lit(sentinel.upper())
        aggs += [
            F.count_if(exact).alias(f"n_na{i}"),
            F.count_if(near & ~exact).alias(f"n_na_variant{i}"),
            F.count_if(col.isNull()).alias(f"n_null{i}"),
        ]
    agg = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_na{i}").alias("n_na"),
                F.col(f"n_na_variant{i}").alias("n_na_variant"),
                F.col(f"n_null{i}").alias("n_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select("n_rows", F.inline(cells)).select("column_name", "n_rows", "n_na", "n_na_variant", "n_null")


def schema_frame(spark: SparkSession, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Per column: position, name, Spark type name and type class."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), type_class(f.dataType, strict)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, type_class string")


def column_profile(df: DataFrame, strict: bool = False) -> DataFrame:
    """Per column: position, type, class, NULL count and, for strings, the exact distinct count."""
    spark = df.sparkSession
    schema = schema_frame(spark, df.schema, strict)
    nulls = null_counts(df)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).alias("n_null")) for c in df.columns])
    null_rows = nulls.select(F.inline(cells))
    distinct = categorical_cardinality(df)
    return (
        schema.join(null_rows, "column_name", "left")
        .join(distinct, "column_name", "left")
        .select("position", "column_name", "data_type", "type_class", "n_null", "n_distinct")
    )

"""Jobs over the version history of sale records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.operators.history import ORDER_COLUMNS, changed_columns, dedupe_rows, version_history
from parcelframe.plans.inputs import house_records
from parcelframe.schema import ID_COLUMN
from parcelframe.session import new_work_dir
from parcelframe.sources.current_table import CurrentTable


def dedupe_repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Sale records with exact repeats removed; corrections stay."""
    return dedupe_rows(house_records(spark, folder), [ID_COLUMN, *ORDER_COLUMNS])


def current_house_records(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of each sale, from a stored table keyed by Id.

    The drops on record are merged at once, then the last one by name is merged into
    the stored table, as each further drop would be.  The order makes no difference.
    """
    records = house_records(spark, folder)
    table = CurrentTable(spark, new_work_dir(spark, "current-sales"), records.schema)
    is_last = F.col("source_file").eqNullSafe(F.lit(records.agg(F.max("source_file")).first()[0]))
    table.merge(records.filter(~is_last))
    table.merge(records.filter(is_last))
    return table.rows()


def sale_record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each sale with the interval during which it was current."""
    return version_history(house_records(spark, folder))


def id_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids received in several versions, with the columns that changed."""
    return changed_columns(house_records(spark, folder))


def merge_counts_per_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the drops into a stored table keyed by Id; per drop file, rows inserted, updated, stale or repeated in file order."""
    records = house_records(spark, folder)
    return CurrentTable(spark, new_work_dir(spark, "current-sales"), records.schema).merge_counted(records)


def late_records_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of recording: records, records 180 or more days after their sale, greatest lag."""
    records = house_records(spark, folder)
    month, year = F.col("MonthSold"), F.col("YearSold")
    has_date = month.between(1, 12) & year.between(1, 9999)
    sale_date = F.when(has_date, F.make_date(year, month, F.lit(1)))
    lag = F.datediff(F.to_date("recorded_at"), sale_date)
    return (
        records.withColumn("__lag", lag)
        .groupBy(F.date_format("recorded_at", "yyyy-MM").alias("record_month"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("__lag") >= 180).alias("n_late"),
            F.max("__lag").alias("max_lag_days"),
        )
    )


def _month_number(month: Column) -> Column:
    """Months since year 0 of a 'yyyy-MM' text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def _month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def sales_figures_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales counts and average prices as each month's end saw them, with the change since they were first published.

    A publication counts each sale's newest version recorded by then.  Each version adds its price from its first publication on
    and takes out that of the version it replaces, so the figures are running sums over months; no
    publication goes through the records again.
    """
    published = _month_number(F.date_format("recorded_at", "yyyy-MM")).alias("published")
    counts = F.col("SalePrice").isNotNull() & F.col("YearSold").isNotNull() & F.col("MonthSold").between(1, 12)
    sold = F.when(counts, F.col("YearSold") * 12 + F.col("MonthSold") - 1)
    records = house_records(spark, folder)
    # One version a month: a sale corrected often has a row for each month at most.
    version = F.struct("recorded_at", "source_file", sold.alias("sold"), "SalePrice")
    versions = records.groupBy("Id", published).agg(F.max(version).alias("new"))
    versions = versions.withColumn("old", F.lag("new").over(Window.partitionBy("Id").orderBy("published")))
    changes = versions.select("published", F.explode(F.array(
        F.struct(F.lit(1).alias("n"), F.col("new.sold").alias("sold"), F.col("new.SalePrice").alias("price")),
        F.struct(F.lit(-1).alias("n"), F.col("old.sold").alias("sold"), F.col("old.SalePrice").alias("price")),
    )).alias("change")).filter("change.sold IS NOT NULL")
    moved = changes.groupBy("published", "change.sold").agg(F.sum("change.n").alias("n"), F.sum(F.expr("change.n * cast(change.price AS bigint)")).alias("total"))

    span = records.agg(F.min(published).alias("first"), F.max(published).alias("last"))
    months = span.select(F.explode(F.sequence("first", "last")).alias("published"))
    cells = moved.groupBy("sold").agg(F.min("published").alias("first")).join(months, F.col("published") >= F.col("first")).drop("first")
    running = Window.partitionBy("sold").orderBy("published")
    figures = cells.join(moved, ["sold", "published"], "left").select(
        "sold", "published", F.sum("n").over(running).alias("n_sales"), F.sum("total").over(running).alias("total")
    ).filter("n_sales > 0").withColumn("avg_price", F.col("total") / F.col("n_sales"))
    first = F.first("avg_price").over(running)
    return figures.select(
        _month_text(F.col("published")).alias("published_month"), _month_text(F.col("sold")).alias("sale_month"), "n_sales", "avg_price",
        F.when(first != 0, F.col("avg_price") / first - 1).alias("change_since_first"),
    )

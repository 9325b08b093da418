"""Recorded sales that are most like a home to be priced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.operators.history import current_versions
from parcelframe.plans.inputs import HOMES_TO_PRICE, house_records
from parcelframe.plans.neighborhoods import with_neighborhood
from parcelframe.schema import ID_COLUMN, LABEL_COLUMN
from parcelframe.sources.files import read_table

ALIKE = ["neighborhood", "DwellingType", "OverallQuality"]
N_COMPARABLE = 5


def nearest_sales(sales: DataFrame, requests: DataFrame, alike: list[str], size: str, n: int = N_COMPARABLE) -> DataFrame:
    """Per request the ``n`` sales nearest in ``size`` among those equal in all ``alike`` columns, as (request_id, rank, sale).

    Ties go to the later ``recorded_at``, then the smaller ``Id``; a sale of the requested home itself doesn't count, and NULL
    equals nothing.  Few sales of each size can ever be chosen, so all others go before anything is joined.  What is
    left per group is bounded by the number of different sizes.  Requests are answered once per group and size: each looks at the next few
    sizes below and above its own by their place in order, never at all sales of its group.
    """
    wanted = n + 1  # one of them may be the requested home
    known = " AND ".join(f"`{c}` IS NOT NULL" for c in [*alike, size])
    latest = Window.partitionBy(*alike, size).orderBy(F.desc("recorded_at"), ID_COLUMN)
    offers = sales.filter(known).withColumn("place", F.row_number().over(latest)).filter(F.col("place") <= wanted)
    others = [c for c in sales.columns if c not in alike]
    sizes = offers.groupBy(*alike, size).agg(F.collect_list(F.struct(*others)).alias("offers"))
    sizes = sizes.withColumn("at", F.row_number().over(Window.partitionBy(*alike).orderBy(size)))

    asked = requests.filter(known).select(*alike, size).distinct()
    upto = Window.partitionBy(*alike).orderBy(size)
    marks = asked.withColumn("at", F.lit(None).cast("int")).unionByName(sizes.select(*alike, size, "at"))
    below = marks.withColumn("last", F.coalesce(F.max("at").over(upto), F.lit(0))).filter("at IS NULL").drop("at")
    seen = below.withColumnRenamed(size, "asked size").withColumn("at", F.explode(F.sequence(F.col("last") - n, F.col("last") + wanted)))
    near = seen.join(sizes.drop(size), [*alike, "at"]).select(*alike, "asked size", F.explode("offers").alias("sale"))
    closest = Window.partitionBy(*alike, "asked size").orderBy(F.abs(F.col(f"sale.{size}") - F.col("asked size")), F.desc("sale.recorded_at"), f"sale.{ID_COLUMN}")
    ranked = near.withColumn("rank", F.row_number().over(closest)).filter(F.col("rank") <= wanted)
    answers = ranked.groupBy(*alike, F.col("asked size").alias(size)).agg(F.sort_array(F.collect_list(F.struct("rank", "sale"))).alias("answers"))

    answered = requests.join(answers, [*alike, size])
    chosen = F.slice(F.filter("answers", lambda a: ~a.sale[ID_COLUMN].eqNullSafe(F.col(ID_COLUMN))), 1, n)
    return answered.select("request_id", size, F.posexplode(chosen).alias("rank", "answer")).select(
        "request_id", (F.col("rank") + 1).alias("rank"), F.col(size).alias("asked_size"), "answer.sale.*"
    )


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """For every home to be priced, the five current sales nearest in living area, of the same neighbourhood, type and quality."""
    sales = current_versions(house_records(spark, folder), columns=["Neighborhood", "DwellingType", "OverallQuality", "LivingArea", LABEL_COLUMN, "YearSold"])
    requests = read_table(spark, folder, HOMES_TO_PRICE).select("request_id", ID_COLUMN, "Neighborhood", "DwellingType", "OverallQuality", "LivingArea")
    found = nearest_sales(
        with_neighborhood(spark, folder, sales.filter(F.col(LABEL_COLUMN).isNotNull())).drop("source_file"), with_neighborhood(spark, folder, requests), ALIKE, "LivingArea"
    )
    return found.select(
        "request_id", "rank", F.col(ID_COLUMN).alias("sale_id"), (F.col("LivingArea").cast("bigint") - F.col("asked_size")).alias("area_difference"),
        F.col(LABEL_COLUMN).alias("sale_price"), F.col("YearSold").alias("year_sold"),
    )

"""Jobs that group sale records by neighbourhood, matched against the neighbourhood list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators.correlation import pearson_from_parts
from parcelframe.operators.history import current_versions
from parcelframe.operators.lookup import code_lookup, match_codes
from parcelframe.operators.moments import Moments, grouped_moments
from parcelframe.operators.pooled_models import PooledFit
from parcelframe.operators.regression import fit_by_group
from parcelframe.plans.inputs import NEIGHBORHOODS, house_records
from parcelframe.sources.files import read_table

SMALL_MODEL = ["LivingArea", "OverallQuality", "LotArea"]
MIN_GROUP_ROWS = 10


def neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbourhood list: code, display name and district."""
    return read_table(spark, folder, NEIGHBORHOODS)


def with_neighborhood(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    """Replace the raw ``Neighborhood`` text by ``neighborhood``: the listed code it matches, else NULL."""
    matched = match_codes(df, neighborhoods(spark, folder), "Neighborhood", "__code")
    return matched.drop("Neighborhood").withColumnRenamed("__code", "neighborhood")


def validate_neighborhood_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct raw neighbourhood text: rows, matched code and whether it is exact,
    fixable (trim or case), unknown or missing.  Unknown values are the ones to review."""
    raw = house_records(spark, folder).groupBy(F.col("Neighborhood").alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    matched = match_codes(raw, neighborhoods(spark, folder), "raw_value", "matched_code")
    status = (
        F.when(F.col("raw_value").isNull(), F.lit("missing"))
        .when(F.col("matched_code").isNull(), F.lit("unknown"))
        .when(F.col("raw_value") == F.col("matched_code"), F.lit("exact"))
        .otherwise(F.lit("normalized"))
    )
    # A raw value equal to a listed code is exact even if another code matches it first.
    exact_codes = neighborhoods(spark, folder).select(F.col("code").alias("__exact"))
    out = matched.join(exact_codes, F.col("raw_value") == F.col("__exact"), "left")
    status = F.when(F.col("__exact").isNotNull(), F.lit("exact")).otherwise(status)
    return out.select("raw_value", "n_rows", "matched_code", status.alias("status"))


def price_summary_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Price count, mean, range and median per neighbourhood over current sale versions."""
    current = current_versions(house_records(spark, folder), columns=["SalePrice", "Neighborhood"]).filter(
        F.col("SalePrice").isNotNull()
    )
    grouped = (
        with_neighborhood(spark, folder, current)
        .groupBy("neighborhood")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.avg("SalePrice").alias("avg_price"),
            F.min("SalePrice").alias("min_price"),
            F.max("SalePrice").alias("max_price"),
            F.median("SalePrice").cast("double").alias("median_price"),
        )
    )
    names = neighborhoods(spark, folder).select(F.col("code").alias("neighborhood"), "display_name", "district")
    return grouped.join(names, "neighborhood", "left").select(
        "neighborhood", "display_name", "district", "n_sales", "avg_price", "min_price", "max_price", "median_price"
    )


def approx_price_quantiles_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per neighbourhood, all records."""
    priced = house_records(spark, folder).filter(F.col("SalePrice").isNotNull())
    q = F.percentile_approx("SalePrice", [0.1, 0.5, 0.9], 10000)
    return (
        with_neighborhood(spark, folder, priced)
        .groupBy("neighborhood")
        .agg(F.count(F.lit(1)).alias("n_sales"), q.alias("q"))
        .select("neighborhood", "n_sales", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def price_correlation_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Per neighbourhood: correlation of price with living area, quality and lot size."""
    records = with_neighborhood(spark, folder, house_records(spark, folder))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    out = []
    y_all = F.col("SalePrice").cast("double")
    for name, col in zip(["corr_living_area", "corr_quality", "corr_lot_area"], SMALL_MODEL):
        both = F.col(col).isNotNull() & F.col("SalePrice").isNotNull()
        x = F.when(both, F.col(col).cast("double"))
        y = F.when(both, y_all)
        aggs += [
            F.count_if(both).alias(f"{name}_n"),
            F.covar_pop(x, y).alias(f"{name}_c"),
            F.var_pop(x).alias(f"{name}_vx"),
            F.var_pop(y).alias(f"{name}_vy"),
        ]
        out.append(
            pearson_from_parts(F.col(f"{name}_n"), F.col(f"{name}_c"), F.col(f"{name}_vx"), F.col(f"{name}_vy")).alias(name)
        )
    return records.groupBy("neighborhood").agg(*aggs).select("neighborhood", "n_rows", *out)


def _small_models(df: DataFrame, group: str, out_name: str) -> DataFrame:
    rows = df.filter(F.col("SalePrice").isNotNull())
    for c in SMALL_MODEL:
        rows = rows.filter(F.col(c).isNotNull())
    fits = fit_by_group(rows, [group], "SalePrice", SMALL_MODEL, min_rows=MIN_GROUP_ROWS)
    return fits.select(
        F.col(group).alias(out_name),
        "n_rows",
        "intercept",
        F.col("coefficients")[0].alias("coef_living_area"),
        F.col("coefficients")[1].alias("coef_quality"),
        F.col("coefficients")[2].alias("coef_lot_area"),
        "r2",
    )


def neighborhood_price_models(spark: SparkSession, folder: str) -> DataFrame:
    """A small price model (living area, quality, lot size) per neighbourhood."""
    return _small_models(with_neighborhood(spark, folder, house_records(spark, folder)), "neighborhood", "neighborhood")


def pooled_neighborhood_price_models(spark: SparkSession, folder: str) -> DataFrame:
    """The small price model of every listed neighbourhood, over current sales, drawn towards the others where it has few.

    Sales of no listed neighbourhood form one more group, NULL.  A neighbourhood without sales gets the typical model, or NULLs if
    there are no sales at all.
    """
    columns = [*SMALL_MODEL, "SalePrice"]
    sales = current_versions(house_records(spark, folder), columns=[*columns, "Neighborhood"]).dropna(subset=columns)
    by_group = grouped_moments(with_neighborhood(spark, folder, sales), columns, ["neighborhood"]).collect()
    groups = {r["neighborhood"]: Moments.from_row(r, len(columns)) for r in by_group}
    fit = PooledFit(list(groups.values())) if groups else None
    models = dict(zip(groups, fit.coefficients)) if fit else {}
    codes = [r[0] for r in neighborhoods(spark, folder).select("code").distinct().collect()]
    rows = []
    for code in [*codes, *[g for g in groups if g not in codes]]:
        model = models.get(code, fit.typical if fit else [None] * (len(columns)))
        rows.append((code, groups[code].n if code in groups else 0, *[None if b is None else float(b) for b in model]))
    return spark.createDataFrame(rows, "neighborhood string, n_rows bigint, intercept double, coef_living_area double, coef_quality double, coef_lot_area double")


def yearly_price_models(spark: SparkSession, folder: str) -> DataFrame:
    """A small price model (living area, quality, lot size) per sale year."""
    records = house_records(spark, folder).filter(F.col("YearSold").isNotNull())
    return _small_models(records, "YearSold", "year_sold")


def residuals_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out errors of the price model per neighbourhood: count, MAE and mean error."""
    from parcelframe.plans.price_model import ACTUAL, PREDICTED, held_out_predictions

    scored, _ = held_out_predictions(spark, folder)
    err = F.col(ACTUAL) - F.col(PREDICTED)
    return (
        with_neighborhood(spark, folder, scored)
        .groupBy("neighborhood")
        .agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("mean_error"))
    )


def price_per_area_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Sale price per square foot of living area per neighbourhood, over current sale versions.

    Compares neighbourhoods on price for size: ``price_per_sqft`` is total
    price over total living area (large homes weigh more), and
    ``avg_price_per_sqft``, ``min_price_per_sqft`` and ``max_price_per_sqft``
    describe the per-sale ratios.  Sales without a price or with no positive
    living area are left out; unmatched neighbourhood text forms the NULL group.
    """
    current = current_versions(house_records(spark, folder), columns=["SalePrice", "LivingArea", "Neighborhood"]).filter(
        F.col("SalePrice").isNotNull() & (F.col("LivingArea") > 0)
    )
    ratio = F.col("SalePrice").cast("double") / F.col("LivingArea").cast("double")
    grouped = (
        with_neighborhood(spark, folder, current)
        .groupBy("neighborhood")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            (F.sum(F.col("SalePrice").cast("double")) / F.sum(F.col("LivingArea").cast("double"))).alias("price_per_sqft"),
            F.avg(ratio).alias("avg_price_per_sqft"),
            F.min(ratio).alias("min_price_per_sqft"),
            F.max(ratio).alias("max_price_per_sqft"),
        )
    )
    names = neighborhoods(spark, folder).select(F.col("code").alias("neighborhood"), "display_name")
    return grouped.join(names, "neighborhood", "left").select(
        "neighborhood", "display_name", "n_sales", "price_per_sqft", "avg_price_per_sqft", "min_price_per_sqft", "max_price_per_sqft"
    )

"""What moves prices: the columns worth having in a price model, and prices over time for homes of one kind."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators.cleaning import refine_numeric_text
from parcelframe.operators.cross_products import Terms, cross_products, rounded_means
from parcelframe.operators.history import current_versions
from parcelframe.operators.linear_terms import add_columns, solve_terms
from parcelframe.plans.inputs import house_records, model_features
from parcelframe.plans.neighborhoods import with_neighborhood
from parcelframe.plans.price_model import model_rows
from parcelframe.schema import LABEL_COLUMN, NUMERIC_TEXT_COLUMNS, SALE_RECORD_FIELDS
from parcelframe.session import stored

NEIGHBORHOOD = "Neighborhood"
NOT_CATEGORIES = [*NUMERIC_TEXT_COLUMNS, "Remarks"]
TEXT_COLUMNS = [name for name, kind in SALE_RECORD_FIELDS if kind == "string" and name not in NOT_CATEGORIES]


def complete_current_sales(spark: SparkSession, folder: str, texts: list[str]) -> tuple[DataFrame, list[str]]:
    """Current sales with every model feature and a price, the named text columns beside them, and the features' names.

    ``Neighborhood`` holds the listed code that its text matches, or NULL.  The rows come out of a shuffle and are read several
    times, so they are stored.
    """
    records = house_records(spark, folder)
    numbers = [f.name for f in records.schema.fields if f.dataType.typeName() in ("integer", "long", "double", "float", "short")]
    sales = refine_numeric_text(current_versions(records, columns=[*numbers, *NUMERIC_TEXT_COLUMNS, *texts]))
    features = model_features(sales)
    rows = with_neighborhood(spark, folder, model_rows(sales, features)).withColumnRenamed("neighborhood", NEIGHBORHOOD)
    return stored(rows.select(*features, LABEL_COLUMN, *texts)), features


def values_in(df: DataFrame, columns: list[str]) -> dict[str, list[str | None]]:
    """The different values of each text column, NULL included, in byte order.  They get a model term each, so they must be few."""
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])).alias("pair")).distinct()
    found: dict[str, list[str | None]] = {c: [] for c in columns}
    for row in pairs.collect():
        found[row["pair"]["name"]].append(row["pair"]["value"])
    return {c: sorted(values, key=lambda v: (v is not None, v or "")) for c, values in found.items()}


def select_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Columns in the order in which they improve the price model most, until none is worth its terms.

    Numbers enter as they are, text columns as one indicator per value.  All steps work on one matrix of cross products.
    """
    sales, features = complete_current_sales(spark, folder, TEXT_COLUMNS)
    numbers = [*features, LABEL_COLUMN]
    terms = Terms(numbers, rounded_means(sales, numbers), values_in(sales, TEXT_COLUMNS))
    products = cross_products(sales, terms)
    steps = []
    if products[0, 0]:
        label = terms.places(LABEL_COLUMN)[0]
        order = [k for k in range(len(products)) if k != label] + [label]
        place = {k: at for at, k in enumerate(order)}
        candidates = {name: [place[k] for k in terms.places(name)] for name, _ in SALE_RECORD_FIELDS if name in features or name in TEXT_COLUMNS}
        for k, step in enumerate(add_columns(products[order][:, order], candidates)):
            steps.append((k + 1, step.column, step.n_terms, float(step.r2), float(step.bic)))
    return spark.createDataFrame(steps, "step int, column_name string, n_terms int, r2 double, bic double").coalesce(1)


def quality_adjusted_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """House prices by quarter, with the effect of what was sold and where taken out.

    One fit of the logarithm of the price on features, neighbourhoods and quarters; a quarter's coefficient is its
    price level against the earliest one.  Sales without a valid month, price or feature are left out.
    """
    rows, features = complete_current_sales(spark, folder, [NEIGHBORHOOD])
    quarter = F.concat("YearSold", F.lit("-Q"), F.ceil(F.col("MonthSold") / 3))
    sales = rows.filter((F.col(LABEL_COLUMN) > 0) & F.col("MonthSold").between(1, 12)).withColumn("quarter", quarter).withColumn("log_price", F.ln(LABEL_COLUMN))
    per_quarter = sales.groupBy("YearSold", "quarter").agg(F.count("*").alias("n"), F.avg(LABEL_COLUMN).alias("price")).orderBy("YearSold", "quarter").collect()
    numbers = [c for c in features if c not in ("MonthSold", "YearSold")]
    levels: dict[str, float | None] = {}
    if per_quarter:
        quarters = [r["quarter"] for r in per_quarter]
        areas = values_in(sales, [NEIGHBORHOOD])[NEIGHBORHOOD]
        numbers = ["log_price", *numbers]
        terms = Terms(numbers, rounded_means(sales, numbers), {"quarter": quarters[1:], NEIGHBORHOOD: areas[1:]})
        products = cross_products(sales, terms)
        order = [0, *range(2, len(products)), 1]
        effects, determined = solve_terms(products[order][:, order])
        levels = {quarters[0]: 100.0}
        for k, name in zip(terms.places("quarter"), quarters[1:]):
            # Without the constant and the label, a term lies two places further on in the solution.
            levels[name] = 100 * math.exp(effects[k - 2]) if determined[k - 2] else None
    out = []
    for r in per_quarter:
        level, before = levels[r["quarter"]], levels.get(f"{r['YearSold'] - 1}-{r['quarter'][-2:]}")
        out.append((r["quarter"], r["n"], r["price"], level, level / before - 1 if level and before else None))
    return spark.createDataFrame(out, "quarter string, n_sales bigint, avg_price double, price_index double, change_on_year double").coalesce(1)

"""Price models that are fitted once, stored, and loaded to price with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.typeclass import type_class
from parcelframe.operators.cleaning import refine_numeric_text
from parcelframe.operators.features import feature_array
from parcelframe.operators.history import ORDER_COLUMNS, split_by_repeats
from parcelframe.operators.moments import collect_grouped_moments
from parcelframe.operators.regression import LinearModel, model_from_moments
from parcelframe.plans.inputs import HOMES_TO_PRICE, house_records, model_features
from parcelframe.plans.price_model import model_rows
from parcelframe.schema import ID_COLUMN, LABEL_COLUMN, NUMERIC_TEXT_COLUMNS
from parcelframe.session import checkpointed, new_work_dir
from parcelframe.sources.files import read_table
from parcelframe.sources.model_store import ModelStore


def sales_known_by_year(records: DataFrame, years: list[int]) -> DataFrame:
    """For each year, every sale's version that was current when the year began, with ``model_year``.

    A sale recorded once is known from the next year on.  For the others, one aggregate per sale finds the versions of all
    years, so they are shuffled once whatever the number of years.
    """
    single, repeated = split_by_repeats(records, [ID_COLUMN])
    numbers = [f.name for f in records.schema.fields if type_class(f.dataType) in ("integer", "floating") and f.name != ID_COLUMN]
    columns = [*ORDER_COLUMNS, *numbers, *NUMERIC_TEXT_COLUMNS]
    in_time = {y: F.col("recorded_at") < F.make_timestamp_ntz(F.lit(y), *[F.lit(x) for x in (1, 1, 0, 0, 0)]) for y in years}
    since = F.explode(F.array_compact(F.array(*[F.when(known, F.lit(y)) for y, known in in_time.items()]))).alias("model_year")
    once = single.select(ID_COLUMN, since, *columns)
    known = [F.max(F.when(known, F.struct(*columns))).alias(str(y)) for y, known in in_time.items()]
    versions = repeated.groupBy(ID_COLUMN).agg(*known)
    each = F.explode(F.array(*[F.struct(F.lit(y).alias("model_year"), F.col(str(y)).alias("version")) for y in years])).alias("known")
    return once.unionByName(versions.select(ID_COLUMN, each).filter("known.version IS NOT NULL").select(ID_COLUMN, "known.model_year", "known.version.*"))


def fit_models_by_year(records: DataFrame, years: list[int], store: ModelStore) -> None:
    """Fit and store the models of those ``years`` that the store lacks; stored ones stay as they are.

    A year's model knows what was recorded before the year began.  A year before the first complete sale gets none.
    """
    stored = store.versions()
    missing = sorted(y for y in years if str(y) not in stored)
    if not missing:
        return
    known = refine_numeric_text(sales_known_by_year(records, missing))
    features = [c for c in model_features(known) if c != "model_year"]
    rows = checkpointed(model_rows(known, features).select("model_year", *features, LABEL_COLUMN))
    for year, moments in collect_grouped_moments(rows, [*features, LABEL_COLUMN], "model_year", missing).items():
        store.save(str(year), model_from_moments(moments, features))


def price_by_year(requests: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """(request_id, Id, model_year, predicted_price): each request priced by the model of the year in which it was made.

    NULL when that year has no model or a feature is missing.
    """
    priced = refine_numeric_text(requests).withColumn("model_year", F.year("requested_at"))
    price = F.lit(None).cast("double")
    for name, model in sorted(models.items()):
        valid = F.forall(feature_array(model.features), lambda x: x.isNotNull() & ~F.isnan(x))
        price = F.when((F.col("model_year") == int(name)) & valid, model.prediction()).otherwise(price)
    return priced.select("request_id", ID_COLUMN, "model_year", price.alias("predicted_price"))


def price_requests_with_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every request priced by its year's stored model, so that later sales never change a price once quoted."""
    requests = read_table(spark, folder, HOMES_TO_PRICE)
    store = ModelStore(spark, new_work_dir(spark, "models-by-year"))
    years = [r[0] for r in requests.select(F.year("requested_at")).distinct().collect() if r[0] is not None]
    fit_models_by_year(house_records(spark, folder), years, store)
    return price_by_year(requests, store.load_all())
